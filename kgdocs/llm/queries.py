"""The operators applied to the tables of a data folder, each as ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgdocs.llm import (embedding_dedup, language_id, license_scan, line_dedup, mixing,
                        ngram_model, packing, personal_data, phrases, quality_model, rules, simhash)
from kgdocs.llm.common import fold


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of the sources takes from each document."""
    m = mixing.mix(_table(spark, base_dir, "documents"), carry=["doc_id"])
    return m.select("doc.doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of each document."""
    rows = rules.ledger(_table(spark, base_dir, "documents"))
    return rows.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~rules.passes(rules.BASE)).alias("base_failed"),
                       rules.passes(rules.STRICT).alias("kept"), "failed",
                       F.lit(rules.STRICT.version).alias("policy"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    docs = _table(spark, base_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file()))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group that it links into."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, exactly or with a few words edited."""
    return line_dedup.repeated_lines(_table(spark, base_dir, "documents"))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between near-equal embeddings of one label, and the vector that stands for each group."""
    return embedding_dedup.near_duplicates(_table(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is held out of the training."""
    docs = _table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; a third of the labels is held out of the training."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_model.train(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_model.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document under a word-pair model of nine tenths of them."""
    docs = _table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 10) == 0
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in the documents, with coverage and place."""
    found = license_scan.license_matches(_table(spark, base_dir, "documents"))
    return found.withColumn("license", F.substring_index("license", "/", 1))


def private_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts of the four certain kinds, a digest of
    their places, and the places of all kinds."""
    docs = _table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(docs).select("doc.doc_id", "spans")
    certain = [k.name for k in personal_data.KINDS if k.certain]
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(certain))
    return found.select("doc_id", *map(number, certain), F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return phrases.collocations(_table(spark, base_dir, "documents"))
