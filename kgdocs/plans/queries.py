"""Named queries over a knowledge-base folder.

Each function takes ``(spark, base_dir)``, reads the Parquet tables it needs
from ``base_dir`` (see :mod:`kgdocs.sources.tables`) and returns a lazy
``DataFrame``. They are thin compositions of the operators; the batch jobs in
:mod:`kgdocs.plans.jobs` write the same frames to files and tables.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgdocs import config
from kgdocs.functions import terms as T
from kgdocs.functions.text import Analyzer, load_lexicon, load_stop_words
from kgdocs.operators import classify as C
from kgdocs.operators import completions
from kgdocs.operators import documents as D
from kgdocs.operators import filters
from kgdocs.operators import frequencies as Fq
from kgdocs.operators import identity
from kgdocs.operators import keys
from kgdocs.operators import mentions
from kgdocs.operators import near_duplicates as ND
from kgdocs.operators import reports as R
from kgdocs.operators import sketches as K
from kgdocs.operators import structure
from kgdocs.sinks import trec
from kgdocs.sources import statements as S
from kgdocs.sources import tables

# Subject namespace of the main knowledge base, used by the literal layout.
KB_PREFIX = "http://kb.example/"


# --- statement tables -------------------------------------------------------

def triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed statements of the N-Triples dump."""
    return S.typed_statements(tables.triple_lines(spark, base_dir), S.TRIPLES)


def quads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed statements of the N-Quads dump (graph decoded, then ignored by layouts)."""
    return S.typed_statements(tables.quad_lines(spark, base_dir), S.QUADS)


def analyzer(spark: SparkSession, base_dir: str) -> Analyzer:
    """The analysis chain with the folder's stop words and lexicon."""
    return Analyzer(stop_words=load_stop_words(tables.stop_words(spark, base_dir)),
                    lexicon=load_lexicon(tables.lexicon(spark, base_dir)))


def triple_statements(spark, base_dir):
    return S.raw_statements(tables.triple_lines(spark, base_dir), S.TRIPLES)


def quad_statements(spark, base_dir):
    return S.raw_statements(tables.quad_lines(spark, base_dir), S.QUADS)


def typed_statements(spark, base_dir):
    return triples(spark, base_dir)


def complete_statements(spark, base_dir):
    return filters.keep_complete(triples(spark, base_dir))


def masked_literal_statements(spark, base_dir):
    return filters.mask_non_literals(triples(spark, base_dir))


def title_statements(spark, base_dir):
    return filters.flag_titles(triples(spark, base_dir))


def namespace_statements(spark, base_dir, prefix: str = "http://people.example/"):
    return filters.filter_subject_prefix(triples(spark, base_dir), prefix)


def short_subject_statements(spark, base_dir):
    return filters.filter_subject_length(triples(spark, base_dir))


def subject_statement_counts(spark, base_dir):
    return Fq.count_subjects(triples(spark, base_dir))


# --- documents ----------------------------------------------------------------

def flat_documents(spark, base_dir):
    return D.flat_documents(triples(spark, base_dir))


def flat_documents_pre(spark, base_dir):
    return D.flat_documents(triples(spark, base_dir), preprocess=True)


def uri_title_documents(spark, base_dir):
    return D.uri_title_documents(triples(spark, base_dir))


def uri_title_documents_pre(spark, base_dir):
    return D.uri_title_documents(triples(spark, base_dir), preprocess=True)


def fielded_documents(spark, base_dir):
    return D.fielded_documents(triples(spark, base_dir))


def fielded_documents_pre(spark, base_dir):
    return D.fielded_documents(triples(spark, base_dir), preprocess=True)


def literal_documents(spark, base_dir):
    return D.literal_documents(triples(spark, base_dir), KB_PREFIX)


def literal_documents_pre(spark, base_dir):
    return D.literal_documents(triples(spark, base_dir), KB_PREFIX, preprocess=True)


def analyzed_documents(spark, base_dir):
    return D.analyzed_documents(triples(spark, base_dir), analyzer(spark, base_dir))


def analyzed_documents_pre(spark, base_dir):
    return D.analyzed_documents(triples(spark, base_dir), analyzer(spark, base_dir),
                                preprocess=True)


def quad_flat_documents(spark, base_dir):
    return D.flat_documents(quads(spark, base_dir))


def quad_uri_title_documents(spark, base_dir):
    return D.uri_title_documents(quads(spark, base_dir))


def quad_fielded_documents(spark, base_dir):
    return D.fielded_documents(quads(spark, base_dir))


def quad_literal_documents(spark, base_dir):
    return D.literal_documents(quads(spark, base_dir), KB_PREFIX)


def quad_analyzed_documents(spark, base_dir):
    return D.analyzed_documents(quads(spark, base_dir), analyzer(spark, base_dir))


def combined_statements(spark, base_dir) -> DataFrame:
    """Both dumps as one statement bag; ``line_id`` orders triples before quads."""
    return S.both_dumps(triples(spark, base_dir), quads(spark, base_dir))


def combined_dump_documents(spark, base_dir):
    return D.fielded_documents(combined_statements(spark, base_dir))


def canonical_entity_documents(spark, base_dir):
    config.ensure_checkpoint_dir(spark)
    return identity.canonical_documents(combined_statements(spark, base_dir))


# --- frequencies and rendering ------------------------------------------------

def subject_frequencies(spark, base_dir):
    return Fq.subject_frequencies(tables.triple_lines(spark, base_dir, ("line",)))


def quad_subject_frequencies(spark, base_dir):
    return Fq.subject_frequencies(tables.quad_lines(spark, base_dir, ("line",)))


def subject_count_report(spark, base_dir):
    return trec.render_counts(subject_frequencies(spark, base_dir))


def flat_trec_text(spark, base_dir):
    return trec.render_trec(flat_documents(spark, base_dir), fielded=False)


def fielded_trec_text(spark, base_dir):
    return trec.render_trec(fielded_documents(spark, base_dir), fielded=True)


# --- profiling reports --------------------------------------------------------

def _raw_triples(spark, base_dir):
    return S.raw_statements(tables.triple_lines(spark, base_dir), S.TRIPLES)


def predicate_frequencies(spark, base_dir):
    return R.predicate_frequencies(triples(spark, base_dir))


def title_predicates(spark, base_dir):
    return R.title_predicates(triples(spark, base_dir))


def namespace_subject_counts(spark, base_dir):
    return R.namespace_subject_counts(triples(spark, base_dir))


def language_tag_counts(spark, base_dir):
    return R.language_tag_counts(_raw_triples(spark, base_dir))


def datatype_counts(spark, base_dir):
    return R.datatype_counts(_raw_triples(spark, base_dir))


def duplicate_statements(spark, base_dir):
    clean, _ = S.split_wellformed(tables.triple_lines(spark, base_dir), S.TRIPLES)
    return R.duplicate_statements(clean)


def distinct_statements(spark, base_dir):
    return R.distinct_statements(triples(spark, base_dir))


def dangling_object_iris(spark, base_dir):
    return R.dangling_object_iris(triples(spark, base_dir))


def entity_degrees(spark, base_dir):
    return R.entity_degrees(triples(spark, base_dir))


def oversized_entities(spark, base_dir):
    return R.oversized_entities(triples(spark, base_dir))


def class_entity_counts(spark, base_dir):
    return R.class_entity_counts(triples(spark, base_dir))


def class_property_coverage(spark, base_dir):
    return R.class_property_coverage(combined_statements(spark, base_dir))


def top_subjects(spark, base_dir):
    return R.top_subjects(triples(spark, base_dir))


def blank_node_report(spark, base_dir):
    return R.blank_node_report(_raw_triples(spark, base_dir))


def normalized_literals(spark, base_dir):
    return R.normalized_literals(triples(spark, base_dir))


def iri_labels(spark, base_dir):
    return R.iri_labels(triples(spark, base_dir))


def graph_statement_counts(spark, base_dir):
    raw = S.raw_statements(tables.quad_lines(spark, base_dir), S.QUADS)
    g = F.col("graph_raw")
    return R.graph_statement_counts(raw.select(
        F.when(g.startswith("<"), T.iri_text(g)).alias("graph_iri"),
        T.decode_term("subject_raw").alias("subject")))


def file_line_audit(spark, base_dir):
    cols = ("file_name", "line")
    return R.file_line_audit(tables.dump_files(spark, base_dir),
                             tables.triple_lines(spark, base_dir, cols),
                             tables.quad_lines(spark, base_dir, cols))


def malformed_line_quarantine(spark, base_dir):
    lines = tables.triple_lines(spark, base_dir, tables.LINE_COLUMNS)
    return S.malformed_lines(lines, S.TRIPLES).select("line_id", "file_name", "line_no",
                                                      "line", "reason")


# --- text analysis and index --------------------------------------------------


def analyzed_parts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Entities and values of the analyzed documents, not assembled."""
    return D.document_parts(triples(spark, base_dir), "analyzed", analyzer=analyzer(spark, base_dir))


def entity_mentions(spark, base_dir):
    config.ensure_checkpoint_dir(spark)
    names = Analyzer(stop_words=load_stop_words(tables.stop_words(spark, base_dir)))
    return mentions.entity_mentions(triples(spark, base_dir), names)


# --- estimates and samples ----------------------------------------------------

def approx_distinct_subjects(spark, base_dir):
    return K.approx_distinct_subjects(triples(spark, base_dir))


def approx_top_predicates(spark, base_dir):
    return K.approx_top_predicates(triples(spark, base_dir))


def entity_sample(spark, base_dir, fraction: float = 0.01, seed: int = 17):
    sampled = K.hash_sample(triples(spark, base_dir), "subject", fraction, seed)
    return D.fielded_documents(sampled)


def near_duplicate_literals(spark, base_dir):
    return ND.near_duplicate_literals(triples(spark, base_dir))


# --- link graph -----------------------------------------------------------------


# --- learned labels -------------------------------------------------------------

def literal_language_id(spark, base_dir):
    return C.literal_language_id(_raw_triples(spark, base_dir))


def entity_type_prediction(spark, base_dir):
    return C.entity_type_prediction(triples(spark, base_dir))


# --- live feed ------------------------------------------------------------------


# --- structure of the link graph ---------------------------------------------------

def link_structure_groups(spark, base_dir):
    return structure.structure_groups(triples(spark, base_dir))


def link_rules(spark, base_dir):
    return structure.link_rules(combined_statements(spark, base_dir))


def class_keys(spark, base_dir):
    return keys.class_keys(combined_statements(spark, base_dir))


# --- search ------------------------------------------------------------------------


def name_completions(spark, base_dir):
    """The ten most linked entities for every beginning of a name, written as a lookup table."""
    found = completions.name_completions(title_statements(spark, base_dir))
    return completions.write_completions(found, config.job_folder(spark, "completions", uuid.uuid4().hex))


# --- streaming over the feed ------------------------------------------------------

def _stream_root(spark: SparkSession, name: str, base_dir: str) -> str:
    """State and output folder of a streaming query over one knowledge base.

    It lives under the session's checkpoint directory and is specific to the
    application, so each application computes the result from the start of the
    feed; the streaming functions themselves take explicit folders, and a run
    given the same folders again resumes from its checkpoint.
    """
    key = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return config.job_folder(spark, "streams", app, f"{name}-{key}")
