"""Learned labels for literals and entities with Spark ML.

* ``literal_language_id``: a multinomial naive Bayes model over hashed
  character trigrams, trained on literals that carry a language tag and
  applied to those that do not.
* ``entity_type_prediction``: a multinomial naive Bayes model over hashed
  words of an entity's non-type values, trained on entities with a type
  statement (their first class by ``line_id``) and applied to untyped ones.

Training and scoring are distributed Spark ML stages; features are hashed, so
the model size is fixed by ``num_features`` and not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.config import stored
from kgdocs.functions import terms as T
from kgdocs.operators.reports import TYPE_PREDICATE


def _nb_pipeline(tokens_stage, num_features: int, label_col: str) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip"),
        *tokens_stage,
        HashingTF(inputCol=tokens_stage[-1].getOutputCol(), outputCol="features",
                  numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=1.0),
    ])


def language_training_frame(raw: DataFrame) -> DataFrame:
    """``(line_id, text, lang)`` of plain literals; ``lang`` NULL when untagged.

    Typed literals (numbers, dates) have no language, and what follows the last
    quote of a malformed line is no tag; neither takes part.
    """
    plain = F.col("object_raw").rlike(r'(?s)^".*"(@[a-zA-Z]{2,8}(-[a-zA-Z0-9]{1,8})*)?$')
    lits = raw.where(plain & ~T.unclosed_quote("object_raw"))
    return lits.select("line_id", T.decode_term("object_raw").alias("text"),
                       T.language_tag("object_raw").alias("lang"))


def fit_language_model(tagged: DataFrame, num_features: int = 1 << 16):
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True,
                           toLowercase=True, minTokenLength=1)
    grams = NGram(n=3, inputCol="chars", outputCol="grams")
    return _nb_pipeline([chars, grams], num_features, "lang").fit(tagged)


def predict_labels(model, df: DataFrame, out_col: str) -> DataFrame:
    """Score rows without a label: every fitted stage but the label indexer."""
    out = df
    for stage in model.stages[1:]:
        out = stage.transform(out)
    back = IndexToString(inputCol="prediction", outputCol=out_col, labels=model.stages[0].labels)
    return back.transform(out)


def literal_language_id(raw: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """``(line_id, lang)`` predicted for every untagged, non-empty literal."""
    frame = language_training_frame(raw).where(F.length("text") > 0)
    model = fit_language_model(frame.where(F.col("lang").isNotNull()), num_features)
    untagged = frame.where(F.col("lang").isNull()).drop("lang")
    scored = predict_labels(model, untagged, "predicted")
    return scored.select("line_id", F.col("predicted").alias("lang"))


def entity_texts(statements: DataFrame, type_predicate: str = TYPE_PREDICATE) -> DataFrame:
    """``(entity, text, cls)``: an entity's non-type values joined, and its first class."""
    is_type = (F.col("predicate") == type_predicate) & (F.col("object_kind") == T.IRI)
    s = statements.where(F.col("subject").isNotNull() & F.col("object").isNotNull())
    return (s.groupBy(F.col("subject").alias("entity"))
            .agg(F.concat_ws(" ", F.collect_list(F.when(~is_type, F.col("object")))).alias("text"),
                 F.min_by(F.when(is_type, F.col("object")),
                          F.when(is_type, F.col("line_id"))).alias("cls")))


def fit_type_model(typed: DataFrame, num_features: int = 1 << 16):
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+",
                           gaps=True, toLowercase=True)
    return _nb_pipeline([words], num_features, "cls").fit(typed)


def entity_type_prediction(statements: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """``(entity, predicted_class)`` for every entity without a type statement."""
    # Indexing classes, training and scoring each read the texts.
    ents = stored(entity_texts(statements))
    model = fit_type_model(ents.where(F.col("cls").isNotNull()), num_features)
    untyped = ents.where(F.col("cls").isNull()).drop("cls")
    scored = predict_labels(model, untyped, "predicted")
    return scored.select("entity", F.col("predicted").alias("predicted_class"))
