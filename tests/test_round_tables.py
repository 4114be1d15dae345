"""What loops and learned models keep between their steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from kgdocs.config import RoundTable
from kgdocs.operators import classify


def test_joining_round_tables_by_their_key_shuffles_nothing(spark):
    a, b = (RoundTable(spark.range(50).select("id", (F.col("id") * k).alias(f"x{k}")).repartition("id"), "id") for k in (2, 3))
    joined = a.rows.join(b.rows.hint("merge"), "id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where("x2 * 3 = x3 * 2").count() == 50
    a.drop(), b.drop()


def test_texts_of_entities_are_built_once_for_all_steps_of_learning(spark, monkeypatch):
    read = []
    monkeypatch.setattr(classify, "fit_type_model", lambda typed, n: read.append(typed.inputFiles()))
    monkeypatch.setattr(classify, "predict_labels", lambda model, df, name: df.withColumn(name, F.lit("c")))
    rows = [(1, "e1", "p", "some words", "literal")]
    st = spark.createDataFrame(rows, "line_id long, subject string, predicate string, object string, object_kind string")
    assert [r.entity for r in classify.entity_type_prediction(st).collect()] == ["e1"]
    assert read[0]
