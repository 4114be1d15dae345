"""Suggestions for the beginnings of names, with statements made up for the test."""

from __future__ import annotations

import os

from kgdocs.operators import completions
from kgdocs.operators.completions import name_completions, write_completions

COLUMNS = "subject string, object string, object_kind string, is_title boolean"


def test_completions_of_a_few_names(spark, scratch):
    rows = [("a", "İst  AΣ", "literal", True), ("a", "ist", "literal", True), ("a", "IST", "literal", True),
            ("b", " Is ", "literal", True), ("c", "is", "literal", False), ("c", " \t", "literal", True),
            (None, "isle", "literal", True), ("d", "is", "iri", True), ("d", None, None, None),
            ("x", "b", "iri", False), ("x", "b", "iri", False), ("y", "b", "iri", None), ("b", "b", "iri", False)]
    found = name_completions(spark.createDataFrame(rows, COLUMNS))
    table = write_completions(found, os.path.join(scratch, "completions"))
    got = {(r.prefix, r.rank): (r.entity, r.name, r.n_links) for r in table.collect()}
    assert got == {("i", 1): ("b", "is", 2), ("i", 2): ("a", "ist", 0), ("is", 1): ("b", "is", 2),
                   ("is", 2): ("a", "ist", 0), ("ist", 1): ("a", "ist", 0),
                   **{("ist aσ"[:n], 1): ("a", "ist aσ", 0) for n in (4, 5, 6)}}


def test_only_the_best_of_a_beginning_are_shuffled(spark):
    """Ranks are cut before the shuffle by beginning, and the beginnings are made after the
    last shuffle by entity."""
    rows = [(f"e{i}", f"name {i}", "literal", True) for i in range(50)]
    found = name_completions(spark.createDataFrame(rows, COLUMNS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Generate explode")]
    assert above.count("Exchange hashpartitioning") == 1 and above.count("WindowGroupLimit") == 2
    assert found.where("prefix = 'name '").count() == 10


def test_tasks_follow_the_size_of_all_beginnings(spark, monkeypatch):
    rows = [(f"e{i}", f"name {i:03}", "literal", True) for i in range(200)]
    whole = name_completions(spark.createDataFrame(rows, COLUMNS))
    monkeypatch.setattr(completions, "TASK_BYTES", 10_000)
    found = name_completions(spark.createDataFrame(rows, COLUMNS))
    # 200 names of 8 characters: about 190,000 bytes with their entities.
    assert "hashpartitioning(entity" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert int(plan.split("hashpartitioning(entity")[1].split(", ")[1].split(")")[0]) >= 19
    assert sorted(found.collect()) == sorted(whole.collect())
