"""Merged entities, class schemas, statement history and mentions, with rows stated by hand."""

from __future__ import annotations

from datetime import datetime
from kgdocs.operators import mentions
from kgdocs.operators.reports import TYPE_PREDICATE, class_property_coverage

COLUMNS = "line_id long, subject string, predicate string, object string, object_kind string"


def statements(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], COLUMNS)


def test_properties_of_classes(spark):
    rows = [("a", TYPE_PREDICATE, "Lake", "iri"), ("b", TYPE_PREDICATE, "Lake", "iri"),
            ("b", TYPE_PREDICATE, "Park", "iri"), ("c", TYPE_PREDICATE, "Lake", "literal"),
            ("a", "depth", "7", "literal"), ("a", "depth", "7", "iri"), ("a", "depth", "8", "literal"),
            ("a", "depth", "7", "literal"), ("b", "Depth", "7", "literal"), ("b", "area", None, None)]
    got = {(r["class"], r.predicate): (r.n_entities, r.share, r.n_values)
           for r in class_property_coverage(statements(spark, rows)).collect()}
    assert got == {("Lake", TYPE_PREDICATE): (2, 1.0, 3), ("Lake", "depth"): (1, 0.5, 2),
                   ("Lake", "Depth"): (1, 0.5, 1), ("Park", TYPE_PREDICATE): (1, 1.0, 2),
                   ("Park", "Depth"): (1, 1.0, 1)}
