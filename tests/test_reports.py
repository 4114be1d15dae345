"""Profiling reports and the live merge, with expected rows stated by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from kgdocs.operators import  reports
from kgdocs.sources import statements as S

A, B, C, Z = (f"http://{x}" for x in ("a.ex/r/A", "a.ex/r/B", "b.ex/r#C", "a.ex/r/Z"))
NAME, NEAR, DEPTH = (f"http://a.ex/p/{x}" for x in ("name", "near", "depth"))
TYPE = reports.TYPE_PREDICATE

#: Made-up dump with a repeated line, blank nodes and a malformed line.
DUMP = [
    f"<{A}> <{TYPE}> <http://a.ex/c/Lake> .",
    f'<{A}> <{NAME}> "Alpha"@EN .',
    f'<{A}> <{NAME}> "Alpha"@EN .',
    f"<{B}> <{TYPE}> <http://a.ex/c/Lake> .",
    f'<{B}> <{DEPTH}> "7"^^<http://w3.ex/int> .',
    f"<{C}> <{NEAR}> <{A}> .",
    f"_:n1 <{NEAR}> <{Z}> .",
    f"<{C}> <{NEAR}> _:n1 .",
    "broken",
    f'<{C}> <{NAME}> "plain" .',
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(list(enumerate(DUMP, 1)), "line_id bigint, line string")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_reports_on_statements(lines):
    s = S.typed_statements(lines).cache()
    assert rows(reports.predicate_frequencies(s)) == {(TYPE, 2, 2), (NAME, 3, 2), (DEPTH, 1, 1), (NEAR, 3, 1)}
    assert rows(reports.title_predicates(s)) == {(NAME, 3, 3)}
    assert rows(reports.namespace_subject_counts(s)) == {("http://a.ex/r/", 2, 5), ("http://b.ex/r#", 1, 3)}
    assert rows(reports.class_entity_counts(s)) == {("http://a.ex/c/Lake", 2, 2)}
    assert rows(reports.entity_degrees(s)) == {(A, 3, 1, 1), (B, 2, 1, 0), (C, 3, 1, 0)}
    assert rows(reports.dangling_object_iris(s)) == {("http://a.ex/c/Lake", 2, 2), (Z, 1, 0)}
    assert rows(reports.top_subjects(s, 2)) == {(1, A, 3), (2, C, 3)}
    assert rows(reports.oversized_entities(s, 2)) == {(A, 3, 28), (C, 3, 20)}
    assert {r.line_id for r in reports.distinct_statements(s).collect()} == {1, 2, 4, 5, 6, 7, 8, 10}
    s.unpersist()


def test_reports_on_raw_terms(lines):
    raw = S.raw_statements(lines, S.TRIPLES)
    assert rows(reports.language_tag_counts(raw)) == {("en", 2, 1), (None, 2, 2)}
    assert rows(reports.datatype_counts(raw)) == {("http://w3.ex/int", 1)}
    assert rows(reports.blank_node_report(raw)) == {("subject", 1, 1), ("object", 1, 1)}
    assert rows(reports.duplicate_statements(lines)) == {(DUMP[1], 2, 2, 3)}


def test_audit_of_dump_files(spark):
    files = spark.createDataFrame([("x.nt", "nt", "core"), ("y.nq", "nq", "core"), ("z.nt", "nt", "more")],
                                  "file_name string, format string, dataset string")
    schema = "file_name string, line string"
    triples = spark.createDataFrame([("x.nt", line) for line in DUMP], schema)
    quads = spark.createDataFrame([("y.nq", DUMP[3]), ("y.nq", DUMP[3][:-1] + "<http://a.ex/g> .")], schema)
    assert rows(reports.file_line_audit(files, triples, quads)) == {
        ("x.nt", "nt", "core", 10, 1, 3), ("y.nq", "nq", "core", 2, 1, 1), ("z.nt", "nt", "more", 0, 0, 0)}
