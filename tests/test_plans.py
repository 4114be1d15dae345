"""Physical plan checks: pruning, pushdown, no Python UDFs, one exchange per layout."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from kgdocs.plans import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    text = plan_text(df)
    return len(re.findall(r"Exchange hashpartitioning", text))


@pytest.mark.parametrize("name", ["flat_documents", "uri_title_documents", "fielded_documents",
                                  "literal_documents", "analyzed_documents",
                                  "quad_fielded_documents", "combined_dump_documents"])
def test_document_layouts_shuffle_once(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert exchanges(df) == 1, text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(Q.flat_documents(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"line_id", "line"}


def test_namespace_filter_stays_before_shuffle(spark):
    df = Q.literal_documents(spark, data_dir("sf0.001"))
    text = plan_text(df)
    before_exchange = text.split("Exchange hashpartitioning")[1]
    assert "StartsWith" in before_exchange


def test_subject_counts_aggregate_partially(spark):
    text = plan_text(Q.subject_frequencies(spark, data_dir("sf0.001")))
    assert "partial_count" in text
