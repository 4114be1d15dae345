"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, same_bag, spark_rows
from conftest import data_dir
from kgdocs.plans import queries as Q
from kgdocs.plans.reference_sql import ORACLES

ORDERED = {"subject_frequencies", "quad_subject_frequencies"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, scale, name):
    base = data_dir(scale)
    got = spark_rows(getattr(Q, name)(spark, base))
    want = duck_rows(duck(base), ORACLES[name])
    if name in ORDERED:
        assert got == want
    else:
        assert same_bag(got, want), diff(got, want)
