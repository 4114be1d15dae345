"""Connected components against a small union-find, on shapes that stress the rounds."""

from __future__ import annotations

import random

from kgdocs.operators.components import component_roots
from kgdocs.operators.structure import link_cores


def expected(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def run(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in component_roots(df).collect()}


def test_chain_star_random_and_odd_edges(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1, 61)]
    star = [(1000 + i, 1000) for i in range(1, 300)]
    loose = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)]
    edges = chain + star + loose + loose[:20] + [(5000, 5000), (None, 7), (7, None)]
    assert run(spark, edges) == expected(edges)


def test_no_edges(spark):
    assert run(spark, []) == {}


def estimated_bits(df) -> int:
    """Length of the number of bytes that the planner expects."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())).bit_length()


def test_size_estimates_do_not_grow_with_rounds(spark):
    """Estimates that multiply from round to round fill the driver's memory."""
    df = spark.createDataFrame([(i, i + 1) for i in range(3000)], "a long, b long")
    assert estimated_bits(component_roots(df)) < 1000
