"""Embedding links against all pairs; the vectors are made up."""

from __future__ import annotations

import numpy as np

from kgdocs.llm import embedding_dedup


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 16)), np.repeat(base[:1], 30, axis=0),
                        base[1] + 0.02 * rng.normal(size=(40, 16))])
    rows = [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(x)]
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [None] + [1.0] * 15, 0), (503, [float("nan")] * 16, 0),
           (504, x[0].tolist(), None), (505, [float("inf")] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    unit, labels = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    assert sum(r.n_links for r in found.values()) >= 0.95 * near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(len(x)))
    least = np.arange(len(x))
    for _ in range(len(x)):
        least = np.minimum(least, np.where(near, least, len(x)).min(axis=1))
    assert np.mean([found[i].component_id == least[i] for i in range(len(x))]) > 0.95
    assert all(found[i].kept == (found[i].component_id == i) for i in found)
    assert all(tuple(found[i]) == (i, 0, i, True) for i, *_ in odd)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_few_links_do_not_shorten_the_search(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 16))
    x[1] = x[0] + 0.01 * rng.normal(size=16)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([("a", i, v.tolist()) for i, v in enumerate(x)], "label string, node long, vector array<double>")
    index = embedding_dedup.MultiIndex(x, 8)
    assert embedding_dedup._reach(table, index, 0.93, 0.99) == 2 - 2 * 0.93


def test_visitors_of_a_small_cell_come_in_pages(spark):
    rows = [("a", i, 1, [1.0], int(i >= 10), [0, 1] if i >= 10 else [0]) for i in range(600)]
    placed = spark.createDataFrame(
        rows, "label string, node long, copies long, vector array<double>, home long, look array<long>")
    tasks = {}
    for r in embedding_dedup._meetings(placed, 50).collect():
        tasks.setdefault(r.task, ([], []))[r.visits].append(r.node)
    assert max(len(side) for task in tasks.values() for side in task) < 100
    met = [(h, v) for homes, guests in tasks.values() for h in homes for v in guests]
    assert len(met) == len(set(met)) == 10 * 600 + 590 * 590
