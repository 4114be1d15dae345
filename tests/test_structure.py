"""Structure of the link graph against plain versions on random graphs, made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kgdocs.operators import structure

SCHEMA = "line_id long, subject string, predicate string, object string, object_kind string"


def random_statements(seed, n=14, m=26):
    rng = random.Random(seed)
    node = lambda: f"n{rng.randrange(n):02}"
    rows = [(node(), rng.choice("pq"), node(), "iri") for _ in range(m)]
    rows += [(node(), structure.TYPE_PREDICATE, rng.choice(["c1", "n00"]), "iri") for _ in range(4)]
    rows += [("lone", "p", "text", "literal"), ("lone2", None, "n00", "iri"), (None, "p", "n00", "iri"), ("n00", "p", "away", "iri"),
             ("n01", "p", "far", "iri"), ("n02", "p", None, "other")]
    return [(i, *r) for i, r in enumerate(rows + rows[:5])]


def plain_groups(rows):
    entities = sorted({r[1] for r in rows if r[1] is not None})
    group = dict.fromkeys(entities, 0)
    while True:
        feature = lambda p, o: (p, "class " + o) if p == structure.TYPE_PREDICATE else (p, group.get(o, "none"))
        sets = {e: frozenset(feature(p, o) for _, s, p, o, k in rows if s == e and p is not None and k == "iri") for e in entities}
        number = {s: i for i, s in enumerate(dict.fromkeys(sets.values()))}
        new = {e: number[sets[e]] for e in entities}
        if len(set(new.values())) == len(set(group.values())):
            members = defaultdict(list)
            for e in entities:
                members[new[e]].append(e)
            return sorted((e, m[0], len(m)) for m in members.values() for e in m)
        group = new


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_a_plain_refinement(spark, seed):
    rows = random_statements(seed)
    got = structure.structure_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_rules_equal_listing_all_paths(spark, seed):
    rows = random_statements(seed, 9, 50)
    links = {r[1:4] for r in rows if r[1] and r[2] and r[4] == "iri" and r[1] != r[3]}
    paths, closed = defaultdict(int), defaultdict(int)
    for x, p1, y in links:
        for y2, p2, z in links:
            if y == y2 and x != z:
                paths[p1, p2] += 1
                for s, p3, o in links:
                    closed[p1, p2, p3] += (s, o) == (x, z)
    want = sorted((*k, paths[k[:2]], n, n / paths[k[:2]]) for k, n in closed.items() if n)
    assert sorted(map(tuple, structure.link_rules(spark.createDataFrame(rows, SCHEMA)).collect())) == want


def plain_cores(nodes, edges):
    near = {n: {b for a, b in edges if a == n} | {a for a, b in edges if b == n} for n in nodes}
    near = {n: s - {n} for n, s in near.items()}
    core, k = {}, 0
    while near:
        n = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[n]))
        core[n] = k
        for other in near.pop(n):
            near[other].discard(n)
    return core


def test_cores_equal_peeling(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(110)]
    edges += [(100, i) for i in range(101, 160)] + [(200 + i, 201 + i) for i in range(9)]  # a star and a chain
    nodes = sorted({n for e in edges for n in e} | {999})
    got = structure.link_cores(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.core for r in got.collect()} == plain_cores(nodes, edges)
