"""Keys of a class against trying every set of properties; the statements are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from compare import counted
from kgdocs.operators.keys import TYPE_PREDICATE, class_keys

SCHEMA = "subject string, predicate string, object string, object_kind string"


def plain_keys(rows):
    values, members = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for s, p, o, kind in rows:
        if s and p and o:
            if p != TYPE_PREDICATE:
                values[s][p].add(o)
            elif kind == "iri":
                members[o].add(s)
    out = []
    for c, entities in members.items():
        keys = []
        properties = sorted({p for e in entities for p in values[e]})
        for size in range(1, len(properties) + 1):
            for some in combinations(properties, size):
                held = [e for e in entities if all(values[e][p] for p in some)]
                alike = any(all(values[a][p] & values[b][p] for p in some) for a, b in combinations(held, 2))
                if 10 * len(held) >= len(entities) and held and not alike and not any(set(k) < set(some) for k in keys):
                    keys.append(some)
                    out.append((c, some, len(held)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_keys_equal_trying_every_set(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        rows += [(f"e{i}", TYPE_PREDICATE, c, "iri") for c in rng.sample(["c1", "c2", "c3"], rng.choice([1, 1, 2]))]
        for p, n in (("a", 6), ("b", 5), ("c", 4), ("d", 30), ("é", 3), ("f", 200)):
            if rng.random() < (0.12 if p == "f" else 0.8):
                rows += [(f"e{i}", p, f"v{rng.randrange(n)}", rng.choice(["iri", "literal"])) for _ in range(rng.choice([1, 1, 1, 2]))]
    rows += [(None, "a", "x", "iri"), ("e1", None, "x", "iri"), ("e1", "a", "", "literal"), ("e1", "a", None, "other"),
             ("x", TYPE_PREDICATE, "empty", "iri"), ("e2", TYPE_PREDICATE, "text", "literal")]
    got = class_keys(spark.createDataFrame(rows + rows[:30], SCHEMA)).collect()
    assert sorted((r[0], tuple(r[1]), r[2]) for r in got) == plain_keys(rows)


def test_statements_are_read_once(spark):
    rows = [(f"e{i}", p, o, "iri") for i in range(20) for p, o in ((TYPE_PREDICATE, "c"), ("a", f"v{i % 4}"), ("b", f"v{i % 5}"))]
    seen, statements = counted(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in class_keys(statements).collect()] == [("c", ["a", "b"], 20)]
    assert seen.value == len(rows)
