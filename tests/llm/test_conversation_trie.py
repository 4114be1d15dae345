"""The trie of conversations against a plain one; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kgdocs.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, ids=()):
    """Every node by grouping all prefixes of all conversations."""
    talks = {i: [] for i in ids}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    own = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    rows = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        leaf = lambda q: not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in members)
        ends = ",".join(str(c) for c in m if paths[c] == p)
        rows.append((m[0], len(p), members[p[:-1]][0] if p else None, len(m), sum(len(q) == len(p) + 1 for q in below),
                     sum(map(leaf, below)), sum(own[q] for q in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def random_rows(rng, n):
    """Conversations with few different turns, so that they share beginnings."""
    says = [("user", "a"), ("user", "é"), ("assistant", "ab"), (None, "a"), ("user", None), ("usera", "")]
    rows = [(c, t, *rng.choice(says[:2 + t]), "x") for c in range(n) for t in range(rng.randrange(5))]
    rows += [(500 + c, t, "user", "same", "x") for c in range(40) for t in range(3)]
    return rows + [(900, None, "user", "a", "x"), (900, 0, "user", "é", "x"), (None, 1, "user", "a", "x")]


@pytest.mark.parametrize("shard_turns", [3, 40, 200_000])
def test_trie_equals_a_plain_one_for_any_size_of_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    rows = random_rows(random.Random(shard_turns), 60)
    ids = spark.createDataFrame([(c,) for c in (7, 1000, None)], "conv_id long")
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(rows, (7, 1000))


def test_empty_table_and_a_very_long_conversation(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(c, t, "user", str(t), "x") for c in (1, 2) for t in range(3000)]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert got.count() == 3001
    assert got.where("depth = 3000").first()["n_convs"] == 2
