"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns; the conversations that start with it
are its members. Each conversation becomes the list of its turns' digests, so texts
are read once and never shuffled. Conversations are dealt to shards by ranges of these
lists. A shard numbers its turns and builds a ternary search tree over the numbers,
inserting the median conversation first, which keeps the tree balanced. Members are
counted on the way down; one walk back over the nodes adds up leaves and savings.

Only the nodes on the way to the first and the last conversation of a shard can go on
in another shard. These boundary nodes, two paths a shard, are merged afterwards, so
many conversations with one beginning spread over as many shards as they need.

``conv_id`` is an integer. Defined cases: rows with a null ``conv_id`` are left out;
turns are ordered by ``turn`` with null first, and turns of one number by their digest;
a null role or text is an empty one; repeated rows are repeated turns. An empty table
has no nodes, not even a root. A conversation's digests (16 bytes a turn) have to fit
in one task, and so do the turns of a shard.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.config import stored
from kgdocs.llm.common import small_side

#: Turns for each shard at most, and the least that is worth another task.
SHARD_TURNS, LEAST_TURNS = 200_000, 5_000
#: Ids for each piece of text that is hashed later.
PIECE_IDS = 20_000

_NODES = {"shard": "int", "place": "bigint", "key": "binary", "parent_key": "binary", "depth": "bigint",
          "conv_id": "bigint", "parent_conv_id": "bigint", "n_convs": "bigint", "size": "bigint",
          "n_children": "bigint", "n_leaves": "bigint", "saved_tokens": "bigint", "ends_sha256": "string",
          "ends": "string"}
_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _schema(names: list[str]) -> str:
    return ", ".join(f"{n} {_NODES[n]}" for n in names)


def _batches(rows: Iterator[dict], names: list[str], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, _ARROW[_NODES[n]]) for n in names])
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _joined(ids: array) -> str:
    return ",".join(map(str, ids))


class TurnTree:
    """A ternary search tree over sequences of turn numbers. Node 0 is the root of the
    trie; ``below`` leads to the next turn, ``less`` and ``more`` to its alternatives."""

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.members, self.first = [0], [0], [0], [None]

    def _add(self, parent: int, turn: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.below, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.members, 0), (self.first, None)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], ids: array) -> list[int]:
        """Add conversations of the same turns; returns their nodes from the root on."""
        path, at = [0], 0
        for turn in turns:
            links, owner = self.below, at
            while (found := links[owner]) and self.turn[found] != turn:
                links, owner = (self.less if turn < self.turn[found] else self.more), found
            if not found:
                found = links[owner] = self._add(at, turn)
            at = found
            path.append(at)
        for node in path:
            self.members[node] += len(ids)
            if self.first[node] is None or ids[0] < self.first[node]:
                self.first[node] = ids[0]
        return path


def _medians_first(n: int) -> Iterator[int]:
    """0 to n-1 so that the middle of every range comes before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The nodes of a shard: whole ones without a key, boundary ones with what the shard knows."""
    paths: list[list[bytes]] = []
    members: list[array] = []
    sizes: dict[bytes, int] = {}
    for batch in batches:
        for conv_id, turns, lengths in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "sizes"))):
            if not paths or turns != paths[-1]:
                paths.append(turns)
                members.append(array("q"))
                sizes.update(zip(turns, lengths))
            members[-1].append(conv_id)
    if not paths:
        return
    digests = sorted(sizes)
    number = {d: i for i, d in enumerate(digests)}
    tree, ends, edges = TurnTree(), {}, {}
    for i in _medians_first(len(paths)):
        nodes = tree.insert([number[d] for d in paths[i]], members[i])
        ends[nodes[-1]] = members[i]
        if i in (0, len(paths) - 1):
            edges[i] = nodes

    keys: dict[int, bytes] = {}  # of boundary nodes, in the order of the trie
    for i in sorted(edges):
        key = b""
        for node in edges[i]:
            turn = digests[tree.turn[node]] if node else b""
            key = keys.setdefault(node, hashlib.md5(key + turn).digest())

    n = len(tree.turn)
    size = [0] + [sizes[digests[t]] for t in tree.turn[1:]]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # a node is always newer than its parent
        if node in keys:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * size[node]
        parent = tree.parent[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]

    shard = TaskContext.get().partitionId()
    place = {node: i for i, node in enumerate(keys)}
    for node in range(n):
        parent, inner = tree.parent[node], node not in keys
        own = ends.get(node, array("q"))
        row = {"shard": shard, "place": place.get(node), "key": keys.get(node), "depth": tree.depth[node],
               "conv_id": tree.first[node], "n_convs": tree.members[node], "size": size[node],
               "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node]}
        if not inner:
            for i in range(0, len(own), PIECE_IDS):
                yield {"shard": shard, "place": i, "key": keys[node], "ends": _joined(own[i:i + PIECE_IDS])}
        else:
            row["ends_sha256"] = hashlib.sha256(_joined(own).encode()).hexdigest()
            row["parent_key"] = keys.get(parent)
            row["parent_conv_id"] = None if parent in keys else tree.first[parent]
        yield row


def _merged_boundary(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Boundary nodes in the order of the trie: totals over what lies below each."""
    open_nodes: list[dict] = []

    def close() -> dict:
        node = open_nodes.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if open_nodes:
            above = open_nodes[-1]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        return node

    for batch in batches:
        for node in batch.to_pylist():
            while open_nodes and open_nodes[-1]["depth"] >= node["depth"]:
                yield close()
            node["parent_conv_id"] = open_nodes[-1]["conv_id"] if open_nodes else None
            open_nodes.append(node)
    while open_nodes:
        yield close()


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One hash for the joined pieces of each key; the pieces come in order."""
    key = digest = None
    for batch in batches:
        for k, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if k != key:
                if digest:
                    yield {"key": key, "ends_sha256": digest.hexdigest()}
                key, digest = k, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
    if digest:
        yield {"key": key, "ends_sha256": digest.hexdigest()}


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, turns, sizes)``: digests and UTF-8 lengths of each conversation's turns."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    said = turns.where(turns["conv_id"].isNotNull()).select(turns["conv_id"].cast("bigint").alias("conv_id"), F.struct(
        turns["turn"].alias("turn"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(said.schema["t"].dataType).alias("t")))
    grouped = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return grouped.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns (conv_id, turn, role, text)``.

    ``conversations`` may name further ``conv_id`` that have no turns; they are members
    of the root. Per node: ``conv_id``, the least member; ``depth``, its number of turns;
    ``parent_conv_id``, the parent's ``conv_id``; ``n_convs``, ``n_children`` and
    ``n_leaves`` below it; ``saved_tokens``, the bytes of text that need not be kept or
    computed again for the members of it and of all nodes below; ``ends_sha256``, a hash
    of the comma-joined ids of the conversations that end at the node.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations))
    n = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, -(-n // SHARD_TURNS), min(tasks, n // LEAST_TURNS))
    names = list(_NODES)
    nodes = stored(paths.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                   .mapInArrow(lambda b: _batches(_shard_nodes(b), names), _schema(names)))

    known = nodes.where("key is not null and ends is null").groupBy("key").agg(
        F.min(F.struct("shard", "place")).alias("at"), *[F.first(c).alias(c) for c in ("depth", "size")],
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # Two paths a shard: few rows, which one task walks in order.
    merged = ["key", *_RESULT[:-1]]
    boundary = (known.repartition(1).sortWithinPartitions("at").drop("at")
                .mapInArrow(lambda b: _batches(_merged_boundary(b), merged), _schema(merged)))
    boundary = stored(boundary)
    pieces = nodes.where("ends is not null").select("key", "shard", "place", "ends")
    hashes = (pieces.repartition("key").sortWithinPartitions("key", "shard", "place")
              .mapInArrow(lambda b: _batches(_hashed_ends(b), ["key", "ends_sha256"]), _schema(["key", "ends_sha256"])))
    shared = boundary.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    parents = small_side(boundary.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    inner = (nodes.where("key is null").join(parents, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return inner.select(*_RESULT).unionByName(shared.select(*_RESULT))
