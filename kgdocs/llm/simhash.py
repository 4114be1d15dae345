"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits``. Equal fingerprints are merged first, so copies cost nothing.

The bits are cut into six blocks. Four differing bits leave at least two blocks
untouched, so every link is found among fingerprints that agree in some two
blocks: 15 tables of buckets keyed by about 21 bits. Inside a bucket the
fingerprints are sorted by Gray rank, where neighbours differ in few bits, and
the index groups neighbours under a node holding the bits they share (a mask
and a pattern); upper nodes do the same for runs of nodes. Two nodes whose
shared bits already differ in more than ``max_bits`` places are skipped with all
they hold, and two nodes that cannot differ in more are linked without a look
at their members. A bucket gives a spanning forest, never all pairs.

Buckets of more than ``PAGE`` fingerprints are dealt into pages, and each pair of
pages is indexed and compared on its own.

A null text, or one without words, has fingerprint zero and links like others.
Equal rows share a component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import ensure_checkpoint_dir
from kgdocs.llm.common import text_bytes, whole_groups
from kgdocs.operators.components import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit, width
PAGE = 8192
FANOUT = 16

_LANES = np.uint64(0x0101010101010101)


def fingerprint_text(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    if n == 1:
        hashes = np.array([xxhash.xxh64_intdigest(line, SEED)], np.uint64)
    else:
        cuts = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = [0, *(cuts[:n - 1] + 1).tolist()]
        ends = [*cuts[shingle - 1:].tolist(), len(line)]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, n)
    # Bit k of every byte is counted in byte lanes, at most 255 hashes at a time.
    ones = np.empty((8, 8), np.int64)
    for k in range(8):
        lanes = (hashes >> np.uint64(k)) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, n, 255))
        ones[:, k] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (2 * ones > n).reshape(64)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long (the 64 bits, signed)."""

    def run(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint_text(t, shingle) for t in text_bytes(texts)], np.uint64)
        return pa.array(prints.view(np.int64))

    return F.arrow_udf(run, returnType="long")(text)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each uint64 in the order of the reflected Gray code."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """Nodes over fingerprints in Gray order: level 0 has the fingerprints, and
    each node above covers ``FANOUT`` neighbours by the bits that they share."""

    def __init__(self, prints: np.ndarray):
        self.levels = [(prints, np.full(len(prints), ~np.uint64(0)))]  # pattern, mask
        while len(self.levels[-1][0]) > 1:
            pattern, mask = self.levels[-1]
            at = np.arange(0, len(pattern), FANOUT)
            first = np.repeat(pattern[at], np.diff(np.append(at, len(pattern))))
            same = np.bitwise_and.reduceat(mask & ~(pattern ^ first), at)
            self.levels.append((pattern[at] & same, same))

    def close_nodes(self, other: GrayIndex, max_bits: int) -> Iterator[tuple]:
        """Pairs of nodes ``(level, i, j)`` whose members are all within ``max_bits``,
        together covering every such pair of members (``other`` may be ``self``)."""
        top = min(len(self.levels), len(other.levels)) - 1
        i, j = (g.ravel() for g in np.meshgrid(np.arange(len(self.levels[top][0])),
                                               np.arange(len(other.levels[top][0]))))
        stack = [(top, i, j)]
        while stack:
            level, i, j = stack.pop()
            if len(i) > 1 << 20:
                half = len(i) // 2
                stack += [(level, i[:half], j[:half]), (level, i[half:], j[half:])]
                continue
            (p, m), (q, n) = self.levels[level], other.levels[level]
            if self is other:
                keep = i <= j if level else i < j
                i, j = i[keep], j[keep]
            shared = m[i] & n[j]
            sure = np.bitwise_count((p[i] ^ q[j]) & shared)
            near = sure <= max_bits
            whole = near & (sure + np.bitwise_count(~shared) <= max_bits)
            if whole.any():
                yield level, i[whole], j[whole]
            i, j = i[near & ~whole], j[near & ~whole]
            if level and len(i):
                a = (i[:, None] * FANOUT + np.arange(FANOUT))[:, :, None]
                b = (j[:, None] * FANOUT + np.arange(FANOUT))[:, None, :]
                a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
                real = (a < len(self.levels[level - 1][0])) & (b < len(other.levels[level - 1][0]))
                stack.append((level - 1, a[real], b[real]))


def forest(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect what links within ``left`` (``right`` None) or between the two."""
    left = left[np.argsort(gray_rank(left), kind="stable")]
    one = GrayIndex(left)
    if right is None:
        two, prints, shift = one, left, 0
    else:
        right = right[np.argsort(gray_rank(right), kind="stable")]
        two, prints, shift = GrayIndex(right), np.concatenate([left, right]), len(left)
    root = np.arange(len(prints))  # always the root itself, so whole arrays compare at once
    edges = []
    for level, i, j in one.close_nodes(two, max_bits):
        size = FANOUT ** level
        i, j = i * size, j * size
        ends = len(left) - 1, len(two.levels[0][0]) - 1
        steps = range(size)  # a node's members all link to the other node's first
        a = np.concatenate([i] * size + [np.minimum(i + k, ends[0]) for k in steps[1:]])
        b = np.concatenate([np.minimum(j + k, ends[1]) for k in steps] + [j] * (size - 1)) + shift
        for start in range(0, len(a), 4096):
            x, y = a[start:start + 4096], b[start:start + 4096]
            new = root[x] != root[y]
            for u, v in zip(x[new].tolist(), y[new].tolist()):
                ru, rv = root[u], root[v]
                if ru != rv:
                    root[root == max(ru, rv)] = min(ru, rv)
                    edges.append((int(prints[u]), int(prints[v])))
    return edges


def _bucket_links(max_bits: int):
    """Pandas function over rows ``(task, side, print)`` sorted by task: forest edges."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cuts in whole_groups(batches, "task"):
            prints, side = rows["print"].to_numpy(np.int64).view(np.uint64), rows["side"].to_numpy()
            starts, ends = cuts[:-1], cuts[1:]
            pair = ends - starts == 2  # by far the most common bucket with work in it
            a, b = prints[starts[pair]], prints[ends[pair] - 1]
            near = np.bitwise_count(a ^ b) <= max_bits
            edges = list(zip(a[near].tolist(), b[near].tolist()))
            for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
                across = side[s:e] == 1
                edges += (forest(prints[s:e][~across], prints[s:e][across], max_bits) if across.any()
                          else forest(prints[s:e], None, max_bits))
            found = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return run


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints (column ``print``, distinct)
    reachable from each other by steps of at most ``max_bits`` bits."""
    if max_bits > len(BLOCKS) - 2:
        raise ValueError(f"links of over {len(BLOCKS) - 2} bits need more blocks")
    value = lambda k: F.shiftrightunsigned("print", BLOCKS[k][0]).bitwiseAND((1 << BLOCKS[k][1]) - 1)
    keys = [F.lit(n << 22).bitwiseOR(F.shiftleft(value(i), 11)).bitwiseOR(value(j))
            for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]
    rows = prints.select("print", F.explode(F.array(*keys)).alias("bucket"))
    size = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(size, "bucket")
    small = rows.where(F.col("n") <= PAGE).select(
        F.col("bucket").alias("task"), F.lit(0).alias("side"), "print")
    return (small.unionByName(_page_pairs(rows.where(F.col("n") > PAGE)))
            .repartition("task").sortWithinPartitions("task")
            .mapInPandas(_bucket_links(max_bits), "a long, b long").distinct())


def _page_pairs(rows: DataFrame) -> DataFrame:
    """Rows of large buckets, once for every pair of pages that their page is in.

    Each pair of pages is a task of its own, so no task has to hold a bucket whole.
    """
    pages = F.ceil(F.col("n") / (PAGE // 2)).cast("int")
    page = F.pmod(F.xxhash64("print"), pages).cast("int")
    other = F.explode(F.sequence(F.lit(0), pages - 1)).alias("other")
    both = rows.select("bucket", "print", page.alias("page"), other)
    task = F.xxhash64("bucket", F.least("page", "other"), F.greatest("page", "other"))
    return both.select(task.alias("task"), (F.col("page") > F.col("other")).cast("int").alias("side"),
                       "print")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, print, component_id)``: the fingerprint of each document and the
    least ``doc_id`` that links reach from it."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = component_roots(links(prints.select("print"), max_bits))
    joined = (prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("component", F.coalesce("component", "print")))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "component").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def first_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component: the row with its least ``doc_id``. Of rows
    that share an id one stays; rows without an id all stay."""
    rest = near_duplicates(docs, shingle, max_bits).where(
        F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id")).distinct()
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].alias("_id"))
    one = row.join(rest, "_id", "left_anti")
    # Only rows that share an id can still be more than one of a component.
    nth = F.row_number().over(Window.partitionBy("_id").orderBy(F.xxhash64("doc")))
    return (one.withColumn("_nth", nth).where("_nth = 1 or _id is null")).select("doc.*")
