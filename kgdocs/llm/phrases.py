"""Mine collocations: phrases whose words stand together more often than apart.

Counting every phrase of up to three words needs more room than a task has, and most
phrases occur once. Each task therefore counts in a trie of its own, after the HAT-trie:
a shallow trie over word numbers, whose leaves are hash tables of whole phrases. A table
that grows too large bursts into one table for each next word. When all tables
together are full, the largest subtrees are written out whole as sorted runs and their
room is free again. Spark deals the runs by the first two words of their phrases; the
runs of one part are merged in order, which adds up the counts and keeps the frequent
phrases. What is left is small, and scores are plain joins over it.

Everything is counted for each language on its own. Defined cases: a null text is an
empty one; a null language is ``und``; rows without words add nothing; equal rows count
again. Words are compared after lower-casing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import stored
from kgdocs.llm.common import slices, text_bytes

LONGEST = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one holds it and has this share of its occurrences, in percent.
ABSORBED = 50
#: Bits of a word number; a key holds LONGEST of them.
BITS = 21
#: Phrases in one hash table before it bursts, and in all tables of a task before some are written.
BURST_AT, FULL_AT = 20_000, 400_000
#: Words that a task numbers before it writes everything out and starts anew.
KEPT_WORDS = 200_000
#: Bytes of text for each part of the merge.
PART_BYTES = 4 << 20
#: Tasks of the merge at most. With fewer parts, each has a task, which then holds few runs at once.
MERGE_TASKS = 10_000

_BREAK = b"\xff"  # no byte of UTF-8
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)


class _Numbers(dict):
    """Numbers words from 1 on as they are asked for; breaks between pieces are 0."""

    def __init__(self) -> None:
        super().__init__({_BREAK: 0})
        self.words, self.hashes = pa.array([b""], pa.binary()), np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def update_columns(self) -> None:
        """Bring ``words`` and ``hashes``, both by number, up to date."""
        new = list(islice(self, len(self.words), None))
        self.words = pa.concat_arrays([self.words, pa.array(new, pa.binary())])
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new))])


def phrase_keys(texts: list[bytes], numbers: _Numbers) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of all phrases in some texts, and how often each occurs. A key has the
    first word in its upper bits; the empty phrase, key 0, counts all words."""
    words = _BREAK.join(texts).translate(_LOWER).replace(_BREAK, b" " + _BREAK + b" ").split()
    w = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    keys, key, inside = [w[:0]], np.zeros(len(w), np.int64), np.ones(len(w), bool)
    for k in range(min(LONGEST, len(w))):
        n = len(w) - k
        inside = inside[:n] & (w[k:] > 0)
        key = key[:n] | (w[k:] << BITS * (LONGEST - 1 - k))
        keys.append(key[inside])
    phrases, counts = np.unique(np.concatenate(keys), return_counts=True)
    total = np.count_nonzero(w)
    return (np.insert(phrases, 0, 0), np.insert(counts, 0, total)) if total else (phrases, counts)


class PhraseTrie:
    """Counts of phrases in hash tables below a trie of one or two words."""

    def __init__(self) -> None:
        self.tables: dict[tuple, dict[int, int] | None] = {}  # None: burst into longer prefixes
        self.size = 0

    def add(self, language: str, keys: np.ndarray, counts: np.ndarray, words: int = 1) -> None:
        """Add sorted keys that share their first ``words - 1`` words."""
        if not len(keys):
            return
        prefix = keys >> BITS * (LONGEST - words)
        starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        all_keys, all_counts = keys.tolist(), counts.tolist()
        for start, end, p in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], prefix[starts].tolist()):
            place = (language, words, p)
            table = self.tables.get(place, self)
            if table is None:
                self.add(language, keys[start:end], counts[start:end], words + 1)
                continue
            if table is self:
                table = self.tables[place] = dict(zip(all_keys[start:end], all_counts[start:end]))
                self.size += len(table)
            else:
                before = len(table)
                for key, n in zip(all_keys[start:end], all_counts[start:end]):
                    table[key] = table.get(key, 0) + n
                self.size += len(table) - before
            if len(table) > BURST_AT and words < LONGEST:
                self.tables[place] = None
                self.size -= len(table)
                held = np.array(sorted(table.items()), np.int64)
                self.add(language, held[:, 0], held[:, 1], words + 1)

    def spill(self, keep: int) -> dict[str, list[dict[int, int]]]:
        """Take out whole tables, the largest first, until at most ``keep`` phrases stay."""
        taken: dict[str, list[dict[int, int]]] = {}
        for place in sorted((p for p, t in self.tables.items() if t), key=lambda p: -len(self.tables[p])):
            if self.size <= keep:
                break
            table = self.tables.pop(place)
            self.size -= len(table)
            taken.setdefault(place[0], []).append(table)
        return taken


def _runs(taken: dict[str, list[dict[int, int]]], numbers: _Numbers, parts: int) -> Iterator[pa.RecordBatch]:
    """Taken phrases as sorted runs, one for each language and part; each phrase ends in a line feed."""
    numbers.update_columns()
    mask = (1 << BITS) - 1
    for language, tables in taken.items():
        n = sum(map(len, tables))
        keys = np.fromiter(chain.from_iterable(tables), np.int64, n)
        counts = np.fromiter(chain.from_iterable(t.values() for t in tables), np.int64, n)
        ids = [(keys >> BITS * (LONGEST - 1 - k)) & mask for k in range(LONGEST)]
        mixed = (numbers.hashes[ids[0]] * np.uint64(31) + numbers.hashes[ids[1]]) * np.uint64(0x9E3779B97F4A7C15)
        part = ((mixed >> np.uint64(16)) % np.uint64(parts)).astype(np.int64)
        told = [pa.array(ids[0]), *[pa.array(i, mask=i == 0) for i in ids[1:]]]
        phrases = pc.binary_join_element_wise(*[numbers.words.take(i) for i in told], b" ", null_handling="skip")
        phrases = pc.binary_join_element_wise(phrases, b"", b"\n")
        order = pc.sort_indices(pa.table({"part": part, "phrase": phrases}),
                                [("part", "ascending"), ("phrase", "ascending")])
        phrases, part, counts = phrases.take(order), part[order.to_numpy()], counts[order.to_numpy()]
        ends, text = np.frombuffer(phrases.buffers()[1], np.int32), phrases.buffers()[2]
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), n]
        yield pa.RecordBatch.from_pydict({
            "part": part[cuts[:-1]], "lang": [language] * (len(cuts) - 1),
            "phrases": pa.array([text[ends[s]:ends[e]].to_pybytes() for s, e in zip(cuts, cuts[1:])], pa.binary()),
            "counts": pa.array([counts[s:e].tobytes() for s, e in zip(cuts, cuts[1:])], pa.binary())})


def _counted(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    trie, numbers = PhraseTrie(), _Numbers()
    for batch in slices(batches, limit=2 << 20):
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
            texts.setdefault(language, []).append(text)
        for language, some in texts.items():
            trie.add(language, *phrase_keys(some, numbers))
            if trie.size > FULL_AT:
                yield from _runs(trie.spill(FULL_AT // 4), numbers, parts)
            if len(numbers) > KEPT_WORDS:
                yield from _runs(trie.spill(0), numbers, parts)
                trie, numbers = PhraseTrie(), _Numbers()
    yield from _runs(trie.spill(0), numbers, parts)


def _merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part and language, which come together."""
    rows = (tuple(c[i].as_py() for c in batch.columns) for batch in batches for i in range(batch.num_rows))
    for (_, language), runs in groupby(rows, key=itemgetter(0, 1)):
        texts, counts = zip(*[(text, np.frombuffer(n, np.int64)) for _, _, text, n in runs])
        text, counts = b"".join(texts), np.concatenate(counts)
        ends = np.concatenate([[0], np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1])
        phrases = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        order = pc.sort_indices(phrases)
        phrases = phrases.take(order)
        first = np.flatnonzero(np.concatenate([[True], pc.not_equal(phrases[1:], phrases[:-1]).to_numpy(False)]))
        totals = np.add.reduceat(counts[order.to_numpy()], first)
        often = totals >= least
        found = [p[:-1] for p in phrases.take(pa.array(first[often])).to_pylist()]
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(found), pa.string()),
                                          "phrase": pa.array(found, pa.binary()).cast(pa.string()), "f": totals[often]})


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, f)``: every phrase of one to three words with at least ``least``
    occurrences. The empty phrase counts all words of a language."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), docs["text"])
    runs = texts.mapInArrow(lambda b: _counted(b, parts), "part long, lang string, phrases binary, counts binary")
    return (runs.repartition(min(parts, MERGE_TASKS), "part").sortWithinPartitions("part", "lang")
            .mapInArrow(lambda b: _merged(b, least), "lang string, phrase string, f long"))


def _words(phrase: Column, start: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, n), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` collocations of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs a times, cut into parts that occur l and r times, scores
    a * a / (l * r) in millionths, rounded down; its weakest cut counts. Phrases that
    mostly occur inside one longer frequent phrase are left out. Numbers are exact.
    """
    phrases = stored(frequent_phrases(docs, least))
    size = F.size(F.split("phrase", " "))
    candidates = phrases.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), size.alias("size"))

    inside = (candidates.where("size > 2")
              .select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
              .select("lang", "phrase", "a", "m", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("start"))
              .groupBy("lang", _words(F.col("phrase"), F.col("start"), F.col("m")).alias("phrase"))
              .agg(F.max("a").alias("longer")))
    own = (candidates.join(inside, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED * F.col("a"))).drop("longer"))

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = (cuts.withColumn("first", _words(F.col("phrase"), F.lit(1), F.col("k")))
            .withColumn("rest", _words(F.col("phrase"), F.col("k") + 1, F.col("size"))))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    a2 = (exact("a") * exact("a")).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    cuts = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("top", a2.cast("decimal(38,0)")).withColumn("bottom", (exact("l") * exact("r")).cast("decimal(38,0)"))
            .withColumn("score", F.expr("top div bottom")))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("c.a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "c.a", "c.l", "c.r", "n", "c.score")
