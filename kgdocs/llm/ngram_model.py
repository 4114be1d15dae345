"""Interpolated modified Kneser-Ney model of word pairs, for texts' log probability.

Texts are lower-cased (ASCII) words closed by an end token, which is also the
context of the first word. Spark counts words and pairs of all training texts;
tasks add up what they read before anything is shuffled. The counts are stored as
sorted arrays of hashes in shards below the session's shared checkpoint folder:
a word is known by the place of its 64-bit hash, a pair by the two places.
Workers map these files into memory to score texts, so the model may be larger
than their memory. Where the folder is not a mounted one, a worker maps a copy
that vanishes with it. The files stay for as long as results may be recomputed;
the folder is the caller's to delete.

A null text is an empty one and consists of the end token. Words never seen in
training share the probability of one more word. Without training texts all
words are such words.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.config import job_folder
from kgdocs.llm.common import slices, text_bytes

END = b""
KEPT_WORDS = 600_000
#: Tokens for each shard of the model's files.
SHARD_TOKENS = 4_000_000


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _write(uri: str, array: np.ndarray) -> str:
    """Write an array under a name of its own, so that a repeated task never disturbs a file in use."""
    system, folder = fs.FileSystem.from_uri(uri)
    system.create_dir(folder)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{folder}/{name}") as out:
        out.write(np.ascontiguousarray(array).view(np.uint8).data)
    return f"{uri}/{name}"


def _map(uri: str, kind: str) -> np.ndarray:
    """Map a written array into memory."""
    system, path = fs.FileSystem.from_uri(uri)
    if system.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while part := source.read(16 << 20):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r")


def _pack(*arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, *arrays)
    return out.getvalue()


def _unpack(data: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(data)) as f:
        return [f[k] for k in f.files]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class Store:
    """Arrays of equal length cut into shards; the first, sorted, is searched."""

    kinds: tuple
    shards: list = field(default_factory=list)  # (first key, length, a file for each array)

    def open(self) -> Store:
        self.parts = [[_map(uri, kind) for uri, kind in zip(files, self.kinds)] for _, _, files in self.shards]
        self.starts = np.cumsum([0] + [n for _, n, _ in self.shards])
        return self

    def find(self, keys: np.ndarray, *columns: int) -> list[np.ndarray]:
        """For sorted keys: their places (-1 if missing) and their values in some arrays (0 if missing)."""
        place = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys)) for _ in columns]
        cuts = np.searchsorted(keys, [first for first, _, _ in self.shards][1:]).tolist()
        for part, start, s, e in zip(self.parts, self.starts, [0, *cuts], [*cuts, len(keys)]):
            if s < e and len(part[0]):
                at = np.minimum(np.searchsorted(part[0], keys[s:e]), len(part[0]) - 1)
                hit = part[0][at] == keys[s:e]
                place[s:e][hit] = at[hit] + start
                for out, c in zip(values, columns):
                    out[s:e][hit] = part[c][at[hit]]
        return [place, *values]

    def at(self, places: np.ndarray, *columns: int) -> list[np.ndarray]:
        """Values at places; 0 at place -1."""
        values = [np.zeros(len(places)) for _ in columns]
        shard = np.searchsorted(self.starts, places, "right") - 1
        for k in np.unique(shard[places >= 0]).tolist():
            here = (shard == k) & (places >= 0)
            for out, c in zip(values, columns):
                out[here] = self.parts[k][c][places[here] - self.starts[k]]
        return values


def _store(rows: list, kinds: tuple) -> Store:
    return Store(kinds, [(r.first_key, r.n, r.files) for r in sorted(rows, key=lambda r: r.shard)])


class Reader:
    """Turns texts into places in the vocabulary, looking each word up once."""

    def __init__(self, words: Store):
        self.words, self.known, self.places = words, {}, np.zeros(0, np.int64)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all tokens (-1: unknown), one text after the other, and each text's length."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.places = {}, np.zeros(0, np.int64)
        tokens = [[*t.lower().split(), END] for t in texts]
        new = list({w for ws in tokens for w in ws}.difference(self.known))
        keys = _hashes(new)
        order = np.argsort(keys)
        place = np.empty(len(new), np.int64)
        place[order] = self.words.find(keys[order])[0]
        self.known.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.places = np.concatenate([self.places, place])
        lengths = np.array([len(ws) for ws in tokens], np.int64)
        get = self.known.__getitem__
        x = np.fromiter((get(w) for ws in tokens for w in ws), np.int64, int(lengths.sum()))
        return self.places[x], lengths


def _contexts(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each token; before a text's first token stands an end."""
    before = np.roll(x, 1)
    before[np.cumsum(lengths) - lengths] = x[np.cumsum(lengths) - 1]
    return before


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    y = ones / (ones + 2 * twos) if ones else 0.5
    ratio = lambda a, b: a / b if a and b else 0.5
    raw = [1 - 2 * y * ratio(twos, ones), 2 - 3 * y * ratio(threes, twos), 3 - 4 * y * ratio(fours, threes)]
    return np.array([0, *(np.clip(d, 0.05, k + 0.95) for k, d in enumerate(raw))])


@dataclass
class NgramModel:
    """Counts in files and the few numbers that hold for the whole corpus."""

    words: Store  # hash, count
    continuations: Store  # place, number of words seen before it
    pairs: Store  # place of the context << 32 | place of the word, count
    contexts: Store  # place, tokens after it, and how many words follow once, twice, more often
    n_tokens: int
    n_words: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_pairs: int
    lower_rest: float

    def open(self) -> NgramModel:
        for store in (self.words, self.continuations, self.pairs, self.contexts):
            store.open()
        self.reader = Reader(self.words)
        return self

    def token_probabilities(self, before: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Probability of each token after its context, both as places."""
        word, where = np.unique(x, return_inverse=True)
        seen = self.continuations.find(word, 1)[1]
        cut = self.word_discounts[np.minimum(seen, 3).astype(int)]
        lower = ((seen - cut) / max(self.n_pairs, 1) + self.lower_rest / (self.n_words + 1))[where]
        context, where = np.unique(before, return_inverse=True)
        total, *follow = self.contexts.find(context, 1, 2, 3, 4)[1:]
        free = sum(d * n for d, n in zip(self.pair_discounts[1:], follow))
        safe = np.maximum(total, 1)
        free, safe = np.where(total > 0, free / safe, 1.0)[where], safe[where]
        pair, where = np.unique(np.where((before >= 0) & (x >= 0), before << 32 | x, -1), return_inverse=True)
        count = self.pairs.find(pair, 1)[1]
        return (count - self.pair_discounts[np.minimum(count, 3).astype(int)])[where] / safe + free * lower

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by smoothed word counts, and by the model."""
        x, lengths = self.reader.read(texts)
        starts = np.cumsum(lengths) - lengths
        count = self.words.at(x, 1)[0]
        base = np.log10((count + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1)))
        p = np.log10(self.token_probabilities(_contexts(x, lengths), x))
        add = lambda v: np.add.reduceat(v, starts) if len(starts) else np.zeros(0, v.dtype)
        return [lengths, add((count > 0).astype(np.int64)), add(base), add(p)]


_FILES = "shard int, first_key long, n long, files array<string>"
_TYPES = {"shard": pa.int32(), "first_key": pa.int64(), "n": pa.int64(), "files": pa.list_(pa.string()),
          "kind": pa.int32(), "data": pa.binary(), "sizes": pa.list_(pa.int64())}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(k, _TYPES[k]) for k in _TYPES if k in rows[0]]))


def _row(shard: int, uri: str, *arrays: np.ndarray) -> dict:
    return {"shard": shard, "first_key": int(arrays[0][0]) if len(arrays[0]) else 0, "n": len(arrays[0]),
            "files": [_write(uri, a) for a in arrays]}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count: Counter = Counter()

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_hashes(list(count))), pa.array(list(count.values()), pa.int64())],
                                          ["key", "n"])

    for batch in slices(batches):
        for text in text_bytes(batch.column("text")):
            count.update(text.lower().split())
        count[END] += batch.num_rows
        if len(count) > KEPT_WORDS:
            yield found()
            count.clear()
    yield found()


def _word_store(texts: DataFrame, uri: str) -> tuple[Store, int]:
    counts = (texts.mapInArrow(_count_words, "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n")).checkpoint())
    n_words, n_tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = max(1, (n_words // SHARD_TOKENS).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if got is not None and got.num_rows:
            key, n = got["key"].to_numpy(), got["n"].to_numpy()
            shard = got["shard"].to_numpy()
            for s in np.unique(shard).tolist():
                yield _batch([_row(s, uri, key[shard == s], n[shard == s])])

    # A shard holds the hashes with the same leading bits, in signed order.
    shard = (F.shiftright("key", 64 - bits) + (1 << (bits - 1))).cast("int")
    rows = (counts.withColumn("shard", shard).repartition(1 << bits, "shard").sortWithinPartitions("key")
            .mapInArrow(write, _FILES).collect())
    return _store(rows, ("i8", "i8")), n_tokens


def _merge(finish):
    """Arrow function over rows ``(shard, data)``: adds up the counts packed in a shard's
    ``data`` and hands them to ``finish``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            for s, data in zip(batch["shard"].to_pylist(), batch["data"].to_pylist()):
                high, low, n = _unpack(data)
                parts.setdefault(s, []).append((high.astype(np.int64) << 32 | low, n))
        while parts:
            s, some = parts.popitem()
            yield from finish(s, *_sums(np.concatenate([k for k, _ in some]), np.concatenate([n for _, n in some])))

    return run


def train(docs: DataFrame) -> NgramModel:
    """Count the texts of ``docs (text)``. Only figures on the files reach the Spark driver."""
    spark = docs.sparkSession
    uri = job_folder(spark, "ngrams", uuid.uuid4().hex)
    uri = uri if ":" in uri else f"file://{uri}"
    texts = docs.select("text")
    words, n_tokens = _word_store(texts, f"{uri}/words")
    n_words = sum(n for _, n, _ in words.shards)
    shards = max(16, -(-n_tokens // SHARD_TOKENS))
    width = max(1, -(-n_words // shards))  # places of the vocabulary in a shard

    def packed(high: np.ndarray, low: np.ndarray, n: np.ndarray, by: np.ndarray) -> pa.RecordBatch:
        """Rows for the shards of ``by``, which is sorted."""
        cuts = np.searchsorted(by, np.arange(shards + 1) * width)
        some = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
        data = [_pack(*(a[cuts[s]:cuts[s + 1]].astype(t) for a, t in ((high, "u4"), (low, "u4"), (n, "u4"))))
                for s in some]
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(data, pa.binary())], ["shard", "data"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = Reader(words.open()), []

        def flush() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            return packed(key >> 32, key & 0xFFFFFFFF, n, key >> 32)

        for batch in slices(batches):
            x, lengths = reader.read(text_bytes(batch.column("text")))
            held.append(_contexts(x, lengths) << 32 | x)
            if sum(map(len, held)) > 2 * SHARD_TOKENS:
                yield flush()
                held = []
        if held:
            yield flush()

    def finish_pairs(s: int, key: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        context, start = np.unique(key >> 32, return_index=True)
        follow = [np.add.reduceat(x, start) for x in (n, n == 1, n == 2, n > 2)]
        rows = [_row(s, f"{uri}/pairs", key, n.astype(np.uint32)),
                _row(s, f"{uri}/contexts", context, *(f.astype(np.float32) for f in follow))]
        word, before = np.unique(key & 0xFFFFFFFF, return_counts=True)
        parts = packed(np.zeros(len(word)), word, before, word)
        sizes = np.bincount(np.minimum(n, 5).astype(int), minlength=6)
        yield _batch(
            [r | {"kind": k, "data": None, "sizes": sizes.tolist()} for k, r in enumerate(rows)]
            + [{"shard": t, "first_key": 0, "n": 0, "files": [], "kind": 2, "data": d, "sizes": []}
               for t, d in zip(parts["shard"].to_pylist(), parts["data"].to_pylist())])

    def finish_words(s: int, key: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.bincount(np.minimum(n, 5).astype(int), minlength=6)
        yield _batch([_row(s, f"{uri}/continuations", key, n.astype(np.uint32)) | {"sizes": sizes.tolist()}])

    found = (texts.mapInArrow(count_pairs, "shard int, data binary").repartition(shards, "shard")
             .mapInArrow(_merge(finish_pairs), _FILES + ", kind int, data binary, sizes array<long>")
             .checkpoint())
    files = found.where("kind < 2").drop("data").collect()
    pairs = [r for r in files if r.kind == 0]
    before = (found.where("kind = 2").select("shard", "data").repartition(shards, "shard")
              .mapInArrow(_merge(finish_words), _FILES + ", sizes array<long>").collect())
    sizes = lambda rows: np.sum([r.sizes for r in rows] or [[0] * 6], axis=0)
    word_discounts, spread = discounts(*sizes(before)[1:5]), sizes(before)
    n_pairs = sum(r.n for r in pairs)
    rest = word_discounts[1] * spread[1] + word_discounts[2] * spread[2] + word_discounts[3] * spread[3:].sum()
    return NgramModel(words, _store(before, ("i8", "u4")), _store(pairs, ("i8", "u4")),
                      _store([r for r in files if r.kind == 1], ("i8", "f4", "f4", "f4", "f4")),
                      n_tokens, n_words, discounts(*sizes(pairs)[1:5]), word_discounts, n_pairs,
                      float(rest / n_pairs) if n_pairs else 1.0)


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for each text; scores are log10
    probabilities, by smoothed word counts and by the model."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = model.open()
        for batch in slices(batches):
            found = ready.score(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)],
                                             ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
