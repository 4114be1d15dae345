"""Quality score of a text: pooled random-indexing word vectors and a small network.

Random indexing gives every word, in lower case, a sparse random vector drawn from its
hash, and describes a word by the sum of the vectors found within two words of it,
over all documents. What all words have in common is taken off these context vectors.
They are kept in a table of ``SLOTS`` rows, so that the model has one size for any
number of words; where words share a row, the more frequent one shapes it.

A document is the mean of its words' context vectors, frequent words counting less,
and beside it the shares of word shapes (which kinds of characters a word has), the share of
words that repeat the one before, and the logarithm of its length. A network with two
layers learns the labels from a bounded sample, and a temperature fitted on rows left
out of its training turns its output into probabilities.

A null or empty text is the document without words and gets a score like any
other. Without labels of both kinds every score is the share of label 1, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgdocs.llm.common import slices, text_bytes
from kgdocs.llm.language_id import best_temperature

SLOTS = 1 << 17
SIZE = 64
HIDDEN = 32
#: Labelled documents that the network is trained on.
TRAINING_ROWS = 10_000
#: A word this frequent counts half in the mean of a document.
HALF_WEIGHT = 1e-3

_BLOCK = 32  # rows of the table that travel together
_ENTRIES = 4  # entries of 1 or -1 in an index vector
_STEP = 1 << 20  # bytes hashed at a time
_BATCH = 2 << 20  # bytes of text read at a time, unless one text is longer

# Kinds of characters as bits: capital, small letter, digit, sign, beyond ASCII. The bit
# after them marks a sign that repeats the one before it.
_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_UPPER, _SIGN, _RUN = 1, 8, 32
_KIND = np.array([0 if _SPACE[b] else 16 if b > 127 else 4 if chr(b).isdigit() else _UPPER if chr(b).isupper()
                  else 2 if chr(b).islower() else _SIGN for b in range(256)], np.uint8)
_SHAPES = 64
_LOWER = (_BYTES + np.where(_KIND == _UPPER, 32, 0)).astype(np.uint64) + np.uint64(1)
WIDTH = SIZE + _SHAPES + 2

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word ``data[start:end]`` in lower case.

    Running sums of bytes times powers of a base give the polynomial of every word
    at once; dividing by the power at its start makes it independent of the place.
    """
    out, i = np.empty(len(starts), np.uint64), 0
    up = down = np.empty(0, np.uint64)
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _STEP, "right")))
        piece = _LOWER[data[starts[i]:ends[j - 1]]]
        if len(piece) > len(up):
            up, down = (_powers(b, len(piece)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * up[:len(piece)])])
        s, e = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def read_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words in order: the number of its text, its hash and its shape."""
    data = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    kinds = _KIND[data]
    kinds[1:][(data[1:] == data[:-1]) & (kinds[1:] == _SIGN)] |= _RUN
    last = np.cumsum([len(t) + 1 for t in texts])
    return (np.searchsorted(last, starts, "right"), word_hashes(data, starts, ends),
            np.bitwise_or.reduceat(kinds, edges)[::2])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def add_contexts(table: np.ndarray, text: np.ndarray, hashes: np.ndarray, window: int) -> None:
    """Add to each word's row the index vectors of the words near it, and their number."""
    flat, width = table.reshape(-1), table.shape[1]
    row = _slot(hashes) * width
    entries = []
    for k in range(_ENTRIES):
        bits = (hashes >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF
        entries.append(((bits >> 1) % SIZE, (1 - 2 * (bits & 1)).astype(table.dtype)))
    for k in range(1, window + 1):
        left = np.flatnonzero(text[k:] == text[:-k])
        for word, near in ((left, left + k), (left + k, left)):
            at = row[word]
            np.add.at(flat, at + SIZE, table.dtype.type(1))
            for place, sign in entries:
                np.add.at(flat, at + place[near], sign[near])


def word_vectors(docs: DataFrame, window: int = 2) -> np.ndarray:
    """Weighted context vector of each slot, from all texts.

    A task adds up its texts in a table of its own. The tables meet in blocks of rows, which
    Spark spreads over tasks that read them one after the other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SLOTS, SIZE + 1), np.int32)
        for batch in slices(batches, limit=_BATCH):
            text, hashes, _ = read_words(text_bytes(batch.column("text")))
            add_contexts(table, text, hashes, window)
        blocks = table.reshape(-1, _BLOCK * (SIZE + 1))
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
                                         ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(sums, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())],
            ["block", "sums"])

    kind = "block long, sums binary"
    found = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).toPandas()
    table = np.zeros((SLOTS // _BLOCK, _BLOCK * (SIZE + 1)), np.float32)
    for block, sums in zip(found["block"], found["sums"]):
        table[block] = np.frombuffer(sums, np.float32)
    table = table.reshape(SLOTS, SIZE + 1)
    share = table[:, SIZE:] / max(table[:, SIZE].sum(dtype=float), 1)
    vectors = table[:, :SIZE] - share * table[:, :SIZE].sum(axis=0, dtype=float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    return (vectors * (HALF_WEIGHT / (HALF_WEIGHT + share))).astype(np.float32)


def features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """A row of ``WIDTH`` numbers for each text."""
    out = np.zeros((len(texts), WIDTH))
    text, hashes, shape = read_words(texts)
    if not len(text):
        return out
    slot = _slot(hashes)
    for i in range(0, len(text), 1 << 15):
        part = text[i:i + (1 << 15)]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        out[part[first], :SIZE] += np.add.reduceat(vectors[slot[i:i + (1 << 15)]], first)
    kinds = _SHAPES + 1
    kind = shape.astype(np.int64)
    kind[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])] = _SHAPES
    out[:, SIZE:SIZE + kinds] = np.bincount(text * kinds + kind, minlength=len(texts) * kinds).reshape(-1, kinds)
    n = np.bincount(text, minlength=len(texts))
    out[:, :-1] /= np.maximum(n, 1)[:, None]
    out[:, -1] = np.log1p(n)
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of both layers
    shift: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def standard(self, x: np.ndarray) -> np.ndarray:
        """Features in their standard deviations, so bounded that none rules alone."""
        return np.clip((x - self.shift) / self.scale, -5, 5)

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(self.standard(x) @ a + b) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01,
                decay: float = 1e-4) -> list[np.ndarray]:
    """Train both layers on rows ``x`` and labels ``y`` by Adam on batches of 128."""
    rng = np.random.default_rng(2)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [0 * p for p in layers], [0 * p for p in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for s in range(0, len(x), 128):
            i = order[s:s + 128]
            h = np.tanh(x[i] @ layers[0] + layers[1])
            miss = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -500, 500))) - y[i]) / len(i)
            back = miss[:, None] * layers[2] * (1 - h ** 2)
            step += 1
            for k, g in enumerate((x[i].T @ back, back.sum(0), h.T @ miss, miss.sum(keepdims=True))):
                g = g + decay * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g ** 2
                layers[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn ``labels (doc_id, quality)`` of the documents ``(doc_id, text)``.

    Word vectors come from all documents. ``rows`` bounds, by a hash of
    ``doc_id``, the labelled documents for the network.
    """
    vectors = word_vectors(docs)
    labels = labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = features([(t or "").encode() for t in b["text"]], vectors)
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "x": list(x)})

    # The chosen labels are at most ``rows`` rows of two numbers.
    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "quality", "text")
              .mapInPandas(run, f"doc_id {kind}, quality int, x array<double>")
              .toPandas().sort_values(["doc_id", "quality"], kind="stable"))
    y = sample["quality"].to_numpy(float)
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        flat = [np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])]
        return QualityModel(vectors, flat, np.zeros(WIDTH), np.ones(WIDTH))
    x = np.stack(sample["x"].to_list())
    shift, scale = x.mean(0), x.std(0) + 1e-6
    aside = np.random.default_rng(3).random(len(x)) < 0.2  # for the temperature
    model = QualityModel(vectors, [], shift, scale)
    model.layers = fit_network(model.standard(x[~aside]), y[~aside])
    logits = model.logits(x[aside])
    model.temperature = best_temperature(np.stack([0 * logits, logits], axis=1), y[aside].astype(int))
    return model


def score(text: Column, model: QualityModel) -> Column:
    """Probability of label 1 for a text column."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(iter([pa.record_batch([texts], ["text"])]), limit=_BATCH)
            x = [features(text_bytes(p.column("text")), model.vectors) for p in parts]
            yield pa.array(model.scores(np.concatenate([np.zeros((0, WIDTH)), *x])), pa.float64())

    return F.arrow_udf(run, returnType="double")(text)
