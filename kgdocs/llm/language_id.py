"""Language of a text: sparse multinomial regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams (one to three
characters, lower case). Document frequencies come from all training texts. The
weights are trained on a bounded sample, the same number of texts for each
language, by follow-the-regularised-leader with elastic-net penalties, which
keeps most weights at zero. A temperature fitted on texts left out of that
training turns the scores into probabilities.

A text that is null or has no letter gets the language ``und`` and score 0, as
does every text if there is nothing to learn from. Whole texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgdocs.llm.common import text_bytes

FEATURES = 1 << 15
#: Texts that the weights are trained on, over all languages.
TRAINING_ROWS = 4000
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams that occur in a text, and how often."""
    x = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    count = np.zeros(FEATURES, np.int64)
    run = np.uint32(0)
    for n, factor in enumerate(_FACTORS):
        if len(x) <= n:
            break
        run = (x if n == 0 else run[:-1] ^ (run[:-1] >> 13)) * factor + (x[n:] if n else np.uint32(0))
        count += np.bincount((run * _FACTORS[0]) >> np.uint32(17), minlength=FEATURES)
    there = np.flatnonzero(count)
    return there, count[there]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text with weights of length one."""
    at, count = ngram_counts(text)
    value = (1 + np.log(count)) * idf[at]
    return at, value / max(np.sqrt((value ** 2).sum()), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def best_temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The temperature from 1/2 to 20 under which the true classes are likeliest."""
    if not len(truth):
        return 1.0
    at = np.arange(len(truth))
    steps = np.geomspace(0.5, 20, 121)
    loss = [-np.log(softmax(logits / t)[at, truth] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def train_ftrl(rows: list[tuple], truth: np.ndarray, classes: int, epochs: int = 3, alpha: float = 0.5,
               beta: float = 1.0, l1: float = 0.002, l2: float = 0.001) -> np.ndarray:
    """Weights ``(FEATURES, classes)`` from rows of ``(features, values)``."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weights(z[at], n[at])
            miss = softmax(value @ w)
            miss[truth[i]] -= 1
            g = value[:, None] * miss
            z[at] += g - (np.sqrt(n[at] + g ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += g ** 2
    return weights(z, n)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: list[tuple]) -> np.ndarray:
        return np.array([v @ self.weights[at] for at, v in rows]).reshape(-1, len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits([tf_idf(text, self.idf)])[0] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs; every task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                total[ngram_counts(text.decode("utf-8", "replace"))[0]] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "n"])

    found = (texts.select("text").mapInArrow(run, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(FEATURES)
    out[found["feature"]] = found["n"]
    return out


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``(doc_id, text, lang)``; rows without a text or a language are left out.

    ``rows`` bounds the texts used for the weights, of which each language gives
    an equal share, chosen by a hash of ``doc_id``.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)))
    df = _document_frequencies(docs)
    idf = np.log((1 + sum(sizes.values())) / (1 + df)) + 1
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, rows / len(languages) / sizes[lang]))])
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tf_idf(t, idf) for t in batch["text"]]
            yield pd.DataFrame({"lot": batch["lot"], "lang": batch["lang"],
                                "at": [f[0].astype(np.int32) for f in found],
                                "value": [f[1].astype(np.float32) for f in found]})

    sample = (docs.withColumn("lot", lot).where(F.col("lot") < share[F.col("lang")])
              .mapInPandas(features, "lot double, lang string, at array<int>, value array<float>")
              .toPandas().sort_values(["lot", "lang"]))
    data = [(np.asarray(at, np.int64), np.asarray(v, float)) for at, v in zip(sample["at"], sample["value"])]
    truth = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    aside = np.arange(len(data)) % 5 == 4  # for the temperature
    model = LanguageModel(languages, idf, train_ftrl(
        [d for d, a in zip(data, aside) if not a], truth[~aside], len(languages)))
    model.temperature = best_temperature(
        model.logits([d for d, a in zip(data, aside) if a]), truth[aside])
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang_pred, score)`` for a text column."""

    def run(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.decode("utf-8", "replace")) for t in text_bytes(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return F.arrow_udf(run, returnType="struct<lang_pred:string,score:double>")(text)
