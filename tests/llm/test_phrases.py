"""Collocations against plain counting; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kgdocs.llm import phrases

SCHEMA = "doc_id long, text string, lang string, rank string"


def plain_collocations(rows, top):
    """The same rows by counting every phrase in one table."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for i in range(len(w)):
                for k in (1, 2, 3):
                    if i + k <= len(w):
                        f[lang or "und"][tuple(w[i:i + k])] += 1
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        held = {p for p, a in frequent.items() for q, b in frequent.items()
                if len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:])}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, _, l, r = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def some_rows(seed):
    rng = random.Random(seed)
    words = ["a", "B", "É", "é", "new", "New", "york", "city", "x-y", " ", "of", "the", "𝄞"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "! "])
                           for _ in range(rng.randrange(60)))
    rows = [(i, text(), rng.choice(["en", "de", None, "und", "en"]), "x") for i in range(150)]
    return rows + [(900, None, "en", "x"), (901, "", None, "x"), (902, "new york city " * 400, "en", "x"), (903, " .. ", "fr", "x")]


@pytest.mark.parametrize("full_at", [30, 1_000_000])
def test_collocations_equal_plain_counting(spark, monkeypatch, full_at):
    rows = some_rows(full_at)
    monkeypatch.setattr(phrases, "PART_BYTES", 3000)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, phrases.collocations(docs, top=40).collect()))
    assert got == plain_collocations(rows, 40)


def test_small_tables_burst_and_spill_without_losing_counts(monkeypatch):
    for name, value in (("BURST_AT", 5), ("FULL_AT", 20), ("KEPT_WORDS", 9)):
        monkeypatch.setattr(phrases, name, value)
    import pyarrow as pa
    rows = [r for r in some_rows(3) if r[2]]
    batch = lambda some: pa.record_batch({"lang": [r[2] for r in some], "text": pa.array([r[1] for r in some], pa.string())})

    def counts(batches):
        found = Counter()
        for b in phrases._counted(iter(batches), 7):
            for part, lang, run, n in zip(*(c.to_pylist() for c in b.columns)):
                run = run.split(b"\n")[:-1]
                assert run == sorted(run) and 0 <= part < 7
                for phrase, k in zip(run, memoryview(n).cast("q")):
                    found[lang, phrase] += k
        return found

    several = counts([batch([r]) for r in rows])
    monkeypatch.setattr(phrases, "KEPT_WORDS", 400_000)
    monkeypatch.setattr(phrases, "FULL_AT", 1_000_000)
    assert several == counts([batch(rows)]) and several["en", b"new york city"] >= 400


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
