"""Operators on documents against plain versions on small rows; all texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kgdocs.llm import language_id, license_scan, line_dedup, mixing, ngram_model, packing, quality_model, rules, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, target string"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """A table of documents with two columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), 7, "x") for i, t in enumerate(texts)], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


ODD = [None, "", " \n\t ", "one", "a b c d", "x " * 3000, "same text here again", "same text here again"]


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_repeated_lines_match_a_scan_of_all_pairs(spark):
    rng = random.Random(1)
    base = [[rng.choice("abcd") for _ in range(rng.randrange(6, 20))] for _ in range(12)]
    texts = list(ODD)
    for _ in range(50):
        lines = []
        for _ in range(rng.randrange(5)):
            w = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                i = rng.randrange(len(w))
                w[i:i + rng.choice([0, 1, 1])] = [rng.choice("abcd")] * rng.choice([0, 1, 1])
            lines.append(rng.choice(["", " "]) + rng.choice([" ", "  "]).join(w))
        texts.append("\n".join(lines))
    seen, want = [], set()
    for d, t in enumerate(texts):
        for i, line in enumerate((t or "").split("\n")):
            w = words_of(line)
            if w:
                near = [p for x, p in seen if x == w or (min(len(x), len(w)) >= 5 and one_word_apart(x, w))]
                want |= {(d, i, *near[0])} if near else set()
                seen.append((w, (d, i)))
    docs = documents(spark, texts)
    found = line_dedup.repeated_lines(docs).collect()
    assert {tuple(r)[:4] for r in found} == want
    rest = {r.doc_id: r for r in line_dedup.without_repeats(docs).collect()}
    gone = {(d, i) for d, i, _, _ in want}
    for d, t in enumerate(texts):
        left = [x for i, x in enumerate((t or "").split("\n")) if (d, i) not in gone]
        if d in rest and t is not None:
            assert rest[d].text == "\n".join(left) and rest[d].n_chars == len(rest[d].text)
        elif t is not None:
            assert words_of(t) and not words_of(" ".join(left))
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(8)
    base = [[rng.choice("abcdefghijklmnopqrst") for _ in range(n)] for n in (34, 35, 47, 60, 90, 120)]
    lines = []
    for _ in range(90):  # made-up lines with scattered edits, some more than allowed
        w = list(rng.choice(base))
        for _ in range(rng.randrange(len(w) // 10 + 2)):
            i = rng.randrange(len(w))
            w[i:i + rng.choice([0, 1, 1])] = [rng.choice("uvwxyz")] * rng.choice([0, 1, 1])
        lines.append(w)
    want = set()
    for i, w in enumerate(lines):
        near = [j for j, x in enumerate(lines[:i]) if edits(x, w) <= max(1, (min(len(x), len(w)) + 1) // 12 - 1)]
        want |= {(i, 0, near[0], 0)} if near else set()
    found = line_dedup.repeated_lines(documents(spark, [" ".join(w) for w in lines])).collect()
    assert {tuple(r)[:4] for r in found} == want and 20 < len(want) < 90


def test_lines_with_a_common_opening_do_not_meet(spark):
    rng = random.Random(4)
    opening = [f"notice{i}" for i in range(14)]
    docs = documents(spark, [" ".join(opening + [f"w{rng.randrange(10 ** 6)}" for _ in range(30)]) for _ in range(3000)])
    assert len(line_dedup._common_runs(docs)) == 14 - line_dedup.RUN + 1
    distinct = line_dedup._distinct_lines(docs)
    assert distinct.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1").count() == 0


def test_long_lines_meet_under_few_parts_or_their_runs(spark):
    rng = random.Random(6)
    lines = []
    for short in (0, 0.05, 0.15, 0.4):  # made-up lines with ever more short words, where parts begin
        word = lambda: f"word{rng.randrange(10 ** 6)}"
        short_word = lambda: rng.choice(["a", "of", "the", "é", "ça", "они"])
        base = [[short_word() if rng.random() < short else word() for _ in range(n)] for n in (35, 50, 75, 130)]
        for _ in range(25):
            w = list(rng.choice(base))
            for _ in range(rng.randrange(len(w) // 10 + 1)):
                i = rng.randrange(len(w))
                w[i:i + rng.choice([0, 1, 1])] = [rng.choice([short_word, word])()] * rng.choice([0, 1, 1])
            lines.append(w)
    want = set()
    for i, w in enumerate(lines):
        near = [j for j, x in enumerate(lines[:i]) if edits(x, w) <= max(1, (min(len(x), len(w)) + 1) // 12 - 1)]
        want |= {(i, 0, near[0], 0)} if near else set()
    docs = documents(spark, [" ".join(w) for w in lines])
    assert {tuple(r)[:4] for r in line_dedup.repeated_lines(docs).collect()} == want and 20 < len(want) < 100
    # Ordinary text has enough parts: about a key for every six words.
    text = documents(spark, [" ".join(rng.choice(["of", "the"]) if i % 3 == 0 else f"word{rng.randrange(10 ** 6)}"
                                      for i in range(95)) for _ in range(20)])
    assert line_dedup._distinct_lines(text).agg(F.max(F.size("keys"))).first()[0] <= 95 // 6


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    texts = [" ".join(["w"] * rng.randrange(1, 60)) for _ in range(900)] + ODD
    # One source holds a third of the rows, one is null and one has a single document.
    docs = documents(spark, texts, lambda i: "hot" if i % 3 == 0 else "single" if i == 1 else None if i % 3 == 1 else "b")
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and all(r["size"] == len(words_of(r.doc.text)) for r in rows)
    sizes = {}
    for r in rows:
        sizes.setdefault(r.doc.source, []).append(r)
    names = sorted(x for x in sizes if x) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    own = {s: sum(r["size"] for r in sizes[s]) for s in names}
    target, left = {}, sum(own.values())
    while True:  # share, fix what overflows, and share the rest again
        free = [s for s in names if s not in target]
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 3 * own[s]]
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        for s in full:
            target[s] = 3 * own[s]
            left -= target[s]
    for s in names:
        assert sizes[s][0].target == pytest.approx(target[s])
        taken = sum(r.copies * r["size"] for r in sizes[s])
        assert abs(taken - target[s]) <= max(r["size"] for r in sizes[s])
        assert all(0 <= r.copies <= 3 for r in sizes[s])
    again = mixing.mix(docs.repartition(5)).collect()
    assert {(r.doc.doc_id, r.copies) for r in again} == {(r.doc.doc_id, r.copies) for r in rows}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_ledger_measures_and_policies(spark):
    texts = ODD + ["a b c d a b c e a b c", "#x $ok <b>\nsame line\nsame line\n\n", " ".join(f"word{i}" for i in range(60)),
                   " ".join(f"WORD{i}" for i in range(60))]
    rows = {r.doc.doc_id: r for r in rules.ledger(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = words_of(t)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        inside = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)} if len(w) < 100 else set(range(len(w)))
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(inside))
    kept = {r.doc_id for r in rules.passing_documents(documents(spark, texts)).collect()}
    assert kept == {len(texts) - 2}
    cost = {r.rule: r for r in rules.ablation(rules.ledger(documents(spark, texts))).collect()}
    assert cost["capitals"].n_only == 1 and cost["few_words"].n_failed == len(texts) - 3


def test_simhash_links_match_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)] + [0]
    prints = {p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for p in base for _ in range(12)} | {0}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and find(a) != find(b):
                root[find(a)] = find(b)
    want = {frozenset(p for p in prints if find(p) == r) for r in map(find, prints)}
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    root = {p: p for p in prints}
    for a, b in edges:
        a, b = a % (1 << 64), b % (1 << 64)
        assert (a ^ b).bit_count() <= 4
        root[find(a)] = find(b)
    assert {frozenset(p for p in prints if find(p) == r) for r in map(find, prints)} == want


def test_simhash_of_texts(spark):
    long = " ".join(f"w{i}" for i in range(400))
    docs = documents(spark, ODD + [long, long + " end", long.upper()])
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for i, t in enumerate(ODD + [long]):
        w = words_of("".join(c.lower() if c.isascii() else c for c in t or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        assert rows[i].print % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    assert [rows[i].component_id for i in (0, 1, 2, 7, 8, 9, 10)] == [0, 0, 0, 6, 8, 8, 8]
    kept = simhash.first_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = ODD + ["Hello, wörld! don't 42 <|endoftext|> é   x\x1cy"] + [
        " ".join(rng.choice(["alpha", "beta's", "(x)"]) for _ in range(rng.randrange(90))) for _ in range(120)]
    docs, tokenizer = documents(spark, texts), Tokenizer.from_file(file)
    pieces = packing.token_pieces(docs, file, capacity=64, with_ids=True)
    rows = packing.pack(pieces, capacity=64, block_rows=40).collect()
    places, ids = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 64 * r.piece and r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids.setdefault(r.doc_id, []).extend(r.ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    blocks = -(-len(rows) // 40)  # each may leave one sequence unfilled
    assert len(places) <= packing.least_bins([r.length for r in rows], 64) + blocks
    assert packing.pack(pieces.limit(0)).count() == 0


def test_language_and_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["str", "ung", "ech"]}
    rows = []
    for i in range(160):
        lang = rng.choice(["xx", "yy"])
        words = ["".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(60)]
        good = i % 4 > 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), lang, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None, "xx"), (901, "123 --", None), (902, "", "yy")], "doc_id long, text string, lang string")
    train, test = docs.where("doc_id < 120"), docs.where("doc_id >= 120")
    model = language_id.train(train.select("doc_id", "text", "lang").unionByName(odd))
    found = test.select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 < r.p.score <= 1 for r in found)
    assert {tuple(r.p) for r in odd.select(language_id.predict(F.col("text"), model).alias("p")).collect()} == {("und", 0.0)}
    quality = quality_model.train(docs.select("doc_id", "text"), train.select("doc_id", "quality"))
    found = test.select("quality", quality_model.score(F.col("text"), quality).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.quality == 1) for r in found)
    none = quality_model.train(docs, docs.select("doc_id", "quality").limit(0))
    assert {r[0] for r in odd.select(quality_model.score(F.col("text"), none)).collect()} == {0.5}
    assert language_id.train(docs.limit(0)).predict("text") == ("und", 0.0)


def test_quality_is_learned_from_long_words(spark):
    """Texts of both kinds have the same shapes, lengths and common words; a third of
    their words comes from a vocabulary of their kind. All words are made up for the test."""
    rng = np.random.default_rng(5)
    made = ["".join(rng.choice(list("abcdefghiklmnoprstuv"), 8)) for _ in range(600)]
    own, shared = (made[:150], made[150:300]), made[300:]
    texts = [" ".join(rng.choice(own[i % 2]) if rng.random() < 0.33 else rng.choice(shared) for _ in range(60))
             for i in range(900)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_model.train(docs, labels.where("doc_id < 600"))
    rows = docs.where("doc_id >= 600").select("doc_id", quality_model.score(F.col("text"), model).alias("s")).collect()
    good, bad = ([r.s for r in rows if r.doc_id % 2 == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.9


def test_word_hashes_do_not_depend_on_the_place():
    texts = ["One two  ONE\ttwo!! é", "", "x" * 3_000_000 + " one", " ", "two!! " * 300_000]
    text, hashes, shape = quality_model.read_words([t.encode() for t in texts])
    words = [(i, w.lower()) for i, t in enumerate(texts) for w in words_of(t)]
    assert text.tolist() == [i for i, _ in words]
    seen = {}
    assert all(seen.setdefault(w, h) == h for (_, w), h in zip(words, hashes.tolist()))
    assert len(set(seen.values())) == len(seen) == 5
    assert shape[0] == 1 | 2 and shape[3] == 2 | 8 | 32 and shape[4] == 16


def test_ngram_probabilities_sum_to_one(spark):
    docs = documents(spark, ["a b a c", "A b", "b b c a", "", None, "c a b"])
    model = ngram_model.train(docs).open()
    assert (model.n_tokens, model.n_words) == (19, 4)  # 13 words and 6 ends; a, b, c and the end
    words = np.arange(-1, 4)
    for context in words:
        assert model.token_probabilities(np.full(5, context), words).sum() == pytest.approx(1)
    rows = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    assert rows[1].n_tokens == 3 and rows[3].n_tokens == rows[4].n_tokens == 1
    assert rows[3].base_score == pytest.approx(np.log10(6.1 / 19.5))
    empty = ngram_model.train(docs.limit(0))
    assert all(r.n_known == 0 and r.score <= 0 for r in ngram_model.score(docs, empty).collect())


def test_license_notices(spark):
    mit = license_scan.TEMPLATES["MIT/text"]
    texts = ODD + ["Ünrelated words. licensed under the APACHE license, version 2.0; more words",
                   f"start {mit.replace('free of charge', 'wholly free of charge').replace('publish', 'print')} end",
                   "Licensed under CC BY-NC 4.0.\nWords between.\nLicensed under CC BY 4.0.", "Permission is hereby granted to go home"]
    found = license_scan.license_matches(documents(spark, texts)).orderBy("doc_id", "start").collect()
    n = len(ODD)
    assert [(r.doc_id, r.license) for r in found] == [
        (n, "Apache-2.0"), (n + 1, "MIT/text"), (n + 2, "CC-BY-NC-4.0"), (n + 2, "CC-BY-4.0")]
    assert texts[n][found[0].start:found[0].end] == "licensed under the APACHE license, version 2.0"
    assert found[0].coverage == 1 and 0.9 < found[1].coverage < 1


def test_short_notices_with_any_word_changed():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    for name, template in index.templates:
        words = license_scan.TEMPLATES[name].split()
        for i in range(len(words) if 5 <= len(template) == len(words) < 20 else 0):
            text = " ".join(["before", *words[:i], "changed", *words[i + 1:], "after"])
            assert index.matches(text.encode()), text


def test_whole_notices_and_their_disclaimers():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    for name in ("MIT/text", "BSD", "ISC", "Apache-2.0/header", "GPL/header"):
        text = license_scan.TEMPLATES[name]
        assert "WARRANT" in text and [m[:2] for m in index.matches(text.encode())] == [(name, 1.0)]
    for name in ("MIT/disclaimer", "BSD/disclaimer"):
        assert [m[0] for m in index.matches(license_scan.TEMPLATES[name].encode())] == [name]
