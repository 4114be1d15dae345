"""Graph jobs, estimates, samples and learned labels against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kgdocs.operators import near_duplicates as ND
from kgdocs.plans import queries as Q


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_near_duplicates_brute_force(spark):
    base = data_dir("sf0.01")
    st = Q.triples(spark, base)
    vals = [(r.line_id, r.object) for r in st.where(F.col("object_kind") == "literal").collect()]
    sets = {}
    for lid, text in vals:
        words = [w for w in text.lower().split(" ") if w]
        if len(words) >= 50:
            sets[lid] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    got = {(r.line_id_a, r.line_id_b): r.similarity for r in ND.near_duplicate_literals(st).collect()}
    ids = sorted(sets)
    must = {(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if _jaccard(sets[a], sets[b]) >= 0.9}
    assert must <= set(got)
    for (a, b), sim in got.items():
        assert a < b and sim >= 0.7
        assert math.isclose(sim, _jaccard(sets[a], sets[b]), rel_tol=1e-9)


def test_top_predicates_exact_counts(spark):
    base = data_dir("sf0.01")
    got = {r.predicate: r.est_count for r in Q.approx_top_predicates(spark, base).collect()}
    exact = {r.predicate: r.n_statements for r in Q.predicate_frequencies(spark, base).collect()}
    top = sorted(exact.values(), reverse=True)
    kth = top[min(19, len(top) - 1)]
    for p, c in exact.items():
        if c > kth:
            assert p in got
    for p, c in got.items():
        assert c == exact[p]


def test_entity_sample_size_and_rows(spark):
    base = data_dir("sf0.1")
    docs = Q.fielded_documents(spark, base)
    n = docs.count()
    sample = Q.entity_sample(spark, base)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sample.select("docno").distinct().count() == k
    assert sample.join(docs, ["docno"], "left_anti").count() == 0
    same = sample.join(docs.withColumnRenamed("title", "t2").withColumnRenamed("content", "c2"), "docno")
    assert same.where((F.col("content") != F.col("c2"))).count() == 0


def test_language_id_held_out_accuracy(spark):
    from kgdocs.operators import classify as C
    base = data_dir("sf0.01")
    frame = C.language_training_frame(Q._raw_triples(spark, base)).where(
        F.col("lang").isNotNull() & (F.length("text") >= 20))
    train, test = frame.randomSplit([0.8, 0.2], seed=7)
    model = C.fit_language_model(train)
    scored = C.predict_labels(model, test.withColumnRenamed("lang", "truth"), "predicted")
    acc = scored.where(F.col("predicted") == F.col("truth")).count() / max(scored.count(), 1)
    assert acc >= 0.8


def test_entity_type_prediction_learns_classes(spark):
    from kgdocs.operators import classify as C
    from kgdocs.operators.reports import TYPE_PREDICATE
    # made-up entities: lakes are described with water words, hills with rock words
    water = ["shore", "water", "fish", "boat", "wave", "reed"]
    rock = ["stone", "peak", "slope", "cliff", "ridge", "scree"]
    rows, lid = [], 0

    def add(s, p, o, kind):
        nonlocal lid
        lid += 1
        rows.append((lid, s, p, o, kind))
    for i in range(60):
        for cls, words in (("Lake", water), ("Hill", rock)):
            ent = f"http://ex.org/r/{cls}{i}"
            add(ent, "http://ex.org/p/note", " ".join(words[(i + k) % 6] for k in range(3)), "literal")
            if i < 50:
                add(ent, TYPE_PREDICATE, f"http://ex.org/c/{cls}", "iri")
    st = spark.createDataFrame(rows, "line_id bigint, subject string, predicate string, "
                                     "object string, object_kind string")
    got = {r.entity: r.predicted_class for r in C.entity_type_prediction(st).collect()}
    assert len(got) == 20
    right = sum(v.endswith(k.rsplit("/", 1)[1].rstrip("0123456789")) for k, v in got.items())
    assert right >= 18
