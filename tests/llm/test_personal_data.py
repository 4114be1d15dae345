"""Personal data against plain pattern searches; all names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from kgdocs.llm import personal_data, queries

ACCOUNT = "DE89 3704 0044 0532 0130 00"


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def certain_spans(text):
    """The four certain kinds by Python's own search."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end(), name) for k, (name, pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def found(spark, texts, kinds=personal_data.KINDS):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    rows = personal_data.find_personal_data(docs, kinds).select("doc.doc_id", "spans").collect()
    return [[tuple(s) for s in r.spans] for r in sorted(rows)]


def test_certain_kinds_equal_a_plain_search(spark):
    rng = random.Random(5)
    pieces = ["a.b@c.de", "@", "x_y%z@m-n.o.p", ".", "..", "1", "255", "256", "007", "4111 1111 1111 1111", "+", "-", " ",
              "+1 (743) 555-3824", "10.0.0.1", "1.2.3.4.5.6.7.8", "é", "𝄞", "\n", "5500-0000-0000-0004", "a@b", "(", ")",
              "+49 30 1234567", "12", "@c.d", "٣", "4111111111111111"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    texts += [None, "", " ", "é 𝄞 " + "a@b.c " * 1500]
    certain = tuple(k for k in personal_data.KINDS if k.certain)
    got = found(spark, texts, certain)
    for text, spans in zip(texts, got):
        assert [s[:4] for s in spans] == certain_spans(text), repr(text)[:200]
        assert all(text[s[0]:s[2]] == s[4] and 0.5 <= s[5] <= 1 for s in spans)


def test_long_runs_take_no_longer_than_other_texts(spark):
    texts = ["a" * 500_000 + "@", "1" * 500_000, "+1" + " " * 500_000, "a@" + "b." * 250_000, "1." * 200_000]
    spans = found(spark, texts)
    assert [len(s) for s in spans] == [0, 0, 0, 1, 50_000]
    assert spans[3][0][:4] == (0, 0, 500_001, "email")
    assert [s[0] for s in spans[4]] == list(range(0, 400_000, 8))


def test_context_and_checksums_decide_on_other_kinds(spark):
    cases = {
        f"IBAN {ACCOUNT}, thanks": ["account"],
        f"IBAN {ACCOUNT[:-1]}1, thanks": [],
        "my SSN is 123-45-6789": ["national_id"],
        "part no. 123-45-6789": [],
        "call (743) 555-3824 now": ["local_phone"],
        "row (743) 555-3824 now": [],
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"': ["secret"],
        "commit 24be64439e3e49cf46b2d7c90f3602a3d0b907ff": [],
        "password: correct-horse-battery-staple": [],
        "call +1 (743) 555-3824": ["phone"],
    }
    for (text, want), spans in zip(cases.items(), found(spark, list(cases))):
        assert [s[3] for s in spans] == want, text


def test_redaction_replaces_each_span(spark):
    docs = spark.createDataFrame([("write to a.b@c.de or 10.0.0.1!",), ("plain",), ("",)], "text string")
    rows = personal_data.find_personal_data(docs).select(personal_data.redacted(F.col("doc.text"), F.col("spans")))
    assert [r[0] for r in rows.collect()] == ["write to [email] or [ip]!", "plain", ""]


def test_one_projection_without_python_or_shuffle(spark):
    docs = spark.createDataFrame([("a@b.c",)], "text string")
    plan = personal_data.find_personal_data(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert personal_data.find_personal_data(docs).count() == 0


def test_query_counts_and_hashes_the_certain_spans(spark, scratch):
    texts = ["a@b.c 10.0.0.1 token = 24be64439e3e49cf46b2d7c90f3602a3d0b907ff", None, "10.0.0.1"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(map(tuple, queries.private_spans(spark, scratch).collect()))
    base = "email:0:5,ip:6:14"
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert rows == [(0, 1, 1, 0, 0, digest(base), base + ",secret:23:63"), (1, 0, 0, 0, 0, digest(""), ""),
                    (2, 0, 1, 0, 0, digest("ip:0:8"), "ip:0:8")]
