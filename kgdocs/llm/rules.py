"""Quality rules as a ledger of failure bits.

One pass over the texts takes all measurements and evaluates every rule once.
The ledger keeps the measurements and one integer per document, in which bit
``k`` says that rule ``k`` failed. A policy is a named version of which rules
count. Applying another policy, or asking what a rule costs, only reads bits.

A null or empty text has no words and fails ``few_words``. Equal rows get equal
entries. Whole texts are measured, whatever their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgdocs.llm.common import text_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals")

#: Name and failing condition of each rule; a rule's place is its bit.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    ("repeated_lines", "n_dup_lines >= 5 AND 2 * n_dup_lines > n_lines"),
    ("capitals", "2 * n_capitals > n_letters"),
)
BASE_RULES = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """A version of which rules reject a document."""

    version: str
    rules: tuple = tuple(name for name, _ in RULES)

    @property
    def mask(self) -> int:
        return sum(1 << k for k, (name, _) in enumerate(RULES) if name in self.rules)


BASE = Policy("base", BASE_RULES)
STRICT = Policy("2025-1")

_SPACE = b" \t\n\x0b\x0c\r"
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside some three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    x = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = x[:-1] * len(numbers) + x[1:]
    if len(numbers) > 1 << 20:  # three numbers would not fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + x[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = count[place] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= again
    return int(inside.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    without = lambda drop: len(text) - len(text.translate(None, drop))
    capitals = without(_CAPITALS)
    return (len(words), len(text) - without(_SPACE + _NOT_FIRST_BYTES), without(b"#*$%&|<>"),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            capitals + without(_CAPITALS.lower()), capitals)


def _measures(text: pa.Array) -> pa.Array:
    rows = [measure_text(t) for t in text_bytes(text)]
    columns = list(zip(*rows)) if rows else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def measures(text: Column) -> Column:
    """Struct of the measurements of a text column."""
    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"
    return F.arrow_udf(_measures, returnType=kind)(text)


def ledger(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (struct of the ``carry`` columns, ``doc_id`` by
    default), the measurements, and ``failed``, the bits of the rules it fails."""
    rows = docs.select(F.struct(*[docs[c] for c in carry or ["doc_id"]]).alias("doc"),
                       measures(docs["text"]).alias("_m")).select("doc", "_m.*")
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0))
            for k, (_, condition) in enumerate(RULES)]
    return rows.withColumn("failed", sum(bits[1:], bits[0]))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """What each rule of a policy does, from a ledger: ``(rule, n_failed, n_only)``.

    ``n_only`` counts the documents that the policy would keep without that rule.
    The rows are first counted by bit pattern, of which there are few.
    """
    seen = F.col("failed").bitwiseAND(F.lit(policy.mask))
    patterns = rows.groupBy(seen.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).alias("bit"))
                               for k, (name, _) in enumerate(RULES) if name in policy.rules]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", each.alias("r")).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))),
                            F.lit(0)).alias("n_only")))


def passing_documents(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents that pass a policy, columns unchanged."""
    return ledger(docs, carry=docs.columns).where(passes(policy)).select("doc.*")
