"""Find personal data in texts: patterns propose, checksums confirm, context decides.

Each kind of data has a regular expression that proposes spans, a check that a span
must pass (Luhn for cards, mod-97 for bank accounts, number ranges), and a score.
Words close to a span move its score: those that announce the kind add to it, those
that explain the digits otherwise take away. A span counts from ``LEAST_SCORE`` on.
Kinds that are certain by their form (``email``, ``ip``, ``card``, ``phone``) always
count; context only moves their score.

Everything is one projection of built-in functions: no shuffle, and a text is cut
at its matches only once, so the work is in proportion to its length. Patterns take
characters possessively and start where a run of them starts, so no text makes a
match slow.

Defined cases: a null text is an empty one and has no spans. Kinds are searched on
their own, so spans of different kinds may overlap. Within a kind, spans are the
leftmost matches that do not overlap; one that fails its check is dropped, and the
search goes on behind it. Places count characters (code points) from 0, ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
#: How many characters before and behind a span are searched for context words.
CONTEXT = 48
#: What one side's context words add to or take from a score.
BOOST = 0.35
#: Running sums are made over blocks of this many spans, as appending copies an array.
BLOCK = 512


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    """Four numbers of 255 at most, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return span.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(span: Column) -> Column:
    digits = _digits(span)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_account(span: Column) -> Column:
    """The mod-97 rule of international bank account numbers: the first four characters
    move to the end, letters count from 10 (A) to 35 (Z), and the number leaves 1."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    value = lambda c: F.ascii(c) - F.when(c.rlike("[0-9]"), 48).otherwise(55)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(
        (acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _is_secret(span: Column) -> Column:
    """Letters and digits mixed, as in generated keys but not in words or numbers."""
    return span.rlike("[0-9].*[0-9].*[0-9]") & span.rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is a text that every match contains, where
    there is one; ``certain`` kinds count whatever stands around them."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] = lambda span: F.lit(True)
    score: float = 1.0
    announced: str | None = None
    explained: str | None = None
    certain: bool = False
    hint: str | None = None


_OTHER_NUMBERS = r"(?i)\b(?:order|invoice|ticket|part|item|serial|isbn|version|article)\b"

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         score=0.9, announced=r"(?i)\b(?:e-?mail|contact|write|reply)\b", certain=True, hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, 0.7,
         r"(?i)\b(?:ip|host|server|address|login)\b", r"(?i)\b(?:version|release|section)\b", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.8,
         r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b", _OTHER_NUMBERS, True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: F.length(_digits(s)).between(10, 15), 0.8,
         r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax)\b", certain=True, hint="+"),
    Kind("account", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", _is_account, 0.8,
         r"(?i)\b(?:iban|account|bank|transfer)\b"),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", score=0.3,
         announced=r"(?i)\b(?:ssn|social security|social insurance|taxpayer)\b", explained=_OTHER_NUMBERS),
    Kind("local_phone", r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}[\x20.-]{1,2})(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])"
         r"[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", score=0.3,
         announced=r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax)\b", explained=_OTHER_NUMBERS),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", _is_secret, 0.2,
         r"(?i)(?:\b|_)(?:token|secret|password|passwd|api[ _-]?key|access[ _-]?key|bearer|credential)s?\b"),
)


def _sums(lengths: Column) -> Column:
    """The sum of all numbers up to each place of an array."""
    none = F.array().cast("array<int>")

    def running(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.struct(start.alias("s"), none.alias("all")), lambda acc, n: F.struct(
            (acc["s"] + n).alias("s"), F.array_append(acc["all"], acc["s"] + n).alias("all")), lambda acc: acc["all"])

    zero = F.lit(0)
    blocks = lambda items: F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)),
                                       lambda k: F.slice(items, k, F.lit(BLOCK)))
    totals = lambda parts: F.transform(parts, lambda b: F.aggregate(b, zero, lambda s, n: s + n))
    return _let(blocks(lengths), lambda parts: _let(
        F.concat(F.array(zero), running(totals(parts), zero)),
        lambda starts: F.flatten(F.transform(parts, lambda b, k: running(b, F.get(starts, k))))))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _near(before: Column, behind: Column, words: str | None) -> Column:
    """1.0 if one of the words stands just before or behind, else 0.0."""
    if words is None:
        return F.lit(0.0)
    return (F.right(before, F.lit(CONTEXT)).rlike(words)
            | F.left(behind, F.lit(CONTEXT)).rlike(words)).cast("double")


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """The spans of one kind as an array of ``(start, rank, end, kind, text, score)``."""
    def located(found: Column) -> Column:
        # Between the matches lie the gaps; each match starts where gap and match before it end.
        def placed(gaps: Column) -> Column:
            ends = _sums(F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i))))
            return _let(ends, lambda end: F.transform(found, lambda m, i: F.struct(
                (F.get(end, i) - F.length(m)).alias("start"), F.lit(order).alias("rank"), F.get(end, i).alias("end"),
                F.lit(kind.name).alias("kind"), m.alias("text"), scored(m, F.get(gaps, i), F.get(gaps, i + 1)).alias("score"))))
        return _let(F.split(text, kind.pattern), placed)

    def scored(span: Column, before: Column, behind: Column) -> Column:
        score = kind.score + BOOST * (_near(before, behind, kind.announced) - _near(before, behind, kind.explained))
        least = LEAST_SCORE if kind.certain else 0.0
        return F.when(kind.valid(span), F.greatest(F.lit(least), F.least(F.lit(1.0), score))).otherwise(F.lit(0.0))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,text:string,score:double>>")
    found = _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda m: F.when(
        F.size(m) > 0, F.filter(located(m), lambda s: s["score"] >= LEAST_SCORE)).otherwise(none))
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none) if kind.hint else found


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The personal data in a text: an array of ``(start, rank, end, kind, text, score)``,
    ordered by start, then by the kind's place (``rank``) in ``kinds``."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, i, kind) for i, kind in enumerate(kinds)]))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``(doc, spans)``: each row of ``docs`` as a struct, and the personal data in its ``text``."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       personal_data(docs["text"], kinds).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, such as ``[email]``.
    Where spans overlap, the first one stands for what they cover together."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(
            F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("["), s["kind"], F.lit("]")))))
        .alias("parts")))
    return _let(done, lambda d: F.concat(F.array_join(d["parts"], ""), F.substr(text, d["at"] + 1)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
