"""Turn dump lines into statement tables.

The only delimiter is a single U+0020 space and the closing ``.`` is never
checked. For N-Triples the subject is the text before the first space, the
predicate the text up to the second space, and the object runs from the second
space to the last one. For N-Quads the object ends at the last space but one and
the term between the last two spaces is the graph.

A line is *malformed* when it has too few spaces (three for triples, four for
quads), or when its subject, predicate or object term opens a double quote that
it never closes. Malformed lines are dropped, never silently repaired.

All slicing is done with ``substring_index`` and byte-offset arithmetic rather
than regular expressions or splitting: each step reads only up to the delimiter
it needs, nothing backtracks over long abstracts, and it all stays inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgdocs.functions import terms as T

TRIPLES = "nt"
QUADS = "nq"

TOO_FEW_SPACES = "too_few_spaces"
UNCLOSED_QUOTE = "unclosed_quote"

_MIN_SPACES = {TRIPLES: 3, QUADS: 4}
_TAIL_FIELDS = {TRIPLES: 1, QUADS: 2}


def _check_format(fmt: str) -> str:
    if fmt not in _MIN_SPACES:
        raise ValueError(f"format must be {TRIPLES!r} or {QUADS!r}, got {fmt!r}")
    return fmt


def has_spaces(line: Column, n: int) -> Column:
    """True when the line holds at least ``n`` spaces.

    ``substring_index`` stops at the n-th space, so this reads only the start
    of the line instead of counting spaces through a long literal.
    """
    return F.octet_length(F.substring_index(line, " ", n)) < F.octet_length(line)


def raw_terms(line: Column, fmt: str) -> dict[str, Column]:
    """Slice a line into its raw terms (no decoding), by byte offsets."""
    fmt = _check_format(fmt)
    head = F.substring_index(line, " ", 2)           # "subject predicate"
    tail = F.substring_index(line, " ", -_TAIL_FIELDS[fmt])  # "." or "<graph> ."
    start = F.octet_length(head) + 2
    obj_len = F.octet_length(line) - F.octet_length(head) - F.octet_length(tail) - 2
    cols = {
        "subject_raw": F.substring_index(line, " ", 1),
        # the second field, read up to the second space only (splitting the
        # whole line would cut every word of a long literal)
        "predicate_raw": F.substring_index(head, " ", -1),
        "object_raw": T.byte_slice(line, start, obj_len),
    }
    if fmt == QUADS:
        cols["graph_raw"] = F.substring_index(tail, " ", 1)
    return cols


def malformed_reason(line: Column, fmt: str) -> Column:
    """NULL for a well-formed line, else ``too_few_spaces`` or ``unclosed_quote``."""
    fmt = _check_format(fmt)
    t = raw_terms(line, fmt)
    unclosed = (T.unclosed_quote(t["subject_raw"]) | T.unclosed_quote(t["predicate_raw"])
                | T.unclosed_quote(t["object_raw"]))
    return (F.when(~has_spaces(line, _MIN_SPACES[fmt]), F.lit(TOO_FEW_SPACES))
            .when(unclosed, F.lit(UNCLOSED_QUOTE)))


def raw_statements(lines: DataFrame, fmt: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with enough spaces, holding its undecoded terms.

    Lines with unclosed quotes are kept here; ``typed_statements`` drops them.
    ``keep`` names the columns of ``lines`` to carry along.
    """
    fmt = _check_format(fmt)
    line = F.col("line")
    terms = raw_terms(line, fmt)
    return (lines.where(has_spaces(line, _MIN_SPACES[fmt]))
            .select(*keep, *[c.alias(n) for n, c in terms.items()]))


def decode_statements(raw: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Decode raw terms into values and an object kind.

    Rows with a term that opens a quote without closing it are dropped.
    A graph term, when present, is decoded like the others.
    """
    unclosed = (T.unclosed_quote("subject_raw") | T.unclosed_quote("predicate_raw")
                | T.unclosed_quote("object_raw"))
    extra = [T.decode_term("graph_raw").alias("graph")] if "graph_raw" in raw.columns else []
    return raw.where(~unclosed).select(
        *keep,
        T.decode_term("subject_raw").alias("subject"),
        T.decode_term("predicate_raw").alias("predicate"),
        T.decode_term("object_raw").alias("object"),
        T.term_kind("object_raw").alias("object_kind"),
        *extra,
    )


DROP = "drop"
FAIL = "fail"


def fail_on_malformed(lines: DataFrame, fmt: str) -> DataFrame:
    """The lines unchanged, but the job fails on the first malformed line.

    The check sits in a filter, so Spark cannot prune it away.
    """
    reason = malformed_reason(F.col("line"), fmt)
    msg = F.concat(F.lit("malformed line ("), reason, F.lit("): "), F.col("line"))
    return lines.where(F.when(reason.isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)))


def typed_statements(lines: DataFrame, fmt: str = TRIPLES,
                     keep: tuple[str, ...] = ("line_id",), on_malformed: str = DROP) -> DataFrame:
    """Well-formed lines as ``(keep..., subject, predicate, object, object_kind)``.

    ``on_malformed`` is ``"drop"`` (skip them) or ``"fail"`` (stop the job).
    """
    if on_malformed == FAIL:
        lines = fail_on_malformed(lines, fmt)
    elif on_malformed != DROP:
        raise ValueError(f"on_malformed must be {DROP!r} or {FAIL!r}")
    return decode_statements(raw_statements(lines, fmt, keep), keep)


def both_dumps(triples: DataFrame, quads: DataFrame) -> DataFrame:
    """Typed statements of an N-Triples and an N-Quads dump as one bag, without
    graphs; ``line_id`` orders those of the first before those of the second."""
    parts = [t.select(F.struct(F.lit(i).alias("src"), F.col("line_id").alias("id")).alias("line_id"),
                      "subject", "predicate", "object", "object_kind")
             for i, t in enumerate((triples, quads))]
    return parts[0].unionByName(parts[1])


def too_short(line: Column, fmt: str) -> Column:
    """True for lines that ``raw_statements`` skips."""
    return ~F.coalesce(has_spaces(line, _MIN_SPACES[_check_format(fmt)]), F.lit(False))


def malformed_lines(lines: DataFrame, fmt: str) -> DataFrame:
    """The malformed lines of a dump with a ``reason`` column."""
    return (lines.withColumn("reason", malformed_reason(F.col("line"), fmt))
            .where(F.col("reason").isNotNull()))


def split_wellformed(lines: DataFrame, fmt: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: the same lines split by the malformed rule."""
    tagged = lines.withColumn("reason", malformed_reason(F.col("line"), fmt))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def first_field_subject(line: Column) -> Column:
    """Decoded first field of a line, for frequency reports that ignore the rest."""
    return T.decode_term(F.substring_index(line, " ", 1))


def subject_line_dropped(line: Column) -> Column:
    """True for lines a frequency report drops: only spaces, or a first field
    that opens a quote and never closes it."""
    first = F.substring_index(line, " ", 1)
    only_spaces = (F.length(line) > 0) & (F.length(F.replace(line, F.lit(" "), F.lit(""))) == 0)
    return only_spaces | T.unclosed_quote(first)
