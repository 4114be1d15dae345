"""Subject frequency reports.

Counting uses a hash aggregate with map-side partial counts, so a hot subject
(or the large group of lines without a usable subject) costs one partial row per
task, not one row per line, in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.sources import statements as S


def report_order(n: str = "n_lines", subject: str = "subject"):
    """Count descending, then subject ascending by code point, NULL first."""
    return [F.col(n).desc(), F.col(subject).asc_nulls_first()]


def count_subjects(statements: DataFrame, name: str = "n_statements") -> DataFrame:
    """Rows per decoded subject, with all rows lacking a subject in one NULL group."""
    return statements.groupBy("subject").agg(F.count(F.lit(1)).alias(name))


def subject_frequencies(lines: DataFrame) -> DataFrame:
    """Count dump lines by their first field, decoded as a term.

    Needs no format and ignores the rest of the line. Lines with no usable
    subject (blank nodes, comments, empty lines) form the NULL group; a line is
    dropped only if it is all spaces or its first field opens an unclosed quote.
    The result is sorted in report order.
    """
    line = F.col("line")
    subjects = (lines.where(~S.subject_line_dropped(line))
                .select(S.first_field_subject(line).alias("subject")))
    counts = subjects.groupBy("subject").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.orderBy(*report_order())
