"""Row filters and flags over a typed statement table.

The input has ``subject``, ``predicate``, ``object`` (nullable strings) and
``object_kind``. All of these are narrow projections or filters: Spark pushes
them below any later aggregate and fuses them with the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.functions import terms as T

TITLE_SUFFIXES = ("name", "label", "title")
MAX_SUBJECT_UTF16 = 512


def keep_complete(statements: DataFrame,
                  require: Iterable[str] = ("subject", "predicate", "object")) -> DataFrame:
    """Drop statements missing any required term (empty strings are values)."""
    return statements.dropna(subset=list(require))


def mask_non_literals(statements: DataFrame) -> DataFrame:
    """Keep every statement of a present subject, but blank its object unless it
    is a literal with a present predicate, so the entity still exists."""
    keep = F.col("predicate").isNotNull() & (F.col("object_kind") == T.LITERAL)
    return (statements.where(F.col("subject").isNotNull())
            .withColumn("object", F.when(keep, F.col("object"))))


def flag_titles(statements: DataFrame, suffixes: Iterable[str] = TITLE_SUFFIXES) -> DataFrame:
    """Add ``is_title``: the lowercased predicate ends with a title-like suffix
    (``surname`` and ``recordLabel`` match, ``names`` does not); NULL when the
    predicate is missing."""
    return statements.withColumn("is_title", T.is_title_predicate("predicate", tuple(suffixes)))


def filter_subject_prefix(statements: DataFrame, prefix: str) -> DataFrame:
    """Keep one namespace: case-sensitive prefix match on the decoded subject."""
    return statements.where(F.col("subject").startswith(prefix))


def filter_subject_length(statements: DataFrame, limit: int = MAX_SUBJECT_UTF16) -> DataFrame:
    """Keep subjects shorter than ``limit`` UTF-16 code units."""
    return statements.where(F.col("subject").isNotNull()
                            & (T.utf16_length("subject") < limit))
