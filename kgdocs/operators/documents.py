"""Group statements into one search document per entity.

A document is one row ``(docno, title, content)``: ``title`` and ``content`` are
arrays of strings in statement order (the ``line_id`` column, which may be any
orderable type), with repeats kept. A NULL ``title`` means the document has no
title block.

Each layout is one ``groupBy(subject)``: values are decoded, transformed and
filtered before the exchange, the aggregate collects ``(line_id, value,
is_title)`` structs, and the title and content arrays are cut from that one list
after the exchange. So every layout shuffles each value exactly once.

The layouts differ in which statements make an entity and which become values:

============  ===============================  ==================  =========================
layout        entity needs                     values              title
============  ===============================  ==================  =========================
flat          subject and object               all objects         none
uri_title     subject and object               all objects         the subject
fielded       subject, predicate and object    all objects         title-like values or none
literal       subject with a prefix            literal objects     subject + title-like
analyzed      subject under 512 UTF-16 units   analyzed literals   subject + title-like
============  ===============================  ==================  =========================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.functions import terms as T
from kgdocs.functions.text import Analyzer
from kgdocs.operators import filters


def group_entities(values: DataFrame) -> DataFrame:
    """Collect each subject's ``value`` rows into an ordered list ``v``.

    ``values`` has ``subject``, ``line_id``, ``value`` and ``is_title``. Rows with a
    NULL value still create the entity but add nothing to its list.
    """
    item = F.struct(F.col("line_id"), F.col("value"), F.col("is_title"))
    return values.groupBy("subject").agg(
        F.sort_array(F.collect_list(F.when(F.col("value").isNotNull(), item))).alias("v"))


LAYOUTS = ("flat", "uri_title", "fielded", "literal", "analyzed")


def value_rows(statements: DataFrame, layout: str, preprocess: bool = False,
               prefix: str | None = None, analyzer: Analyzer | None = None) -> DataFrame:
    """``(subject, line_id, value, is_title, has_value)``: the statements of a layout's entities.

    ``value`` is what the statement adds to the document, or NULL if it only makes
    the entity exist. Empty strings count as no value in the flat layouts. Filter on
    ``has_value``, not on ``value``: it tells the same without analyzing any text.
    """
    readable = T.readable_value("object", "object_kind") if preprocess else F.col("object")
    is_title = F.coalesce(T.is_title_predicate("predicate"), F.lit(False))
    if layout in ("flat", "uri_title"):
        s = statements.where(F.col("subject").isNotNull() & F.col("object").isNotNull())
        value, has_value, is_title = readable, readable != "", F.lit(False)
    elif layout == "fielded":
        s, value, has_value = filters.keep_complete(statements), readable, F.lit(True)
    elif layout in ("literal", "analyzed"):
        if layout == "analyzed":
            s = filters.filter_subject_length(statements)
            value = (analyzer or Analyzer()).analyze("object")
        elif prefix is None:
            raise ValueError("the literal layout needs a subject prefix")
        else:
            s = filters.filter_subject_prefix(statements.where(F.col("subject").isNotNull()), prefix)
            value = F.col("object")
        has_value = F.col("predicate").isNotNull() & (F.col("object_kind") == T.LITERAL)
    else:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    return s.select("subject", "line_id", F.when(has_value, value).alias("value"), is_title.alias("is_title"),
                    F.coalesce(has_value, F.lit(False)).alias("has_value"))


def _with_subject_title(entities: DataFrame, layout: str, preprocess: bool,
                        analyzer: Analyzer | None) -> DataFrame:
    """Add ``subject_title``, the title value made from the subject, or NULL."""
    if layout in ("flat", "fielded"):
        return entities.withColumn("subject_title", F.lit(None).cast("string"))
    named = T.iri_label("subject") if preprocess else F.col("subject")
    entities = entities.withColumn("subject_title", named)
    if layout == "analyzed":
        entities = entities.withColumn("subject_title", (analyzer or Analyzer()).analyze("subject_title"))
    return entities


def build_documents(statements: DataFrame, layout: str, preprocess: bool = False,
                    prefix: str | None = None, analyzer: Analyzer | None = None) -> DataFrame:
    """``(docno, title, content)`` of every entity in one of the layouts above.

    Under ``preprocess`` IRIs become their last path segment and punctuation
    becomes spaces; literal values of the last two layouts stay as they are.
    """
    g = group_entities(value_rows(statements, layout, preprocess, prefix, analyzer))
    g = _with_subject_title(g, layout, preprocess, analyzer)
    titles = F.transform(F.filter("v", lambda x: x["is_title"]), lambda x: x["value"])
    if layout == "flat":
        title = F.lit(None).cast("array<string>")
    elif layout == "fielded":
        title = F.when(F.size(titles) > 0, titles)
    else:
        title = F.concat(F.array("subject_title"), titles)
    return g.select(F.col("subject").alias("docno"), title.alias("title"),
                    F.transform("v", lambda x: x["value"]).alias("content"))


def flat_documents(statements: DataFrame, preprocess: bool = False) -> DataFrame:
    """One unfielded document per entity holding all its object values."""
    return build_documents(statements, "flat", preprocess)


def uri_title_documents(statements: DataFrame, preprocess: bool = False) -> DataFrame:
    """Flat documents whose title is the entity's own identifier."""
    return build_documents(statements, "uri_title", preprocess)


def fielded_documents(statements: DataFrame, preprocess: bool = False) -> DataFrame:
    """Documents whose title-like values form the title and all values the content."""
    return build_documents(statements, "fielded", preprocess)


def literal_documents(statements: DataFrame, prefix: str, preprocess: bool = False) -> DataFrame:
    """Literal-only documents for subjects starting with ``prefix``, literals or not."""
    return build_documents(statements, "literal", preprocess, prefix)


def analyzed_documents(statements: DataFrame, analyzer: Analyzer, preprocess: bool = False) -> DataFrame:
    """Literal-only documents with all text analyzed: values before the shuffle, the
    subject's title after it, each once."""
    return build_documents(statements, "analyzed", preprocess, analyzer=analyzer)


def document_parts(statements: DataFrame, layout: str, preprocess: bool = False,
                   prefix: str | None = None,
                   analyzer: Analyzer | None = None) -> tuple[DataFrame, DataFrame]:
    """``(entities, values)``: the same documents as :func:`build_documents`,
    before grouping, for work that does not need whole documents.

    ``entities`` has one row per document: ``docno``, ``subject_title`` (the
    leading title value or NULL) and ``has_title`` (whether a title block is
    written); it comes from a partial aggregate, so a hot entity costs one
    partial row per task. ``values`` has ``(docno, line_id, value, is_title)``
    rows for every value of a document, in no particular grouping.
    """
    rows = value_rows(statements, layout, preprocess, prefix, analyzer)
    entities = _with_subject_title(rows.groupBy("subject").agg(F.max("is_title").alias("has_title")),
                                   layout, preprocess, analyzer)
    has_title = F.col("has_title") if layout == "fielded" else F.lit(layout != "flat")
    return (entities.select(F.col("subject").alias("docno"), "subject_title", has_title.alias("has_title")),
            rows.where("has_value")
            .select(F.col("subject").alias("docno"), "line_id", "value", "is_title"))
