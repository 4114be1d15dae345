"""Profiling reports over dumps and statement tables.

Every report is an aggregate with map-side partial aggregation, so skewed keys
(the type predicate holds over a tenth of all lines; hub entities appear
everywhere) cost one partial row per task in the shuffle. Distinct counts are
planned by Spark as a two-level aggregate (first on ``(key, value)``, then on
``key``), which spreads a hot key's distinct values over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.functions import terms as T
from kgdocs.operators import filters
from kgdocs.sources import statements as S

TYPE_PREDICATE = "http://schema.example/core#type"


def predicate_frequencies(statements: DataFrame) -> DataFrame:
    """Statements and distinct subjects per predicate."""
    return (statements.where(F.col("predicate").isNotNull())
            .groupBy("predicate")
            .agg(F.count(F.lit(1)).alias("n_statements"),
                 F.countDistinct("subject").alias("n_subjects")))


def title_predicates(statements: DataFrame) -> DataFrame:
    """Predicates treated as titles, with their use and literal counts."""
    return (statements.where(F.col("predicate").isNotNull()
                             & T.is_title_predicate("predicate"))
            .groupBy("predicate")
            .agg(F.count(F.lit(1)).alias("n_statements"),
                 F.count(F.when(F.col("object_kind") == T.LITERAL, 1)).alias("n_literals")))


def namespace_subject_counts(statements: DataFrame) -> DataFrame:
    """Distinct subjects and statements per subject namespace."""
    return (statements.where(F.col("subject").isNotNull())
            .groupBy(T.namespace_of("subject").alias("namespace"))
            .agg(F.countDistinct("subject").alias("n_subjects"),
                 F.count(F.lit(1)).alias("n_statements")))


def language_tag_counts(raw: DataFrame) -> DataFrame:
    """Literal objects per language tag (NULL for untagged) over raw statements."""
    lits = raw.where(F.col("object_raw").startswith('"'))
    return (lits.groupBy(T.language_tag("object_raw").alias("lang"))
            .agg(F.count(F.lit(1)).alias("n_literals"),
                 F.countDistinct(T.decode_term("subject_raw")).alias("n_subjects")))


def datatype_counts(raw: DataFrame) -> DataFrame:
    """Typed literal objects per datatype IRI over raw statements."""
    dt = T.datatype_iri("object_raw")
    return (raw.where(F.col("object_raw").startswith('"') & dt.isNotNull())
            .groupBy(dt.alias("datatype")).agg(F.count(F.lit(1)).alias("n_literals")))


def duplicate_statements(lines: DataFrame) -> DataFrame:
    """Exactly repeated lines with their copy count and first and last position."""
    return (lines.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("n") >= 2))


def distinct_statements(statements: DataFrame) -> DataFrame:
    """One row per distinct decoded statement (NULLs equal), keeping the first
    occurrence. ``min`` over the group keeps it a partial-aggregate plan."""
    keys = ["subject", "predicate", "object", "object_kind"]
    return (statements.groupBy(*keys).agg(F.min("line_id").alias("line_id"))
            .select("line_id", *keys))


def dangling_object_iris(statements: DataFrame) -> DataFrame:
    """IRI objects that never occur as a subject."""
    links = statements.where(F.col("object_kind") == T.IRI)
    per_iri = (links.groupBy(F.col("object").alias("iri"))
               .agg(F.count(F.lit(1)).alias("n_links"),
                    F.countDistinct("subject").alias("n_sources")))
    subjects = (statements.where(F.col("subject").isNotNull())
                .select(F.col("subject").alias("iri")).distinct())
    return per_iri.join(subjects, "iri", "left_anti")


def entity_degrees(statements: DataFrame) -> DataFrame:
    """Statements, outgoing and incoming IRI links per entity (distinct subject)."""
    out = (statements.where(F.col("subject").isNotNull()).groupBy(F.col("subject").alias("entity"))
           .agg(F.count(F.lit(1)).alias("n_statements"),
                F.count(F.when(F.col("object_kind") == T.IRI, 1)).alias("out_links")))
    inc = (statements.where(F.col("object_kind") == T.IRI)
           .groupBy(F.col("object").alias("entity")).agg(F.count(F.lit(1)).alias("in_links")))
    return (out.join(inc, "entity", "left")
            .select("entity", "n_statements", "out_links",
                    F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")))


def oversized_entities(statements: DataFrame, threshold: int = 1000) -> DataFrame:
    """Subjects with more than ``threshold`` statements, with their object size."""
    return (statements.where(F.col("subject").isNotNull()).groupBy("subject")
            .agg(F.count(F.lit(1)).alias("n_statements"),
                 F.coalesce(F.sum(T.utf16_length("object")), F.lit(0)).cast("bigint").alias("n_chars"))
            .where(F.col("n_statements") > threshold))


def class_entity_counts(statements: DataFrame, type_predicate: str = TYPE_PREDICATE) -> DataFrame:
    """Entities and statements per class named by the type predicate."""
    return (statements.where((F.col("predicate") == type_predicate)
                             & (F.col("object_kind") == T.IRI))
            .groupBy(F.col("object").alias("class"))
            .agg(F.countDistinct("subject").alias("n_entities"),
                 F.count(F.lit(1)).alias("n_statements")))


def top_subjects(statements: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subjects with the most statements (ties by subject).

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so nothing unbounded reaches one task.
    """
    counts = (statements.where(F.col("subject").isNotNull()).groupBy("subject")
              .agg(F.count(F.lit(1)).alias("n_statements")))
    top = counts.orderBy(F.col("n_statements").desc(), F.col("subject").asc()).limit(k)
    w = Window.orderBy(F.col("n_statements").desc(), F.col("subject").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "subject", "n_statements")


def blank_node_report(raw: DataFrame) -> DataFrame:
    """Lines whose subject or object is a blank node, and distinct such nodes."""
    sub = (raw.where(T.is_blank_node("subject_raw"))
           .agg(F.count(F.lit(1)).alias("n_lines"),
                F.countDistinct("subject_raw").alias("n_distinct"))
           .select(F.lit("subject").alias("role"), "n_lines", "n_distinct"))
    obj = (raw.where(T.is_blank_node("object_raw"))
           .agg(F.count(F.lit(1)).alias("n_lines"),
                F.countDistinct("object_raw").alias("n_distinct"))
           .select(F.lit("object").alias("role"), "n_lines", "n_distinct"))
    return sub.unionByName(obj)


def normalized_literals(statements: DataFrame) -> DataFrame:
    """Literal values with ASCII punctuation replaced by spaces."""
    lits = statements.where((F.col("object_kind") == T.LITERAL) & F.col("predicate").isNotNull())
    return lits.select("line_id", T.replace_punctuation("object").alias("text"))


def iri_labels(statements: DataFrame) -> DataFrame:
    """Readable label of every distinct subject and IRI object."""
    subs = statements.where(F.col("subject").isNotNull()).select(F.col("subject").alias("iri"))
    objs = statements.where(F.col("object_kind") == T.IRI).select(F.col("object").alias("iri"))
    iris = subs.unionByName(objs).distinct()
    return iris.select("iri", T.iri_label("iri").alias("label"))


def graph_statement_counts(quads_typed: DataFrame) -> DataFrame:
    """Statements and distinct subjects per named graph of well-formed quads."""
    return (quads_typed.groupBy(F.col("graph_iri").alias("graph"))
            .agg(F.count(F.lit(1)).alias("n_statements"),
                 F.countDistinct("subject").alias("n_subjects")))


def file_line_audit(files: DataFrame, triple_lines: DataFrame, quad_lines: DataFrame) -> DataFrame:
    """Per dump file: lines, malformed lines and distinct subjects.

    Both dumps are profiled in one aggregate each; the file table (one row per
    file, small) is the preserved side of the final join.
    """
    def profile(lines: DataFrame, fmt: str) -> DataFrame:
        reason = S.malformed_reason(F.col("line"), fmt)
        subj = F.when(reason.isNull(), S.first_field_subject(F.col("line")))
        return (lines.select("file_name", reason.alias("reason"), subj.alias("subject"))
                .groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count("reason").alias("n_malformed"),
                     F.countDistinct("subject").alias("n_subjects"))
                .withColumn("format", F.lit(fmt)))

    prof = profile(triple_lines, S.TRIPLES).unionByName(profile(quad_lines, S.QUADS))
    out = files.select("file_name", "format", "dataset").join(prof, ["file_name", "format"], "left")
    return out.select("file_name", "format", "dataset",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_lines", "n_malformed", "n_subjects")])


def class_property_coverage(statements: DataFrame, type_predicate: str = TYPE_PREDICATE) -> DataFrame:
    """Which predicates describe the entities of each class, and how completely.

    ``share`` is the part of the class's entities that have the predicate, and
    ``n_values`` counts distinct pairs of entity and value. Facts are cut down to
    one row per entity and predicate before they meet the entity's classes.
    """
    s = filters.keep_complete(statements)
    facts = (s.select("subject", "predicate", "object").distinct()
             .groupBy("subject", "predicate").agg(F.count(F.lit(1)).alias("n")))
    members = (s.where((F.col("predicate") == type_predicate) & (F.col("object_kind") == T.IRI))
               .select("subject", F.col("object").alias("class")).distinct())
    sizes = members.groupBy("class").agg(F.count(F.lit(1)).alias("size"))
    return (members.join(facts, "subject").groupBy("class", "predicate")
            .agg(F.count(F.lit(1)).alias("n_entities"), F.sum("n").alias("n_values"))
            .join(sizes, "class")
            .select("class", "predicate", "n_entities",
                    (F.col("n_entities") / F.col("size")).alias("share"), "n_values"))
