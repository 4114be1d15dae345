"""Suggestions of a search box: for every beginning of a name, the entities to offer.

The beginnings of all names are many times the names themselves, so they are made
where the names of an entity already lie together and are not shuffled. Each task
passes on at most ``TOP`` entities of a beginning, however many names share it. The
number of tasks follows the number of beginnings, so that none has to sort more of
them as the names grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import stored
from kgdocs.functions import terms as T
from kgdocs.operators.links import link_edges

TOP = 10
#: Bytes of beginnings, with their names and entities, that one task makes and sorts.
TASK_BYTES = 128 * 2 ** 20


def folded_name(name: Column) -> Column:
    """A name in lower case, with single spaces between its words.

    Capital sigma and dotted capital I are the letters whose lower case would depend
    on their surroundings or become two characters.
    """
    lower = F.lower(F.translate(name, "Σİ", "σi"))
    return F.trim(F.regexp_replace(lower, r"\p{IsWhite_Space}+", " "))


def name_completions(titled: DataFrame, top: int = TOP) -> DataFrame:
    """``(prefix, rank, entity, name, n_links)`` from statements with ``is_title``.

    Under each beginning of a name, the ``top`` entities that most others link to; equal
    ones in code point order. ``name`` is the entity's shortest name that begins so.
    A beginning may end in a space. Entities without a name are never offered.
    """
    names = (titled.where(F.col("subject").isNotNull() & F.col("is_title") & (F.col("object_kind") == T.LITERAL))
             .select(F.col("subject").alias("entity"), folded_name(F.col("object")).alias("name"))
             .where("name != ''").distinct())
    links = link_edges(titled)[1].groupBy(F.col("dst").alias("entity")).agg(F.count(F.lit(1)).alias("n_links"))
    names = stored(names.join(links, "entity", "left")
                   .select("entity", F.coalesce("n_links", F.lit(0)).alias("n_links"), "name"))
    n = F.length("name").cast("long")
    size = names.agg(F.sum(n * (100 + F.length("entity") + 2 * n))).first()[0] or 0
    # The grouping below finds the rows of an entity in one partition.
    found = (names.repartition(size // TASK_BYTES + 2, "entity")
             .select("entity", "n_links", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("n"))
             .groupBy("entity", "n_links", F.expr("substring(name, 1, n)").alias("prefix"))
             .agg(F.min(F.struct(F.length("name"), "name"))["name"].alias("name")))
    order = Window.partitionBy("prefix").orderBy(F.desc("n_links"), "entity")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("prefix", F.col("rank").cast("long").alias("rank"), "entity", "name", "n_links"))


def write_completions(completions: DataFrame, path: str) -> DataFrame:
    """Write the table to a new folder and return it. Rows lie sorted by ``prefix`` in each
    file, so looking one up skips all pages but those that can hold it."""
    completions.sortWithinPartitions("prefix", "rank").write.parquet(path)
    return completions.sparkSession.read.parquet(path)
