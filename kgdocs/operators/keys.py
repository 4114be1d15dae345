"""Keys of a class: the smallest sets of properties whose values identify an entity.

Sets grow level by level. A set that identifies every entity it covers is a key and
does not grow; neither does one that covers too few entities. Of the others, only
entities that still share all their values with another one are looked at again, so
each level works on what the last one could not tell apart. The rows of a level hold
four numbers, whatever the length of names and values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgdocs.config import stored
from kgdocs.functions import terms as T
from kgdocs.operators.structure import TYPE_PREDICATE


def _number() -> Column:
    """The number that stands for a set of properties of a class."""
    return F.xxhash64("class", "properties").alias("set")


def _values(x: tuple, y: tuple) -> list[Column]:
    """Two hashes for the values that entities share; together they stand for the values."""
    return [F.xxhash64(F.lit(1), *x).alias("x"), F.xxhash64(F.lit(2), *y).alias("y")]


def _still_shared(rows: DataFrame) -> DataFrame:
    """Rows ``(set, member, x, y)`` whose member has the same values as another one."""
    rows = stored(rows)
    groups = rows.groupBy("set", "x", "y").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return stored(rows.join(groups, ["set", "x", "y"], "left_semi"))


def class_keys(statements: DataFrame, coverage: int = 10) -> DataFrame:
    """``(class, properties, n_covered)``: the smallest keys of each class.

    A set covers the entities that have all its properties, and has to cover at least
    ``coverage`` percent of the class. It is a key if no two of its entities share a value
    under every property. Entities belong to every class that they name.
    """
    is_type = F.col("predicate") == TYPE_PREDICATE
    s = stored(statements.select("subject", "predicate", "object", "object_kind")
               .where(F.col("subject").isNotNull() & F.col("predicate").isNotNull())
               .select(F.col("subject").alias("entity"), F.when(~is_type, F.col("predicate")).alias("property"),
                       F.when(is_type & (F.col("object_kind") == T.IRI), F.col("object")).alias("class"),
                       (F.col("object") != "").alias("filled"), *_values(("object",), ("object",))))
    s = s.where("filled")
    # A member is an entity in one of its classes.
    members = stored(s.where("class is not null").select("class", "entity").distinct()
                     .withColumn("member", F.monotonically_increasing_id()))
    sizes = members.groupBy("class").agg(F.count(F.lit(1)).alias("size"))
    facts = s.where("property is not null").select("entity", "property", "x", "y").distinct()
    single = stored(members.join(facts, "entity").select("class", "member", F.array("property").alias("properties"), "x", "y"))
    wide = (single.select("class", "properties", "member").distinct().groupBy("class", "properties")
            .agg(F.count(F.lit(1)).alias("n_covered")).join(sizes, "class")
            .where(100 * F.col("n_covered") >= coverage * F.col("size")))
    sets = stored(wide.select(_number(), "class", "properties", "n_covered"))
    single = single.join(sets.drop("n_covered"), ["class", "properties"])
    # How many members have exactly these of the properties: what coverage is summed from.
    kinds = stored(single.groupBy("class", "member").agg(F.array_sort(F.flatten(F.collect_set("properties"))).alias("has"))
                   .groupBy("class", "has").agg(F.count(F.lit(1)).alias("n")).join(sizes, "class"))

    def covered(some: DataFrame) -> DataFrame:
        held = F.size(F.array_except("properties", "has")) == 0
        return stored(some.join(kinds, "class").where(held).groupBy("class", "properties", "size")
                      .agg(F.sum("n").alias("n_covered")).where(100 * F.col("n_covered") >= coverage * F.col("size"))
                      .select(_number(), "class", "properties", "n_covered"))

    shared = _still_shared(single.select("set", "member", "x", "y"))
    first = shared.select("member", F.col("set").alias("next"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    first_open, found = None, []
    while True:
        unclear = stored(shared.select("set").distinct())
        found.append(sets.join(unclear, "set", "left_anti").select("class", "properties", "n_covered"))
        open_sets = stored(sets.join(unclear, "set", "left_semi").select("set", "class", "properties"))
        if first_open is None:
            first_open = open_sets.select("class", F.col("set").alias("next"), F.col("properties")[0].alias("last"))
        grown = open_sets.join(first_open, "class").where(F.col("last") > F.element_at("properties", -1))
        grown = grown.select("class", "set", "next", F.array_append("properties", F.col("last")).alias("grown"))
        # Every part with one property less has to be open too, or the set holds a key.
        parts = grown.select("class", "grown", F.explode("grown").alias("without"))
        parts = parts.select("class", "grown", F.array_remove("grown", F.col("without")).alias("properties"))
        whole = (parts.join(open_sets, ["class", "properties"]).groupBy("class", "grown").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") == F.size("grown")).select("class", F.col("grown").alias("properties")))
        sets = covered(whole)
        if sets.isEmpty():
            break
        grown = grown.join(sets.select(F.col("set").alias("to"), "class", F.col("properties").alias("grown")),
                           ["class", "grown"]).select("set", "next", "to")
        shared = _still_shared(shared.join(grown, "set").join(first, ["member", "next"])
                               .select(F.col("to").alias("set"), "member", *_values(("x", "x2"), ("y", "y2"))))
    return reduce(DataFrame.unionByName, found)
