"""Summaries of the link graph: groups of equal structure, link rules and dense cores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import RoundTable, ensure_checkpoint_dir, stored
from kgdocs.functions import terms as T
from kgdocs.operators.links import numbered_links

TYPE_PREDICATE = "http://schema.example/core#type"


def _hash(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def structure_groups(statements: DataFrame) -> DataFrame:
    """``(entity, group_id, n_members)``: entities whose links have the same structure.

    All entities start in one group. Each round gives an entity the set of its links'
    features, which name the groups of the linked entities, and regroups by these sets;
    groups only ever split. Once a round splits none, members cannot be told apart over
    any number of steps. A set is known by two hashes that are combined over its
    different features, so an entity with very many links is never collected.
    """
    ensure_checkpoint_dir(statements.sparkSession)
    named = statements.where(F.col("subject").isNotNull())
    entities = named.select(F.col("subject").alias("entity")).distinct().checkpoint()
    links = named.where(F.col("predicate").isNotNull() & (F.col("object_kind") == T.IRI)).select(
        F.col("subject").alias("entity"), "predicate", "object").distinct()
    is_type = F.col("predicate") == TYPE_PREDICATE
    inner = links.where(~is_type).join(entities.withColumnRenamed("entity", "object"), "object", "left_semi").checkpoint()
    # Classes and links out of the graph look the same in every round.
    outer = (links.where(~is_type).join(entities.withColumnRenamed("entity", "object"), "object", "left_anti")
             .select("entity", "predicate", F.lit(None).cast("string").alias("object"))
             .unionByName(links.where(is_type)).distinct())
    feature = lambda *c: [_hash(seed, *c).alias(name) for seed, name in ((1, "x"), (2, "y"))]
    combined = [F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")]
    fixed = outer.select("entity", *feature("predicate", F.coalesce("object", F.lit("")))).groupBy("entity").agg(*combined).checkpoint()

    groups, count = entities.select("entity", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")), 1
    while True:
        seen = (inner.join(groups.withColumnRenamed("entity", "object"), "object")
                .select("entity", "predicate", "a", "b").distinct()
                .select("entity", *feature("predicate", "a", "b")))
        now = seen.unionByName(fixed).groupBy("entity").agg(*combined)
        groups = (entities.join(now, "entity", "left")
                  .select("entity", F.coalesce("x", F.lit(0)).alias("a"), F.coalesce("y", F.lit(0)).alias("b")).checkpoint())
        n = groups.select("a", "b").distinct().count()
        if n <= count:
            break
        count = n
    names = groups.groupBy("a", "b").agg(F.min("entity").alias("group_id"), F.count(F.lit(1)).alias("n_members"))
    return groups.join(names, ["a", "b"]).select("entity", "group_id", "n_members")


def link_rules(statements: DataFrame) -> DataFrame:
    """``(p1, p2, p3, n_paths, n_closed, confidence)``: two links in a row that imply a third.

    Paths are counted without being listed: the links that enter a node times those that
    leave it, less those that lead back to their start. A closed path is a triangle. Each
    triangle is found once, from its corner with the fewest neighbours, so that not even
    a node linked with everything makes more pairs than the graph's size allows.
    """
    ensure_checkpoint_dir(statements.sparkSession)
    links = (statements.where(F.col("subject").isNotNull() & F.col("predicate").isNotNull()
                              & (F.col("object_kind") == T.IRI) & (F.col("subject") != F.col("object")))
             .select(F.col("subject").alias("s"), F.col("predicate").alias("p"), F.col("object").alias("o")).distinct().checkpoint())
    forward = F.col("s") < F.col("o")
    # One row for every two linked nodes, with the predicates of either direction.
    edges = links.groupBy(F.least("s", "o").alias("u"), F.greatest("s", "o").alias("v")).agg(
        F.collect_set(F.when(forward, F.col("p"))).alias("there"), F.collect_set(F.when(~forward, F.col("p"))).alias("back")).checkpoint()

    enter = links.groupBy(F.col("o").alias("y"), F.col("p").alias("p1")).agg(F.count(F.lit(1)).alias("n1"))
    leave = links.groupBy(F.col("s").alias("y"), F.col("p").alias("p2")).agg(F.count(F.lit(1)).alias("n2"))
    through = enter.join(leave, "y").groupBy("p1", "p2").agg(F.sum(F.col("n1") * F.col("n2")).alias("n"))
    both_ways = edges.where((F.size("there") > 0) & (F.size("back") > 0)).select(
        F.explode("there").alias("p"), "back").select("p", F.explode("back").alias("q"))
    returning = both_ways.select(F.col("p").alias("p1"), F.col("q").alias("p2")).unionByName(
        both_ways.select(F.col("q").alias("p1"), F.col("p").alias("p2")))
    paths = (through.unionByName(returning.groupBy("p1", "p2").agg((-F.count(F.lit(1))).alias("n")))
             .groupBy("p1", "p2").agg(F.sum("n").alias("n_paths")))

    degree = edges.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    at = lambda side: degree.select(F.col("node").alias(side), F.struct("n", "node").alias(f"{side}_"))
    ranked = edges.join(at("u"), "u").join(at("v"), "v")
    rising = F.col("u_") < F.col("v_")
    edge = ranked.select(F.least("u_", "v_").alias("low"), F.greatest("u_", "v_").alias("high"),
                         F.when(rising, F.col("there")).otherwise(F.col("back")).alias("up"),
                         F.when(rising, F.col("back")).otherwise(F.col("there")).alias("down")).checkpoint()
    one = lambda name, low, high: edge.select(F.col("low").alias(low), F.col("high").alias(high),
                                              F.col("up").alias(f"{name}_up"), F.col("down").alias(f"{name}_down"))
    triangles = one("uv", "u", "v").join(one("uw", "u", "w"), "u").where("v < w").join(one("vw", "v", "w"), ["v", "w"])
    turns = [("uv_up", "vw_up", "uw_up"), ("uw_up", "vw_down", "uv_up"), ("uv_down", "uw_up", "vw_up"),
             ("vw_up", "uw_down", "uv_down"), ("uw_down", "uv_up", "vw_down"), ("vw_down", "uv_down", "uw_down")]
    closed = triangles.select(F.explode(F.array(*[F.struct(*[F.col(c).alias(f"p{i}") for i, c in enumerate(t, 1)]) for t in turns])).alias("t"))
    for i in (1, 2, 3):
        closed = closed.withColumn(f"p{i}", F.explode(f"t.p{i}"))
    found = closed.groupBy("p1", "p2", "p3").agg(F.count(F.lit(1)).alias("n_closed"))
    return (found.join(paths, ["p1", "p2"])
            .select("p1", "p2", "p3", "n_paths", "n_closed", (F.col("n_closed") / F.col("n_paths")).alias("confidence")))


def link_cores(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, core)``: the greatest k for which the node is in the k-core.

    Every node starts with its number of neighbours and repeatedly takes the greatest h
    for which h neighbours have h or more, until nothing changes; that is its core
    number. After the first round, only neighbours of changed nodes are looked at. A
    hub's neighbours are counted by value, never collected. Values spread by one link a
    round, so long chains of nodes take as many rounds as half their length.
    """
    names, links = numbered_links(nodes, edges)
    pairs = links.select(F.col("src").alias("u"), F.col("dst").alias("v")).where("u != v")
    pairs = RoundTable(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).repartition("u").distinct(), "u")
    cores = RoundTable(pairs.rows.groupBy("u").agg(F.count(F.lit(1)).alias("core")).withColumn("changed", F.lit(True)), "u")
    falling, first = Window.partitionBy("v").orderBy(F.desc("core")), True
    while True:
        seen = pairs.rows.join(cores.rows, "u")
        if not first:
            touched = stored(seen.where("changed").select("v").distinct())
            seen = seen.join(touched, "v", "left_semi")
        levels = seen.groupBy("v", "core").agg(F.count(F.lit(1)).alias("n"))
        new = (levels.withColumn("so_far", F.sum("n").over(falling))
               .groupBy(F.col("v").alias("u")).agg(F.max(F.least("core", "so_far")).alias("new")))
        step = RoundTable(cores.rows.select("u", "core").join(new, "u", "left")
                          .select("u", F.coalesce("new", "core").alias("core"), F.coalesce(F.col("new") < F.col("core"), F.lit(False)).alias("changed")), "u")
        cores.drop()
        cores, first = step, False
        if cores.rows.where("changed").isEmpty():
            break
    pairs.drop()
    return (names.join(cores.rows.withColumnRenamed("u", "id"), "id", "left")
            .select("node", F.coalesce("core", F.lit(0)).cast("bigint").alias("core")))
