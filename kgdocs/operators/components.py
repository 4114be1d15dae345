"""Connected components by randomized contraction.

Every round each node joins the neighbour (or itself) with the least hash under
that round's seed, and the edges are rewritten to the chosen nodes. A constant
share of the nodes disappears per round whatever the shape of the graph, so
long chains and huge stars both end after a logarithmic number of rounds. The
loop runs until no edge is left; it has no round limit that could cut it short.

Choosing the least hash is an aggregate with partial aggregation, and the
rewriting joins have one row per node on one side, so adaptive execution can
split the rows of a hub over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.config import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that occurs in an edge.

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats and self-loops allowed; rows with a null end are ignored. The
    component is the least node reachable, the node itself included.
    """
    a, b = edges.columns[:2]
    live = (edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
            .where(F.col("u").isNotNull() & F.col("v").isNotNull()))
    live = live.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    live = stored(live)
    chosen, seed = [], 0
    while not live.isEmpty():
        seed += 1
        both = live.unionByName(live.select(F.col("v").alias("u"), F.col("u").alias("v")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(seed), F.col(c)).alias("h"), F.col(c).alias("n"))
        step = stored(both.groupBy("u").agg(F.least(F.min(rank("v")), rank("u"))["n"].alias("to")))
        chosen.append(step)
        live = stored(live.join(step.select("u", F.col("to").alias("a")), "u")
                      .join(step.select(F.col("u").alias("v"), F.col("to").alias("b")), "v")
                      .where(F.col("a") != F.col("b"))
                      .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                      .distinct())
    if not chosen:
        return live.select(F.col("u").alias("node"), F.col("v").alias("component"))
    # Follow the choices back: the last round's targets are final, and each
    # earlier round's nodes take over what became of the node they joined.
    roots = chosen[-1].select(F.col("u").alias("node"), F.col("to").alias("root"))
    for step in reversed(chosen[:-1]):
        later = roots.select(F.col("node").alias("to"), "root")
        roots = (step.join(later, "to", "left")
                 .select(F.col("u").alias("node"), F.coalesce("root", "to").alias("root")))
    roots = stored(roots)
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")
