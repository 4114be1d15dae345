"""Global row positions without funnelling rows through one task.

``with_rank`` numbers rows 1..n in a total order. The frame is range-partitioned
and sorted in parallel; each row gets its position inside its partition, and a
per-partition row count (one row per partition, so its size is bounded by the
partition count) gives each partition's starting offset.

The sorted frame is checkpointed once, so the counts and the rows come from
the same partitions even if adaptive execution would coalesce two separate
reads of the sort's shuffle differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import ensure_checkpoint_dir


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``bigint`` position column in the given total order."""
    ensure_checkpoint_dir(df.sparkSession)
    s = (df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                   F.monotonically_increasing_id().alias("_mono"))
         .checkpoint(eager=True))
    per_part = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first",
                              F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # one row per partition of the sort, so the broadcast is bounded by the
    # partition count, not by the data
    out = s.join(F.broadcast(offsets), "_part")
    pos = F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1
    return out.select(*[F.col(c) for c in df.columns], pos.cast("bigint").alias(name))
