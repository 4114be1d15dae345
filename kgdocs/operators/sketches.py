"""Estimates and samples that stay cheap on a full dump.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), one register
  array per task merged in the shuffle;
* the predicate top list counts exactly with a partial hash aggregate (the
  predicate vocabulary is tiny next to the statements) and keeps the top rows
  with a per-task top-k;
* the entity sample decides per subject with a seeded hash, *before* the
  entity grouping, so only the sampled statements are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 30


def approx_distinct_subjects(statements: DataFrame, rsd: float = 0.01) -> DataFrame:
    return statements.agg(F.approx_count_distinct("subject", rsd).cast("bigint").alias("n_subjects"))


def approx_top_predicates(statements: DataFrame, k: int = 20) -> DataFrame:
    counts = (statements.where(F.col("predicate").isNotNull()).groupBy("predicate")
              .agg(F.count(F.lit(1)).alias("est_count")))
    return counts.orderBy(F.col("est_count").desc(), F.col("predicate")).limit(k)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 17) -> DataFrame:
    """Keep rows whose ``key`` falls in a seeded hash range of size ``fraction``.

    Every key is kept or dropped as a whole, independently of the others, with
    probability ``fraction``; the same seed always draws the same sample.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_HASH_BUCKETS))
    return df.where(bucket < F.lit(int(fraction * _HASH_BUCKETS)))
