"""Near-duplicate literal values by MinHash locality-sensitive hashing.

Values with at least ``min_words`` space-separated words are reduced to their
set of lowercased word ``n``-grams (shingles), each hashed with ``xxhash64``
over its ``n`` words. Each
value gets ``bands * rows`` MinHash values computed with array functions; equal
band hashes make two values a candidate pair (an equi-join on ``(band,
bucket)``), and every candidate pair is verified with its exact Jaccard
similarity, so no pair below ``min_similarity`` is reported.

With 10 bands of 5 rows a pair of similarity 0.9 becomes a candidate with
probability ``1 - (1 - 0.9**5)**10 > 0.999``. Values with identical shingle sets
are first grouped by a hash of the set, and LSH runs on one representative per
set, so exact repeats do not multiply the candidate work; they are expanded to
pairs only at the end, where every pair is part of the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.functions import terms as T


def words_of(text):
    """Non-empty space-separated words."""
    return F.filter(F.split(text, " "), lambda w: w != "")


def shingle_hashes(words: str, n: int = 5):
    """Sorted distinct hashes of the word ``n``-grams of an array column.

    ``words`` names a column, so the lambda reads the array once per row
    instead of recomputing it for every position.
    """
    w = F.col(words)
    idx = F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0)))
    grams = F.transform(idx, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))
    return F.array_sort(F.array_distinct(grams))


def near_duplicate_literals(statements: DataFrame, min_words: int = 50, n: int = 5,
                            bands: int = 10, rows: int = 5,
                            min_similarity: float = 0.7) -> DataFrame:
    lits = (statements.where(F.col("object_kind") == T.LITERAL)
            .select("line_id", words_of(F.lower(F.col("object"))).alias("words"))
            .where(F.size("words") >= min_words))
    sh = lits.select("line_id", shingle_hashes("words", n).alias("sh"))
    sh = sh.withColumn("set_id", F.xxhash64(F.col("sh")))
    # one representative per distinct shingle set
    reps = sh.groupBy("set_id").agg(F.first("sh").alias("sh"))
    # MinHash as one aggregate of min(hash_i(shingle)) over the exploded shingles;
    # the frame is already partitioned by set_id, so this adds no exchange
    mins = [F.min(F.xxhash64(F.col("h"), F.lit(i))).alias(f"m{i}") for i in range(bands * rows)]
    mh = (reps.select("set_id", F.explode("sh").alias("h")).groupBy("set_id").agg(*mins)
          .select("set_id", F.array(*[f"m{i}" for i in range(bands * rows)]).alias("mh")))
    band_rows = mh.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("mh"), b * rows + 1, rows)))).alias("band", "bucket"))
    a = band_rows.select(F.col("set_id").alias("a"), "band", "bucket")
    b = band_rows.select(F.col("set_id").alias("b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = reps.select(F.col("set_id").alias("a"), F.col("sh").alias("sa"))
    sb = reps.select(F.col("set_id").alias("b"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size(F.array_union("sa", "sb"))
    sim = (cand.join(sa, "a").join(sb, "b")
           .select("a", "b", F.when(union > 0, inter / union).otherwise(F.lit(1.0)).alias("similarity"))
           .where(F.col("similarity") >= min_similarity))
    # pairs of sets back to pairs of values, plus exact repeats within a set
    members = sh.select("line_id", "set_id")
    set_pairs = (sim.join(members.withColumnRenamed("set_id", "a").withColumnRenamed("line_id", "x"), "a")
                 .join(members.withColumnRenamed("set_id", "b").withColumnRenamed("line_id", "y"), "b")
                 .select(F.least("x", "y").alias("line_id_a"), F.greatest("x", "y").alias("line_id_b"),
                         "similarity"))
    same = (members.withColumnRenamed("line_id", "x")
            .join(members.withColumnRenamed("line_id", "y"), "set_id")
            .where(F.col("x") < F.col("y"))
            .select(F.col("x").alias("line_id_a"), F.col("y").alias("line_id_b"),
                    F.lit(1.0).alias("similarity")))
    return set_pairs.unionByName(same)
