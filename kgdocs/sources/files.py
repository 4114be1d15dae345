"""Read N-Triples / N-Quads dump files into a ``lines`` table.

``spark.read.text`` splits each file on the executors; gzip and bzip2 are
decompressed by the Hadoop codecs (bzip2 stays splittable). Invalid UTF-8 is
replaced by U+FFFD so that later string functions see valid text.

The ``line_id`` of a file line is a struct ``(file, block, seq)`` taken right at
the scan: it is unique and orders lines by file, then by position inside the
file, without a global numbering pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Scan dump files (paths, directories or globs) into ``(line_id, file_name, line)``."""
    if isinstance(paths, str):
        paths = [paths]
    paths = [p for p in paths]
    if not paths:
        raise ValueError("no input paths")
    df = spark.read.text(paths)
    return df.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
        ).alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
