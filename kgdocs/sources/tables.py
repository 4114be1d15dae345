"""Load the dump tables of a knowledge base stored as Parquet.

A knowledge-base folder holds one Parquet table per name: ``triple_lines`` and
``quad_lines`` (one row per dump line), ``dump_files`` (one row per dump file),
``live_changes`` (the update feed), and the fixed ``lexicon`` and ``stop_words``
tables used by text analysis. Reads select only the columns a job uses, so the
scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def triple_lines(spark: SparkSession, base_dir: str, columns=("line_id", "line")) -> DataFrame:
    return read_table(spark, base_dir, "triple_lines", columns)


def quad_lines(spark: SparkSession, base_dir: str, columns=("line_id", "line")) -> DataFrame:
    return read_table(spark, base_dir, "quad_lines", columns)


def dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dump_files")


def live_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "live_changes",
                      ("change_id", "emitted_at", "action", "line"))


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon", ("word", "root"))


def stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stop_words", ("word",))
