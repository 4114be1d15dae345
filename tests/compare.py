"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import functions as F

VIEW_TABLES = ("triple_lines", "quad_lines", "dump_files", "live_changes", "lexicon", "stop_words")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)


def diff(a: list[tuple], b: list[tuple], n: int = 3) -> str:
    sa, sb = sorted(a, key=repr), sorted(b, key=repr)
    only_a = [r for r in sa if r not in set(sb)][:n]
    only_b = [r for r in sb if r not in set(sa)][:n]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"


def counted(df):
    """An accumulator with the number of rows read from ``df`` so far, and ``df`` counting them."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def note(value):
        seen.add(1)
        return value
    return seen, df.withColumn("subject", F.udf(note, "string").asNondeterministic()("subject"))
