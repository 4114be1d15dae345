"""Session and checkpoint helpers shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "kgdocs", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC timestamps.

    Scan splits and post-shuffle partitions both aim at 128 MB, so a task's
    input fits executor memory at any scale: set ``shuffle_partitions`` high
    for large dumps (about input size / 128 MB) and adaptive execution merges
    the partitions that turn out small, and splits skewed join partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable without moving a folder that is set.

    ``spark.checkpoint.dir`` wins, then the context's own folder. Where neither
    is set, checkpoints go below the warehouse, which a cluster's machines share.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = (spark.conf.get("spark.checkpoint.dir", None)
                or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
        sc.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state (see above)."""
    ensure_checkpoint_dir(spark)
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for a job's state or staging output."""
    return os.path.join(checkpoint_root(spark), "kgdocs", *parts)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the session's shared checkpoint folder and read
    back: like a checkpoint, but compressed and of known size. The files stay.

    A checkpoint keeps the size that its plan was estimated to return, and a join
    multiplies the estimates of its sides. Loops that join their own results need the
    known size, as the estimates would outgrow the memory of the driver.
    """
    path = job_folder(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class RoundTable:
    """A table that lives for some rounds of a loop, its ``rows`` bucketed by ``key`` if given.

    Joins and groupings by the key find the rows in place and need not shuffle them. Give
    it rows that are partitioned by the key, or every task writes a file for each bucket.
    """

    def __init__(self, df: DataFrame, key: str | None = None):
        self._spark, self._name = df.sparkSession, f"kgdocs_round_{uuid.uuid4().hex}"
        writer = df.write.format("parquet")
        if key:
            writer = writer.bucketBy(int(self._spark.conf.get("spark.sql.shuffle.partitions")), key)
        writer.saveAsTable(self._name)
        self.rows = self._spark.table(self._name)

    def drop(self) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")
