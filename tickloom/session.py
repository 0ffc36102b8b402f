"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate or result tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). When a session has no
checkpoint folder, the warehouse folder (``spark.sql.warehouse.dir``, shared
by every executor of a cluster) holds a ``tickloom-work`` folder instead.
The library reads these settings and never changes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_root(spark: SparkSession) -> str:
    base = checkpoint_dir(spark)
    if base:
        return base.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tickloom-work"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared work folder for one job run."""
    return f"{work_root(spark)}/tickloom-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df to the shared work folder and read it back, so that later
    stages replay nothing of it after a lost executor. The planner then knows
    the table by the size of its files; a checkpoint would keep the estimate of
    the plan before it, and such estimates multiply from join to join."""
    path = work_dir(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class RoundTables:
    """The written tables of a loop in which each round reads only the one
    before. Older rounds are removed, so a long loop holds two tables at most."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.written = spark, work_dir(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{self.written}")
        table = self.spark.read.parquet(f"{self.folder}/{self.written}")
        if self.written >= 2:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.written - 2}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.written += 1
        return table
