"""Incremental landing: upserts, reruns, resumes, streaming restarts and the
incremental indicator refresh, each against a full rebuild."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import frame_problems
from tickloom.plans import queries
from tickloom.plans.tables import Landing
from tickloom.sources import bars as bars_src
from tickloom.streaming import landing as streaming

CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split(raw):
    at = F.lit(CUTOFF)
    return raw.where(F.col("fetched_at") < at), raw.where(F.col("fetched_at") >= at)


def same(a, b):
    return frame_problems(a.toPandas(), b.toPandas()) == []


def test_stream_in_batches_with_restart(spark, small_folder):
    raw = Landing(spark, small_folder).price_bars()
    feed = scratch()
    # The landed rows, cut into files by fetch time, arrive one file per batch.
    cut = F.date_format(F.col("fetched_at"), "yyyyMMdd")
    (raw.withColumn("_day", cut).repartition("_day").write
     .partitionBy("_day").parquet(f"{feed}/by_day"))
    days = sorted(r._day for r in raw.select(cut.alias("_day")).distinct().collect())
    src = f"{feed}/files"
    half = len(days) // 2
    for d in days[:half]:
        spark.read.parquet(f"{feed}/by_day/_day={d}").write.mode("append").parquet(src)
    root = scratch()
    table = f"{root}/clean"
    q = streaming.start_landing(spark, src, table, root, files_per_batch=1)
    q.awaitTermination()
    # Restart from the checkpoint after more files land.
    for d in days[half:]:
        spark.read.parquet(f"{feed}/by_day/_day={d}").write.mode("append").parquet(src)
    out = streaming.land_stream(spark, src, table, root, files_per_batch=1)
    assert same(out, bars_src.land_bars(raw))
    # A further restart with nothing new changes nothing.
    out2 = streaming.land_stream(spark, src, table, root, files_per_batch=1)
    assert same(out2, bars_src.land_bars(raw))
    assert (streaming.quarantine(spark, root).count()
            == bars_src.quarantined_bars(raw).count())
