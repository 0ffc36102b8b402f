"""Continuous landing of bar responses with Structured Streaming.

The landed feed is read as a file stream with the declared schema. Each
micro-batch is upserted into the bucketed clean table by the same two-step
merge as a batch refresh, staged under the micro-batch's epoch id. A
restarted query replays an unfinished epoch with the same id and the same
rows, finds or rebuilds the same staging folder and applies it again, so no
row is lost or counted twice. Latest-wins is independent of arrival order,
so bars restated years after their date simply win when they arrive; no
watermark is needed because no state is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import bars as bars_src
from tickloom.sources import refresh


def as_stream_path(source: str) -> str:
    """A file stream reads a folder or a glob. A single landed file is read
    through a one-file glob on its own name, so new files beside it are not
    picked up by accident."""
    head, _, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and name and not any(ch in name for ch in "*?[{"):
        return f"{head}/[{name[0]}]{name[1:]}"
    return source


def start_landing(spark: SparkSession, source: str, table_path: str, work_root: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Start the landing stream; returns the StreamingQuery.

    ``work_root`` holds the checkpoint and the per-epoch staging folders
    (whose ``quarantine`` parts form the quarantine sink).
    """
    reader = spark.readStream.schema(bars_src.PRICE_BARS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(as_stream_path(source))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        refresh.merge_batch(session, table_path, batch, f"{work_root}/epochs/epoch-{epoch_id}")

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", f"{work_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def land_stream(spark: SparkSession, source: str, table_path: str, work_root: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the clean table."""
    query = start_landing(spark, source, table_path, work_root, files_per_batch)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return refresh.read_table(spark, table_path)


def quarantine(spark: SparkSession, work_root: str) -> DataFrame:
    """The quarantine sink: bad rows of every landed epoch."""
    return spark.read.parquet(f"{work_root}/epochs/epoch-*/quarantine")
