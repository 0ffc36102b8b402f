"""Running totals over all rows of a table in one global order.

The rows are dealt to sorted ranges, each task adds up its own range, and only
one sum for each range passes through the driver. No task sees more than a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage


def in_ranges(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows``, a written table, in sorted ranges: partition after partition in
    ``order``. Rows that tie are told apart by where they were written, so a
    common key can fill many ranges."""
    placed = rows.withColumn("_row", F.monotonically_increasing_id())
    return placed.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")


def starts(sums: DataFrame) -> DataFrame:
    """(part, first): the total of all parts before, from one (part, total) row for each range."""
    found = sorted((r.part, r.total) for r in sums.collect())
    first = np.cumsum([0, *[total for _, total in found]]).tolist()
    return sums.sparkSession.createDataFrame([(part, first[i]) for i, (part, _) in enumerate(found)], "part int, first long")


def running_total(rows: DataFrame, name: str, weight: str, *order: Column | str) -> DataFrame:
    """``rows``, a written table, with ``name``: the sum of the long column
    ``weight`` over all rows that come before in ``order``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = total + np.cumsum(batch.column(weight).to_numpy(zero_copy_only=False))
            before = np.concatenate([[total], sums])[:-1]
            total = int(sums[-1]) if len(sums) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(before), part, np.int32)), pa.array(before.astype(np.int64))],
                [*batch.schema.names, "part", "before"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    summed = cut_lineage(in_ranges(rows, *order).mapInArrow(add_up, f"{kinds}, part int, before long"))
    first = starts(summed.groupBy("part").agg(F.sum(weight).alias("total")))
    return summed.join(F.broadcast(first), "part").select(*rows.columns, (F.col("first") + F.col("before")).alias(name))
