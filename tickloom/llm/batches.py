"""Groups of bounded size, so that tasks hold little and still work in bulk."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")
ARROW_ROWS = 1_000


def move_few_texts_at_once(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``ARROW_ROWS`` rows. Its default of
    10,000 suits numbers; that many whole texts fill the memory of both the
    executor and its Python workers. A smaller setting stays as it is."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ARROW_ROWS:
        spark.conf.set(key, ARROW_ROWS)


def in_groups(values: Iterable[T], limit: int, size: Callable[[T], int] = len) -> Iterator[list[T]]:
    """Runs of values that together just exceed ``limit``."""
    group, total = [], 0
    for value in values:
        group.append(value)
        total += size(value)
        if total > limit:
            yield group
            group, total = [], 0
    if group:
        yield group
