"""Both ends of each bar series, and the trading days that it lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import series_window


def head_tail(bars: DataFrame, n: int = 15) -> DataFrame:
    """The first and last ``n`` bars of each symbol, as (symbol, side, position,
    bar...). Position 1 is the earliest bar of the head and the latest of the
    tail; a short series gives all of its bars on both sides."""
    values = [c for c in bars.columns if c != "symbol"]
    placed = bars.withColumns({
        "_first": F.row_number().over(series_window("symbol", "bar_date")),
        "_rows": F.count(F.lit(1)).over(Window.partitionBy("symbol")).cast("int")})
    sides = F.array(F.struct(F.lit("head").alias("side"), F.col("_first").alias("position")),
                    F.struct(F.lit("tail").alias("side"), (F.col("_rows") - F.col("_first") + 1).alias("position")))
    return (placed.where((F.col("_first") <= n) | (F.col("_rows") - F.col("_first") < n))
            .select("symbol", F.inline(sides), *values).where(F.col("position") <= n)
            .select("symbol", "side", "position", *values))


def trading_calendar(core_bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each date from ``start`` to ``end``: whether a core symbol traded on it,
    how many trading days are before it, and the nearest ones around it."""
    days = core_bars.agg(F.array_sort(F.collect_set("bar_date")).alias("days"))
    earlier, later = F.filter("days", lambda d: d < F.col("bar_date")), F.filter("days", lambda d: d > F.col("bar_date"))
    return (days.select("days", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("bar_date"))
            .select("bar_date", F.array_contains("days", F.col("bar_date")).alias("traded"),
                    F.size(earlier).alias("before"), F.get(earlier, F.size(earlier) - 1).alias("last_day"),
                    F.get(later, F.lit(0)).alias("next_day")))


def refetch_ranges(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of trading days inside a symbol's history on which it has no bar, as
    (symbol, range_start, range_end, missing_days); range_end is exclusive.

    ``calendar`` has one row for each date of the range (see
    ``trading_calendar``), so it is small however many symbols there are. Bars
    on days without trading neither fill nor break a run.
    """
    w = series_window("symbol", "bar_date")
    known = bars.select("symbol", "bar_date").join(F.broadcast(calendar), "bar_date")
    ends = known.withColumn("_end", F.lag("bar_date").over(w).isNull() | F.lead("bar_date").over(w).isNull())
    # What lies between two neighbouring stops is one run.
    stops = ends.where(F.col("traded") | F.col("_end"))
    passed = F.col("before") + F.col("traded").cast("int")
    runs = stops.select("symbol", F.lag("next_day").over(w).alias("range_start"),
                        F.date_add("last_day", 1).alias("range_end"),
                        (F.col("before") - F.lag(passed).over(w)).cast("long").alias("missing_days"))
    return runs.where(F.col("missing_days") > 0)
