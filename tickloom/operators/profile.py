"""Column profiles of a panel: missing values, summaries, extremes, shapes.

Summaries run over the whole table, so they are written as aggregates with
map-side partial combine. Exact quartiles of a whole column cannot come from
one in-memory group at scale; ``exact_quantiles`` finds them from a
range-partitioned sort instead (see its docstring). ``approx_quantiles`` is
the one-pass sketch for very large panels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import names
from tickloom.session import cut_lineage

INF = float("inf")
QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, columns, ids=(), name="column_name", value="value") -> DataFrame:
    """Unpivot numeric columns into (ids..., column_name, value) as doubles."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def null_profile(bars: DataFrame, columns=names.BAR_COLUMNS) -> DataFrame:
    """Missing count of each column, only for columns that have some."""
    counts = bars.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "missing")
            .where(F.col("missing") > 0))


def null_map(bars: DataFrame, columns=names.BAR_COLUMNS) -> DataFrame:
    """Missing counts per (symbol, month_end, column), only where above 0.

    Counts are aggregated per (symbol, month) first, so the unpivot works on
    one row per symbol-month instead of one per bar.
    """
    counts = (bars.groupBy("symbol", F.last_day("bar_date").alias("month_end"))
              .agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]))
    return (counts.unpivot(["symbol", "month_end"], list(columns), "column_name", "missing")
            .where(F.col("missing") > 0))


def column_moments(long: DataFrame) -> DataFrame:
    """count, mean, sample std, min and max per column_name, nulls skipped."""
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name")
            .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"),
                 F.min("value").alias("min"), F.max("value").alias("max")))


def exact_quantiles(long: DataFrame, qs=QUARTILES) -> dict:
    """Exact linear-interpolated quantiles per column_name of a long table.

    The q quantile of sorted x1..xn sits at position 1 + q(n - 1). Values are
    sorted by a range-partitioned global sort, which spreads even a single
    column over many tasks; the sorted copy is written to the checkpoint
    folder so that its partitioning is fixed. The number of values of each
    column in each sorted partition (a table of columns x partitions) gives
    every partition's starting rank, and only the few rows at the wanted
    ranks are then read back. Returns {column_name: {q: value}}.
    """
    values = long.where(F.col("value").isNotNull()).select("column_name", "value")
    ranked = (values.orderBy("column_name", "value")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id()))
    ranked = cut_lineage(ranked)
    parts = (ranked.groupBy("column_name", "_part")
             .agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first_id"))
             .collect())
    by_col: dict = {}
    for r in parts:
        by_col.setdefault(r.column_name, []).append((r._part, r.n, r.first_id))
    wanted = []   # (column_name, _id) of the rows to fetch
    plan = {}     # column_name -> {q: (rank_lo, rank_hi, frac)}
    locate = {}   # (column_name, rank) -> _id
    for col, ps in by_col.items():
        ps.sort()
        n = sum(p[1] for p in ps)
        plan[col] = {}
        ranks = set()
        for q in qs:
            pos = q * (n - 1)
            lo = int(math.floor(pos))
            hi = min(lo + 1, n - 1)
            plan[col][q] = (lo, hi, pos - lo)
            ranks.update((lo, hi))
        start = 0
        for _, count, first_id in ps:
            for rk in ranks:
                if start <= rk < start + count:
                    locate[(col, rk)] = first_id + (rk - start)
                    wanted.append((col, first_id + (rk - start)))
            start += count
    if not wanted:
        return {}
    keys = long.sparkSession.createDataFrame(wanted, "column_name string, _id long")
    picked = {(r.column_name, r._id): r.value
              for r in ranked.join(F.broadcast(keys), ["column_name", "_id"]).collect()}
    out = {}
    for col, qmap in plan.items():
        out[col] = {}
        for q, (lo, hi, frac) in qmap.items():
            a = picked[(col, locate[(col, lo)])]
            b = picked[(col, locate[(col, hi)])]
            out[col][q] = a + (b - a) * frac
    return out


def approx_quantiles(long: DataFrame, qs=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles per column_name (rank error 1/accuracy)."""
    return (long.where(F.col("value").isNotNull()).groupBy("column_name")
            .agg(F.percentile_approx("value", list(qs), accuracy).alias("_q")))


SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_columns(bars: DataFrame, columns=names.BAR_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column."""
    long = to_long(bars, columns)
    quant = exact_quantiles(long)
    spark = bars.sparkSession
    qrows = [(c, quant[c][0.25], quant[c][0.5], quant[c][0.75]) for c in quant]
    qdf = spark.createDataFrame(qrows, "column_name string, p25 double, p50 double, p75 double")
    return (column_moments(long).join(F.broadcast(qdf), "column_name", "left")
            .select(*SUMMARY_COLUMNS))


def describe_approx(bars: DataFrame, columns=names.BAR_COLUMNS,
                    accuracy: int = 10000) -> DataFrame:
    """describe_columns with sketch quartiles, all in one aggregate pass."""
    long = to_long(bars, columns).where(F.col("value").isNotNull())
    stats = (long.groupBy("column_name")
             .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"),
                  F.min("value").alias("min"), F.max("value").alias("max"),
                  F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")))
    return stats.select("column_name", "count", "mean", "std", "min",
                        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                        F.col("_q")[2].alias("p75"), "max")


def large_value_report(table: DataFrame, columns=names.NUMERIC_COLUMNS,
                       threshold: float = 1e9) -> DataFrame:
    """Cells above ``threshold`` (or +inf), one row per symbol, date and column."""
    long = to_long(table, columns, ids=("symbol", "bar_date"))
    v = F.col("value")
    return long.where(~F.isnan(v) & (v > threshold))


def global_extrema(table: DataFrame, columns=names.NUMERIC_COLUMNS) -> DataFrame:
    """Largest and smallest non-null value over all numeric columns; one row."""
    def clean(c):
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)
    per = table.agg(*[F.max(clean(c)).alias(f"mx{i}") for i, c in enumerate(columns)],
                    *[F.min(clean(c)).alias(f"mn{i}") for i, c in enumerate(columns)])
    return per.select(
        F.greatest(*[F.col(f"mx{i}") for i in range(len(columns))]).alias("max_value"),
        F.least(*[F.col(f"mn{i}") for i in range(len(columns))]).alias("min_value"))


def symbol_counts(bars: DataFrame) -> DataFrame:
    """Bars per symbol with first and last dates."""
    return bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"),
                                      F.min("bar_date").alias("first_date"),
                                      F.max("bar_date").alias("last_date"))
