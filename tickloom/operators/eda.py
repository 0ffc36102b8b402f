"""Exploratory statistics per symbol: correlations, trend lines, return
distributions and monthly series.

Everything is keyed by symbol (or symbol and month) and built from window
functions and grouped aggregates that share the symbol partitioning, so a
report over thousands of symbols is a handful of shuffles. The kernel density
splits each symbol's values into chunks so that no single task evaluates a
whole symbol's grid.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.functions.columns import day_ordinal, running, series_window
from tickloom.functions.stats import t_p_value


# Correlations ----------------------------------------------------------------------

PAIR_MOMENTS = T.StructType([
    T.StructField("_key", T.StringType()), T.StructField("col_a", T.StringType()),
    T.StructField("col_b", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mx", T.DoubleType()), T.StructField("my", T.DoubleType()),
    T.StructField("m2x", T.DoubleType()), T.StructField("m2y", T.DoubleType()),
    T.StructField("cxy", T.DoubleType()), T.StructField("lox", T.DoubleType()),
    T.StructField("hix", T.DoubleType()), T.StructField("loy", T.DoubleType()),
    T.StructField("hiy", T.DoubleType()),
])


def pair_moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Centred moments of every column pair (i, j) of ``x`` over the rows where
    neither is NaN, each as a square matrix: the entry of a field that ends in
    x belongs to column i, of one that ends in y to column j."""
    present = ~np.isnan(x)
    # Medians as origin: sums stay accurate beside a few extreme values.
    origin = np.array([np.median(c[m]) if m.any() else 0.0 for c, m in zip(x.T, present.T)])
    z, ok = np.where(present, x - origin, 0.0), present.astype(float)
    n = ok.T @ ok
    rows = np.maximum(n, 1)
    mean = z.T @ ok / rows
    spread = np.maximum((z * z).T @ ok - n * mean ** 2, 0.0)
    low, high = np.empty_like(n), np.empty_like(n)
    # Columns that miss the same rows share their partners' extremes.
    patterns, which = np.unique(present, axis=1, return_inverse=True)
    for k, rows_of in enumerate(patterns.T):
        both = present[rows_of]
        at = np.flatnonzero(which.ravel() == k)
        low[:, at] = np.where(both, x[rows_of], np.inf).min(0, initial=np.inf)[:, None]
        high[:, at] = np.where(both, x[rows_of], -np.inf).max(0, initial=-np.inf)[:, None]
    at_mean = np.where(n > 0, mean + origin[:, None], 0.0)
    return {"n": n.astype(np.int64), "mx": at_mean, "my": at_mean.T, "m2x": spread, "m2y": spread.T,
            "cxy": z.T @ z - n * mean * mean.T, "lox": low, "hix": high, "loy": low.T, "hiy": high.T}


def _batch_moments(cols):
    """Arrow task: the moments of each key in each batch; Spark merges them.
    Pairs without common rows are kept, so that they are reported as NULL."""
    i, j = np.triu_indices(len(cols))
    a, b = np.array(cols, dtype=object)[i], np.array(cols, dtype=object)[j]

    def run(batches):
        for pdf in batches:
            for key, g in pdf.groupby("_key", sort=False, dropna=False):
                found = pair_moments(g[cols].to_numpy(dtype=float))
                yield pd.DataFrame({"_key": key, "col_a": a, "col_b": b} | {k: m[i, j] for k, m in found.items()})

    return run


def correlation_long(df: DataFrame, columns, key: str | None = None) -> DataFrame:
    """Pearson r of every ordered column pair, diagonal included, per key.

    Each Arrow batch of a partition is reduced to centred moments per (key,
    pair) with numpy; Spark then merges the partial moments per (key,
    pair) with the parallel-variance formula, so only a few numbers per
    partition and pair are shuffled. r is NULL with fewer than two complete
    rows or when either column is constant on them; the mirror half of the
    matrix is a projection.
    """
    cols = list(columns)
    k = F.col(key).cast("string") if key else F.lit("")
    src = df.select(k.alias("_key"), *[F.col(c).cast("double").alias(c) for c in cols])
    src = src.fillna(float("nan"), subset=cols)
    part = src.mapInPandas(_batch_moments(cols), PAIR_MOMENTS)
    w = Window.partitionBy("_key", "col_a", "col_b")
    n_all = F.sum("n").over(w)
    part = part.withColumns({"_N": n_all,
                             "_MX": F.try_divide(F.sum(F.col("n") * F.col("mx")).over(w), n_all),
                             "_MY": F.try_divide(F.sum(F.col("n") * F.col("my")).over(w), n_all)})
    merged = (part.groupBy("_key", "col_a", "col_b")
              .agg(F.first("_N").alias("n"),
                   F.sum(F.col("m2x") + F.col("n") * (F.col("mx") - F.col("_MX")) ** 2).alias("sxx"),
                   F.sum(F.col("m2y") + F.col("n") * (F.col("my") - F.col("_MY")) ** 2).alias("syy"),
                   F.sum(F.col("cxy") + F.col("n") * (F.col("mx") - F.col("_MX"))
                         * (F.col("my") - F.col("_MY"))).alias("sxy"),
                   F.min("lox").alias("lox"), F.max("hix").alias("hix"),
                   F.min("loy").alias("loy"), F.max("hiy").alias("hiy")))
    defined = ((F.col("n") >= 2) & (F.col("lox") < F.col("hix")) & (F.col("loy") < F.col("hiy")))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    merged = merged.withColumn("corr", F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
    # Every ordered pair: the stored upper half and its mirror.
    grid = F.explode(F.array(F.struct(F.col("col_a").alias("a"), F.col("col_b").alias("b")),
                             F.struct(F.col("col_b").alias("a"), F.col("col_a").alias("b"))))
    both = (merged.select("_key", "corr", grid.alias("_p"))
            .select("_key", F.col("_p.a").alias("col_a"), F.col("_p.b").alias("col_b"), "corr")
            .dropDuplicates(["_key", "col_a", "col_b"]))
    if key:
        return both.select(F.col("_key").alias(key), "col_a", "col_b", "corr")
    return both.select("col_a", "col_b", "corr")


def correlation_matrix(table: DataFrame, columns=names.NUMERIC_COLUMNS) -> DataFrame:
    return correlation_long(table, columns, key="symbol")


def exogenous_correlation(exo: DataFrame, series: list[str] | None = None) -> DataFrame:
    return correlation_long(exo, series or [c for c in exo.columns if c != "obs_date"])


# Trend line ------------------------------------------------------------------------

def linear_trend(table: DataFrame, value="close", date="bar_date", key="symbol") -> DataFrame:
    """Least-squares line of value against the day ordinal, per key.

    Moments come from one grouped pass (population covariance and
    variances); the slope's two-sided p-value uses Student's t with n - 2
    degrees of freedom.
    """
    x = day_ordinal(date).cast("double")
    y = F.col(value).cast("double")
    m = (table.where(y.isNotNull())
         .groupBy(key)
         .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
              F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
              F.covar_pop(x, y).alias("cxy")))
    flat = (F.col("vx") <= 0) | (F.col("vy") <= 0)
    r_raw = F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r_raw))
    slope = F.col("cxy") / F.col("vx")
    df_ = F.col("n") - 2
    t = F.col("r_value") * F.sqrt(df_ / ((1.0 - F.col("r_value")) * (1.0 + F.col("r_value"))))
    m = m.withColumns({
        "slope": F.when(~flat, slope),
        "r_value": F.when(~flat, r),
    })
    m = m.withColumns({
        "intercept": F.when(~flat, F.col("my") - F.col("slope") * F.col("mx")),
        "std_err": F.when(~flat & (F.col("n") >= 3),
                          F.sqrt(F.greatest(F.lit(0.0), 1.0 - F.col("r_value") ** 2)
                                 * F.col("vy") / F.col("vx") / df_)),
        "_t": F.when(~flat & (F.col("n") >= 3),
                     F.when(F.abs(F.col("r_value")) >= 1.0, F.lit(float("inf")))
                     .otherwise(t)),
    })
    m = m.withColumn("p_value", F.when(F.col("_t").isNotNull(),
                                       t_p_value(F.col("_t"), df_.cast("double"))))
    return m.select(key, "n", "slope", "intercept", "r_value", "p_value", "std_err")


# Daily returns -----------------------------------------------------------------------

def daily_returns(bars: DataFrame, key="symbol", order="bar_date") -> DataFrame:
    """close / previous close - 1 after a forward fill of close; NULL and
    infinite returns are dropped. Columns: key, order, x."""
    w = series_window(key, order)
    filled = F.last("close", ignorenulls=True).over(running(w))
    df = bars.select(key, order, filled.alias("_c"))
    df = df.withColumn("x", F.try_divide(F.col("_c"), F.lag("_c").over(w)) - 1)
    finite = F.col("x").isNotNull() & ~F.isnan("x") & (F.abs(F.col("x")) != F.lit(float("inf")))
    return df.where(finite).select(key, order, "x")


def _with_group_stats(values: DataFrame, key="symbol") -> DataFrame:
    """Adds n, lo, hi and the sample std of x over the whole key."""
    w = Window.partitionBy(key)
    return values.withColumns({"n": F.count("x").over(w), "lo": F.min("x").over(w),
                               "hi": F.max("x").over(w), "sd": F.stddev_samp("x").over(w)})


def histogram(bars: DataFrame, bins: int = 50, key="symbol") -> DataFrame:
    """Equal-width histogram of each symbol's daily returns, empty bins kept.

    Edges are lo + b * width with the last edge exactly hi; a value on an
    inner edge goes to the bin it opens, the maximum to the last bin.
    """
    vals = _with_group_stats(daily_returns(bars, key))
    equal = F.col("lo") == F.col("hi")
    first = F.when(equal, F.col("lo") - 0.5).otherwise(F.col("lo"))
    last = F.when(equal, F.col("hi") + 0.5).otherwise(F.col("hi"))
    vals = vals.withColumns({"_first": first, "_last": last})
    step = (F.col("_last") - F.col("_first")) / bins

    def edge(b):
        return F.when(b >= bins, F.col("_last")).otherwise(b * step + F.col("_first"))

    raw = F.floor((F.col("x") - F.col("_first")) * (bins / (F.col("_last") - F.col("_first"))))
    idx = F.least(F.greatest(raw.cast("int"), F.lit(0)), F.lit(bins - 1))
    vals = vals.withColumn("_b", idx)
    vals = vals.withColumn("_b", F.when(F.col("x") < edge(F.col("_b")), F.col("_b") - 1)
                           .otherwise(F.col("_b")))
    vals = vals.withColumn("_b", F.when((F.col("x") >= edge(F.col("_b") + 1)) &
                                        (F.col("_b") < bins - 1), F.col("_b") + 1)
                           .otherwise(F.col("_b")))
    counts = (vals.groupBy(key, "_b")
              .agg(F.count(F.lit(1)).alias("count"), F.first("n").alias("n"),
                   F.first("_first").alias("_first"), F.first("_last").alias("_last")))
    # Every bin of every symbol: one row per symbol carries the bin range.
    shapes = (counts.groupBy(key).agg(F.first("n").alias("n"), F.first("_first").alias("_first"),
                                       F.first("_last").alias("_last"))
              .select(key, "n", "_first", "_last",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    out = shapes.join(counts.select(key, F.col("_b").alias("bin"), "count"),
                      [key, "bin"], "left")
    width = (F.col("_last") - F.col("_first")) / bins
    lower = F.col("bin") * width + F.col("_first")
    upper = F.when(F.col("bin") == bins - 1, F.col("_last")).otherwise(
        (F.col("bin") + 1) * width + F.col("_first"))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(key, F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                      upper.alias("upper"), cnt.alias("count"),
                      (100.0 * cnt / F.col("n")).alias("percent"),
                      (cnt / (F.col("n") * (upper - lower))).alias("density"))


KDE_POINTS = 1000
KDE_CHUNK = 2048


def kde(bars: DataFrame, points: int = KDE_POINTS, key="symbol", chunk: int = KDE_CHUNK) -> DataFrame:
    """Gaussian kernel density of each symbol's daily returns on an even grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule with the sample std). Values of
    a symbol are cut into chunks of ``chunk`` rows; each chunk gives its share
    of the density over the whole grid in one vectorised Arrow task, and the
    shares are added per grid point.
    """
    vals = _with_group_stats(daily_returns(bars, key))
    vals = vals.where((F.col("n") >= 2) & (F.col("sd") > 0))
    rn = F.row_number().over(series_window(key, "bar_date"))
    vals = vals.withColumn("_chunk", F.floor((rn - 1) / chunk).cast("long"))
    vals = vals.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("point", T.IntegerType()),
                           T.StructField("x", T.DoubleType()), T.StructField("share", T.DoubleType())])

    def partial_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi, h = float(pdf["lo"].iloc[0]), float(pdf["hi"].iloc[0]), float(pdf["h"].iloc[0])
        grid = np.linspace(lo, hi, points)
        x = pdf["x"].to_numpy(dtype=float)
        s = np.zeros(points)
        for start in range(0, len(x), 256):
            d = (grid[:, None] - x[None, start:start + 256]) / h
            s += np.exp(-0.5 * d * d).sum(axis=1)
        share = s / (int(pdf["n"].iloc[0]) * h * math.sqrt(2 * math.pi))
        return pd.DataFrame({key: pdf[key].iloc[0], "point": np.arange(1, points + 1, dtype=np.int32),
                             "x": grid, "share": share})

    parts = (vals.select(key, "_chunk", "x", "lo", "hi", "h", "n")
             .groupBy(key, "_chunk").applyInPandas(partial_sums, schema))
    return parts.groupBy(key, "point").agg(F.first("x").alias("x"), F.sum("share").alias("density"))


def box_stats(bars: DataFrame, key="symbol", whis=1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of daily returns.

    ``whis`` is either the IQR multiple (1.5: whiskers at the most extreme
    values within q1 - 1.5 iqr and q3 + 1.5 iqr) or a pair of percentiles
    such as (5, 95), which puts the whiskers at those percentiles. Quartiles
    are exact (``percentile`` interpolates at 1 + q(n - 1)); a symbol's
    returns are bounded by its trading days. Quartiles and whiskers are
    whole-partition window aggregates and the counts a grouped aggregate on
    the same key, so the job has one exchange.
    """
    vals = daily_returns(bars, key)
    w = Window.partitionBy(key)
    qs = [0.25, 0.5, 0.75]
    if isinstance(whis, (tuple, list)):
        qs += [whis[0] / 100.0, whis[1] / 100.0]
    q = F.percentile("x", F.array(*[F.lit(v) for v in qs])).over(w)
    vals = vals.withColumn("_q", q)
    vals = vals.withColumns({"q1": F.col("_q")[0], "median": F.col("_q")[1], "q3": F.col("_q")[2]})
    vals = vals.withColumn("iqr", F.col("q3") - F.col("q1"))
    if isinstance(whis, (tuple, list)):
        vals = vals.withColumns({"whisker_low": F.col("_q")[3], "whisker_high": F.col("_q")[4]})
    else:
        low_fence = F.col("q1") - whis * F.col("iqr")
        high_fence = F.col("q3") + whis * F.col("iqr")
        vals = vals.withColumns({
            "whisker_low": F.min(F.when(F.col("x") >= low_fence, F.col("x"))).over(w),
            "whisker_high": F.max(F.when(F.col("x") <= high_fence, F.col("x"))).over(w),
        })
    return (vals.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"),
                 F.first("median").alias("median"), F.first("q3").alias("q3"),
                 F.first("iqr").alias("iqr"),
                 F.first("whisker_low").alias("whisker_low"),
                 F.first("whisker_high").alias("whisker_high"),
                 F.count_if(F.col("x") < F.col("whisker_low")).alias("outliers_low"),
                 F.count_if(F.col("x") > F.col("whisker_high")).alias("outliers_high")))


# Monthly series ----------------------------------------------------------------------

def with_empty_months(monthly: DataFrame, value_columns, zero_columns=(), key="symbol") -> DataFrame:
    """Insert a row for every month without bars between a key's first and
    last month. New rows hold NULL, or 0 for ``zero_columns``.

    Each present month is expanded to itself plus the empty months up to the
    next present one, using ``lead`` over the key partition: no calendar
    table and no join.
    """
    w = Window.partitionBy(key).orderBy("month_end")
    nxt = F.lead("month_end").over(w)
    start = F.trunc("month_end", "month")
    df = monthly.withColumn("_next", nxt)
    nxt = F.col("_next")
    gap_end = F.add_months(F.trunc(nxt, "month"), -1)
    seq = F.when(nxt.isNull(), F.array(start)).otherwise(
        F.sequence(start, gap_end, F.expr("INTERVAL 1 MONTH")))
    df = df.select("*", F.posexplode(seq).alias("_pos", "_m")).drop("_next")
    own = F.col("_pos") == 0
    cols = {}
    for c in value_columns:
        cols[c] = F.when(own, F.col(c))
    for c in zero_columns:
        cols[c] = F.when(own, F.col(c)).otherwise(F.lit(0).cast(monthly.schema[c].dataType))
    return (df.withColumns(cols).withColumn("month_end", F.last_day("_m"))
            .drop("_pos", "_m"))


def last_known(c: str, order="bar_date"):
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def first_known(c: str, order="bar_date"):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def monthly(bars: DataFrame, aggs: dict, zero_columns=(), key="symbol") -> DataFrame:
    g = (bars.groupBy(key, F.last_day("bar_date").alias("month_end"))
         .agg(*[e.alias(n) for n, e in aggs.items()]))
    values = [c for c in aggs if c not in zero_columns]
    return with_empty_months(g, values, zero_columns, key).select(key, "month_end", *aggs)


def monthly_volume(bars: DataFrame) -> DataFrame:
    vol = F.coalesce(F.sum("volume"), F.lit(0)).cast("long")
    return monthly(bars, {"volume_sum": vol}, zero_columns=("volume_sum",))


def monthly_last(bars_with_rsi: DataFrame) -> DataFrame:
    return monthly(bars_with_rsi, {"close_last": last_known("close"),
                                   "rsi_last": last_known("rsi_14")})


def monthly_candles(panel: DataFrame, more: dict | None = None) -> DataFrame:
    """Candles and last averages of each month, with the aggregates ``more``."""
    aggs = {
        "open_first": first_known("open"),
        "high_max": F.max("high"),
        "low_min": F.min("low"),
        "close_last": last_known("close"),
        "volume_sum": F.coalesce(F.sum("volume"), F.lit(0)).cast("long"),
        "sma_last": last_known("sma_50"),
        "ema_last": last_known("ema_50"),
    }
    return monthly(panel, aggs | (more or {}), zero_columns=("volume_sum",))


# Per-symbol report ----------------------------------------------------------------------

def _section(df: DataFrame, name: str, item, value, key="symbol") -> DataFrame:
    return df.select(F.col(key).alias("symbol"), F.lit(name).alias("section"),
                     item.cast("string").alias("item"), value.cast("double").alias("value"))


def _stacked(df: DataFrame, name: str, columns, key="symbol") -> DataFrame:
    long = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [key], list(columns), "item", "value")
    return _section(long, name, F.col("item"), F.col("value"), key)


def _dated(df: DataFrame, prefix: str, item: str, columns, key="symbol") -> DataFrame:
    """A section for each column, in one pass over ``df``."""
    long = df.select(key, F.col(item).alias("item"), *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [key, "item"], list(columns), "column", "value")
    return long.select(F.col(key).alias("symbol"), F.concat(F.lit(prefix), "column").alias("section"),
                       F.col("item").cast("string").alias("item"), "value")


def symbol_report(panel: DataFrame, bars: DataFrame) -> DataFrame:
    """One long table (symbol, section, item, value) per symbol: the close
    trend, monthly candles and month-end RSI, correlations of all columns, and
    the histogram, density and box statistics of daily returns."""
    trend = _stacked(linear_trend(panel), "trend",
                     ["n", "slope", "intercept", "r_value", "p_value", "std_err"])
    months = _dated(monthly_candles(panel, {"rsi_last": last_known("rsi_14")}), "monthly_", "month_end",
                    ["open_first", "high_max", "low_min", "close_last", "volume_sum", "sma_last", "ema_last", "rsi_last"])
    corr_part = _section(correlation_matrix(panel), "correlation",
                         F.concat_ws("/", "col_a", "col_b"), F.col("corr"))
    density = _dated(kde(bars), "return_density_", "point", ["x", "density"])
    hist = histogram(bars)
    hist_part = _section(hist, "return_histogram", F.col("bin"), F.col("count"))
    box = _stacked(box_stats(bars), "return_box",
                   ["n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                    "outliers_low", "outliers_high"])
    out = trend
    for part in (months, density, corr_part, hist_part, box):
        out = out.unionByName(part)
    return out
