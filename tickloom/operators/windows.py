"""Generic per-series window operators: lags, lag statistics, rolling moments,
returns, differences, fills and linear interpolation.

Each takes the series key and order columns as arguments, so the same code
serves bars (symbol, bar_date), macro series (series_name, obs_date) and long
feature tables (symbol and feature, bar_date). All frames count rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.functions.columns import (full_mean, full_std, running, safe_div,
                                        series_window)


def with_lags(df: DataFrame, columns, key="symbol", order="bar_date", lags=True, stats=True) -> DataFrame:
    """Lags 1 to 3 of each column within its series, as doubles (``lags``), and the
    mean and sample std of these three values, skipping NULLs (``stats``).

    A missing lag does not void the others and there is no warm-up guard. Each
    earlier row is fetched once with all its columns, and the statistics are
    plain arithmetic on the three of them.
    """
    w, columns = series_window(key, order), list(columns)
    row = F.struct(*[F.col(c).cast("double").alias(c) for c in columns])
    earlier = {k: f"_before_{k}" for k in names.LAGS}
    out = {}
    for c in columns:
        values = [F.col(earlier[k])[c] for k in names.LAGS]
        if lags:
            out |= {names.lag_name(c, k): v for k, v in zip(names.LAGS, values, strict=True)}
        if stats:
            known = [F.coalesce(v, F.lit(0.0)) for v in reversed(values)]
            # Mean and squares move on value by value, which keeps the digits of large values.
            n, mean, squares = F.lit(0), F.lit(0.0), F.lit(0.0)
            for v in reversed(values):
                off = v - mean
                step = off / (n + 1)
                squares = squares + F.coalesce(off * (off - step), F.lit(0.0))
                mean, n = mean + F.coalesce(step, F.lit(0.0)), n + v.isNotNull().cast("int")
            out[names.lag_avg_name(c)] = F.when(n > 0, sum(known[1:], known[0]) / F.greatest(n, F.lit(1)))
            out[names.lag_std_name(c)] = F.when(n > 1, F.sqrt(squares / F.greatest(n - 1, F.lit(1))))
    fetched = df.withColumns({name: F.lag(row, k).over(w) for k, name in earlier.items()})
    return fetched.withColumns(out).drop(*earlier.values())


def lag_features(df: DataFrame, columns, key="symbol", order="bar_date") -> DataFrame:
    """Lags 1 to 3 of each column within its series, as doubles."""
    return with_lags(df, columns, key, order, stats=False)


def lag_features_in_order(df: DataFrame, columns, key="symbol", order="bar_date") -> DataFrame:
    """``lag_features`` of rows that already lie together by series and in order, as
    ``indicator_panel`` gives them. They are read where they are instead of being
    shuffled and sorted again."""
    columns = list(columns)
    lagged = [names.lag_name(c, k) for c in columns for k in names.LAGS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            # The last three rows of a batch go on into the next.
            rows = pa.Table.from_batches([batch])
            seen = rows if seen is None else pa.concat_tables([seen.slice(max(0, len(seen) - max(names.LAGS))), rows])
            seen = seen.combine_chunks()
            series, at = seen.column(key).to_numpy(), np.arange(len(seen) - len(rows), len(seen))
            found = {c: rows.column(c) for c in (key, order)}
            for k in names.LAGS:
                other = (at < k) | (series[at] != series[np.maximum(at - k, 0)])
                earlier = seen.select(columns).take(pa.array(at - k, mask=other))
                found |= {names.lag_name(c, k): earlier.column(c).cast(pa.float64(), safe=False) for c in columns}
            yield from pa.table({c: found[c] for c in (key, order, *lagged)}).to_batches()

    kept = df.select(key, order, *columns)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields[:2], *[T.StructField(c, T.DoubleType()) for c in lagged]]))


def lag_stats(df: DataFrame, columns, key="symbol", order="bar_date") -> DataFrame:
    """Mean and sample std of each column's three previous values."""
    return with_lags(df, columns, key, order, lags=False)


def rolling_stats(df: DataFrame, value="value", key="series_name", order="obs_date",
                  windows=(7, 30)) -> DataFrame:
    """Rolling mean and sample std over n rows, NULL unless all n hold a value."""
    w = series_window(key, order)
    cols = {}
    for n in windows:
        cols[f"ma_{n}"] = full_mean(value, w, n)
        cols[f"std_{n}"] = full_std(value, w, n)
    return df.withColumns(cols)


def forward_filled(value, key, order):
    w = series_window(key, order)
    return F.last(value, ignorenulls=True).over(running(w))


def returns(df: DataFrame, value="value", key="series_name", order="obs_date") -> DataFrame:
    """Return and rate of change after a forward fill; NULL instead of inf."""
    w = series_window(key, order)
    f = forward_filled(value, key, order)
    df = df.withColumn("_ff", f)
    ret = safe_div(F.col("_ff"), F.lag("_ff").over(w)) - 1
    return df.withColumn("ret", ret).withColumn("roc", 100 * F.col("ret")).drop("_ff")


def first_difference(df: DataFrame, value="value", key="series_name",
                     order="obs_date") -> DataFrame:
    w = series_window(key, order)
    return df.withColumn("diff", F.col(value) - F.lag(value).over(w))


FILL_CHUNK = 32


def fill_forward_back(df: DataFrame, columns, key="symbol", order="bar_date") -> DataFrame:
    """Forward fill each column within its series, then the leading gap backward.

    After the forward fill only a leading gap can remain, so the backward fill
    is the series' earliest known value: ``min_by`` over the whole key
    partition, which needs no frame ordering and is computed once per key.
    Wide tables are filled in chunks of ``FILL_CHUNK`` columns: each chunk is
    its own window operator over the same sorted partitions (no extra sort
    or exchange), and the generated code per operator stays small.
    """
    w = series_window(key, order)
    keys = [key] if isinstance(key, str) else list(key)
    per_key = Window.partitionBy(*keys)
    columns = list(columns)
    for i in range(0, len(columns), FILL_CHUNK):
        df = df.withColumns({
            c: F.coalesce(F.last(c, ignorenulls=True).over(running(w)),
                          F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))
                          .over(per_key))
            for c in columns[i:i + FILL_CHUNK]})
    return df


def interpolate_linear(df: DataFrame, columns, key="symbol", order="bar_date") -> DataFrame:
    """Fill inner gaps linearly by row position, edges with the nearest value.

    The previous and next known (row number, value) of each column come
    from running frames, one in each direction, as one struct per column, so
    the cost is linear in the series. All ascending frames run first; the
    descending ones run in chunks of ``FILL_CHUNK`` columns, and each chunk
    is finished (and its helpers dropped) before the next, which keeps rows
    narrow while sorting once per direction.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fwd = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    columns = list(columns)
    df = df.withColumn("_rn", F.row_number().over(fwd))

    def known(c, w):
        x = F.col(c).cast("double")
        point = F.when(x.isNotNull(), F.struct(F.col("_rn").alias("i"), x.alias("v")))
        return F.last(point, ignorenulls=True).over(running(w))

    for i in range(0, len(columns), FILL_CHUNK):
        df = df.withColumns({f"_p_{c}": known(c, fwd) for c in columns[i:i + FILL_CHUNK]})
    for i in range(0, len(columns), FILL_CHUNK):
        chunk = columns[i:i + FILL_CHUNK]
        df = df.withColumns({f"_n_{c}": known(c, bwd) for c in chunk})
        out = {}
        for c in chunk:
            p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
            pv, pi, nv, ni = p["v"], p["i"], n["v"], n["i"]
            inner = pv + (nv - pv) * (F.col("_rn") - pi) / (ni - pi)
            out[c] = (F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
                      .when(p.isNotNull() & n.isNotNull(), inner)
                      .otherwise(F.coalesce(pv, nv)))
        df = df.withColumns(out).drop(*[f"_p_{c}" for c in chunk], *[f"_n_{c}" for c in chunk])
    return df.drop("_rn")
