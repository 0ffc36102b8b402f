"""Column-expression helpers used by every operator.

These keep the per-row work inside Spark's JVM expressions: window frames
that count rows, warm-up guards, division that yields NULL instead of an
error, and NaN normalisation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c) -> Column:
    """NaN and +-infinity become NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def series_window(key="symbol", order="bar_date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def full_mean(c, w: WindowSpec, n: int, exact_flat: bool = False) -> Column:
    """Mean over the last n rows, NULL unless all n rows hold a value.

    With exact_flat, a frame of equal values returns that value itself, so a
    flat stretch has a deviation of exactly 0.
    """
    c = col(c)
    f = trailing(w, n)
    mean = F.avg(c).over(f)
    if exact_flat:
        lo = F.min(c).over(f)
        mean = F.when(lo == F.max(c).over(f), lo).otherwise(mean)
    return F.when(F.count(c).over(f) == n, mean)


def full_std(c, w: WindowSpec, n: int) -> Column:
    """Sample std over the last n rows, NULL unless all n rows hold a value."""
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.stddev_samp(c).over(f))


def full_sum(c, w: WindowSpec, n: int) -> Column:
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.sum(c).over(f))


def full_min(c, w: WindowSpec, n: int) -> Column:
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.min(c).over(f))


def full_max(c, w: WindowSpec, n: int) -> Column:
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.max(c).over(f))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int"))


def day_ordinal(d) -> Column:
    """Proleptic Gregorian ordinal of a date (0001-01-01 is 1)."""
    return F.unix_date(col(d)) + F.lit(719163)


def round4(c) -> Column:
    return F.round(col(c), 4)


def select_features(table: DataFrame, features: Iterable[str], keys: Iterable[str] = ("symbol", "bar_date")) -> DataFrame:
    """The keys and those of ``features`` that the table has, each once and in this order."""
    return table.select(*keys, *[f for f in dict.fromkeys(features) if f in set(table.columns) - set(keys)])


def suffix_columns(table: DataFrame, suffix: str, keys: Iterable[str] = ("bar_date",)) -> DataFrame:
    """All columns but the keys renamed, so that two panels can stand side by side."""
    return table.withColumnsRenamed({c: c + suffix for c in table.columns if c not in set(keys)})
