"""Feature cleaning: floors, extreme-value repair, logs, z-scores and scaling.

Pooled moments (mean and population std of each column over all rows) are
fitted in one aggregate pass. The fitted result is one number pair per
column, so it is brought to the driver and applied as literals: the apply
step is then a plain projection that stays inside whole-stage codegen and
needs no join with a one-row table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.operators.windows import fill_forward_back

INF = float("inf")


def dbl(c: str) -> Column:
    return F.col(c).cast("double")


def as_doubles(df: DataFrame, columns=names.NUMERIC_COLUMNS) -> DataFrame:
    return df.withColumns({c: dbl(c) for c in columns})


def floor_nonpositive(df: DataFrame, columns=names.NUMERIC_COLUMNS,
                      floor: float = 1e-10) -> DataFrame:
    """Values of 0 or less become ``floor``; NULL stays NULL."""
    return df.withColumns({c: F.when(dbl(c) <= 0, F.lit(floor)).otherwise(dbl(c))
                           for c in columns})


def without_extremes(c: str, threshold: float = 1e10) -> Column:
    """NaN, values above ``threshold`` and infinities become NULL."""
    x = dbl(c)
    bad = F.isnan(x) | (x > threshold) | (x == F.lit(-INF))
    return F.when(~bad, x)


def replace_extremes(df: DataFrame, columns=names.NUMERIC_COLUMNS,
                     threshold: float = 1e10, key="symbol", order="bar_date") -> DataFrame:
    """Values above ``threshold`` and infinities become gaps, then each column
    is filled forward and its leading gap backward within the series."""
    gapped = df.withColumns({c: without_extremes(c, threshold) for c in columns})
    return fill_forward_back(gapped, columns, key, order)


def floor_fill_repair(df: DataFrame, columns, threshold: float, key="symbol",
                      order="bar_date", floor: float = 1e-10) -> DataFrame:
    """floor_nonpositive, fill, replace_extremes and refill, with one fill.

    Filling after the floor and again after removing extremes gives the same
    values as removing extremes from the floored values and filling once:
    either way each gap takes the nearest earlier (else later) floored value
    that is not extreme. One fill means one window pass instead of two.
    """
    def step(c):
        x = dbl(c)
        floored = F.when(x <= 0, F.lit(floor)).otherwise(x)
        bad = F.isnan(floored) | (floored > threshold) | (floored == F.lit(-INF))
        return F.when(~bad, floored)
    return fill_forward_back(df.withColumns({c: step(c) for c in columns}), columns, key, order)


def log_transform(df: DataFrame, columns=names.NUMERIC_COLUMNS) -> DataFrame:
    """log(1 + x) of every column; x <= -1 and NULL give NULL."""
    return df.withColumns({c: F.when(dbl(c) > -1, F.log1p(dbl(c))) for c in columns})


@dataclass(frozen=True)
class Moments:
    """Pooled mean and population standard deviation of each column."""

    mean: dict
    std: dict

    def rows(self) -> list[tuple]:
        return [(c, self.mean[c], self.std[c]) for c in self.mean]


def pooled_moments(df: DataFrame, columns=names.NUMERIC_COLUMNS) -> Moments:
    """Mean and population std (divisor n) of each column's non-null values,
    over all rows, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(dbl(c)).alias(f"m{i}"), F.stddev_pop(dbl(c)).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return Moments({c: row[f"m{i}"] for i, c in enumerate(columns)},
                   {c: row[f"s{i}"] for i, c in enumerate(columns)})


def zscore(c: str, m: Moments) -> Column:
    """(x - mean) / std, NULL when std is 0 or undefined."""
    mean, std = m.mean[c], m.std[c]
    if mean is None or std is None or std == 0:
        return F.lit(None).cast("double")
    return (dbl(c) - F.lit(mean)) / F.lit(std)


def zscore_outlier_counts(df: DataFrame, columns=names.NUMERIC_COLUMNS,
                          limit: float = 3.0) -> DataFrame:
    """Per column, the number of rows with |z| above ``limit``."""
    m = pooled_moments(df, columns)
    counts = df.agg(*[F.count(F.when(F.abs(zscore(c, m)) > limit, 1)).alias(c)
                      for c in columns])
    return counts.unpivot([], list(columns), "column_name", "outliers")


def zscore_filter(df: DataFrame, columns=names.NUMERIC_COLUMNS,
                  limit: float = 3.0) -> DataFrame:
    """Rows whose every defined |z| is at most ``limit``."""
    m = pooled_moments(df, columns)
    drop = F.lit(False)
    for c in columns:
        drop = drop | F.coalesce(F.abs(zscore(c, m)) > limit, F.lit(False))
    return df.where(~drop)


SCALER_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])


def fit_scaler(df: DataFrame, columns=names.NUMERIC_COLUMNS) -> Moments:
    return pooled_moments(df, columns)


def scaler_table(spark: SparkSession, m: Moments) -> DataFrame:
    """The fitted parameters as a table (column_name, mean, scale)."""
    return spark.createDataFrame(m.rows(), SCALER_SCHEMA)


def read_scaler(params: DataFrame) -> Moments:
    rows = params.collect()
    return Moments({r.column_name: r["mean"] for r in rows},
                   {r.column_name: r.scale for r in rows})


def apply_scaler(df: DataFrame, m: Moments) -> DataFrame:
    """(x - mean) / scale per column; a column with scale 0 becomes 0."""
    out = {}
    for c in m.mean:
        mean, std = m.mean[c], m.std[c]
        if std is None:
            out[c] = F.lit(None).cast("double")
        elif std == 0:
            out[c] = F.when(dbl(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (dbl(c) - F.lit(mean)) / F.lit(std)
    return df.withColumns(out)


def standard_scale(df: DataFrame, columns=names.NUMERIC_COLUMNS,
                   params_path: str | None = None) -> DataFrame:
    """Fit pooled moments and standardise; write the parameters if a path is given."""
    m = fit_scaler(df, columns)
    if params_path:
        scaler_table(df.sparkSession, m).coalesce(1).write.mode("overwrite").parquet(params_path)
    return apply_scaler(df, m)
