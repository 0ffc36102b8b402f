"""Macro (exogenous) series: clean revisions, long and wide views.

Observations arrive in long form and can be revised; the clean value of a
(series, date) is the latest revision. Work stays in long form, partitioned
by series, and the wide one-row-per-date table is produced by a pivot with an
explicit list of series names, so the plan never needs a window over an
unpartitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.functions.columns import nan_to_null
from tickloom.operators.windows import fill_forward_back

MACRO_OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("series_name", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MACRO_SERIES_SCHEMA = T.StructType([
    T.StructField("series_name", T.StringType()),
    T.StructField("vendor_code", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("calendar", T.StringType()),
])


def read_macro_observations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MACRO_OBSERVATIONS_SCHEMA).parquet(path)


def read_macro_series(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MACRO_SERIES_SCHEMA).parquet(path)


def clean_macro(obs: DataFrame) -> DataFrame:
    """One row per (series_name, obs_date): the latest revision; NaN is NULL."""
    return (obs.groupBy("series_name", "obs_date")
            .agg(F.max_by("value", "fetched_at").alias("value"))
            .withColumn("value", nan_to_null("value")))


def series_grid(clean: DataFrame, series=names.MACRO_SERIES,
                start=names.RANGE_START, end=names.RANGE_END) -> DataFrame:
    """Long (series_name, obs_date, value) on the union of all calendars.

    Every series gets a row on every date that any series has, NULL where it
    has no observation. The grid comes from a pivot and an unpivot, not from
    a cross join.
    """
    ranged = clean.where((F.col("obs_date") >= F.lit(start).cast("date")) &
                         (F.col("obs_date") < F.lit(end).cast("date")))
    wide = (ranged.groupBy("obs_date").pivot("series_name", list(series))
            .agg(F.first("value")))
    return wide.unpivot("obs_date", list(series), "series_name", "value")


def fill_series(long: DataFrame, value="value", key="series_name",
                order="obs_date") -> DataFrame:
    """Forward fill within each series, then the leading gap backward."""
    return fill_forward_back(long, [value], key, order)


def to_wide(long: DataFrame, series=names.MACRO_SERIES, value="value",
            date="obs_date") -> DataFrame:
    return (long.groupBy(date).pivot("series_name", list(series))
            .agg(F.first(value)).select(date, *series))


def exogenous_long(obs: DataFrame, series=names.MACRO_SERIES) -> DataFrame:
    """The exogenous table in long form: filled, trimmed to the research window."""
    grid = fill_series(series_grid(clean_macro(obs), series))
    return grid.where(F.col("obs_date") >= F.lit(names.TRIM_FROM).cast("date"))


def exogenous_table(obs: DataFrame, series=names.MACRO_SERIES) -> DataFrame:
    """Wide daily table of the macro series on the union of their calendars."""
    return to_wide(exogenous_long(obs, series), series)
