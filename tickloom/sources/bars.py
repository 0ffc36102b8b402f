"""Landing of vendor bar responses.

Landed responses overlap: one (symbol, bar_date) can arrive in many requests,
and later refreshes restate recent bars. Landing validates each row, sends bad
rows to quarantine with the first rule they break, and keeps the latest good
version of each (symbol, bar_date).

The dedupe is a hash aggregate keyed by (symbol, bar_date) with ``max_by``
over a (fetched_at, request_id) ordering key, so repeats are combined map-side
before the shuffle; a symbol that is re-fetched over many overlapping ranges
still spreads over its dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.columns import nan_to_null, utc_date

PRICE_BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("interval", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

BAR_FIELDS = [f.name for f in PRICE_BARS_SCHEMA.fields]
PRICES = ["open", "high", "low", "close"]

# Validation rules, checked in this order; a row is reported under the first
# one it breaks.
RULES = ["future_date", "nonpositive_price", "high_below_low",
         "outside_range", "negative_volume"]


def read_price_bars(spark: SparkSession, path: str) -> DataFrame:
    """Landed bar rows with the declared schema."""
    return spark.read.schema(PRICE_BARS_SCHEMA).parquet(path)


def read_fetch_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FETCH_REQUESTS_SCHEMA).parquet(path)


def prices_nan_to_null(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: nan_to_null(c) for c in PRICES})


def violation(raw: DataFrame) -> Column:
    """The first rule a landed row breaks, or NULL for a good row.

    Expects NaN prices already turned into NULL.
    """
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    nonpositive = F.lit(False)
    for p in (o, h, l, c):
        nonpositive = nonpositive | F.coalesce(p <= 0, F.lit(False))
    all_four = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    outside = all_four & ((o < l) | (o > h) | (c < l) | (c > h))
    return (
        F.when(F.col("bar_date") > utc_date("fetched_at"), F.lit(RULES[0]))
        .when(nonpositive, F.lit(RULES[1]))
        .when(F.coalesce(h < l, F.lit(False)), F.lit(RULES[2]))
        .when(outside, F.lit(RULES[3]))
        .when(F.coalesce(v < 0, F.lit(False)), F.lit(RULES[4]))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    bars = prices_nan_to_null(raw)
    return bars.withColumn("reason", violation(bars))


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Every landed row that breaks a rule, as landed, plus its reason."""
    return with_reason(raw).where(F.col("reason").isNotNull())


def good_bars(raw: DataFrame) -> DataFrame:
    """Rows that break no rule, with normalised symbols."""
    return (with_reason(raw).where(F.col("reason").isNull()).drop("reason")
            .withColumn("symbol", F.upper(F.trim(F.col("symbol")))))


def latest_per_key(good: DataFrame, keys=("symbol", "bar_date"), latest=("fetched_at", "request_id")) -> DataFrame:
    """One row per key: the latest fetched_at, ties to the higher request_id."""
    keys = list(keys)
    rest = [c for c in good.columns if c not in keys]
    order = F.struct(*latest)
    picked = (good.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def land_bars(raw: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """The clean daily bar table: validated, latest fetch per (symbol, bar_date).

    With ``symbols``, a short watchlist, only their rows reach the shuffle.
    """
    good = good_bars(raw)
    if symbols is not None:
        good = good.join(F.broadcast(symbols.select("symbol")), "symbol", "left_semi")
    return latest_per_key(good).select(*BAR_FIELDS)


def land_with_quarantine(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean table and, beside it, every bad row with its reason;
    returns the clean table as written."""
    quarantined_bars(raw).write.mode("overwrite").parquet(quarantine_path)
    land_bars(raw).write.mode("overwrite").parquet(clean_path)
    return raw.sparkSession.read.parquet(clean_path)


def clean_bars(spark: SparkSession, path: str) -> DataFrame:
    return land_bars(read_price_bars(spark, path))


def missing_symbols(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Requested symbols (as exact text) that have no clean bar."""
    have = clean.select("symbol").distinct()
    return (requests.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("requested_at").alias("first_requested_at"))
            .join(have, "symbol", "left_anti"))
