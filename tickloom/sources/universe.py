"""Symbol universes: the fixed core watchlist and the scraped index lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORE_WATCHLIST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

INDEX_MEMBERS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("scraped_at", T.TimestampType()),
])

BROAD = "broad_index"
GROWTH = "growth_index"


def read_core_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CORE_WATCHLIST_SCHEMA).parquet(path)


def read_index_members(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_MEMBERS_SCHEMA).parquet(path)


def normalise_symbol(c) -> Column:
    """Scraped symbol text as the vendor writes it.

    White space at both ends (including no-break space) is removed, letters
    are upper-cased and the class separator '.' becomes '-'.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.replace(F.upper(stripped), F.lit("."), F.lit("-"))


def symbol_universe(members: DataFrame, core: DataFrame) -> DataFrame:
    """Distinct normalised members of either list, minus the core symbols.

    The core watchlist is a fixed, small dimension, so it is broadcast.
    """
    norm = members.select(normalise_symbol("symbol").alias("symbol"), "list_name")
    return (norm.where(F.col("symbol") != "")
            .groupBy("symbol")
            .agg(F.max(F.col("list_name") == BROAD).alias("in_broad"),
                 F.max(F.col("list_name") == GROWTH).alias("in_growth"))
            .join(F.broadcast(core.select("symbol")), "symbol", "left_anti"))


def secondary_symbols(members: DataFrame, core: DataFrame) -> DataFrame:
    return symbol_universe(members, core).select("symbol")
