"""Headed CSV files: bars that users bring, and feature tables for notebooks.

Text is quoted and escaped with double quotes, as spreadsheets and pandas do.
An empty field is null; a quoted empty field is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.columns import nan_to_null
from tickloom.sources.bars import PRICE_BARS_SCHEMA

WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# No field holds this character, so quoted empty text is not taken for null.
READ = {"header": True, "escape": '"', "nullValue": "\x01"}
NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"


def to_double(text: Column) -> Column:
    """The number that ``text`` spells, else null; NaN counts as null."""
    return F.when(text.rlike(NUMBER), nan_to_null(text.try_cast("double")))


def to_long(text: Column) -> Column:
    """The whole number that ``text`` spells, also as 12.0 or 1.2e1, else null."""
    exact = text.try_cast("decimal(38,6)")
    return F.when(text.rlike(NUMBER) & (exact == F.floor(exact)), exact.try_cast("long"))


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Bars from CSV files, one row for each line.

    Columns are found by their header name, in any order; all files under
    ``path`` share one header, and bar columns that it lacks are null. Text
    that is no number, date or time becomes null and the row stays. Symbols are
    kept as written; nothing is validated or deduplicated.
    """
    lines = spark.read.options(**READ).csv(path)
    convert = {T.DoubleType(): to_double, T.LongType(): to_long}

    def typed(field: T.StructField) -> Column:
        if field.name not in lines.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        text = F.col(field.name)
        return convert.get(field.dataType, lambda c: c.try_cast(field.dataType))(text).alias(field.name)

    return lines.select(*map(typed, PRICE_BARS_SCHEMA))


def save_table(table: DataFrame, path: str) -> DataFrame:
    """Save as headed CSV, in place of what an earlier save left at ``path``,
    and read it back. Numbers keep their full precision."""
    table.write.mode("overwrite").options(**WRITE).csv(path)
    return table.sparkSession.read.schema(table.schema).options(**READ).csv(path)
