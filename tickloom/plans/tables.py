"""The research tables, built from a folder of landed Parquet tables.

A ``Landing`` reads each landed table with its declared schema; the builders
below turn them into the clean bar table, the core and secondary indicator
tables and the exogenous table that every later job starts from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import names
from tickloom.operators.indicators import indicator_panel
from tickloom.operators.windows import fill_forward_back
from tickloom.sources import bars as bars_src
from tickloom.sources import macro as macro_src
from tickloom.sources import universe as universe_src


@dataclass
class Landing:
    """The landed tables of one folder, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def price_bars(self) -> DataFrame:
        return bars_src.read_price_bars(self.spark, self.path("price_bars"))

    def fetch_requests(self) -> DataFrame:
        return bars_src.read_fetch_requests(self.spark, self.path("fetch_requests"))

    def index_members(self) -> DataFrame:
        return universe_src.read_index_members(self.spark, self.path("index_members"))

    def core_watchlist(self) -> DataFrame:
        return universe_src.read_core_watchlist(self.spark, self.path("core_watchlist"))

    def macro_observations(self) -> DataFrame:
        return macro_src.read_macro_observations(self.spark, self.path("macro_observations"))

    def macro_series(self) -> DataFrame:
        return macro_src.read_macro_series(self.spark, self.path("macro_series"))

    # Derived tables -------------------------------------------------------

    def clean_bars(self) -> DataFrame:
        return bars_src.land_bars(self.price_bars())

    def core_bars(self) -> DataFrame:
        return bars_src.land_bars(self.price_bars(), self.core_symbols())

    def core_closes(self) -> DataFrame:
        """(symbol, bar_date, close) of the core indicator table, without its indicators."""
        return filled_closes(self.core_bars())

    def secondary_closes(self) -> DataFrame:
        return filled_closes(self.clean_bars().join(self.secondary_symbols(), "symbol", "left_semi"))

    def series_names(self) -> list[str]:
        """Names in the macro series table, a short fixed list, in the usual order."""
        order = {name: i for i, name in enumerate(names.MACRO_SERIES)}
        found = {r.series_name for r in self.macro_series().select("series_name").distinct().collect()} - {None}
        return sorted(found, key=lambda name: (order.get(name, len(order)), name))

    def core_symbols(self) -> DataFrame:
        return self.core_watchlist().select("symbol")

    def secondary_symbols(self) -> DataFrame:
        return universe_src.secondary_symbols(self.index_members(), self.core_watchlist())

    def core_indicator_table(self) -> DataFrame:
        return indicator_table(self.core_bars(), F.broadcast(self.core_symbols()), "core")

    def secondary_indicator_table(self, only=names.NUMERIC_COLUMNS) -> DataFrame:
        return indicator_table(self.clean_bars(), self.secondary_symbols(), "secondary", only)

    def roles(self) -> DataFrame:
        """(symbol, role) of both universes; they are disjoint."""
        return (self.core_symbols().withColumn("role", F.lit("core"))
                .unionByName(self.secondary_symbols().withColumn("role", F.lit("secondary"))))

    def indicator_rows(self) -> DataFrame:
        """Core and secondary indicator rows together, in one pass over the bars."""
        return indicator_table(self.clean_bars(), self.roles())

    def exogenous_long(self) -> DataFrame:
        return macro_src.exogenous_long(self.macro_observations(), self.series_names())

    def exogenous_table(self) -> DataFrame:
        return macro_src.exogenous_table(self.macro_observations(), self.series_names())


def in_research_range(df: DataFrame, date: str = "bar_date") -> DataFrame:
    return df.where((F.col(date) >= F.lit(names.RANGE_START).cast("date")) &
                    (F.col(date) < F.lit(names.RANGE_END).cast("date")))


def filled_closes(bars: DataFrame) -> DataFrame:
    """Closes in the research range, filled per symbol and trimmed after the
    warm-up: what tests, trends and calendars need of an indicator table."""
    closes = in_research_range(bars.select("symbol", "bar_date", "close"))
    filled = fill_forward_back(closes, ["close"])
    return filled.where(F.col("bar_date") >= F.lit(names.TRIM_FROM).cast("date"))


def indicator_table(clean: DataFrame, symbols: DataFrame, role: str | None = None,
                    only=names.NUMERIC_COLUMNS) -> DataFrame:
    """Bars of the given symbols in the research range with all indicators (or ``only`` some),
    filled per symbol and trimmed after the warm-up.

    ``symbols`` holds the symbol column and, when ``role`` is not given, a
    role column; the role rides through the panel as a per-symbol constant.
    """
    if role is not None:
        symbols = symbols.select("symbol").withColumn("role", F.lit(role))
    bars = in_research_range(clean.join(symbols.select("symbol", "role"), "symbol"))
    filled = indicator_panel(bars, carry=("role",), fill=names.NUMERIC_COLUMNS, only=only)
    return filled.where(F.col("bar_date") >= F.lit(names.TRIM_FROM).cast("date"))
