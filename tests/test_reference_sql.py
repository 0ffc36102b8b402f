"""Jobs against independent DuckDB statements of their results, on the small
landed folder and on the folder of odd rows (NULLs, copies, repeated keys)."""

from __future__ import annotations

import pytest

from tests.compare import duck, frame_problems
from tickloom.plans import queries as q
from tickloom.plans import reference_sql as sql

CASES = {
    "land_bars": (q.land_bars, sql.CLEAN_BARS_SQL),
    "quarantined_bars": (q.quarantined_bars, sql.QUARANTINED_BARS_SQL),
    "missing_symbols": (q.missing_symbols, sql.MISSING_SYMBOLS_SQL),
    "symbol_universe": (q.symbol_universe, sql.SYMBOL_UNIVERSE_SQL),
    "band_breaks": (q.band_breaks, sql.BAND_BREAKS_SQL),
    "bollinger_bands": (q.bollinger_bands, sql.BOLLINGER_BANDS_SQL),
    "rsi": (q.rsi, sql.RSI_SQL),
    "momentum": (q.momentum, sql.MOMENTUM_SQL),
    "fill_gaps": (q.fill_gaps, sql.FILL_GAPS_SQL),
    "rolling_stats": (q.rolling_stats, sql.ROLLING_STATS_SQL),
    "first_difference": (q.first_difference, sql.FIRST_DIFFERENCE_SQL),
    "null_profile": (q.null_profile, sql.NULL_PROFILE_SQL),
    "null_map": (q.null_map, sql.NULL_MAP_SQL),
    "symbol_counts": (q.symbol_counts, sql.SYMBOL_COUNTS_SQL),
    "describe_columns": (q.describe_columns, sql.DESCRIBE_COLUMNS_SQL),
    "monthly_volume": (q.monthly_volume, sql.MONTHLY_VOLUME_SQL),
    "box_stats": (q.box_stats, sql.BOX_STATS_SQL),
    "histogram": (q.histogram, sql.HISTOGRAM_SQL),
    "exogenous_table": (q.exogenous_table, sql.EXOGENOUS_TABLE_SQL),
    "restrict_calendar": (q.restrict_calendar, sql.RESTRICT_CALENDAR_SQL),
    "calendar_difference": (q.calendar_difference, sql.CALENDAR_DIFFERENCE_SQL),
    "atr": (q.atr, sql.ATR_SQL),
    "adx": (q.adx, sql.ADX_SQL),
    "cci": (q.cci, sql.CCI_SQL),
    "stochastic": (q.stochastic, sql.STOCHASTIC_SQL),
    "obv": (q.obv, sql.OBV_SQL),
    "returns": (q.returns, sql.RETURNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["small_folder", "odd_folder"])
def test_job_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    job, statement = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck(statement, folder)
    assert frame_problems(got, want) == []
