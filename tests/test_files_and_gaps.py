"""CSV files, series ends, missing trading days, spreads and forecasts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickloom.functions import unitroot as ur
from tickloom.operators import cointegration as co
from tickloom.operators import gaps
from tickloom.sources import csv_files


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n - 1)


def test_text_that_is_no_number_becomes_null(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        'close,symbol,open,volume,bar_date,fetched_at\n'
        '1.5,"A,B",N/A,12.0,2020-01-02,2020-01-03T04:05:06.000007Z\n'
        'NaN,"say ""x""",3d,-,no date,\n'
        '1e3, C ,-2.5,7.5,2020-01-02,x\n')
    rows = csv_files.read_bars(spark, str(tmp_path)).collect()
    assert [r.symbol for r in rows] == ["A,B", 'say "x"', " C "]
    assert [(r.open, r.close, r.volume, r.high) for r in rows] == [
        (None, 1.5, 12, None), (None, None, None, None), (-2.5, 1000.0, None, None)]
    assert [r.bar_date for r in rows] == [dt.date(2020, 1, 2), None, dt.date(2020, 1, 2)]
    assert [r.fetched_at is None for r in rows] == [False, True, True]


def test_saved_table_reads_back_unchanged(spark, tmp_path):
    rows = [("a,b", 0.1 + 0.2), (' "q" ', 5e-324), ("", None), (None, -1.7976931348623157e308)]
    table = spark.createDataFrame(rows, "symbol string, value double")
    for _ in range(2):  # the second save takes the place of the first
        found = csv_files.save_table(table, str(tmp_path / "saved"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_series_ends(spark):
    bars = spark.createDataFrame([("A", day(i), float(i)) for i in range(1, 6)] + [("B", day(9), None)],
                                 "symbol string, bar_date date, close double")
    found = {(r.symbol, r.side, r.position): r.close for r in gaps.head_tail(bars, 2).collect()}
    assert found == {("A", "head", 1): 1.0, ("A", "head", 2): 2.0, ("A", "tail", 1): 5.0, ("A", "tail", 2): 4.0,
                     ("B", "head", 1): None, ("B", "tail", 1): None}


def test_missing_trading_days_form_runs(spark):
    schema = "symbol string, bar_date date"
    core = spark.createDataFrame([("C", day(i)) for i in (2, 3, 4, 6, 7, 9)], schema)
    # A lacks 3, 4, 6 (its bar on day 5, without trading, breaks nothing) and 9; B starts and ends without trading.
    days = {"A": (2, 5, 7, 10), "B": (1, 5), "D": (4,), "E": (6, 7)}
    bars = spark.createDataFrame([(s, day(i)) for s, at in days.items() for i in at], schema)
    found = gaps.refetch_ranges(bars, gaps.trading_calendar(core, day(1), day(12))).collect()
    assert sorted(map(tuple, found)) == [("A", day(3), day(7), 3), ("A", day(9), day(10), 1), ("B", day(2), day(5), 3)]


def test_spreads_follow_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(50, 5, 40)
    y = 3 + 2 * x + rng.normal(0, 1, 40)
    schema = "symbol string, bar_date date, close double"
    core = spark.createDataFrame([("R", day(i + 1), float(v)) for i, v in enumerate(y)], schema)
    partners = spark.createDataFrame([(s, day(i + 1), float(v)) for i, v in enumerate(x) for s, v in (("P", v), ("F", 7.0))], schema)
    screen = spark.createDataFrame([("R", "P", "ok", True), ("R", "F", "perfect_fit", True), ("R", "N", "ok", False)],
                                   "root string, candidate string, status string, cointegrated boolean")
    found = co.pair_spreads(core, partners, screen).toPandas()
    pair = found[found.partner == "P"].sort_values("bar_date")
    slope, intercept = np.polyfit(x, y, 1)
    assert pair.hedge_ratio.iloc[0] == pytest.approx(slope) and pair.intercept.iloc[0] == pytest.approx(intercept)
    rest = y - intercept - slope * x
    assert pair.spread.to_numpy() == pytest.approx(rest) and pair.zscore.to_numpy() == pytest.approx(rest / rest.std())
    flat = found[found.partner == "F"]
    assert (flat.hedge_ratio == 0).all() and flat.intercept.iloc[0] == pytest.approx(y.mean()) and flat.zscore.isna().all()


def test_constant_partner_gives_one_statistic_whatever_its_value():
    y = np.cumsum(np.random.default_rng(2).normal(size=200))
    found = [ur.engle_granger(y, np.full(200, v)).t_stat for v in (3.3, 10.1, 1e6)]
    assert found[0] is not None and found == [found[0]] * 3


def test_perfect_fit_keeps_its_critical_values():
    x = np.arange(50.0)
    found = ur.engle_granger(2 * x + 1, x)
    assert found.status == "perfect_fit" and found.t_stat is None and found.p_value == 0 and len(found.crit) == 3
