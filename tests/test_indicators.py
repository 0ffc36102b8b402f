"""Indicators against the row-by-row statements in brute.py."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tests import brute
from tickloom.functions import names
from tickloom.operators import indicators as ind
from tickloom.plans.tables import Landing

SCHEMA = "symbol string, bar_date date, open double, high double, low double, close double, volume long"


def built_bars(seed=7, days=140):
    """Two made-up symbols with a flat stretch, a halt (NULL prices), a NULL
    volume and a gap at the start."""
    rnd = random.Random(seed)
    rows = []
    for sym in ("AAA", "BBB"):
        price = 50.0
        for i in range(days):
            d = dt.date(2020, 1, 1) + dt.timedelta(days=i)
            if sym == "BBB" and 30 <= i < 60:
                o = h = lo = c = 42.0            # flat prices
            else:
                price = max(1.0, price * (1 + rnd.gauss(0, 0.02)))
                c = round(price, 4)
                o = round(c * (1 + rnd.uniform(-0.01, 0.01)), 4)
                h = round(max(o, c) * (1 + rnd.uniform(0, 0.01)), 4)
                lo = round(min(o, c) * (1 - rnd.uniform(0, 0.01)), 4)
            vol = rnd.randint(1000, 5000)
            if i in (5, 77):
                o = h = lo = c = None            # halted day
                vol = 0
            if i == 90:
                vol = None
            if sym == "AAA" and i == 0:
                c = None                         # first close missing
            rows.append((sym, d, o, h, lo, c, vol))
    return rows


def assert_close(got, want, what):
    if want is None:
        assert got is None or (isinstance(got, float) and math.isnan(got)), f"{what}: {got} vs NULL"
        return
    assert got is not None, f"{what}: NULL vs {want}"
    assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9), f"{what}: {got} vs {want}"


def check_panel(panel_rows, bars_rows):
    by_symbol = {}
    for r in bars_rows:
        by_symbol.setdefault(r["symbol"], []).append(r)
    got = {(r["symbol"], r["bar_date"]): r for r in panel_rows}
    assert len(got) == len(bars_rows)
    for sym, rows in by_symbol.items():
        rows.sort(key=lambda r: r["bar_date"])
        want = brute.panel(rows)
        for r, w in zip(rows, want):
            g = got[(sym, r["bar_date"])]
            for c in names.INDICATOR_COLUMNS:
                assert_close(g[c], w[c], f"{sym} {r['bar_date']} {c}")


def test_panel_on_built_rows(spark):
    rows = built_bars()
    df = spark.createDataFrame(rows, SCHEMA)
    panel = [r.asDict() for r in ind.indicator_panel(df).collect()]
    check_panel(panel, [r.asDict() for r in df.collect()])


def test_panel_on_landed_bars(spark, small_folder):
    bars = Landing(spark, small_folder).clean_bars().select("symbol", "bar_date", *names.BAR_COLUMNS)
    bars = bars.cache()
    panel = [r.asDict() for r in ind.indicator_panel(bars).collect()]
    check_panel(panel, [r.asDict() for r in bars.collect()])


def test_ema_examples(spark):
    assert brute.ema([1, 2, 3, 4], 3) == pytest.approx([1, 1.5, 2.25, 3.125])
    rows = [("X", dt.date(2020, 1, d), v) for d, v in zip(range(1, 6), [None, 1.0, None, 4.0, 5.0])]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, close double")
    got = ind.ema_recurrence(np.array([np.nan, 1, np.nan, 4, 5], dtype=float), 4)
    assert math.isnan(got[0])
    assert list(got[1:]) == pytest.approx([1, 1, 2.578947, 3.547368], abs=1e-6)
    out = ind.with_ema(df).orderBy("bar_date").collect()
    assert out[0].ema_12 is None or math.isnan(out[0].ema_12)
    assert out[1].ema_12 == 1.0


def test_band_breaks_are_outside_bands(spark):
    df = spark.createDataFrame(built_bars(), SCHEMA)
    breaks = ind.band_breaks(ind.bollinger_only(df)).collect()
    assert breaks
    for r in breaks:
        assert (r.side == "above" and r.close > r.bbu) or (r.side == "below" and r.close < r.bbl)


def test_signals_follow_thresholds(spark):
    df = spark.createDataFrame(built_bars(), SCHEMA)
    sig = ind.indicator_signals(ind.indicator_panel(df))
    panel = ind.indicator_panel(df).select("symbol", "bar_date", "rsi_14")
    joined = sig.join(panel, ["symbol", "bar_date"]).collect()
    for r in joined:
        if r.rsi_14 is None:
            assert r.rsi_overbought is None
        else:
            assert r.rsi_overbought == (r.rsi_14 > 70)
            assert r.rsi_oversold == (r.rsi_14 < 30)


def test_panel_plan_has_one_symbol_exchange(spark):
    df = spark.createDataFrame(built_bars(), SCHEMA).repartition(4)
    plan = ind.indicator_panel(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(symbol") <= 1


def test_indicator_table_fills_and_trims(spark):
    from tickloom.plans.tables import indicator_table
    start = dt.date(2019, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), *r[2:]) for s in ("AAA",)
            for i, r in enumerate(built_bars(days=140)[:140])]
    bars = spark.createDataFrame(rows, SCHEMA)
    symbols = spark.createDataFrame([("AAA",)], "symbol string")
    got = {r.bar_date: r for r in indicator_table(bars, symbols, "core").collect()}
    ordered = sorted((r for r in rows), key=lambda r: r[1])
    want = brute.panel([dict(zip(["symbol", "bar_date", "open", "high", "low", "close", "volume"], r))
                        for r in ordered])
    values = {c: [] for c in names.NUMERIC_COLUMNS}
    for r, w in zip(ordered, want):
        base = dict(zip(["open", "high", "low", "close", "volume"], r[2:]))
        for c in names.NUMERIC_COLUMNS:
            values[c].append(base[c] if c in base else w[c])
    for c, vals in values.items():
        last = None
        for i, v in enumerate(vals):                  # forward fill
            if v is None:
                vals[i] = last
            else:
                last = v
        first = next((v for v in vals if v is not None), None)
        vals[:] = [first if v is None else v for v in vals]   # leading gap
    trim = dt.date(2019, 3, 14)
    kept = [i for i, r in enumerate(ordered) if r[1] >= trim]
    assert sorted(got) == [ordered[i][1] for i in kept]
    for i in kept:
        g = got[ordered[i][1]]
        assert g.role == "core"
        for c in names.NUMERIC_COLUMNS:
            assert_close(g[c], values[c][i], f"{ordered[i][1]} {c}")


def test_panel_takes_one_pass_over_each_symbol(spark):
    """Window aggregates would add up each frame anew for every row."""
    panel = ind.indicator_panel(spark.createDataFrame(built_bars(), SCHEMA))
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("FlatMapGroupsInArrow") == 1
