"""Exploratory statistics against direct numpy computations and worked examples."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tickloom.functions.stats import t_two_sided_p
from tickloom.operators import eda
from tickloom.operators import screening as scr


def test_correlations_match_pairwise_numpy(spark):
    rnd = random.Random(3)
    rows = []
    for sym in ("A", "B", "C"):
        for i in range(60):
            x = rnd.gauss(0, 1)
            y = None if i % 7 == 0 else 2 * x + rnd.gauss(0, 0.5)
            z = 5.0                                   # constant column
            w = None if sym == "C" else rnd.random()  # never present for C
            rows.append((sym, x, y, z, w))
    df = spark.createDataFrame(rows, "symbol string, x double, y double, z double, w double")
    df = df.repartition(3)
    got = {(r.symbol, r.col_a, r.col_b): r.corr
           for r in eda.correlation_long(df, ["x", "y", "z", "w"], key="symbol").collect()}
    assert len(got) == 3 * 16
    for sym in ("A", "B", "C"):
        data = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows if r[0] == sym])
        for i, a in enumerate("xyzw"):
            for j, b in enumerate("xyzw"):
                m = ~np.isnan(data[:, i]) & ~np.isnan(data[:, j])
                u, v = data[m, i], data[m, j]
                if m.sum() < 2 or u.min() == u.max() or v.min() == v.max():
                    assert got[(sym, a, b)] is None, (sym, a, b)
                else:
                    assert got[(sym, a, b)] == pytest.approx(np.corrcoef(u, v)[0, 1], rel=1e-9)
                assert got[(sym, a, b)] == got[(sym, b, a)]


def test_t_p_values():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    # value from numerical integration of the t density
    assert t_two_sided_p(-3.5, 30) == pytest.approx(0.00147681, abs=1e-7)


def test_linear_trend_matches_least_squares(spark):
    rnd = random.Random(11)
    start = dt.date(2019, 1, 1)
    rows = [("S", start + dt.timedelta(days=3 * i), 100 + 0.05 * i + rnd.gauss(0, 1)) for i in range(80)]
    rows += [("FLAT", start + dt.timedelta(days=i), 7.0) for i in range(5)]
    rows += [("TWO", start, 1.0), ("TWO", start + dt.timedelta(days=1), 2.0)]
    df = spark.createDataFrame(rows, "symbol string, bar_date date, close double")
    got = {r.symbol: r for r in eda.linear_trend(df).collect()}
    x = np.array([(r[1].toordinal()) for r in rows if r[0] == "S"], dtype=float)
    y = np.array([r[2] for r in rows if r[0] == "S"])
    assert dt.date(2019, 1, 1).toordinal() == 737060
    slope, intercept = np.polyfit(x, y, 1)
    r = np.corrcoef(x, y)[0, 1]
    s = got["S"]
    assert s.n == 80
    assert s.slope == pytest.approx(slope, rel=1e-9)
    assert s.intercept == pytest.approx(intercept, rel=1e-9)
    assert s.r_value == pytest.approx(r, rel=1e-9)
    resid = y - (slope * x + intercept)
    se = math.sqrt((resid @ resid) / (len(x) - 2) / ((x - x.mean()) @ (x - x.mean())))
    assert s.std_err == pytest.approx(se, rel=1e-7)
    t = r * math.sqrt((len(x) - 2) / (1 - r * r))
    assert s.p_value == pytest.approx(t_two_sided_p(t, len(x) - 2), rel=1e-9)
    assert got["FLAT"].n == 5 and got["FLAT"].slope is None and got["FLAT"].p_value is None
    assert got["TWO"].slope == pytest.approx(1.0) and got["TWO"].std_err is None


def returns_frame(spark, closes, symbol="R"):
    start = dt.date(2021, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, close double")


def test_histogram_example(spark):
    # closes chosen so that the daily returns are 0, 1, 2, 3, 4
    closes = [1.0, 1.0, 2.0, 6.0, 24.0, 120.0]
    out = eda.histogram(returns_frame(spark, closes), bins=2).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 3]
    assert [r.lower for r in out] == [0.0, 2.0]
    assert [r.upper for r in out] == [2.0, 4.0]
    assert sum(r.percent for r in out) == pytest.approx(100.0)
    assert out[0].density == pytest.approx(2 / (5 * 2))


def test_histogram_single_value(spark):
    out = eda.histogram(returns_frame(spark, [1.0, 2.0]), bins=4).collect()
    assert sum(r["count"] for r in out) == 1
    assert min(r.lower for r in out) == pytest.approx(0.5)
    assert max(r.upper for r in out) == pytest.approx(1.5)


def test_kde_matches_direct_sum(spark):
    rnd = random.Random(5)
    closes = [100.0]
    for _ in range(300):
        closes.append(closes[-1] * (1 + rnd.gauss(0, 0.01)))
    closes[50] = None
    got = eda.kde(returns_frame(spark, closes), points=50, chunk=64).orderBy("point").collect()
    filled = []
    last = None
    for c in closes:
        last = c if c is not None else last
        filled.append(last)
    x = np.array([filled[i] / filled[i - 1] - 1 for i in range(1, len(filled))])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 50)
    want = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 50
    assert [r.x for r in got] == pytest.approx(list(grid), rel=1e-12)
    assert [r.density for r in got] == pytest.approx(list(want), rel=1e-9)


def test_kde_skips_constant_returns(spark):
    assert eda.kde(returns_frame(spark, [1.0, 1.0, 1.0, 1.0])).count() == 0


def monthly_frame(spark):
    rows = [("S", dt.date(2024, 1, 5), 1.0, 1), ("S", dt.date(2024, 3, 5), 2.0, 2)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, close double, volume long")


def test_monthly_volume_example(spark):
    out = eda.monthly_volume(monthly_frame(spark)).orderBy("month_end").collect()
    assert [r.month_end for r in out] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert [r.volume_sum for r in out] == [1, 0, 2]


def test_monthly_last_example(spark):
    df = monthly_frame(spark)
    df = df.withColumn("rsi_14", df.close * 10)
    out = eda.monthly_last(df).orderBy("month_end").collect()
    assert [r.close_last for r in out] == [1.0, None, 2.0]
    assert [r.rsi_last for r in out] == [10.0, None, 20.0]


def test_top_symbols_example(spark):
    scores = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", 3.0)],
                                   "symbol string, total_score double")
    out = scr.top_symbols(scores, 2).orderBy("score_rank").collect()
    assert [(r.symbol, r.score_rank) for r in out] == [("b", 1), ("c", 2)]


def test_box_stats_percentile_whiskers(spark):
    rnd = random.Random(21)
    closes = [100.0]
    for _ in range(200):
        closes.append(closes[-1] * (1 + rnd.gauss(0, 0.02)))
    df = returns_frame(spark, closes)
    got = eda.box_stats(df, whis=(5, 95)).collect()[0]
    x = np.array([closes[i] / closes[i - 1] - 1 for i in range(1, len(closes))])
    lo, hi = np.percentile(x, [5, 95])
    assert got.whisker_low == pytest.approx(lo, rel=1e-12)
    assert got.whisker_high == pytest.approx(hi, rel=1e-12)
    assert got.outliers_low == int((x < lo).sum()) and got.outliers_high == int((x > hi).sum())
    assert got.q1 == pytest.approx(np.percentile(x, 25), rel=1e-12)
