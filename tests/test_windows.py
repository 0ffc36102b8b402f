"""Per-series window operators on made-up series with gaps."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickloom.operators import windows as win


def series(spark, values_by_key):
    rows = [(k, dt.date(2020, 1, 1) + dt.timedelta(days=i), *vals)
            for k, seq in values_by_key.items() for i, vals in enumerate(seq)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, a double, b double")


def interpolate_plain(v):
    out = list(v)
    known = [i for i, x in enumerate(v) if x is not None]
    for i, x in enumerate(v):
        if x is not None:
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if before and after:
            p, n = before[-1], after[0]
            out[i] = v[p] + (v[n] - v[p]) * (i - p) / (n - p)
        elif before:
            out[i] = v[before[-1]]
        elif after:
            out[i] = v[after[0]]
    return out


def test_interpolate_linear_matches_plain_rule(spark):
    a1 = [None, 1.0, None, None, 4.0, None, 10.0, None]
    b1 = [2.0, None, 6.0, None, None, None, None, 0.0]
    a2 = [None, None, None]
    b2 = [5.0, None, 7.0]
    df = series(spark, {"X": list(zip(a1, b1)), "Y": list(zip(a2, b2))})
    got = {(r.symbol, r.bar_date): r for r in win.interpolate_linear(df, ["a", "b"]).collect()}
    for key, (a, b) in {"X": (a1, b1), "Y": (a2, b2)}.items():
        for col, vals in (("a", a), ("b", b)):
            want = interpolate_plain(vals)
            for i, w in enumerate(want):
                g = got[(key, dt.date(2020, 1, 1) + dt.timedelta(days=i))][col]
                assert (g is None and w is None) or g == pytest.approx(w)


def test_fill_forward_back(spark):
    a = [None, None, 3.0, None, 5.0, None]
    df = series(spark, {"X": [(v, None) for v in a]})
    out = [r.a for r in win.fill_forward_back(df, ["a", "b"]).orderBy("bar_date").collect()]
    assert out == [3.0, 3.0, 3.0, 3.0, 5.0, 5.0]
    assert all(r.b is None for r in win.fill_forward_back(df, ["a", "b"]).collect())


def test_lag_stats_example(spark):
    df = series(spark, {"X": [(float(v), None) for v in (1, 2, 3, 4)]})
    out = win.lag_stats(df, ["a"]).orderBy("bar_date").collect()
    assert [r.a_lag_avg_1_3 for r in out] == [None, 1.0, 1.5, 2.0]
    stds = [r.a_lag_std_1_3 for r in out]
    assert stds[:2] == [None, None]
    assert stds[2] == pytest.approx(math.sqrt(0.5)) and stds[3] == pytest.approx(1.0)
    assert out[1].a_lag_avg_1_3 == 1.0


def test_lag_statistics_fetch_each_earlier_row_once(spark):
    from tickloom.operators.windows import lag_stats

    rows = [("A", i, v, 2.0) for i, v in enumerate([1.0, None, 4.0, 1e12, 1e12 + 2])]
    found = lag_stats(spark.createDataFrame(rows, "symbol string, bar_date int, a double, b double"), ["a", "b"])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("windowspecdefinition") == 3
    last = found.orderBy("bar_date").collect()
    assert [r.a_lag_avg_1_3 for r in last[:4]] == [None, 1.0, 1.0, 2.5]
    assert [r.b_lag_std_1_3 for r in last] == [None, None, 0.0, 0.0, 0.0]


def test_lags_in_place_cross_batches_but_not_series(spark):
    rows = [(s, i, float(i) if i % 4 else None, 10 * i) for s in ("A", "B", "C") for i in range(1, 12 if s != "B" else 3)]
    df = spark.createDataFrame(rows, "symbol string, bar_date int, x double, n long").coalesce(1)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 2)
    try:
        got = win.lag_features_in_order(df, ["x", "n"])
        assert "Exchange" not in got._jdf.queryExecution().toString()
        got = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set(batch, before)
    want = win.lag_features(df, ["x", "n"]).select("symbol", "bar_date", *[f"{c}_lag_{k}" for c in ("x", "n") for k in (1, 2, 3)])
    assert got == sorted(map(tuple, want.collect()))
