"""Unit-root and cointegration statistics, screens and chain rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.functions import unitroot as ur
from tickloom.operators import cointegration as co


def naive_adf(y, constant=True):
    """The ADF rule written out with plain least squares (lstsq) per lag."""
    y = np.asarray(y, float)
    n = len(y)
    k_max = min(int(math.ceil(12 * (n / 100) ** 0.25)), n // 2 - (1 if constant else 0) - 1)
    dy = np.diff(y)

    def fit(k, start):
        rows = range(start, len(dy))
        x = [[y[t]] + [dy[t - j] for j in range(1, k + 1)] + ([1.0] if constant else [])
             for t in rows]
        x = np.array(x)
        z = dy[start:]
        beta, *_ = np.linalg.lstsq(x, z, rcond=None)
        resid = z - x @ beta
        rss = resid @ resid
        cov = rss / (len(z) - x.shape[1]) * np.linalg.inv(x.T @ x)
        return len(z) * math.log(rss / len(z)) + 2 * x.shape[1], beta[0] / math.sqrt(cov[0, 0]), len(z)

    aics = [fit(k, k_max)[0] for k in range(k_max + 1)]
    k = int(np.argmin(aics))
    _, t, nobs = fit(k, k)
    return t, k, nobs


def test_adf_matches_naive_statement():
    rng = np.random.default_rng(1)
    walk = np.cumsum(rng.normal(size=300)) + 100
    ar = np.zeros(300)
    for i in range(1, 300):
        ar[i] = 0.5 * ar[i - 1] + rng.normal()
    for series in (walk, ar):
        got = ur.adf(series)
        t, k, nobs = naive_adf(series)
        assert got.status == "ok"
        assert got.used_lag == k and got.nobs == nobs
        assert got.t_stat == pytest.approx(t, rel=1e-8)
    assert ur.pvalue(ur.adf(ar).t_stat, ur.ADF_CONSTANT_P) < 0.01
    assert ur.pvalue(ur.adf(walk).t_stat, ur.ADF_CONSTANT_P) > 0.05


def test_critical_values_and_pvalue_surfaces():
    c1, c5, c10 = ur.critical_values(1000, ur.ADF_CONSTANT_CRIT)
    assert (c1, c5, c10) == pytest.approx((-3.4369, -2.8644, -2.5683), abs=1e-4)
    # The p-value at the large-sample 5% critical value is close to 0.05.
    assert ur.pvalue(-2.8615, ur.ADF_CONSTANT_P) == pytest.approx(0.05, abs=0.005)
    assert ur.pvalue(-3.3361, ur.EG_TWO_SERIES_P) == pytest.approx(0.05, abs=0.005)
    assert ur.pvalue(-30.0, ur.ADF_CONSTANT_P) == 0.0
    assert ur.pvalue(5.0, ur.EG_TWO_SERIES_P) == 1.0


def test_adf_edge_cases():
    assert ur.adf(np.ones(50)).status == "constant"
    assert ur.adf(np.array([1.0, 2.0, 4.0])).status == "too_short"


def test_engle_granger_cases():
    rng = np.random.default_rng(7)
    x = np.cumsum(rng.normal(size=400)) + 50
    y = 2 * x + rng.normal(scale=0.5, size=400)
    res = ur.engle_granger(y, x)
    assert res.status == "ok" and res.p_value < 0.01 and res.nobs == 400
    assert res.crit == pytest.approx(ur.critical_values(399, ur.EG_TWO_SERIES_CRIT))
    other = np.cumsum(rng.normal(size=400))
    assert ur.engle_granger(other, x).p_value > 0.01
    perfect = ur.engle_granger(3 * x + 1, x)
    assert perfect.status == "perfect_fit" and perfect.p_value == 0.0 and perfect.t_stat is None


def series_frame(spark, data):
    start = dt.date(2020, 1, 1)
    rows = [(k, start + dt.timedelta(days=i + off), float(v))
            for k, (off, vals) in data.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "id string, day date, v double")


def test_pair_tests_report_short_and_disjoint_pairs(spark):
    rng = np.random.default_rng(3)
    base = np.cumsum(rng.normal(size=120)) + 30
    data = {"Y": (0, base), "A": (0, 2 * base + rng.normal(size=120)),
            "B": (110, base[:10]), "C": (500, base[:30])}
    s = series_frame(spark, data)
    pairs = spark.createDataFrame([("Y", "A"), ("Y", "B"), ("Y", "C")], "y_id string, x_id string")
    out = {r.x_id: r for r in co.pair_tests(s, s, pairs, co.MIN_COMMON).collect()}
    assert set(out) == {"A", "B", "C"}
    assert out["A"].status == "ok" and out["A"].p_value < 0.05 and out["A"].nobs == 120
    assert out["B"].status == "too_short" and out["B"].nobs == 10 and out["B"].p_value is None
    assert out["C"].status == "too_short" and out["C"].nobs == 0


def test_expand_layer_applies_exclusions_order_and_cap(spark):
    # Layer 1 of root R: children S1 and S2. Made-up pair statistics decide
    # which candidates pass the layer-2 threshold.
    edges = spark.createDataFrame(
        [("R", 1, "R", "S1", "stock", -5.0, 0.001), ("R", 1, "R", "S2", "stock", -5.0, 0.001)],
        "root string, layer int, parent string, child string, child_kind string, "
        "t_stat double, p_value double")
    ids = ["S1", "S2"] + [f"T{i}" for i in range(8)]
    cand = co.candidate_list(spark.createDataFrame([(i,) for i in ids], "id string"),
                             series=["gold", "oil"])
    stats = []
    for parent in ("S1", "S2"):
        for c in ids + ["gold", "oil", "R"]:
            if c != parent:
                stats.append((parent, c, -4.0, 0.001))
    stats_df = spark.createDataFrame(stats, "y_id string, x_id string, t_stat double, p_value double")
    new = co.expand_layer(edges, 2, stats_df, cand, cap=5).collect()
    by_parent = {}
    for r in new:
        by_parent.setdefault(r.parent, []).append(r.child)
    # S1 and S2 both pass in each direction: the edge keeps the smaller parent
    # (S1); the root and the already accepted pairs are never candidates.
    assert sorted(by_parent["S1"]) == ["S2", "T0", "T1", "T2", "T3"]
    assert sorted(by_parent["S2"]) == ["T0", "T1", "T2", "T3", "T4"]
    assert all(r.layer == 2 and r.child_kind == "stock" for r in new)


def test_connected_components_match_union_find(spark):
    edges = [("R", "a", "b"), ("R", "b", "c"), ("R", "d", "e"), ("R", "c", "f"),
             ("Q", "a", "z"), ("Q", "y", "x")]
    graph = spark.createDataFrame(edges, "root string, node_a string, node_b string")
    got = {(r.root, r.node): (r.component, r.size)
           for r in co.chain_components(graph).collect()}
    parent = {}

    def find(k):
        while parent.setdefault(k, k) != k:
            k = parent[k]
        return k

    for root, a, b in edges:
        ra, rb = find((root, a)), find((root, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for key in list(parent):
        groups.setdefault(find(key), []).append(key)
    for members in groups.values():
        comp = min(m[1] for m in members)
        for m in members:
            assert got[m] == (comp, len(members))
    assert len(got) == len(parent)


def test_screens_test_pairs_where_the_join_leaves_them(spark):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rng = np.random.default_rng(3)
    walks = {s: 50 + np.cumsum(rng.normal(size=60)) for s in ("R", "S", "X", "Y")}
    walks["Y"] = 2 * walks["R"] + rng.normal(size=60)

    def table(symbols, key="symbol", date="bar_date", value="close"):
        return spark.createDataFrame([(s, d, float(v)) for s in symbols for d, v in zip(days, walks[s])], f"{key} string, {date} date, {value} double")

    core, roots = table("RS"), F.array(F.lit("R"), F.lit("S"))
    screens = {"candidate": co.coint_screen_stocks(core, table("XY"), roots),
               "series_name": co.coint_screen_exogenous(core, table("XY", "series_name", "obs_date", "value"), roots)}
    for name, screen in screens.items():
        plan = screen._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
        got = {(r.root, r[name]): r for r in screen.collect()}
        assert set(got) == {(r, x) for r in "RS" for x in "XY"} and got["R", "Y"].cointegrated
        for (r, x), row in got.items():
            want = ur.engle_granger(walks[r], walks[x])
            assert (row.t_stat, row.p_value, row.nobs) == (pytest.approx(want.t_stat), pytest.approx(want.p_value), 60)
