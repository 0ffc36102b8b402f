"""Feature tables, scores, monthly candles and chain graphs against plain pandas
loops and worked examples; all rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickloom.functions import names
from tickloom.functions.columns import select_features, suffix_columns
from tickloom.operators import cointegration as co
from tickloom.operators import eda, profile, screening
from tickloom.plans import queries as q
from tickloom.plans.tables import Landing
from tickloom.sources import bars

COLUMNS = names.NUMERIC_COLUMNS
START = dt.date(2021, 3, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Two symbols with gaps, zeros, negative values and one huge value."""
    rng, parts = np.random.default_rng(8), []
    for symbol, n in (("A", 14), ("B", 9)):
        values = pd.DataFrame(rng.normal(5, 4, (n, len(COLUMNS))).round(3), columns=COLUMNS)
        values = values.mask(rng.random(values.shape) < 0.15)
        values.loc[2, "high"], values.loc[4, "obv"] = 5e12, 0.0
        parts.append(values.assign(symbol=symbol, bar_date=[START + dt.timedelta(days=i) for i in range(n)]))
    rows = pd.concat(parts, ignore_index=True)
    data = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in row)
            for row in rows[["symbol", "bar_date", *COLUMNS]].itertuples(index=False)]
    schema = "symbol string, bar_date date, " + ", ".join(f"{c} double" for c in COLUMNS)
    return spark.createDataFrame(data, schema), rows


def plain_unscaled(group: pd.DataFrame, core: bool) -> pd.DataFrame:
    base = group[COLUMNS].ffill().bfill()
    out = dict(base)
    for c in COLUMNS:
        lags = pd.concat([base[c].shift(k) for k in (1, 2, 3)], axis=1)
        for k in (1, 2, 3):
            out[f"{c}_lag_{k}"] = lags.iloc[:, k - 1]
        out[f"{c}_lag_avg_1_3"], out[f"{c}_lag_std_1_3"] = lags.mean(axis=1), lags.std(axis=1)
    out["diff_close_ema"] = base["close"] - base["ema_50"]
    out["ratio_close_ema"] = base["close"] / base["ema_50"]
    out = pd.DataFrame(out)
    if core:
        out = out.mask(out <= 0, 1e-10).ffill().bfill()
    else:
        out = out.interpolate(limit_direction="both")
    return out.mask(out > 1e10).ffill().bfill()


def test_scores_and_screen(panel):
    table, rows = panel
    want = {}
    for symbol, g in rows.groupby("symbol"):
        means = [g["atr_14"].shift(3).mean()]
        for c in ("open", "momentum_1", "momentum_30", "momentum_50"):
            means.append(pd.concat([g[c].shift(k) for k in (1, 2, 3)], axis=1).std(axis=1).mean())
        want[symbol] = np.nansum(means)
    scores = screening.symbol_scores(table)
    assert {r.symbol: r.total_score for r in scores.collect()} == pytest.approx(want)
    kept = screening.screen(table, screening.top_symbols(scores, 1)).collect()
    best = max(want, key=want.get)
    assert {r.symbol for r in kept} == {best} and len(kept) == (rows["symbol"] == best).sum()


def test_largest_cells(panel):
    table, rows = panel
    found = profile.global_extrema(table).first()
    assert (found.max_value, found.min_value) == (5e12, rows[COLUMNS].min().min())
    large = profile.large_value_report(table).collect()
    assert [(r.column_name, r.value) for r in large] == [("high", 5e12)] * 2


def test_monthly_candles_keep_empty_months(spark):
    rows = [("A", dt.date(2021, 1, 4), None, 9.0, 7.0, 8.0, 10, None, 8.0),
            ("A", dt.date(2021, 1, 5), 8.5, 9.5, 8.0, None, None, None, 8.1),
            ("A", dt.date(2021, 3, 1), 4.0, 5.0, 3.0, 4.5, 7, 6.0, None)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, "
                                       "close double, volume long, sma_50 double, ema_50 double")
    got = [tuple(r)[1:] for r in eda.monthly_candles(bars).orderBy("month_end").collect()]
    assert got == [(dt.date(2021, 1, 31), 8.5, 9.5, 7.0, 8.0, 10, None, 8.1),
                   (dt.date(2021, 2, 28), None, None, None, None, 0, None, None),
                   (dt.date(2021, 3, 31), 4.0, 5.0, 3.0, 4.5, 7, 6.0, None)]


def test_chain_graph_merges_directions(spark):
    edges = spark.createDataFrame([("R", 1, "R", "B"), ("R", 2, "B", "C"), ("R", 3, "C", "B"), ("Q", 1, "Q", "B")],
                                  "root string, layer int, parent string, child string")
    got = {tuple(r) for r in co.chain_graph(edges).collect()}
    assert got == {("R", "B", "R", 1, 2, 1), ("R", "B", "C", 3, 2, 1), ("Q", "B", "Q", 1, 1, 1)}


def test_features_are_picked_and_renamed_once(spark):
    table = spark.createDataFrame([("A", START, 1.0, 2.0)], "symbol string, bar_date date, close double, volume double")
    picked = select_features(table, ["volume", "close", "volume", "absent", "symbol"])
    assert picked.columns == ["symbol", "bar_date", "volume", "close"]
    assert suffix_columns(picked, "_core").columns == ["symbol_core", "bar_date", "volume_core", "close_core"]
    assert suffix_columns(picked, "_core").first() == ("A", START, 2.0, 1.0)


def test_scores_build_only_their_indicators(spark, small_folder):
    plan = q.symbol_scores(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan and "Pandas" not in plan


def test_some_columns_equal_those_of_the_whole_table(spark, small_folder):
    t = Landing(spark, small_folder)
    some = ["open", "adx_14", "obv", "momentum_7"]
    rows = [sorted(map(tuple, t.secondary_indicator_table(*only).select("symbol", "bar_date", *some).collect())) for only in ((), (some,))]
    assert rows[0] == rows[1]


def test_reports_cover_every_section(spark, small_folder):
    t = Landing(spark, small_folder)
    report = q.symbol_eda(spark, small_folder).toPandas()
    assert not report.duplicated(["symbol", "section", "item"]).any()
    core = set(t.core_closes().select("symbol").distinct().toPandas()["symbol"])
    sizes = report.groupby(["section", "symbol"]).size().unstack()
    assert set(sizes.columns) == core and (sizes.loc["return_density_x"] == 1000).all() and (sizes.loc["correlation"] == 25 * 25).all()
    assert {"trend", "monthly_rsi_last", "monthly_ema_last", "return_histogram", "return_box", "return_density_density"} <= set(sizes.index)
    months = eda.monthly_candles(t.core_indicator_table()).toPandas()
    closes = report[report.section == "monthly_close_last"].sort_values(["symbol", "item"])["value"]
    np.testing.assert_allclose(closes, months.sort_values(["symbol", "month_end"])["close_last"])


def test_bad_bars_are_kept_beside_the_clean_table(spark, small_folder, tmp_path):
    raw = Landing(spark, small_folder).price_bars()
    clean = bars.land_with_quarantine(raw, f"{tmp_path}/clean", f"{tmp_path}/bad")
    assert clean.count() == bars.land_bars(raw).count()
    bad = spark.read.parquet(f"{tmp_path}/bad")
    assert bad.where("reason IS NULL").isEmpty() and bad.count() == bars.quarantined_bars(raw).count() > 0
