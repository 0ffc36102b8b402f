"""Ridge baseline: splits, folds, fits, penalty search and metrics against
direct numpy computations on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickloom.operators import ridge as rd

FEATS = ["f1", "f2", "f3"]


def rows_frame(spark, n=75, seed=2, symbols=("S",)):
    rng = np.random.default_rng(seed)
    data = []
    for s in symbols:
        x = rng.normal(size=(n, 3))
        y = x @ np.array([0.5, -1.0, 2.0]) + rng.normal(scale=0.3, size=n)
        for i in range(n):
            data.append((s, dt.date(2020, 1, 1) + dt.timedelta(days=i), *map(float, x[i]), float(y[i])))
    df = spark.createDataFrame(data, "symbol string, bar_date date, f1 double, f2 double, "
                                     "f3 double, y double")
    return rd.with_split(df), data


def direct_ridge(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    w = np.linalg.solve((x - xm).T @ (x - xm) + alpha * np.eye(x.shape[1]), (x - xm).T @ (y - ym))
    return ym - xm @ w, w


def test_split_and_fold_example(spark):
    rows, _ = rows_frame(spark, n=75)
    split = {r.row_number: r.split for r in rd.chronological_split(rows).collect()}
    assert sum(v == "train" for v in split.values()) == 60
    assert split[60] == "train" and split[61] == "test"
    folds = rd.fold_memberships(rows).collect()
    tests = {}
    trains = {}
    for r in folds:
        (tests if r.role == "test" else trains).setdefault(r.fold, []).append(r.row_number)
    assert [(min(tests[f]), max(tests[f])) for f in range(1, 6)] == \
        [(11, 20), (21, 30), (31, 40), (41, 50), (51, 60)]
    for f in range(1, 6):
        assert sorted(trains[f]) == list(range(1, min(tests[f])))


def test_fixed_penalty_fit_matches_direct_solution(spark):
    rows, data = rows_frame(spark, n=75)
    fitted = rd.fit(rows, alpha=1.0, features=FEATS).collect()[0]
    arr = np.array([d[2:] for d in data])[:60]
    b, w = direct_ridge(arr[:, :3], arr[:, 3], 1.0)
    assert fitted.terms == ["intercept", *FEATS]
    assert fitted.coefs == pytest.approx([b, *w], rel=1e-9, abs=1e-12)


def test_penalty_search_matches_direct_cross_validation(spark):
    rows, data = rows_frame(spark, n=90, seed=5)
    alphas = [0.001, 0.1, 1.0, 10.0, 100.0]
    fitted = rd.fit(rows, features=FEATS, alphas=alphas).collect()[0]
    arr = np.array([d[2:] for d in data])
    m = int(np.floor(0.8 * len(arr)))
    train = arr[:m]
    b_ = m // 6
    scores = []
    for a in alphas:
        errs = []
        for f in range(1, 6):
            start = m - (6 - f) * b_
            end = m - (5 - f) * b_
            bb, w = direct_ridge(train[:start, :3], train[:start, 3], a)
            pred = bb + train[start:end, :3] @ w
            errs.append(np.mean((train[start:end, 3] - pred) ** 2))
        scores.append(np.mean(errs))
    i = int(np.argmin(scores))
    assert fitted.best_alpha == alphas[i]
    assert fitted.cv_mse == pytest.approx(scores[i], rel=1e-9)
    b, w = direct_ridge(train[:, :3], train[:, 3], alphas[i])
    assert fitted.coefs == pytest.approx([b, *w], rel=1e-9, abs=1e-12)


def test_short_symbols_are_skipped(spark):
    rows, _ = rows_frame(spark, n=14, symbols=("TINY",))
    assert rd.fit(rows, features=FEATS, alphas=[1.0]).count() == 0


def test_predictions_and_metrics(spark):
    rows, data = rows_frame(spark, n=75)
    fitted = rd.fit(rows, alpha=1.0, features=FEATS)
    preds = rd.predictions(rows, fitted, FEATS)
    got = {r.split: r for r in rd.metrics(preds, p=3).collect()}
    arr = np.array([d[2:] for d in data])
    b, w = direct_ridge(arr[:60, :3], arr[:60, 3], 1.0)
    for split, part in (("train", arr[:60]), ("test", arr[60:])):
        res = part[:, 3] - (b + part[:, :3] @ w)
        n = len(part)
        r2 = 1 - (res @ res) / ((part[:, 3] - part[:, 3].mean()) ** 2).sum()
        g = got[split]
        assert g.n == n
        assert g.rmse == pytest.approx(np.sqrt(np.mean(res ** 2)), rel=1e-9)
        assert g.mape == pytest.approx(np.mean(np.abs(res) / np.maximum(np.abs(part[:, 3]), 2.220446e-16)),
                                       rel=1e-9)
        assert g.r2 == pytest.approx(r2, rel=1e-9)
        assert g.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - 3 - 1), rel=1e-9)
