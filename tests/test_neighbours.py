"""Nearest-neighbour mutual information against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.operators import neighbours as nb


def harmonic(n: int) -> float:
    """Digamma of a whole number, from its definition."""
    return -0.5772156649015329 + sum(1 / i for i in range(1, n))


def direct(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    x, y = (x - x.mean()) / x.std(), (y - y.mean()) / y.std()
    noise = np.random.default_rng(1)
    x, y = x + 1e-10 * noise.random(len(x)), y + 1e-10 * noise.random(len(y))
    total = 0.0
    for i in range(len(x)):
        dx, dy = np.abs(x - x[i]), np.abs(y - y[i])
        far = np.maximum(dx, dy)
        far[i] = np.inf
        reach = np.sort(far)[k - 1]
        total += harmonic(int((dx < reach).sum())) + harmonic(int((dy < reach).sum()))  # each counts i itself: nx + 1
    return max(0.0, harmonic(len(x)) + harmonic(k) - total / len(x))


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    y = rng.normal(size=2500)
    return {"close_to_y": y + 0.1 * rng.normal(size=2500), "alone": rng.normal(size=2500), "heavy": np.exp(4 * rng.normal(size=2500)) * np.sign(y),
            "mostly_zero": np.where(rng.random(2500) < 0.4, 0.0, y ** 2), "steps": np.round(y), "flat": np.full(2500, 7.0), "y": y}


@pytest.mark.parametrize("cell_rows", [10_000, 60])
def test_scores_equal_a_direct_computation(spark, columns, monkeypatch, cell_rows):
    monkeypatch.setattr(nb, "CELL_ROWS", cell_rows)
    frame = spark.createDataFrame(list(zip(*[c.tolist() for c in columns.values()])), list(columns)).repartition(5)
    features = [c for c in columns if c != "y"]
    got = {r.feature: r.mi_score for r in nb.mutual_information(frame, features).collect()}
    assert got.pop("flat") == 0.0
    want = {f: direct(columns[f], columns["y"]) for f in got}
    assert len(got) == 5 and got == pytest.approx(want, abs=0.02, rel=0.02)


def test_cells_hold_a_bounded_share_of_a_feature(spark, columns, monkeypatch):
    monkeypatch.setattr(nb, "CELL_ROWS", 60)
    points = spark.createDataFrame([(0, i, float(x), float(y)) for i, (x, y) in enumerate(zip(columns["heavy"], columns["y"]))], nb.POINT[:-2])
    rows, cells = points.toPandas(), nb.Cells(points, 2500, 1)
    sizes = [len(at) for _, at, home in cells.touched(rows, np.zeros(2500)) if home.all()]
    assert sum(sizes) == 2500 and max(sizes) < 200


def test_tables_without_an_answer(spark):
    frame = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0)], "a double, y double")
    assert nb.mutual_information(frame, ["a"]).collect() == [("a", 0.0)]
    assert nb.mutual_information(frame.limit(0), ["a"]).collect() == [("a", 0.0)]
    assert nb.mutual_information(frame, []).count() == 0


def test_digamma_of_whole_numbers(spark):
    got = spark.range(1, 40).select(nb.digamma(F.col("id"))).collect()
    assert all(math.isclose(r[0], harmonic(n), abs_tol=1e-9) for n, r in enumerate(got, start=1))
