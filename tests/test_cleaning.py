"""Cleaning operators on small worked examples; all rows are made up."""

from __future__ import annotations

import math

import pytest

from tickloom.operators import cleaning as clean

INF, NAN = float("inf"), float("nan")


def frame(spark, values, symbol="A"):
    return spark.createDataFrame([(symbol, i, v) for i, v in enumerate(values)], "symbol string, bar_date int, x double")


def xs(df):
    return [r.x for r in df.orderBy("symbol", "bar_date").collect()]


def test_floor_lifts_zero_and_below_only(spark):
    assert xs(clean.floor_nonpositive(frame(spark, [-3.0, 0.0, 1e-12, 2.0, None]), ["x"])) == [1e-10, 1e-10, 1e-12, 2.0, None]


def test_extremes_take_the_nearest_earlier_value_of_their_symbol(spark):
    both = frame(spark, [INF, 1.0, 2e10, NAN, 3.0]).union(frame(spark, [-INF, 7.0], "B"))
    assert xs(clean.replace_extremes(both, ["x"])) == [1.0, 1.0, 1.0, 1.0, 3.0, 7.0, 7.0]


def test_logs_need_values_above_minus_one(spark):
    assert xs(clean.log_transform(frame(spark, [0.0, 1.0, -1.0, None]), ["x"])) == [0.0, pytest.approx(math.log(2)), None, None]


def test_outliers_are_counted_and_dropped_by_population_deviation(spark):
    rows = frame(spark, [0.0] * 19 + [1.0, None])  # mean 0.05, deviation 0.218: the 1 is 4.36 deviations off
    assert [tuple(r) for r in clean.zscore_outlier_counts(rows, ["x"]).collect()] == [("x", 1)]
    assert xs(clean.zscore_filter(rows, ["x"])) == [0.0] * 19 + [None]


def test_scaling_keeps_its_parameters_and_zeroes_constant_columns(spark, tmp_path):
    path = str(tmp_path / "scaler")
    assert xs(clean.standard_scale(frame(spark, [1.0, 3.0, None]), ["x"], path)) == [-1.0, 1.0, None]
    assert clean.read_scaler(spark.read.parquet(path)) == clean.Moments({"x": 2.0}, {"x": 1.0})
    assert xs(clean.standard_scale(frame(spark, [5.0, 5.0, None]), ["x"])) == [0.0, 0.0, None]
