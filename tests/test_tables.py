"""Shared research tables against the wider ones that they stand in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tickloom.operators import ridge as rd
from tickloom.operators.components import connected_components
from tickloom.plans import queries as q
from tickloom.plans.tables import Landing


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_closes_equal_those_of_the_indicator_tables(spark, small_folder):
    t = Landing(spark, small_folder)
    keys = ["symbol", "bar_date", "close"]
    assert rows(t.core_closes()) == rows(t.core_indicator_table().select(*keys))
    assert rows(t.secondary_closes()) == rows(t.secondary_indicator_table().select(*keys))


def test_core_rows_are_picked_before_the_shuffle(spark, small_folder):
    plan = Landing(spark, small_folder).core_closes()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi") and "InPandas" not in plan and "InArrow" not in plan


def test_lags_count_rows_of_the_exogenous_table(spark, small_folder):
    table = q.exogenous_table(spark, small_folder).toPandas().sort_values("obs_date", ignore_index=True)
    lags = q.exogenous_lag_features(spark, small_folder).toPandas()
    assert len(lags) == len(table) * (len(table.columns) - 1) * 3
    two = lags[lags.feature == "gold_lag_2"].sort_values("obs_date")["value"].reset_index(drop=True)
    pd.testing.assert_series_equal(two, table["gold"].shift(2), check_names=False)


def test_fixed_penalty_fits_short_series(spark):
    features = ["a", "b"]
    data = [("S", i, float(i), float(i * i % 5), 2.0 * i, "train", 8) for i in range(1, 9)]
    frame = spark.createDataFrame(data, "symbol string, row_number int, a double, b double, y double, split string, _m int")
    frame = frame.withColumn("bar_date", F.col("row_number"))
    assert rd.fit(frame, alpha=1.0, features=features).count() == 1


def test_long_path_is_one_component(spark):
    path = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(path.union(spark.createDataFrame([(9000, 9001), (9001, 9001)], path.schema)))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 3001), (9000, 2)}


def test_size_estimates_stay_near_the_data(spark):
    path = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    plan = connected_components(path)._jdf.queryExecution().optimizedPlan()
    assert int(str(plan.stats().sizeInBytes())) < 1 << 20
