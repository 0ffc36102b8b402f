"""Unit-root tests, pairwise cointegration screens and cointegration chains.

A series becomes one row that holds its days and values, bounded by the
calendar. A pair is then one row with two series, so joins move pairs rather
than pairs times days. Where many series meet many others, blocks of both sides are
grouped, so a series travels once to a block and not once to each of its pairs. The
tests are the numpy kernel in ``functions.unitroot``.

Screens pair each candidate with every root by exploding the root list over the
candidates' rows, so pairs without enough common dates still get a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions import names
from tickloom.functions import unitroot as ur
from tickloom.operators.components import connected_components
from tickloom.session import cut_lineage

MIN_COMMON = 20
SCREEN_P = 0.05
CHAIN_P = 0.01
CHAIN_CAP = 5
CHAIN_LAYERS = 4
BLOCK_SERIES = 64  # series on each side of the pairs that are tested together, about

ADF_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("t_stat", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("crit_1", T.DoubleType()),
    T.StructField("crit_5", T.DoubleType()), T.StructField("crit_10", T.DoubleType()),
    T.StructField("used_lag", T.IntegerType()), T.StructField("nobs", T.LongType()),
    T.StructField("status", T.StringType()),
])

PAIR_SCHEMA = T.StructType([
    T.StructField("y_id", T.StringType()), T.StructField("x_id", T.StringType()),
    T.StructField("t_stat", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("crit_1", T.DoubleType()), T.StructField("crit_5", T.DoubleType()),
    T.StructField("crit_10", T.DoubleType()), T.StructField("nobs", T.LongType()),
    T.StructField("status", T.StringType()),
])


def closes(table: DataFrame, key="symbol", date="bar_date") -> DataFrame:
    """(id, day, v): the non-null closes of an indicator table."""
    return (table.where(F.col("close").isNotNull())
            .select(F.col(key).alias("id"), F.col(date).alias("day"),
                    F.col("close").cast("double").alias("v")))


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    res = ur.adf(pdf["v"].to_numpy(dtype=float), constant=True)
    row = {"symbol": pdf["id"].iloc[0], "t_stat": res.t_stat, "p_value": None,
           "crit_1": None, "crit_5": None, "crit_10": None, "used_lag": res.used_lag,
           "nobs": res.nobs, "status": res.status}
    if res.status == "ok":
        row["p_value"] = ur.pvalue(res.t_stat, ur.ADF_CONSTANT_P)
        row["crit_1"], row["crit_5"], row["crit_10"] = ur.critical_values(
            res.nobs, ur.ADF_CONSTANT_CRIT)
    return pd.DataFrame([row], columns=ADF_SCHEMA.fieldNames())


def adf_test(table: DataFrame) -> DataFrame:
    """ADF test with a constant and AIC lag choice on each symbol's close."""
    return closes(table).groupBy("id").applyInPandas(_adf_group, ADF_SCHEMA)


def spread(df: DataFrame) -> int:
    """All shuffle partitions. Series are few bytes but much work, so they keep
    these instead of the few that their size would get."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def series_rows(series: DataFrame, side: str) -> DataFrame:
    """(id, days, values) of each (id, day, v) series, one row each, with ``side``
    before the names."""
    known = series.where(F.col("v").isNotNull() & ~F.isnan("v")).repartition(spread(series), "id")
    points = known.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("d"), "v"))).alias("p"))
    return points.select(F.col("id").alias(f"{side}_id"), F.col("p.d").alias(f"{side}_days"), F.col("p.v").alias(f"{side}_values"))


Series = tuple[np.ndarray, np.ndarray]


def _series(days, values) -> Series | None:
    """Distinct days in order and their values; None if there is no such series."""
    if days is None:
        return None
    days, at = np.unique(np.asarray(days), return_index=True)
    return days, np.asarray(values, float)[at]


def _tested(y_id: str, x_id: str, y: Series | None, x: Series | None, min_obs: int) -> dict:
    """The ``PAIR_SCHEMA`` row of one pair, from the days that both have."""
    row = dict.fromkeys(PAIR_SCHEMA.fieldNames()) | {"y_id": y_id, "x_id": x_id, "nobs": 0, "status": "too_short"}
    if y is None or x is None or not len(x[0]):
        return row
    at = np.minimum(np.searchsorted(x[0], y[0]), len(x[0]) - 1)
    common = x[0][at] == y[0]
    row["nobs"] = int(common.sum())
    if row["nobs"] >= max(min_obs, 3):
        res = ur.engle_granger(y[1][common], x[1][at[common]])
        row |= {"t_stat": res.t_stat, "p_value": res.p_value, "nobs": res.nobs, "status": res.status}
        row |= dict(zip(("crit_1", "crit_5", "crit_10"), res.crit or (None,) * 3))
    return row


def _test_pairs(min_obs: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            yield pd.DataFrame([_tested(p.y_id, p.x_id, _series(p.y_days, p.y_values), _series(p.x_days, p.x_values), min_obs)
                                for p in pairs.itertuples()], columns=PAIR_SCHEMA.fieldNames())

    return run


def tested_rows(pairs: DataFrame, min_obs: int) -> DataFrame:
    """Engle-Granger test of y on x for each row of two series (see ``series_rows``)."""
    return pairs.mapInPandas(_test_pairs(min_obs), PAIR_SCHEMA)


def pair_tests(ys: DataFrame, xs: DataFrame, pairs: DataFrame, min_obs: int = 0) -> DataFrame:
    """Engle-Granger test of y on x for each distinct (y_id, x_id) in ``pairs``.

    ``ys`` and ``xs`` are (id, day, v) series. Pairs with fewer than
    ``min_obs`` common non-null days, or none at all, get 'too_short'.
    """
    return packed_tests(cut_lineage(series_rows(ys, "y")), series_rows(xs, "x"), pairs, min_obs)


def packed_tests(ys: DataFrame, xs: DataFrame, pairs: DataFrame, min_obs: int) -> DataFrame:
    """``pair_tests`` of series that are rows already (see ``series_rows``).

    Both sides are dealt to blocks, and one task tests all pairs of two blocks."""
    wanted = cut_lineage(pairs.select("y_id", "x_id").distinct())
    sizes = wanted.agg(*[F.count_distinct(c) for c in wanted.columns]).first()
    blocks = [F.pmod(F.xxhash64(c), F.lit(math.ceil(n / BLOCK_SERIES) or 1)).alias(f"{c[0]}_block")
              for c, n in zip(wanted.columns, sizes, strict=True)]
    met, keys = wanted.select("*", *blocks), ["y_block", "x_block"]

    def test(ys: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        known = {y.y_id: _series(y.y_days, y.y_values) for y in ys.itertuples()}
        found = []
        for row in asked.itertuples():
            x = _series(row.x_days, row.x_values)
            found += [_tested(y_id, row.x_id, known.get(y_id), x, min_obs) for y_id in row.y_ids]
        return pd.DataFrame(found, columns=PAIR_SCHEMA.fieldNames())

    own_keys = ["own_y_block", "own_x_block"]
    own = (met.select("y_id", *[F.col(k).alias(f"own_{k}") for k in keys]).distinct().join(ys, "y_id")
           .repartition(spread(ys), *own_keys))
    asked = met.groupBy("x_id", *keys).agg(F.collect_list("y_id").alias("y_ids")).join(xs, "x_id", "left").repartition(spread(ys), *keys)
    return own.groupBy(*own_keys).cogroup(asked.groupBy(*keys)).applyInPandas(test, PAIR_SCHEMA)


def root_tests(ys: DataFrame, xs: DataFrame, roots: Column, min_obs: int = 0) -> DataFrame:
    """Test of each root, an id in ``ys``, on every series of ``xs`` but itself.

    The roots' series are written first. Spark then knows how small they are and
    sends them to the others, which stay where they are."""
    own = cut_lineage(series_rows(ys, "y"))
    paired = series_rows(xs, "x").select(F.explode(roots).alias("y_id"), "*").where(F.col("y_id") != F.col("x_id"))
    return tested_rows(paired.join(own, "y_id", "left"), min_obs)


def engle_granger(core_table: DataFrame, roots: Column) -> DataFrame:
    """Every ordered pair of different core symbols; y is the first."""
    c = closes(core_table)
    return root_tests(c, c, roots).select(
        F.col("y_id").alias("y_symbol"), F.col("x_id").alias("x_symbol"),
        "t_stat", "p_value", "crit_1", "crit_5", "crit_10", "nobs", "status")


def _screen(tests: DataFrame, x_name: str) -> DataFrame:
    return tests.select(F.col("y_id").alias("root"), F.col("x_id").alias(x_name),
                        "t_stat", "p_value", "crit_1", "crit_5", "crit_10", "nobs", "status",
                        F.coalesce(F.col("p_value") < SCREEN_P, F.lit(False)).alias("cointegrated"))


def coint_screen_stocks(core_table: DataFrame, secondary_table: DataFrame,
                        roots: Column) -> DataFrame:
    """Each core root (y) against each secondary symbol (x)."""
    return _screen(root_tests(closes(core_table), closes(secondary_table), roots, MIN_COMMON), "candidate")


def pair_spreads(core_table: DataFrame, secondary_table: DataFrame, screen: DataFrame) -> DataFrame:
    """Hedge ratio and daily spread of every cointegrated (root, partner).

    Per pair, the root's close is fitted on a constant and the partner's close
    over all common dates; the spread is what the fit leaves, and its z-score
    counts population standard deviations. A partner whose close never changes
    has hedge ratio 0. Pairs with a perfect fit have no z-score, for their
    spread is rounding alone.
    """
    hits = screen.where("cointegrated").select("root", F.col("candidate").alias("partner"), "status")
    y = closes(core_table).select(F.col("id").alias("root"), "day", F.col("v").alias("y"))
    x = closes(secondary_table).select(F.col("id").alias("partner"), "day", F.col("v").alias("x"))
    pair = Window.partitionBy("root", "partner")
    fitted = (hits.join(x, "partner").join(y, ["root", "day"])
              .withColumns({"hedge_ratio": F.coalesce(F.regr_slope("y", "x").over(pair), F.lit(0.0)),
                            "_y": F.avg("y").over(pair), "_x": F.avg("x").over(pair)})
              .withColumn("spread", F.col("y") - F.col("_y") - F.col("hedge_ratio") * (F.col("x") - F.col("_x"))))
    spreads = fitted.withColumn("_std", F.stddev_pop("spread").over(pair))
    sound = (F.col("status") != "perfect_fit") & (F.col("_std") > 0)
    return spreads.select("root", "partner", F.col("day").alias("bar_date"), "hedge_ratio",
                          (F.col("_y") - F.col("hedge_ratio") * F.col("_x")).alias("intercept"), "spread",
                          F.when(sound, F.col("spread") / F.col("_std")).alias("zscore"))


def series_values(exo_long: DataFrame) -> DataFrame:
    """(id, day, v) of the filled exogenous table in long form."""
    return exo_long.select(F.col("series_name").alias("id"), F.col("obs_date").alias("day"),
                           F.col("value").alias("v"))


def coint_screen_exogenous(core_table: DataFrame, exo_long: DataFrame,
                           roots: Column) -> DataFrame:
    """Each core root against each macro series on the root's trading days."""
    return _screen(root_tests(closes(core_table), series_values(exo_long), roots, MIN_COMMON), "series_name")


# Chains -----------------------------------------------------------------------------

EDGE_COLUMNS = ["root", "layer", "parent", "child", "child_kind", "t_stat", "p_value"]


def first_layer(stock_screen: DataFrame, exo_screen: DataFrame) -> DataFrame:
    """Layer 1: every screen hit of the root, no cap."""
    stocks = stock_screen.where("cointegrated").select(
        "root", F.lit(1).alias("layer"), F.col("root").alias("parent"),
        F.col("candidate").alias("child"), F.lit("stock").alias("child_kind"),
        "t_stat", "p_value")
    series = exo_screen.where("cointegrated").select(
        "root", F.lit(1).alias("layer"), F.col("root").alias("parent"),
        F.col("series_name").alias("child"), F.lit("exogenous").alias("child_kind"),
        "t_stat", "p_value")
    return stocks.unionByName(series)


def candidate_list(secondary_ids: DataFrame, series=names.MACRO_SERIES) -> DataFrame:
    """(candidate, kind, rank): secondary symbols in symbol order, then series."""
    stocks = secondary_ids.select(F.col("id").alias("candidate")).distinct().select(
        "candidate", F.lit("stock").alias("kind"), F.lit(0).alias("_k"),
        F.col("candidate").alias("_o"))
    spark = secondary_ids.sparkSession
    macro = spark.createDataFrame([(s, "exogenous", 1, f"{i:04d}") for i, s in enumerate(series)],
                                  "candidate string, kind string, _k int, _o string")
    return stocks.unionByName(macro)


def frontier(edges: DataFrame, layer: int, cap: int = CHAIN_CAP) -> DataFrame:
    """(root, parent, room): the distinct stock children of the layer before,
    each with the number of edges that it may still gain as a parent."""
    gained = (edges.where(F.col("layer") >= 2).groupBy("root", "parent")
              .agg(F.count(F.lit(1)).alias("gained")))
    return (edges.where((F.col("layer") == layer - 1) & (F.col("child_kind") == "stock"))
            .select("root", F.col("child").alias("parent")).distinct()
            .join(gained, ["root", "parent"], "left")
            .select("root", "parent", (F.lit(cap) - F.coalesce("gained", F.lit(0))).alias("room")))


def expand_layer(edges: DataFrame, layer: int, pair_stats: DataFrame,
                 candidates: DataFrame, cap: int = CHAIN_CAP,
                 threshold: float = CHAIN_P) -> DataFrame:
    """The new edges of ``layer`` from the stock children of ``layer - 1``.

    ``pair_stats`` holds the test of every (parent, candidate) pair that the
    frontier needs, as (y_id, x_id, t_stat, p_value).
    """
    stats = pair_stats.select(F.col("y_id").alias("parent"), F.col("x_id").alias("candidate"),
                              "t_stat", "p_value")
    tested = (stats.where(F.col("p_value") < threshold).join(frontier(edges, layer, cap), "parent")
              .join(candidates, "candidate"))
    seen = edges.select("root", F.least("parent", "child").alias("_a"),
                        F.greatest("parent", "child").alias("_b")).distinct()
    accepted = (tested.where((F.col("candidate") != F.col("parent")) &
                             (F.col("candidate") != F.col("root")))
                .withColumn("_a", F.least("parent", "candidate"))
                .withColumn("_b", F.greatest("parent", "candidate"))
                .join(seen, ["root", "_a", "_b"], "left_anti"))
    # Both directions accepted in one layer: keep the smaller parent.
    accepted = accepted.withColumn("_first", F.min("parent").over(Window.partitionBy("root", "_a", "_b")))
    ranked = (accepted.where(F.col("parent") == F.col("_first"))
              .withColumn("_rank", F.row_number().over(Window.partitionBy("root", "parent").orderBy("_k", "_o"))))
    return ranked.where(F.col("_rank") <= F.col("room")).select(
        "root", F.lit(layer).alias("layer"), "parent", F.col("candidate").alias("child"),
        F.col("kind").alias("child_kind"), "t_stat", "p_value")


def wave_pairs(open_parents: DataFrame, parents: DataFrame, wave: list[str]) -> DataFrame:
    """(y_id, x_id) tests of the open parents against one wave of candidates.

    Where a candidate is itself a smaller parent of the same root, the reverse
    test is needed too: it decides which of both directions is kept.
    """
    names_of_wave = F.array(*map(F.lit, wave)).cast("array<string>")
    pairs = (open_parents.select("root", "parent", F.explode(names_of_wave).alias("candidate"))
             .where(F.col("candidate") != F.col("parent")))
    reverse = (pairs.where(F.col("candidate") < F.col("parent"))
               .join(parents.select("root", F.col("parent").alias("candidate")), ["root", "candidate"], "left_semi"))
    return (pairs.select(F.col("parent").alias("y_id"), F.col("candidate").alias("x_id"))
            .union(reverse.select("candidate", "parent")).distinct())


# Chain graphs ----------------------------------------------------------------------------

def chain_graph(edges: DataFrame) -> DataFrame:
    """Undirected, de-duplicated edges per root with the largest layer and
    the degree of both ends."""
    und = (edges.select("root", F.least("parent", "child").alias("node_a"),
                        F.greatest("parent", "child").alias("node_b"), "layer")
           .groupBy("root", "node_a", "node_b").agg(F.max("layer").alias("layer")))
    ends = (und.select("root", F.col("node_a").alias("node"), F.col("node_b").alias("other"))
            .unionByName(und.select("root", F.col("node_b").alias("node"),
                                    F.col("node_a").alias("other"))))
    degree = ends.groupBy("root", "node").agg(F.count_distinct("other").cast("int").alias("deg"))
    da = degree.select("root", F.col("node").alias("node_a"), F.col("deg").alias("degree_a"))
    db = degree.select("root", F.col("node").alias("node_b"), F.col("deg").alias("degree_b"))
    return (und.join(da, ["root", "node_a"]).join(db, ["root", "node_b"])
            .select("root", "node_a", "node_b", F.col("layer").cast("int").alias("layer"),
                    "degree_a", "degree_b"))


def chain_components(graph: DataFrame) -> DataFrame:
    """(root, node, component, size): the component is its smallest node."""
    ends = graph.select(F.struct("root", F.col("node_a").alias("node")).alias("a"),
                        F.struct("root", F.col("node_b").alias("node")).alias("b"))
    labels = connected_components(ends).select("node.root", "node.node", F.col("component.node").alias("component"))
    size = labels.groupBy("root", "component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(size, ["root", "component"]).select("root", "node", "component", "size")
