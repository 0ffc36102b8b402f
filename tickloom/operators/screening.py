"""Screening of the secondary universe and calendar alignment with the
exogenous table.

Scores are per-symbol means of a few lag features, so the score table has
one row per symbol. The top-k pick is a ``TakeOrderedAndProject``: each task
keeps its own k best and only k rows per task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import names
from tickloom.functions.columns import series_window


SPREAD_COLUMNS = ("open", "momentum_1", "momentum_30", "momentum_50")
SCORED_COLUMNS = ("atr_14", *SPREAD_COLUMNS)  # all that scores need of an indicator table


def score_features(table: DataFrame, key="symbol", order="bar_date") -> DataFrame:
    """The five scoring features of every row: atr_14 three rows back and the
    sample std of the previous three values of four columns."""
    w = series_window(key, order)
    prev3 = w.rowsBetween(-3, -1)
    cols = {"atr_14_lag_3": F.lag(F.col("atr_14").cast("double"), 3).over(w)}
    for c in SPREAD_COLUMNS:
        cols[f"{c}_lag_std_1_3"] = F.stddev_samp(F.col(c).cast("double")).over(prev3)
    return table.select(key, order, *[e.alias(n) for n, e in cols.items()])


def symbol_scores(table: DataFrame, key="symbol") -> DataFrame:
    """Per-symbol means of the scoring features and their sum (NULL as 0)."""
    feats = score_features(table, key)
    means = feats.groupBy(key).agg(*[F.avg(f).alias(f"{f}_mean") for f in names.SCORE_FEATURES])
    total = sum(F.coalesce(F.col(f"{f}_mean"), F.lit(0.0)) for f in names.SCORE_FEATURES)
    return means.withColumn("total_score", total)


def top_symbols(scores: DataFrame, k: int = 200, key="symbol") -> DataFrame:
    """The k best total_score values, ties to the smaller symbol, ranked 1..k."""
    best = (scores.select(key, "total_score")
            .orderBy(F.col("total_score").desc_nulls_last(), F.col(key).asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("total_score").desc_nulls_last(),
                                              F.col(key).asc()))
    return best.withColumn("score_rank", rank.cast("int"))


def screen(table: DataFrame, top: DataFrame, key="symbol") -> DataFrame:
    """Every row of the kept symbols with their score and rank.

    ``top`` holds at most k rows, so it is broadcast.
    """
    return table.join(F.broadcast(top.select(key, "total_score", "score_rank")), key)


def root_symbols(core_table: DataFrame) -> Column:
    """Array of the core symbols present in a table, as a scalar subquery."""
    return core_table.agg(F.sort_array(F.collect_set("symbol"))).scalar()


def restrict_calendar(exo: DataFrame, core_table: DataFrame,
                      series: list[str] | None = None) -> DataFrame:
    """Exogenous rows on the dates each core root traded."""
    dates = core_table.select(F.col("symbol").alias("root"), F.col("bar_date").alias("obs_date"))
    return dates.join(exo, "obs_date").select(
        "root", "obs_date", *(series or [c for c in exo.columns if c != "obs_date"]))


def calendar_difference(exo: DataFrame, core_table: DataFrame) -> DataFrame:
    """Exogenous dates on which a core root has no row.

    The roots are the small core watchlist; each exogenous date is paired
    with every root by exploding the root list, and the root's own dates are
    removed with an anti join.
    """
    candidates = exo.select(F.explode(root_symbols(core_table)).alias("root"), "obs_date")
    have = core_table.select(F.col("symbol").alias("root"), F.col("bar_date").alias("obs_date"))
    return candidates.join(have, ["root", "obs_date"], "left_anti")
