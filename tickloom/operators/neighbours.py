"""Nearest-neighbour mutual information of many rows.

The estimate needs, for each point (x, y), the distance to its k-th neighbour in
the larger of both differences, and how many points lie nearer in x alone and in
y alone. Points are dealt to cells of about equal size: ranges of x, each cut
into ranges of y. A cell finds the neighbours within itself, which bounds the
distance from above. Only points whose bound reaches over the edge of their cell
visit the cells that it touches. The counts are differences of running totals
over the values in their order, so no task holds all rows of a feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordering import running_total
from tickloom.session import cut_lineage

NEIGHBOURS = 3
CELL_ROWS = 16_384
NOISE = 1e-10  # of a standard deviation, so that equal values have an order
POINT = "feature int, id long, x double, y double, "


def digamma(n: Column) -> Column:
    """Digamma of whole numbers from 1: the asymptotic series from n + 6 on, stepped back."""
    z = n + F.lit(6.0)
    series = F.log(z) - 1 / (2 * z) - 1 / (12 * z ** 2) + 1 / (120 * z ** 4) - 1 / (252 * z ** 6)
    return series - sum((1 / (n + F.lit(float(i))) for i in range(6)), F.lit(0.0))


def nearest(points: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int, own: bool) -> np.ndarray:
    """(query, k) ascending distances to the nearest of ``points`` that lie within
    ``bound``, infinite where there are fewer.

    Both are (x, y) rows; ``own`` says that the queries are the points themselves,
    in the same order, and a point isn't its own neighbour. Steps go outwards in
    x order until the difference in x alone is too large.
    """
    order = np.argsort(points[:, 0], kind="stable")
    xs, ys = points[order].T
    best = np.full((len(queries), k), np.inf)
    if own:
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ahead, back = place + 1, place - 1
    else:
        ahead = np.searchsorted(xs, queries[:, 0])
        back = ahead - 1
    for start, way in ((ahead, 1), (back, -1)):
        active, at = np.arange(len(queries)), start.copy()
        while len(active):
            inside = (at >= 0) & (at < len(xs))
            active, at = active[inside], at[inside]
            off = np.abs(xs[at] - queries[active, 0])
            near = off <= np.minimum(bound[active], best[active, -1])
            active, at, off = active[near], at[near], off[near]
            far = np.maximum(off, np.abs(ys[at] - queries[active, 1]))
            better = far < np.minimum(bound[active], best[active, -1])
            if better.any():
                rows = active[better]
                best[rows, -1] = far[better]
                best[rows] = np.sort(best[rows], axis=1)
            at = at + way
            if 0 < len(active) < 32:  # the last ones go on alone, many steps at once
                for i, first in zip(active, at, strict=True):
                    rest = slice(first, None) if way > 0 else slice(0, max(first + 1, 0))
                    far = np.maximum(np.abs(xs[rest] - queries[i, 0]), np.abs(ys[rest] - queries[i, 1]))
                    found = np.concatenate([best[i], far[far < bound[i]]])
                    best[i] = np.partition(found, k - 1)[:k]
                    best[i].sort()
                break
    return best


class Cells:
    """Edges of the cells of every feature: ``edges[f]`` is (x edges, y edges of each x range)."""

    def __init__(self, points: DataFrame, rows: int, features: int):
        self.side = max(1, math.ceil(math.sqrt(rows / CELL_ROWS)))
        self.edges = {f: (np.empty(0), [np.empty(0)]) for f in range(features)}
        if self.side == 1:
            return
        cuts, detail = [i / self.side for i in range(1, self.side)], 100 * self.side
        strips = {r.feature: np.array(r.e) for r in
                  points.groupBy("feature").agg(F.percentile_approx("x", cuts, detail).alias("e")).collect()}
        ranges = F.create_map(*[v for f, e in strips.items() for v in (F.lit(f), F.array(*map(F.lit, e.tolist())))])
        strip = F.size(F.filter(ranges[F.col("feature")], lambda e: e <= F.col("x")))
        found = points.groupBy("feature", strip.alias("strip")).agg(F.percentile_approx("y", cuts, detail).alias("e")).collect()
        for f, e in strips.items():
            self.edges[f] = (e, [np.empty(0)] * self.side)
        for r in found:
            self.edges[r.feature][1][r.strip] = np.array(r.e)

    def touched(self, rows: pd.DataFrame, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(cell, rows, at home) of the cells within ``reach`` of each row, for one feature."""
        x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
        x_edges, y_edges = self.edges[int(rows["feature"].iloc[0])]
        home_x = np.searchsorted(x_edges, x, "right")
        first, last = np.searchsorted(x_edges, x - reach, "right"), np.searchsorted(x_edges, x + reach, "right")
        for strip, cuts in enumerate(y_edges):
            at = np.flatnonzero((first <= strip) & (strip <= last))
            if not len(at):
                continue
            home_y = np.searchsorted(cuts, y[at], "right")
            low, high = np.searchsorted(cuts, y[at] - reach[at], "right"), np.searchsorted(cuts, y[at] + reach[at], "right")
            for cell in range(low.min(), high.max() + 1):
                here = (low <= cell) & (cell <= high)
                if here.any():
                    yield strip * self.side + cell, at[here], (home_x[at[here]] == strip) & (home_y[here] == cell)


def neighbour_distances(points: DataFrame, cells: Cells, k: int) -> DataFrame:
    """``points`` with ``reach``, the distance to the k-th neighbour."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("feature", sort=False):
                for cell, at, _ in cells.touched(rows, np.zeros(len(rows))):
                    yield rows.iloc[at].assign(cell=cell)

    def within(group: pd.DataFrame) -> pd.DataFrame:
        xy = group[["x", "y"]].to_numpy()
        near = nearest(xy, xy, np.full(len(xy), np.inf), k, own=True)
        return group.assign(near=pd.Series(list(near), group.index, object), reach=near[:, -1])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("feature", sort=False):
                for cell, at, home in cells.touched(rows, rows["reach"].to_numpy()):
                    out = rows.iloc[at[~home]]
                    if len(out):
                        yield out[["feature", "id", "x", "y", "reach"]].assign(cell=cell)

    def across(key: tuple, home: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        near = nearest(home[["x", "y"]].to_numpy(), visitors[["x", "y"]].to_numpy(), visitors["reach"].to_numpy(), k, own=False)
        return visitors[["feature", "id"]].assign(near=pd.Series(list(near), visitors.index, object))[np.isfinite(near[:, 0])]

    dealt = points.mapInPandas(deal, POINT + "cell int")
    inner = cut_lineage(dealt.groupBy("feature", "cell").applyInPandas(within, POINT + "cell int, near array<double>, reach double"))
    visits = inner.select("feature", "id", "x", "y", "reach").mapInPandas(visit, POINT + "reach double, cell int")
    closer = (inner.select("feature", "cell", "x", "y").groupBy("feature", "cell").cogroup(visits.groupBy("feature", "cell"))
              .applyInPandas(across, "feature int, id long, near array<double>"))
    more = closer.groupBy("feature", "id").agg(F.flatten(F.collect_list("near")).alias("more"))
    every = F.sort_array(F.concat("near", F.coalesce("more", F.array().cast("array<double>"))))
    return inner.join(more, ["feature", "id"], "left").select("feature", "id", "x", "y", every[k - 1].alias("reach"))


def nearer_counts(points: DataFrame) -> DataFrame:
    """(feature, id, nx, ny): other points nearer than ``reach`` in x and in y alone."""
    def ends(axis: str) -> list[Column]:
        value = F.col(axis)
        near = F.col("reach") - 1e-15 * (1 + F.abs(value))  # the neighbour that sets the reach stays out
        return [F.struct(F.lit(axis).alias("axis"), at.alias("at"), F.lit(order).alias("order"), F.lit(one).alias("one"), F.lit(sign).alias("sign"))
                for at, order, one, sign in ((value, 1, 1, 0), (value - near, 0, 0, -1), (value + near, 2, 0, 1))]

    marks = cut_lineage(points.select("feature", "id", F.inline(F.array(*ends("x"), *ends("y"))))
                        .withColumn("one", F.col("one").cast("long")))
    ranked = running_total(marks, "below", "one", "feature", "axis", "at", "order").where("sign != 0")
    count = {f"n{axis}": F.sum(F.when(F.col("axis") == axis, F.col("sign") * F.col("below"))) - 1 for axis in "xy"}
    return ranked.groupBy("feature", "id").agg(*[F.greatest(n, F.lit(0)).alias(name) for name, n in count.items()])


def mutual_information(rows: DataFrame, features: Sequence[str], target: str = "y", k: int = NEIGHBOURS) -> DataFrame:
    """(feature, mi_score): mutual information of ``target`` with each feature in
    nats, by the distances to the ``k``-th neighbours of the standardised pairs.

    Rows hold finite numbers. Equal values are told apart by noise far below any
    real difference. A constant feature or target, and tables of ``k`` rows or
    fewer, give 0; estimates below 0 become 0.
    """
    spark, features = rows.sparkSession, list(dict.fromkeys(features))
    schema = "feature string, mi_score double"
    if not features:
        return spark.createDataFrame([], schema)
    columns = [*features, target]
    numbered = cut_lineage(rows.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
                           .withColumn("id", F.monotonically_increasing_id()))
    facts = numbered.agg(F.count(F.lit(1)).alias("n"), *[f(f"c{i}").alias(f"{name}{i}") for i in range(len(columns)) for name, f in
                                                         (("mean", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    count, last = facts["n"], len(features)
    flat = [count <= k or facts[f"low{i}"] == facts[f"high{i}"] for i in range(len(columns))]
    varied = [] if flat[last] else [i for i in range(last) if not flat[i]]
    none = [(f, 0.0) for i, f in enumerate(features) if i not in varied]
    if not varied:
        return spark.createDataFrame(none, schema)

    def scaled(i: int) -> Column:
        luck = F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1 << 32)) / float(1 << 32) - 0.5
        return (F.col(f"c{i}") - facts[f"mean{i}"]) / facts[f"std{i}"] + NOISE * luck

    pairs = F.array(*[F.struct(F.lit(i).alias("feature"), scaled(i).alias("x")) for i in varied])
    points = (numbered.select("id", scaled(last).alias("y"), F.explode(pairs).alias("p"))
              .select("p.feature", "id", "p.x", "y"))
    near = cut_lineage(neighbour_distances(points, Cells(points, count, last), k))
    spread = F.avg(digamma(F.col("nx") + 1) + digamma(F.col("ny") + 1))
    score = digamma(F.lit(count)) + digamma(F.lit(k)) - spread
    named = spark.createDataFrame(list(enumerate(features)), "feature int, name string")
    found = (nearer_counts(near).groupBy("feature").agg(F.greatest(score, F.lit(0.0)).alias("mi_score"))
             .join(named, "feature").select(F.col("name").alias("feature"), "mi_score"))
    return found.union(spark.createDataFrame(none, schema))
