"""Exact top-k search by inner product with a pivot table.

Inner products turn into distances by giving every vector one more component
that brings it to the length of the longest one in its block. Each block holds
the distances of its vectors to a few pivots. By the triangle inequality the
largest difference between a query's and a vector's distances to the same pivot
is a lower bound of their own distance, and so an upper bound of the score. A
query visits the vectors by their bounds and stops as soon as no later one can
reach its k-th best score. All scores are exact integers.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one task, so neither side is ever collected or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage

PIVOTS = 24
VECTORS_A_BLOCK, QUERIES_A_BLOCK = 65_536, 16_384
STEP = 512  # candidates scored at once


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of each component, or null if the vector is null or has
    a component that is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def best_in_block(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's k best vectors under another id."""
    lengths = (vectors.astype(float) ** 2).sum(1)
    longest = lengths.max(initial=0.0)
    points = np.column_stack([vectors, np.sqrt(longest - lengths)])
    starts = np.column_stack([queries, np.zeros(len(queries))])
    # Pivots far from each other: each is the vector farthest from those before it.
    pivots, nearest = [int(np.argmax(lengths))], np.full(len(points), np.inf)
    table = np.empty((min(PIVOTS, len(points)), len(points)))
    for row in range(len(table)):
        table[row] = np.sqrt(((points - points[pivots[row]]) ** 2).sum(1))
        nearest = np.minimum(nearest, table[row])
        pivots.append(int(np.argmax(nearest)))
    chosen, out = points[pivots[:len(table)]], []
    for q in range(len(queries)):
        to_pivots = np.sqrt(((chosen - starts[q]) ** 2).sum(1))
        low = np.abs(table - to_pivots[:, None]).max(0)
        high = ((queries[q].astype(float) ** 2).sum() + longest - low * low) / 2 + 1e-6 * (1 + longest)
        order = np.argsort(-high, kind="stable")
        found_ids, found = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            rows = order[at:at + STEP]
            if len(found) == k and high[rows[0]] < found[-1]:
                break
            rows = rows[ids[rows] != query_ids[q]]
            found_ids, found = np.append(found_ids, ids[rows]), np.append(found, vectors[rows] @ queries[q])
            best = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[best], found[best]
        out.append((np.full(len(found), q), found_ids, found))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) for each row of ``vectors`` that ``is_query``
    picks, against all rows with another id; ties go to the smaller id.

    Components are whole numbers (see ``quantise``). Null vectors and rows with
    a null id take no part, and vectors only meet vectors of their own length.
    Exactly repeated rows count once; different vectors under one id are
    separate candidates, and separate queries. With fewer than k candidates all
    are returned; an empty table gives an empty result.
    """
    sound = cut_lineage(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("is_query"))
        .where("id IS NOT NULL AND v IS NOT NULL").withColumn("n", F.size("v")))
    rows, queries = sound.agg(F.count("id"), F.count_if("is_query")).first()
    parallel = int(sound.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = max(math.ceil(rows / VECTORS_A_BLOCK), min(parallel, math.ceil(rows / 1024)), 1)
    right = max(math.ceil(queries / QUERIES_A_BLOCK), 1)
    own = F.pmod(F.xxhash64("id"), F.lit(left)).cast("int")
    asked = F.pmod(F.xxhash64("id", F.lit("query")), F.lit(right)).cast("int")
    stored = sound.select("n", own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(right - 1))).alias("part"), "id", "v")
    asking = (sound.where("is_query")
              .select("n", F.explode(F.sequence(F.lit(0), F.lit(left - 1))).alias("block"), asked.alias("part"), "id", "v"))

    def search(store: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "query", "id", "score"]
        if store.empty or ask.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in names})
        data, wanted = (np.unique(np.column_stack([f["id"], np.stack(f["v"].to_list())]).astype(np.int64), axis=0)
                        for f in (store, ask))
        query, ids, scores = best_in_block(wanted[:, 1:], data[:, 1:], wanted[:, 0], data[:, 0], k)
        keys = pd.util.hash_array(np.array([row.tobytes() for row in wanted], object)).view(np.int64)
        return pd.DataFrame(dict(zip(names, (wanted[query, 0], keys[query], ids, scores), strict=True)))

    keys = ["n", "block", "part"]
    found = (stored.groupBy(*keys).cogroup(asking.groupBy(*keys))
             .applyInPandas(search, "query_id long, query long, id long, score long"))
    rank = F.expr("row_number() OVER (PARTITION BY query_id, query ORDER BY score DESC, id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
