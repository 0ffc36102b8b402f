"""Mix sources to target weights by balanced sampling with the cube method.

A source's target over its size gives every document of it the same expected
number of copies: the whole part is certain, the fractional part is an
inclusion probability. The cube method moves these probabilities through the
null space of the balancing constraints (number of documents and number of
words) until they are 0 or 1, so both totals stay where they were. Each block
of a source flies on its own and leaves at most two open probabilities, besides
a few documents of every order of size that it holds back; the open ones of many
blocks form new blocks, until one block is left per source. There the documents
held back land together with the last open ones: of all ways to take them, the
one whose word total comes closest is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage

BLOCK_ROWS = 4096
HELD_BACK = 48  # documents of a block, at most a quarter of it
NEAR_ENOUGH = 0.002  # of a source's target; beyond it the landing may also repeat documents
LONG = 0.01  # of a source's target, in words: a document that is decided before the flight
EDGE = 1e-9  # probabilities this close to 0 or 1 are decided


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, cap: float) -> dict:
    """Words to take from each source: ``share`` of all words dealt by weight,
    at most ``cap`` times the source; what is over the cap is dealt again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, left, open_names = {}, share * sum(sizes.values()), [n for n in names]
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if weight[n] * unit > cap * sizes[n]]
        if not full:
            return targets | {n: weight[n] * unit for n in open_names}
        for name in full:
            targets[name] = float(cap * sizes[name])
            left -= targets[name]
        open_names = [n for n in open_names if n not in targets]
    return targets


def fly(shares: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase: decide all but at most two shares, keeping their sum and
    the sum of shares times sizes."""
    share, size = shares.tolist(), sizes.tolist()
    luck = rng.random(len(share)).tolist()
    active: list[int] = []
    for i in range(len(share)):
        active.append(i)
        if len(active) < 3:
            continue
        x, y, z = (size[k] for k in active)
        move = (y - z, z - x, x - y) if x != y or y != z else (1, -1, 0)
        ahead = min((((1 - share[k]) if m > 0 else share[k]) / abs(m) for k, m in zip(active, move, strict=True) if m))
        back = min(((share[k] if m > 0 else (1 - share[k])) / abs(m) for k, m in zip(active, move, strict=True) if m))
        step = ahead if luck[i] * (ahead + back) < back else -back
        for k, m in zip(active, move, strict=True):
            share[k] += step * m
        for k in active:
            if share[k] < EDGE or share[k] > 1 - EDGE:
                share[k] = float(round(share[k]))
        active = [k for k in active if 0 < share[k] < 1]
    return np.array(share)


def held_back(sizes: np.ndarray, most: int) -> np.ndarray:
    """Which documents wait for the landing: some of every order of size."""
    order = pd.Series(np.frexp(sizes)[1])
    turn = order.groupby(order).cumcount().to_numpy()
    mask = np.zeros(len(sizes), bool)
    mask[np.lexsort((np.arange(len(sizes)), turn))[:most]] = True
    return mask & (sizes > 0)


def decide_long(shares: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Decide documents of over ``least`` words at once, for no flight of short ones
    moves them far. What that adds or lacks in words, the others make up for."""
    out, off = shares.copy(), 0.0
    for i in np.flatnonzero((sizes > least) & (shares > 0) & (shares < 1)):
        more, fewer = off + (1 - shares[i]) * sizes[i], off - shares[i] * sizes[i]
        out[i], off = (1, more) if abs(more) < abs(fewer) else (0, fewer)
    is_open = (out > 0) & (out < 1)
    room = (out if off > 0 else 1 - out) * is_open
    words = float(room @ sizes)
    return np.clip(out - room * (off / words), 0, 1) if words else out


def closest_sum(sizes: list[int], wanted: float) -> list[int]:
    """0 or 1 for each size, so that the sum of those taken is closest to ``wanted``."""
    reached = [1]  # bit n is set when some of the sizes so far add up to n
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size)
    bits = reached[-1]
    low = bits & ((1 << math.floor(wanted) + 1) - 1)
    below, high = low.bit_length() - 1, bits >> math.floor(wanted) + 1
    above = math.floor(wanted) + (high & -high).bit_length() if high else None
    total = below if above is None or wanted - below <= above - wanted else above
    taken = []
    for size, before in zip(reversed(sizes), reversed(reached[:-1]), strict=True):
        taken.append(0 if before >> total & 1 else 1)
        total -= size * taken[-1]
    return taken[::-1]


def land(shares: np.ndarray, sizes: np.ndarray, whole: int, most: int, allowed: float) -> np.ndarray:
    """Whole numbers for the open ``shares``, so that the word total moves least.

    Each document is taken ``whole`` or one time more; if that misses the total by
    over ``allowed`` words, from never to ``most`` times.
    """
    at = np.flatnonzero((shares > 0) & (shares < 1))
    out, size, wanted = shares.copy(), sizes[at].tolist(), float(shares[at] @ sizes[at])
    out[at] = closest_sum(size, max(0.0, wanted))
    if abs(out[at] @ sizes[at] - wanted) > allowed:
        every = closest_sum(size * most, wanted + whole * sum(size))
        out[at] = np.reshape(every, (most, len(size))).sum(0) - whole
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                key_col: str | None = None) -> DataFrame:
    """(id, size, source_size, target, copies) for each row of ``docs``.

    ``copies`` says how often the mix takes the document, at most ``cap`` times. Sources take ``weights`` in code-point order, null last, over
    and over. Null texts have size 0; a source without words has target 0 and
    is not taken. Repeated rows count as so many documents. Reruns agree: the
    luck of a block depends on its rows alone. The totals per source, one row
    each, are the only data that pass through the driver. ``key_col``, a column
    that tells rows with the same id apart, is returned as well.
    """
    keys = [F.col(key_col).alias("key")] if key_col else []
    units = cut_lineage(docs.select(F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"),
                                    F.col(source_col).cast("string").alias("source"), *keys))
    totals = units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, share, cap)
    table = []
    for i, row in enumerate(sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))):
        name, size = row["source"], row["size"]
        copies = targets[name] / size if size else 0.0
        whole = math.floor(copies + EDGE)
        table.append((name, i, size, targets[name], whole, max(0.0, copies - whole), math.ceil(row["rows"] / BLOCK_ROWS)))
    plan = docs.sparkSession.createDataFrame(
        table, "name string, source_no int, source_size long, target double, whole int, share double, blocks int")
    known = units.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.schema)

    open_rows = 2 + min(HELD_BACK, BLOCK_ROWS // 4)  # of a block after its flight

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: what stays open at the end is short.
        order = ["size", "id", "share", *["key"] * bool(key_col)]
        group = group.sort_values(order, ascending=[False] + [True] * (len(order) - 1), ignore_index=True)
        size, share = group["size"].to_numpy(np.int64), group["share"].to_numpy(float)
        if group["blocks"].iloc[0] == 1 and len(size) > open_rows:
            share = decide_long(share, size, LONG * float(group["target"].iloc[0]))
        wait = held_back(size, open_rows - 2)
        seed = [int(group["source_no"].iloc[0]), len(group), int(size.sum())]
        share[~wait] = fly(share[~wait], size[~wait], np.random.default_rng(seed))
        if group["blocks"].iloc[0] == 1:
            share = land(share, size, int(group["whole"].iloc[0]), math.floor(cap), NEAR_ENOUGH * float(group["target"].iloc[0]))
        return group.assign(share=share)

    is_open, done = F.col("share").between(EDGE, 1 - EDGE), []
    blocks = max((row[-1] for row in table), default=0)
    while blocks:
        done.append(known.where(~is_open))
        block = F.pmod(F.xxhash64("id", "size", "blocks", *["key"] * bool(key_col)), "blocks")
        known = cut_lineage(known.where(is_open).groupBy("source_no", block.alias("block")).applyInPandas(settle, schema)
                            .withColumn("blocks", F.ceil(open_rows * F.col("blocks") / BLOCK_ROWS).cast("int")))
        blocks = 0 if blocks == 1 else math.ceil(open_rows * blocks / BLOCK_ROWS)
    for part in done:
        known = known.unionByName(part)
    return known.select(F.col("id").alias(id_col), "size", "source_size", "target",
                        (F.col("whole") + F.round("share").cast("int")).alias("copies"),
                        *[F.col("key").alias(key_col) for _ in keys])
