"""Near duplicates by SimHash fingerprints and a vantage-point tree.

A fingerprint is 64 bits; texts that share most of their word shingles differ
in few bits. Finding all fingerprints within a few bits of each other is a
range search in Hamming space. A small vantage-point tree, fitted on a bounded
sample, splits that space into shards: each node holds a fingerprint and a
radius, points inside go left, the others right. By the triangle inequality a
match of q can only lie on the other side when q is within ``max_bits`` of the
boundary, so q also visits the shards that its ball overlaps. Every pair meets
in the home shard of its smaller fingerprint, where the same tree rule goes on
in numpy down to small exact blocks. The result is exact; the sample only
decides how even the shards are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.session import cut_lineage

SHARD_ROWS = 16_384  # fingerprints that should call one shard their home
MAX_DEPTH = 16  # at most 2**16 shards, and a sample of 64 fingerprints for each
LEAF = 128  # home fingerprints compared with every visitor directly


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one UTF-8 text; 0 for a text without words."""
    words = text.lower().split() if text else []  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, 42) for s in shingles])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(rows), 1 << 15):
        ones += np.unpackbits(rows[at:at + (1 << 15)], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(rows)).view(">i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of signed 64-bit fingerprints of whole texts."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = texts.cast(pa.binary())
            yield pa.array([text_fingerprint(v.as_py(), shingle_words) for v in values], pa.int64())

    return fingerprint(text)


def bits_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def best_split(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that part ``points`` evenly and put few of them
    within ``max_bits`` of the boundary; None when no candidate parts them."""
    best, cost = None, 0.97  # of the visits that an unsplit node costs
    for point in rng.choice(points, min(6, len(points)), replace=False):
        counts = np.bincount(bits_between(points, point), minlength=65)
        inside = np.concatenate([[0], np.cumsum(counts)]) / len(points)
        for radius in range(64):
            left = inside[radius + 1]
            near, far = inside[min(65, radius + max_bits + 1)], 1 - inside[max(0, radius - max_bits + 1)]
            # Home rows times visitors on both sides, against one shard with all.
            work = left * near + (1 - left) * far
            if 0.1 <= left <= 0.9 and work < cost:
                best, cost = (np.uint64(point), radius), work
    return best


def fit_tree(sample: np.ndarray, depth: int, max_bits: int) -> dict[int, tuple[np.uint64, int]]:
    """Splits by node number: the root is 1, the children of i are 2i and 2i+1."""
    rng, nodes, open_nodes = np.random.default_rng(7), {}, [(1, sample)]
    while open_nodes:
        node, points = open_nodes.pop()
        if node >> depth or len(points) < 8 or (split := best_split(points, max_bits, rng)) is None:
            continue
        nodes[node] = split
        inside = bits_between(points, split[0]) <= split[1]
        open_nodes += [(2 * node, points[inside]), (2 * node + 1, points[~inside])]
    return nodes


def route(points: np.ndarray, tree: dict, max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, its visitors, which of them are at home) for one batch."""
    todo = [(1, points, np.ones(len(points), bool))]
    while todo:
        node, visitors, home = todo.pop()
        if not len(visitors):
            continue
        if node not in tree:
            yield node, visitors, home
            continue
        far = bits_between(visitors, tree[node][0])
        inside, left, right = far <= tree[node][1], far - max_bits <= tree[node][1], far + max_bits > tree[node][1]
        todo += [(2 * node, visitors[left], (home & inside)[left]),
                 (2 * node + 1, visitors[right], (home & ~inside)[right])]


def close_pairs(points: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of pairs (a, b), a < b, at most ``max_bits`` apart, a at home here."""
    rng, todo = np.random.default_rng(11), [(points[home], points)]
    while todo:
        homes, visitors = todo.pop()
        if not len(homes) or not len(visitors):
            continue
        split = best_split(homes, max_bits, rng) if len(homes) > LEAF else None
        if split is None:
            for at in range(0, len(homes), LEAF):
                block = homes[at:at + LEAF]
                for start in range(0, len(visitors), 1 << 14):
                    others = visitors[start:start + (1 << 14)]
                    i, j = np.nonzero(np.bitwise_count(block[:, None] ^ others) <= max_bits)
                    keep = block[i] < others[j]
                    if keep.any():
                        yield block[i[keep]], others[j[keep]]
            continue
        point, radius = split
        own, far = bits_between(homes, point), bits_between(visitors, point)
        todo += [(homes[own <= radius], visitors[far - max_bits <= radius]),
                 (homes[own > radius], visitors[far + max_bits > radius])]


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (smallest, member) that connect what the pairs connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[i], label[j]), label.copy()
        for ends in (i, j, label[i], label[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[label[moved]], nodes[moved]


def fingerprint_links(fingerprints: DataFrame, max_bits: int, all_pairs: bool = True) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one long column of distinct values. With
    ``all_pairs=False`` each shard returns only edges that keep its pairs
    connected, at most one for each of its fingerprints: enough to find groups,
    and linear however dense a group is.
    """
    name = fingerprints.columns[0]
    rows = fingerprints.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, rows) / SHARD_ROWS)) + 1))
    share = max(1, rows // (64 << depth))
    sample = fingerprints.where(F.pmod(F.xxhash64(name), F.lit(share)) == 0).toPandas()[name]
    tree = fit_tree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), depth, max_bits)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch[name].to_numpy(np.int64).view(np.uint64)
            for shard, visitors, home in route(points, tree, max_bits):
                yield pd.DataFrame({"shard": shard, "fp": visitors.view(np.int64), "home": home})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        points = group["fp"].to_numpy(np.int64).view(np.uint64)
        a, b, held = [], [], 0
        for x, y in close_pairs(points, group["home"].to_numpy(bool), max_bits):
            a.append(x)
            b.append(y)
            held += len(x)
            if not all_pairs and held > 1 << 20:
                x, y = spanning_stars(np.concatenate(a), np.concatenate(b))
                a, b, held = [x], [y], 0
        none = np.empty(0, np.uint64)
        x, y = np.concatenate([none, *a]), np.concatenate([none, *b])
        if not all_pairs and len(x):
            x, y = spanning_stars(x, y)
        return pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    return (fingerprints.mapInPandas(to_shards, "shard long, fp long, home boolean")
            .groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; a component is what links connect, named by its smallest
    id. Null, empty and blank texts have fingerprint zero and are linked like
    others. Rows with a null id get a component but never name one that also
    has ids. Repeated rows stay repeated; an empty table gives an empty result;
    other columns are ignored.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fp")))
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    links = fingerprint_links(distinct.select("fp"), max_bits, all_pairs=False)
    grouped = connected_components(links).withColumnRenamed("node", "fp")
    rooted = cut_lineage(distinct.join(grouped, "fp", "left")
                         .select("fp", "first_id", F.coalesce("component", "fp").alias("root")))
    smallest = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
