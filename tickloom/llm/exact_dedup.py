"""Exact duplicates found by counting quotient filters and checked byte by byte.

A 64-bit fingerprint splits into a quotient (its high bits) and a remainder.
Every partition of the input builds a counting filter: for each quotient the
sorted remainders with their counts. The filters of one quotient merge by their
sorted remainders without loss, so the counts of the merged filter are the corpus
counts. Quotients grow in number with the rows, so a merge stays small.

Only texts whose fingerprint counts more than one go on to byte verification,
where rows are grouped by the whole normalised text; map-side aggregation folds
the copies of a large group before the shuffle. Tasks know these texts by a bitmap
that gives each repeated fingerprint ``BITS_EACH`` bits. Bits shared by chance send
about three in a hundred of the other texts along; they never change a result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage

QUOTIENT_ROWS = 1 << 20  # fingerprints that share a quotient, about
MAX_QUOTIENT_BITS = 20
FILTER_ROWS = 1 << 22  # fingerprints that one partition's filter holds before it is sent on
BITS_EACH = 8
MAX_BITMAP = 1 << 30  # bits, 128 MB; with more repeated fingerprints more texts go along by chance
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd, with mixed bits


def normalise(text: bytes | None) -> bytes:
    """Lower-case A-Z and nothing else; null counts as empty."""
    return text.lower() if text else b""


def fingerprints(bodies: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(b) for b in bodies), np.uint64, len(bodies))


def digests(text: Column) -> Column:
    """Struct (fp, sha256) of the whole normalised text."""

    @F.arrow_udf("fp long, sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bodies = [normalise(v.as_py()) for v in texts.cast(pa.binary())]
            shas = [hashlib.sha256(b).hexdigest() for b in bodies]
            yield pa.StructArray.from_arrays([pa.array(fingerprints(bodies).view(np.int64)), pa.array(shas, pa.string())],
                                             ["fp", "sha256"])

    return digest(text)


def merge_runs(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run out of several: equal remainders add their counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], remainders[1:] != remainders[:-1]])) if len(order) else order
    return remainders[first], np.add.reduceat(counts, first) if len(first) else counts


def split_fingerprints(values: np.ndarray, quotient_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(quotient, remainder) of each value."""
    if not quotient_bits:
        return np.zeros(len(values), np.int64), values
    low = np.uint64(64 - quotient_bits)
    return (values >> low).astype(np.int64), values & ((np.uint64(1) << low) - np.uint64(1))


def repeated_remainders(marked: DataFrame, quotient_bits: int) -> DataFrame:
    """(quotient, remainders, n) of all fingerprints that occur more than once."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def flush() -> pd.DataFrame:
            values, counts = merge_runs(np.concatenate(held), np.ones(sum(map(len, held)), np.int64))
            quotient, remainder = split_fingerprints(values, quotient_bits)
            starts = np.flatnonzero(np.diff(quotient, prepend=-1))
            held.clear()
            return pd.DataFrame({"quotient": quotient[starts].astype(np.int32),
                                 "remainders": [r.tobytes() for r in np.split(remainder, starts[1:])],
                                 "counts": [c.tobytes() for c in np.split(counts, starts[1:])]})

        for batch in batches:
            held.append(batch["fp"].to_numpy(np.int64).view(np.uint64))
            if sum(map(len, held)) >= FILTER_ROWS:
                yield flush()
        if sum(map(len, held)):
            yield flush()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge_runs(np.frombuffer(b"".join(group["remainders"]), np.uint64),
                                    np.frombuffer(b"".join(group["counts"]), np.int64))
        found = values[counts > 1]
        return pd.DataFrame({"quotient": [group["quotient"].iloc[0]], "remainders": [found.tobytes()], "n": [len(found)]})

    return (marked.select("fp").mapInPandas(build, "quotient int, remainders binary, counts binary")
            .groupBy("quotient").applyInPandas(merge, "quotient int, remainders binary, n long").where("n > 0"))


class Bitmap:
    """Repeated fingerprints: of each quotient's own ``2 ** width`` bits a
    fingerprint sets one for each mixer."""

    def __init__(self, repeated: DataFrame, quotient_bits: int):
        count = repeated.agg(F.sum("n")).first()[0] or 0
        bits = min(MAX_BITMAP, max(1, BITS_EACH * count))
        self.quotient_bits, self.width = quotient_bits, max(3, math.ceil(math.log2(bits)) - quotient_bits)
        size, places = 1 << (self.width - 3), self.places

        def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for quotient, remainders in zip(batch["quotient"], batch["remainders"], strict=True):
                    bits = np.zeros(8 * size, np.uint8)
                    bits[places(np.frombuffer(remainders, np.uint64))] = 1
                    yield pd.DataFrame({"quotient": [quotient], "bits": [np.packbits(bits).tobytes()]})

        self.bits = np.zeros(size << quotient_bits, np.uint8)
        for row in repeated.select("quotient", "remainders").mapInPandas(mark, "quotient int, bits binary").toLocalIterator():
            self.bits[row.quotient * size:(row.quotient + 1) * size] = np.frombuffer(row.bits, np.uint8)

    def places(self, remainders: np.ndarray) -> np.ndarray:
        return ((remainders[:, None] * MIXERS) >> np.uint64(64 - self.width)).astype(np.int64)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        quotient, remainder = split_fingerprints(values, self.quotient_bits)
        at = (quotient[:, None] << self.width) + self.places(remainder)
        return (self.bits[at >> 3] & (128 >> (at & 7)) > 0).all(axis=1)


def candidates(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """(id, body) of the documents whose text may occur more than once."""
    bits = min(MAX_QUOTIENT_BITS, max(0, math.ceil(math.log2(max(1, marked.count()) / QUOTIENT_ROWS))))
    bitmap = docs.sparkSession.sparkContext.broadcast(Bitmap(cut_lineage(repeated_remainders(marked, bits)), bits))

    @F.arrow_udf("binary")
    def body_if_repeated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bodies = [normalise(value.as_py()) for value in texts.cast(pa.binary())]
            keep = bitmap.value.may_hold(fingerprints(bodies)).tolist()
            yield pa.array([body if k else None for body, k in zip(bodies, keep, strict=True)], pa.binary())

    return docs.select("id", body_if_repeated("text").alias("body")).where("body IS NOT NULL")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The largest id of a group stays; rows that share this id share its
    fate, and a null id stays only in a group without other ids. An empty table
    gives an empty result; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = cut_lineage(source.select("id", digests(F.col("text")).alias("d")).select("id", "d.fp", "d.sha256"))
    verified = cut_lineage(
        candidates(source, marked).groupBy("body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").select(F.sha2("body", 256).alias("sha256"), "keep_id", "group_size"))
    found = marked.select("id", "sha256").join(verified, "sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha256").alias("text_sha256"))
