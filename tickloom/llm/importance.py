"""Draw documents that resemble a target corpus by importance resampling.

Runs of words are hashed into buckets. How much more common a bucket is in the
target than in all documents is its gain; a document's weight is the sum of its
gains, and the highest weights with Gumbel noise are a draw without replacement.

A task joins the texts of a batch with a separator that no text can hold, so one
regular expression finds the words of all of them. The places of the separators
tell, by binary search, to which document a word belongs, and runs that would
cross from one document to the next are masked before buckets are counted.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import in_groups
from tickloom.operators.ordering import running_total
from tickloom.session import cut_lineage

SEPARATOR = b"\xff"  # never part of UTF-8
WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")  # in texts whose A-Z are lower case
GROUP_BYTES = 1 << 21
KNOWN_WORDS = 300_000
END = -1  # stands for the separator among the words' hashes


class Runs(NamedTuple):
    """Runs of words of a few texts: the text and the bucket of each run, and
    the number of words of each text."""

    text: np.ndarray
    bucket: np.ndarray
    words: np.ndarray


class BucketedRuns:
    """Finds the runs of 1 to ``longest`` words of whole texts; hashes of words
    lately seen are kept."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.known = {SEPARATOR: END}

    def hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known = {SEPARATOR: END}
        self.known |= {w: zlib.crc32(w) for w in set(words) - self.known.keys()}
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list[bytes]) -> Runs:
        found = WORDS.findall(SEPARATOR.join([*(t.lower() for t in texts), b""]))
        hashes = self.hashes(found)
        is_end = hashes == END
        ends, at = np.flatnonzero(is_end), np.flatnonzero(~is_end)
        text = np.searchsorted(ends, at)
        runs, run = [(text, hashes[at])], hashes[at]
        for length in range(2, self.longest + 1):
            whole = text[:len(text) - length + 1] == text[length - 1:]
            last = [found[i] for i in at[length - 1:]]
            run = np.fromiter((zlib.crc32(b" " + w, h) for w, h in zip(last, run.tolist(), strict=False)), np.int64, len(last))
            runs.append((text[:len(last)][whole], run[whole]))
        return Runs(np.concatenate([t for t, _ in runs]), np.concatenate([h for _, h in runs]) % self.buckets,
                    np.bincount(text, minlength=len(texts)))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts, the only column, fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_of, total = BucketedRuns(longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for group in in_groups((t.as_py() or b"" for t in batch.column(0).cast(pa.binary())), GROUP_BYTES):
                total += np.bincount(runs_of(group).bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down, by bucket."""
    all_target, all_source, buckets = float(target.sum()), float(source.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def noise(seed: int, name: object) -> int:
    """Thousandths of a Gumbel draw that depends on the seed and the document alone."""
    luck = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((luck + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of each row of ``docs``.

    Of the rows with ``least_words`` or more, ``percent`` percent (rounded down)
    are drawn, those of the highest scores, of equal ones the smaller id; ``rank``
    counts them from 1 and is null for all others. ``target`` has the same text
    column. Null and empty texts have no words and weight 0. Rows that share an id
    share their noise; null ids come first among equal scores. Empty tables give
    an empty result, or gains against an empty target; other columns are ignored.
    """
    gain = gains(bucket_counts(target.select(text_col), longest, buckets), bucket_counts(docs.select(text_col), longest, buckets))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_of = BucketedRuns(longest, buckets)
        for batch in batches:
            at = 0
            for group in in_groups((t.as_py() or b"" for t in batch.column(1).cast(pa.binary())), GROUP_BYTES):
                runs, ids = runs_of(group), batch.column(0).slice(at, len(group))
                at += len(group)
                features = np.bincount(runs.text, minlength=len(group))
                weight = np.bincount(runs.text, weights=gain[runs.bucket], minlength=len(group)).astype(np.int64)
                score = weight + np.array([noise(seed, name) for name in ids.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (runs.words, features, weight, score))],
                                                 ["id", "words", "n_features", "weight", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scored = cut_lineage(source.mapInArrow(judge, f"id {kind}, words long, n_features long, weight long, score long"))
    able = F.col("words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    place = running_total(scored.withColumn("able", able.cast("long")), "before", "able", F.col("able").desc(), F.col("score").desc(), "id")
    rank = F.when((F.col("able") == 1) & (F.col("before") < drawn), F.col("before") + 1)
    return place.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
