"""Text quality by a hashed word n-gram logistic regression.

Texts become words and runs of punctuation; each of them, and each pair of
neighbours, is hashed to one of 2**18 features. Follow-the-regularised-leader
updates learn a sparse weight vector from a bounded sample of labelled
documents, and a text's score is the sparse dot product of its feature shares
with these weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.training_sample import sample_by_label

BITS = 18
SAMPLE_DOCS = 4_000  # labelled documents of each class, at the most
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
GAIN = 20.0  # feature shares are small; this brings them to the scale of the step sizes


def feature_ids(text: bytes | None) -> np.ndarray:
    """Hashed features of every word and pair of neighbours, repeats included."""
    parts = []
    for at in range(0, len(text or b""), 1 << 20):  # a very long text goes piece by piece
        tokens = TOKENS.findall(text[at:at + (1 << 20)])
        words = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
        pairs = (words[:-1] * np.uint64(0x9E3779B1) + words[1:]) >> np.uint64(7)
        # A word that follows itself is the same feature whatever the word.
        parts += [words, np.where(words[:-1] == words[1:], np.uint64(0), pairs)]
    found = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return (found & np.uint64((1 << BITS) - 1)).astype(np.int64)


def features(text: Column) -> Column:
    """Struct (ids, shares) of a text's distinct features."""

    @F.arrow_udf("ids array<int>, shares array<float>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, shares = [], []
            for value in texts.cast(pa.binary()):
                found, counts = np.unique(feature_ids(value.as_py()), return_counts=True)
                ids.append(found)
                shares.append(counts / max(1, counts.sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["ids", "shares"])

    return count(text)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 0.3,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights after ``epochs`` of per-coordinate updates; the last is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, shares, label = rows[i]
            at, x = np.append(ids, 1 << BITS), np.append(GAIN * shares, 1.0)
            w = weights(at)
            step = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += step - (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / alpha * w
            n[at] += step * step
    return weights(slice(None))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Weights from about ``sample_docs`` labelled documents of each class.

    ``labels`` holds the rows that may be learnt from. Labels other than 0 and
    1 are left out; without any label every text scores one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col)
    picked = sample_by_label(known, label_col, id_col, sample_docs).withColumnRenamed(label_col, "label")
    rows = (docs.select(id_col, text_col).join(F.broadcast(picked), id_col)  # at most two classes of sample_docs
            .select(id_col, "label", features(F.col(text_col)).alias("f")).select(id_col, "label", "f.*").toArrow())
    data = sorted(zip(rows[id_col].to_pylist(), rows["label"].to_pylist(), range(len(rows)), strict=True))
    ids, shares = rows["ids"], rows["shares"]
    return follow_the_leader([(np.array(ids[i].values), np.array(shares[i].values), label) for _, label, i in data])


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Probability of label 1 for whole texts; null, empty and blank texts have
    no features, so the bias alone decides."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = []
            for value in texts.cast(pa.binary()):
                ids = feature_ids(value.as_py())
                sums.append(weights[-1] + (GAIN * float(weights[ids].mean(dtype=float)) if len(ids) else 0.0))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))), pa.float64())

    return score(text)
