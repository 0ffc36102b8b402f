"""Spelling variants: words one edit apart, found with PartEnum signatures.

A word's letters form a multiset, a binary vector with one place for each
(letter, repetition). One inserted or deleted letter changes one place of it and
one replaced letter two, so near words are vectors at Hamming distance two or
less. The letters are dealt to ``PARTS`` parts. Two changes touch two parts at
most, so near words agree in all but two parts of some choice: each choice of
two parts to leave out gives one signature, and near words share one exactly.

Words of the same letters in another order would share all signatures. One edit
also leaves the first or the last half of the shorter word as it was, so each
signature carries one of the halves. Signatures are joined by equality, and the
pairs that meet are checked by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import RoundTables, cut_lineage

RUNS = re.compile(r"[a-zÀ-ÿ]+")  # in text whose A-Z are lower case
PARTS = 4
CHOICES = list(combinations(range(PARTS), PARTS - 2))  # the parts that a signature keeps
HELD_WORDS = 500_000  # distinct words that a task counts before it sends them on


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of every run of letters in all texts, only A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def sent() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held.update(RUNS.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(held) > HELD_WORDS:
                    yield sent()
        yield sent()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> Iterator[tuple[int, bool]]:
    """(signature, longer) of a word, both among words of its own length and as
    the longer one among words with a letter less."""
    parts = ["".join(sorted(c for c in word if ord(c) % PARTS == part)) for part in range(PARTS)]
    for length, longer in ((len(word), False), (len(word) - 1, True)):
        half = length // 2
        for side, rest in (("<", word[:half]), (">", word[len(word) - (length - half):])):
            for choice in CHOICES:
                text = f"{length}{side}{rest} {choice} {' '.join(parts[i] for i in choice)}"
                yield xxhash.xxh3_64_intdigest(text.encode()), longer


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b), each pair of distinct ``word`` values that one inserted, deleted
    or replaced code point turns into each other, once in either order."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                block = batch.column(0).slice(at, 4096)
                found = [s for word in block.to_pylist() for s in signatures(word)]
                if found:
                    keys, longer = zip(*found, strict=True)
                    repeated = block.take(pa.array(np.repeat(np.arange(len(block)), len(found) // len(block))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(longer), repeated], ["key", "longer", "word"])

    signed = cut_lineage(words.select("word").mapInArrow(sign, "key long, longer boolean, word string"))
    shorter = signed.where("NOT longer").select("key", F.col("word").alias("a"))
    other = signed.select("key", "longer", F.col("word").alias("b"))
    once = F.col("longer") | (F.col("a") < F.col("b"))
    found = shorter.join(other, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
    found = cut_lineage(found)
    return found.union(found.select("b", "a"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends when forms are followed.
    Every round doubles the steps taken, and forms never lead in a circle."""
    rounds = RoundTables(forms.sparkSession, "spelling")
    ends = rounds.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not ends.where("moved").isEmpty():
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = rounds.write(ends.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return ends.select("word", "root")


def spelling_groups(docs: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2,
                    text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word of ``least_length`` code
    points that all texts together hold ``least_count`` times or more.

    ``form`` is the most common near word (of equally common ones the first in
    code-point order) if it occurs at least ``factor`` times as often, a factor
    above 1; ``root`` is where following forms ends, the word itself without a
    form. Null and empty texts hold no words; repeated rows count each; an empty
    table gives an empty result and other columns are ignored.
    """
    words = cut_lineage(word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    common = words.select(F.col("word").alias("b"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("b").alias("form")))
    near = near_pairs(words).join(common, "b").groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.order") >= factor * F.col("n")
    judged = cut_lineage(joined.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n",
                                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(is_form, -F.col("best.order")).alias("form_n")))
    roots = follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
