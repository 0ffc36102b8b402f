"""Licence detection with ordered signature rules, in Spark SQL functions only.

A text becomes lower-case words joined by single spaces. Only texts that hold
an anchor word go further, and there a signature's regular expression runs only
if the text has the signature's keyword. Findings that lie inside another one
are dropped; of several at the same place the highest priority stays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.license_rules import ANCHORS, Signature, signatures

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FINDING = "struct<start:int,end:int,priority:int,label:string,confidence:double>"


def spaced_words(text: Column | str) -> Column:
    """`` first second ... last `` with one space around each word; empty
    without words. Only A-Z, digits and letters beyond ASCII make words, and no
    signature holds a letter whose lower case comes from beyond ASCII."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def has_anchor(words: Column) -> Column:
    return reduce(or_, [F.contains(words, F.lit(anchor)) for anchor in ANCHORS])


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often
    ``use`` and the functions inside it refer to it."""
    return F.transform(F.array(value), use)[0]


def places(words: Column, pattern: Column) -> Column:
    """(start, end) of all matches, counted in words: marks are put around each
    match, and a mark's index less the marks before it is a word's index."""
    full = F.concat(F.lit(" ("), pattern, F.lit(")(?= )"))
    marked = F.split(F.ltrim(F.regexp_replace(words, full, F.lit(" < $1 >"))), " ")
    ends = F.filter(F.transform(marked, lambda w, i: F.when(w.isin("<", ">"), i)), lambda i: i.isNotNull())
    return once(F.transform(ends, lambda at, i: at - i), lambda own: F.filter(
        F.arrays_zip(own.alias("start"), F.slice(own, 2, F.greatest(F.size(own), F.lit(1))).alias("end")),
        lambda pair, i: i % 2 == 0))


def findings(words: Column, rules: Sequence[Signature]) -> Column:
    """All matches of all signatures whose keyword the text has."""
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(Signature._fields, r, strict=True)]) for r in rules])
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    fetched = once(F.array_intersect(keywords, F.split(words, " ")),
                   lambda present: F.filter(table, lambda r: F.array_contains(present, r["keyword"])))
    return F.flatten(F.transform(fetched, lambda r: F.transform(
        places(words, r["pattern"]),
        lambda p: F.struct(p["start"], p["end"], r["priority"].alias("priority"),
                           r["label"].alias("label"), r["confidence"].alias("confidence")))))


def outermost(found: Column) -> Column:
    """Findings that no other one contains, in order of their start."""
    ordered = F.array_sort(found, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["end"] != b["end"], b["end"] - a["end"])
                           .when(a["priority"] != b["priority"], b["priority"] - a["priority"])
                           .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0))
    start = F.struct(F.lit(-1).alias("reach"), F.array().cast(f"array<{FINDING}>").alias("kept"))
    return F.aggregate(ordered, start, lambda state, f: F.when(
        f["end"] > state["reach"], F.struct(f["end"].alias("reach"), F.array_append(state["kept"], f).alias("kept")))
        .otherwise(state))["kept"]


def scan_licenses(docs: DataFrame, rules: Sequence[Signature] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, n_words, found, kept) for each row of ``docs``.

    ``found`` has every match as (start, end, priority, label, confidence),
    counted in words from 0, end exclusive; ``kept`` has those that remain
    after suppression. Null and empty texts have no words and no findings;
    repeated rows stay repeated; other columns are ignored; an empty table
    gives an empty result.
    """
    none = F.array().cast(f"array<{FINDING}>")
    words = docs.select(F.col(id_col).alias("id"), spaced_words(text_col).alias("words"))
    counted = F.greatest(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1, F.lit(0))
    found = words.select("id", counted.cast("long").alias("n_words"),
                         F.when(has_anchor(F.col("words")), findings(F.col("words"), rules or signatures()))
                         .otherwise(none).cast(f"array<{FINDING}>").alias("found"))
    return found.select(F.col("id").alias(id_col), "n_words", "found",
                        F.when(F.size("found") > 0, outermost(F.col("found"))).otherwise(none).alias("kept"))
