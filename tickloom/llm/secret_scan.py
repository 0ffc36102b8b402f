"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of every file is addressed by the SHA-256 of its text. The ledger
records which rules, each with its version, have scanned which blob and what they
found, nothing included. A run first looks all blobs up; it only searches texts of
blobs that lack a rule, each once however many paths hold it, and joins the
ledger's findings back to all paths. A run without news searches no text.

A rule names the characters without which it cannot match. Texts without them are
done where they lie, so the texts that move between machines are few.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage


class SecretRule(NamedTuple):
    """``near`` finds, in lower-case text, what any match must hold; ``least``
    is the shortest ``group`` that counts, checked after matching."""

    kind: str
    version: int
    near: str
    pattern: str
    group: int = 0
    least: int = 0


# In the order in which findings at the same place are listed.
RULES = (
    SecretRule("assign", 1, r"password|passwd|secret|token|api_?key",
               r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    SecretRule("access", 1, r"akia", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", 1, r"[0-9a-f]{32}", r"[0-9a-f]{32,}"),
    SecretRule("private_key", 1, r"-----begin ", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", 1, r"eyj", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
LEDGER = "blob string, rules array<string>, found array<struct<rule:string,start:long,end:long>>"
FEW_BLOBS = 500_000  # so many are sent to all tasks, about 160 MB
PAGE_BITS = 8 * 4096  # what ``bitmap_construct_agg`` makes
MAX_PAGES = 1 << 15  # 128 MB


def spans_of(rule: SecretRule, text: str) -> list[dict[str, int]]:
    """Leftmost matches that do not overlap, in code points, end exclusive."""
    return [{"start": m.start(), "end": m.end()} for m in re.finditer(rule.pattern, text, re.ASCII)
            if len(m[rule.group]) >= rule.least]


def name_of(rule: SecretRule) -> str:
    return f"{rule.kind}@{rule.version}"


def suspecting(rules: Sequence[SecretRule]) -> Callable:
    """Column function of (text, rules): those of the rules that may match."""
    gates = {name_of(r): re.compile(r.near.encode()) for r in rules}

    @F.arrow_udf("array<string>")
    def suspect(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            rows = []
            for text, names in zip(texts.cast(pa.binary()), wanted.to_pylist(), strict=True):
                low = (text.as_py() or b"").lower()
                rows.append([name for name in names if gates[name].search(low)])
            yield pa.array(rows, pa.list_(pa.string()))

    return suspect


def scanning(rules: Sequence[SecretRule]) -> Callable:
    """Column function of (text, rules): what the rules find."""
    by_name = {name_of(r): r for r in rules}
    kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<rule:string,start:long,end:long>>")
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted in batches:
            yield pa.array([[{"rule": name} | span for name in names for span in spans_of(by_name[name], text)]
                            for text, names in zip(texts.to_pylist(), wanted.to_pylist(), strict=True)], kind)

    return scan


def likely_among(texts: DataFrame, unseen: DataFrame, count: int) -> DataFrame:
    """All ``texts`` whose blob is one of the ``count`` in ``unseen``, and by chance
    one in sixteen of the others. Every blob has a place in a bitmap, which
    goes to all tasks, so texts stay where they are. With over 67 million unseen
    blobs the bitmap stops growing and more of the others come along."""
    pages = min(MAX_PAGES, math.ceil(16 * count / PAGE_BITS))
    place = F.pmod(F.xxhash64("blob"), F.lit(pages * PAGE_BITS))
    at = {"page": F.floor(place / PAGE_BITS), "bit": place % PAGE_BITS}
    bitmap = unseen.withColumns(at).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return texts.withColumns(at).join(F.broadcast(bitmap), "page").where(is_set).select(texts.columns)


def search_unseen(texts: DataFrame, unseen: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """New ledger rows for the (blob, rules) of ``unseen``; ``texts`` has (blob, text).

    Few unseen blobs pick their texts by name, and each is searched with the rules
    that it lacks. Many pick them by a bitmap, and all are searched with every
    rule that one of them lacks."""
    count = unseen.count()
    if count <= FEW_BLOBS:
        asked = texts.join(F.broadcast(unseen), "blob")
    else:
        lacking = {r.rule for r in unseen.select(F.explode("rules").alias("rule")).distinct().collect()}
        names = [F.lit(name_of(r)) for r in rules if name_of(r) in lacking]
        asked = likely_among(texts, unseen, count).withColumn("rules", F.array(*names))
    suspects = asked.select("blob", "text", suspecting(rules)("text", "rules").alias("suspected")).where(F.size("suspected") > 0)
    once = suspects.groupBy("blob").agg(F.first("text").alias("text"), F.first("suspected").alias("suspected"))
    found = once.select("blob", scanning(rules)("text", "suspected").alias("found"))
    none = F.array().cast("array<struct<rule:string,start:long,end:long>>")
    asked_for = F.filter(F.coalesce("found", none), lambda f: F.array_contains("rules", f["rule"]))
    return unseen.join(found, "blob", "left").select("blob", "rules", asked_for.alias("found"))


def scan_versions(versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, blob, findings) for each row of ``versions``; findings are an
    array of (start, kind_no, kind, end) in this order.

    The ledger at ``ledger_path``, a folder that all executors share, is made
    when it is missing and grows by what this run scans. A run that stops
    half-way leaves whole rows or none, so the next one goes on from there.
    Null texts count as empty; repeated rows stay repeated and null paths are
    kept. An empty table scans nothing and gives an empty result.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    blob = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob")
    seen = cut_lineage(versions.select(F.col(path_col).alias("path"), blob))
    wanted = F.array(*[F.lit(name_of(r)) for r in rules])
    known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
    missing = F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
    unseen = cut_lineage(seen.select("blob").distinct().join(known, "blob", "left")
                         .select("blob", missing.alias("rules")).where(F.size("rules") > 0))
    if not unseen.isEmpty():
        search_unseen(versions.select(blob, F.col(text_col).alias("text")), unseen, rules).write.mode("append").parquet(ledger_path)

    names = spark.createDataFrame([(name_of(r), i, r.kind) for i, r in enumerate(rules)], "rule string, kind_no int, kind string")
    found = cut_lineage(
        spark.read.schema(LEDGER).parquet(ledger_path).where(F.size("found") > 0)
        .select("blob", F.explode("found").alias("s")).join(F.broadcast(names), F.col("s.rule") == names["rule"])
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("s.start", "kind_no", "kind", "s.end"))).alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    return (seen.join(found, "blob", "left")
            .select(F.col("path").alias(path_col), "blob", F.coalesce("findings", none).alias("findings")))
