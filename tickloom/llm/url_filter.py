"""URL filtering with pattern rules indexed by their rarest literal token.

A rule is literal text with ``*`` for any characters and ``^`` for a separator
or the end; ``||`` in front anchors it at a host name or one of its parent
domains, ``|`` at the start or end of the address. Every word that stands
between separators in a rule must stand so in each address that it matches.
The rule is filed under the one of these words that is rarest in the table, so
an address only fetches the rules filed under its own words, and only their
regular expressions run.

Rule files have one rule a line; ``@@`` in front makes it an exception that allows,
and lines that start with ``!`` are comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENS = re.compile(r"[0-9A-Za-z]+")


class UrlRule(NamedTuple):
    """``text`` as described above; of the rules that match, the one of the
    highest ``tier`` decides, then the longest, then the first by text."""

    verdict: str
    text: str
    tier: int = 0


# Addresses that look like link farms or shops rather than text.
PATTERNS = (
    UrlRule("block", "||cheap-pills.*"), UrlRule("block", "||spam-farm.*"), UrlRule("block", "^casino^"),
    UrlRule("block", "^viagra^"), UrlRule("block", "^payday-loans^"), UrlRule("block", "^xxx^"),
    UrlRule("block", "/wp-login.php|"), UrlRule("block", "/cart/checkout^"),
)


def read_rules(spark: SparkSession, path: str, tier: int = 0) -> list[UrlRule]:
    """The rules of a text file or a folder of them, as people keep them."""
    lines = [r.value.strip() for r in spark.read.text(path).collect()]
    return [UrlRule("allow", line[2:], tier) if line.startswith("@@") else UrlRule("block", line, tier)
            for line in lines if line and not line.startswith("!")]


@cache
def compiled(text: str) -> re.Pattern:
    body, head, tail = text, "", ""
    if body.startswith("||"):
        body, head = body[2:], r"\A(?:[^/]*\.)?"
    elif body.startswith("|"):
        body, head = body[1:], r"\A"
    if body.endswith("|"):
        body, tail = body[:-1], r"\Z"
    parts = {"*": ".*", "^": r"(?:[^0-9A-Za-z_.%-]|\A|\Z)"}
    return re.compile(head + "".join(parts.get(c) or re.escape(c) for c in body) + tail, re.DOTALL)


def literal_tokens(text: str) -> list[str]:
    """Words that every matching address has between separators."""
    closed = text.replace("||", "^").replace("|", "^")
    return [m[0] for m in TOKENS.finditer(closed)
            if m.start() and closed[m.start() - 1] != "*" and m.end() < len(closed) and closed[m.end()] != "*"]


def split_url(url: str | None) -> tuple[str, str]:
    """(host in lower case, path); both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    address = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = address.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


def token_counts(urls: DataFrame, url_col: str, wanted: set[str]) -> dict[str, int]:
    """In how many addresses each wanted word occurs; one row for each at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(wanted.intersection(TOKENS.findall(url or "")))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = urls.select(url_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counted.collect()} if wanted else {}


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = "allow") -> Column:
    """Struct (host, path, rule, tier, verdict) for each address of ``urls``.

    ``rules`` is a list that people keep, held by every task. Addresses that
    are null or lack ``://`` have an empty host and path, match no rule and get
    the default; so does every address that no rule matches. Repeated rows get
    equal verdicts; other columns play no part.
    """
    tokens = {rule: literal_tokens(rule.text) for rule in rules}
    counts = token_counts(urls, url_col, {t for found in tokens.values() for t in found})
    index: dict[str | None, list] = {}
    for rule in sorted(rules, key=lambda r: (-r.tier, -len(r.text), r.text)):
        rarest = min(tokens[rule], key=lambda t: (counts.get(t, 0), t), default=None)
        index.setdefault(rarest, []).append((-rule.tier, -len(rule.text), rule.text, rule))

    def judge(url: str | None) -> tuple:
        host, path = split_url(url)
        address = host + path
        if not address:
            return host, path, None, None, default
        fetched = [c for word in {None, *TOKENS.findall(address)} for c in index.get(word, ())]
        for *_, rule in sorted(fetched):
            if compiled(rule.text).search(address):
                return host, path, rule.text, rule.tier, rule.verdict
        return host, path, None, None, default

    @F.arrow_udf("host string, path string, rule string, tier int, verdict string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, types = ["host", "path", "rule", "tier", "verdict"], [pa.string()] * 3 + [pa.int32(), pa.string()]
        for batch in batches:
            rows = [judge(u) for u in batch.to_pylist()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return judged(F.col(url_col))
