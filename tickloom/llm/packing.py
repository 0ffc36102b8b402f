"""Pack tokenised documents into training sequences by best-fit decreasing.

Each task tokenises its documents and packs them in rounds of bounded size, so
packing needs no shuffle and no task ever holds more than one round. Documents
longer than a sequence are first cut into full windows; what is left of every
document is placed, longest first, into the open window with the least room
that still takes it. A segment tree over the remaining capacities finds that
window in a few steps.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import in_groups
from tickloom.llm.tokens import text_tokens

END_ID = 1  # closes every document
ROUND_TOKENS = 1 << 22  # packed together: 16 MB of ids
GROUP_BYTES = 1 << 21  # of text tokenised together, and of ids handed back together


class OpenWindows:
    """Open windows by remaining room; a segment tree finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.by_room[room].append(window)
        self.change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, window) with the least room of at least ``need``."""
        counts, node = self.counts, self.leaves + need
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self.change(room, -1)
        return room, self.by_room[room].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """(window, offset) of each length, and the number of windows."""
    tree, places, windows = OpenWindows(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found, windows = (capacity, windows), windows + 1
        room, window = found
        places[i] = (window, capacity - room)
        if room > lengths[i]:
            tree.put(room - lengths[i], window)
    return places, windows


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents and their places in the sequences.

    Columns: the id, ``start`` (the document's ids before the piece),
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``, the piece's token
    ids as little-endian unsigned 32-bit integers. Every document ends with id
    1, so null and empty texts are one token long. Repeated rows are packed
    each for itself; an empty table gives an empty result; other columns are
    ignored. ``tokenizer_path`` must be readable on every executor.
    """
    kind = docs.schema[id_col].dataType
    names = ["id", "start", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = text_tokens(tokenizer_path), struct.pack("<I", END_ID)
        first = TaskContext.get().partitionId() << 33
        held, size = [], 0

        def pack_round() -> Iterator[pa.RecordBatch]:
            nonlocal first, size
            rows, rests = [], []
            for doc, ids in held:
                total = len(ids) // 4
                full = total - total % length
                for start in range(0, full, length):
                    rows.append((doc, start, total, first, 0, ids[4 * start:4 * (start + length)]))
                    first += 1
                if full < total:
                    rests.append((doc, full, total, ids[4 * full:]))
            places, windows = best_fit([t - s for _, s, t, _ in rests], length)
            rows += [(d, s, t, first + w, o, ids) for (d, s, t, ids), (w, o) in zip(rests, places, strict=True)]
            first += windows
            held.clear()
            size = 0
            for some in in_groups(rows, GROUP_BYTES, lambda row: len(row[-1])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names)

        types = None
        for batch in batches:
            types = types or [batch.schema.field(0).type, *[pa.int64()] * 4, pa.binary()]
            ids = iter(batch.column(0).to_pylist())
            for texts in in_groups((t.as_py() or b"" for t in batch.column(1).cast(pa.binary())), GROUP_BYTES):
                held += [(next(ids), found + end) for found in tokens.encode(texts)]
                size += sum(len(found) // 4 for _, found in held[-len(texts):])
                if size >= ROUND_TOKENS:
                    yield from pack_round()
        if held:
            yield from pack_round()

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, f"id {kind.simpleString()}, start long, doc_tokens long, sequence_id long, offset long, ids binary")
    return packed.withColumnRenamed("id", id_col)
