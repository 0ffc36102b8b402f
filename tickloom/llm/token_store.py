"""Token ids on disk: a store that opens single documents.

Every document's ids are compressed apart with Zstandard. Short documents alone
compress badly, so all share one dictionary, trained on id arrays of a sample.
The store is three Parquet tables in one folder, so any file system of the
cluster holds it and a lost task is simply written again:

- ``dictionary``: the dictionary and its SHA-256
- ``blocks``: some hundred documents each, in ascending order of their ids: the
  compressed documents end to end, where each one ends, its length in tokens, and
  the hash of the dictionary that opens them
- ``ranges``: how many token ids stand before each range of blocks
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import in_groups
from tickloom.llm.tokens import packed, text_tokens
from tickloom.operators.ordering import in_ranges, starts
from tickloom.session import cut_lineage

END_ID = 0  # closes every document
GROUP_BYTES = 1 << 21  # of text tokenised together
BLOCK_BYTES, BLOCK_ROWS = 1 << 19, 4096
SAMPLE_ROWS, SAMPLE_BYTES = 2_000, 1 << 11  # documents, and of each so many bytes of its ids
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of at most ``size`` bytes; the samples themselves where they
    are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def opened(dictionary: bytes) -> dict:
    """What compressors and decompressors take beside other settings."""
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def encoded_ids(texts: pa.Array, tokenizer_path: str, end_id: int) -> Iterator[bytes]:
    tokens, end = text_tokens(tokenizer_path), packed([end_id])
    for group in in_groups((t.as_py() or b"" for t in texts.cast(pa.binary())), GROUP_BYTES):
        for ids in tokens.encode(group):
            yield ids + end


def sample_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> list[bytes]:
    """Serialised ids of at most ``SAMPLE_ROWS`` documents, of each a passage."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ids[:SAMPLE_BYTES] for ids in encoded_ids(batch.column(0), tokenizer_path, end_id)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])

    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    picked = docs.sample(share, seed=7).limit(SAMPLE_ROWS)
    return [bytes(r.ids) for r in picked.select("text").mapInArrow(encode, "ids binary").collect()]


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise all documents into a new store at ``path``, a shared folder.

    Null texts count as empty; every document ends with ``end_id``. Documents
    stand in ascending order of their ids, null ids first; rows that share an id
    are kept apart, in no promised order. An empty table gives an empty store and
    other columns are ignored. ``tokenizer_path`` must be readable on every executor.
    """
    spark, source = docs.sparkSession, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    dictionary = train_dictionary(sample_ids(source, tokenizer_path, end_id))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "hash string, body binary").write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, **opened(dictionary))
        for batch in batches:
            lengths, frames = [], []
            for ids in encoded_ids(batch.column(1), tokenizer_path, end_id):
                lengths.append(len(ids) // 4)
                frames.append(packer.compress(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(frames, pa.binary())],
                                             ["id", "tokens", "frame"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), 0, []
        names = ["part", "before", "total", "dictionary", "ids", "tokens", "ends", "frames"]

        def block() -> pa.RecordBatch:
            nonlocal before
            ids, tokens, frames = zip(*held, strict=True)
            total, ends = sum(tokens), np.cumsum([len(f) for f in frames])
            columns = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([total], pa.int64()), pa.array([digest]),
                       pa.array([ids], pa.list_(id_type)), pa.array([tokens], pa.list_(pa.int64())),
                       pa.array([ends], pa.list_(pa.int64())), pa.array([b"".join(frames)], pa.binary())]
            before += total
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        size = 0
        for batch in batches:
            id_type = batch.schema.field("id").type
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                held.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES or len(held) >= BLOCK_ROWS:
                    yield block()
                    size = 0
        if held:
            yield block()

    frames = cut_lineage(source.mapInArrow(compress, f"id {kind}, tokens long, frame binary"))
    (in_ranges(frames, "id")
     .mapInArrow(to_blocks, f"part int, before long, total long, dictionary string, ids array<{kind}>, tokens array<long>, "
                            "ends array<long>, frames binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    sums = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("total").alias("total"))
    starts(sums).write.parquet(f"{path}/ranges")


def read_token_store(spark: SparkSession, path: str, only: Sequence | None = None, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document: its token ids as little-endian unsigned
    32-bit integers and how many ids stand before them in the store.

    ``only`` names documents to open; blocks without one of them are not
    decompressed, and of the others only the frames asked for. A store whose
    dictionary isn't the one it was written with raises ValueError.
    """
    [(digest, dictionary)] = spark.read.parquet(f"{path}/dictionary").select("hash", "body").collect()
    dictionary = bytes(dictionary)
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"The dictionary of {path} was changed")
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["ids"].dataType.elementType
    if only is not None:
        wanted = F.array(*map(F.lit, only)).cast(blocks.schema["ids"].dataType)
        blocks = blocks.where(F.arrays_overlap("ids", wanted))
    blocks = blocks.join(F.broadcast(spark.read.parquet(f"{path}/ranges")), "part")
    keep = None if only is None else set(only)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(**opened(dictionary))
        for batch in batches:
            for start, written_with, ids, tokens, ends, frames in zip(*batch.columns, strict=True):
                if written_with.as_py() != digest:
                    raise ValueError("A block was written with another dictionary")
                body, ends, names = frames.as_buffer(), ends.values.to_numpy(), ids.values.to_pylist()
                at = start.as_py() + np.concatenate([[0], np.cumsum(tokens.values.to_numpy())])
                rows = [i for i, name in enumerate(names) if keep is None or name in keep]
                for group in in_groups(rows, BLOCK_BYTES, lambda i: 4 * int(at[i + 1] - at[i])):
                    found = [opener.decompress(body[int(ends[i - 1]) if i else 0:int(ends[i])]) for i in group]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([names[i] for i in group], ids.type.value_type), pa.array(at[group], pa.int64()),
                         pa.array(found, pa.binary())], ["id", "start", "ids"])

    return (blocks.select((F.col("first") + F.col("before")).alias("start"), "dictionary", "ids", "tokens", "ends", "frames")
            .mapInArrow(extract, f"id {kind.simpleString()}, start long, ids binary").withColumnRenamed("id", id_col))
