"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) that works on what the stage
before it kept; ``folder`` holds the landed tables, such as the quality labels.
Stages write their result as Parquet, so each can be rerun from the last one.
They accept null ids, repeated rows, empty tables and further columns of any
name; all but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.jobs import QUALITY_THRESHOLD, quality_column, table
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_documents
from tickloom.llm.simhash import near_duplicates
from tickloom.llm.tokens import tokenizer_file
from tickloom.session import cut_lineage, work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number that is unique for each row, repeated rows and null
    ids included, and the name of that column. The rows are written, so that
    every use sees the same numbers."""
    row = free_name(docs, "stage_row")
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id())), row


def keep_rows(rows: DataFrame, kept: DataFrame, row: str, copies: Column | int = 1) -> DataFrame:
    """Those of the numbered ``rows`` whose number is in ``kept``, each ``copies`` times.

    The numbers are sent to the rows as bitmaps, one bit for each row, so that the
    texts stay where they are. Rows taken twice are in two bitmaps."""
    bucket, bits = free_name(rows, "bucket"), free_name(rows, "bits")
    times = F.array_repeat(F.lit(1), F.lit(copies).cast("int"))
    bitmaps = (kept.select(row, F.posexplode(times).alias("turn", "one"))
               .groupBy(F.bitmap_bucket_number(row).alias(bucket), "turn")
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias(bits)))
    at = F.bitmap_bit_position(row).cast("int")
    byte = F.conv(F.hex(F.substring(F.col(bits), F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(row) == F.col(bucket)) & (F.getbit(byte, at % 8) == 1)
    return rows.join(F.broadcast(cut_lineage(bitmaps.select(bucket, bits))), found).drop(row, bucket, bits)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return docs.where(quality_column(docs, spark, folder) >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row with the largest id of each group of equal texts."""
    rows, row = numbered(docs)
    found = exact_duplicates(rows.select(F.struct("doc_id", row).alias("id"), "text"), id_col="id")
    return keep_rows(rows, found.where("kept").select(f"id.{row}"), row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row with the smallest id of each group of similar texts; a null
    id stays only in a group without other ids."""
    rows, row = numbered(docs)
    nulls_last = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = near_duplicates(rows.select(nulls_last.alias("id"), "text"), shingle_words=3, max_bits=2, id_col="id")
    return keep_rows(rows, groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select(f"id.{row}"), row)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    rows, row = numbered(docs)
    mix = mix_sources(rows.select("doc_id", "text", "source", row), key_col=row)
    return keep_rows(rows, mix, row, F.col("copies"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs, target = table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
