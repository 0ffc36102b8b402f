"""Corpus jobs: each reads its tables from a folder and runs one operator over
all of their rows with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import move_few_texts_at_once
from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.importance import resample
from tickloom.llm.language import identify_language, train_tagger
from tickloom.llm.license_scan import scan_licenses
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality import quality_score, train_quality
from tickloom.llm.secret_scan import scan_versions
from tickloom.llm.simhash import near_duplicates
from tickloom.llm.token_store import read_token_store, write_token_store
from tickloom.llm.tokens import tokenizer_file
from tickloom.llm.training_sample import held_out
from tickloom.llm.url_filter import PATTERNS, UrlRule, judge_urls, read_rules
from tickloom.llm.vector_search import quantise, top_k
from tickloom.session import work_dir

# Host and path rules that people set; they go before the patterns.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table, read in a session that moves few texts at once."""
    move_few_texts_at_once(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs in at
    most two bits; each group is named by its smallest document."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def of_kinds(*kinds: str) -> Column:
    return F.filter("findings", lambda s: s["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_findings(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Scan every document for credentials, each distinct text once, and list the
    places found in each document. With the ``ledger`` folder of an earlier run
    only texts are searched that it hasn't seen."""
    versions = table(spark, folder, "documents").select("doc_id", "text")
    found = scan_versions(versions, ledger or work_dir(spark, "secret-ledger"), path_col="doc_id")
    base = ("assign", "access", "hex")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str, rule_file: str | None = None) -> DataFrame:
    """Judge every page's address: site rules first, then address patterns, those
    of ``rule_file`` where there is one."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    patterns = read_rules(spark, rule_file) if rule_file else PATTERNS
    rules = [UrlRule(verdict, "||" + site, 1) for site, verdict in SITE_RULES.items()]
    judged = pages.select("page_id", judge_urls(pages, [*rules, *patterns]).alias("j"))
    site = F.when(F.col("j.tier") == 1, F.substr("j.rule", F.lit(3)))
    return judged.select("page_id", "j.host", "j.path", site.alias("rule"), "j.verdict",
                         F.when(F.col("j.tier") == 0, F.col("j.rule")).alias("pattern"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five best inner products for every fiftieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", quantise("embedding").alias("embedding"))
    found = top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train the byte network outside the held-out fifth; label all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    tagger = train_tagger(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), identify_language("text", tagger).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list their pieces."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, where, and how sure that is."""
    found = scan_licenses(table(spark, folder, "documents"))
    plain = F.filter("found", lambda f: f["priority"] == 0)
    starts, labels = F.transform(plain, lambda f: f["start"].cast("long")), F.transform(plain, lambda f: f["label"])
    every = F.array_union(labels, F.transform("kept", lambda f: f["label"]))
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(labels))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(every)).alias("labels"),
        F.coalesce(F.array_max(F.transform("kept", lambda f: f["confidence"])), F.lit(0.0)).alias("score"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with target weights takes each document."""
    mix = mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, cap=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal text; the largest id of a group stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def quality_column(docs: DataFrame, spark: SparkSession, folder: str) -> Column:
    """Quality score of ``docs.text`` by a model of the landed labels, without
    the held-out fifth."""
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(~held_out("doc_id"))
    return quality_score("text", train_quality(docs, labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_column(docs, spark, folder).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= QUALITY_THRESHOLD, 1).otherwise(0))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a store, and read from it where
    each document starts, its length and a checksum of its ids."""
    path = work_dir(spark, "tokens")
    write_token_store(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of all documents that uses words most like the benchmark."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
