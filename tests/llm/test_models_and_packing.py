"""Trained models on held-out rows; packing, mixing and search against exact checks."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickloom.llm import jobs
from tickloom.llm.language import ByteTagger, identify_language
from tickloom.llm.mixing import closest_sum, fly, mix_sources, source_targets
from tickloom.llm.packing import best_fit, pack_documents
from tickloom.llm.tokens import tokenizer_file
from tickloom.llm.quality import follow_the_leader, quality_score, train_quality
from tickloom.llm.vector_search import quantise, top_k


def test_byte_network_gradients():
    tagger, rng = ByteTagger.new(["a", "b", "c"], units=3), np.random.default_rng(0)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    data, target = rng.integers(97, 100, (5, 4)).astype(np.uint8), rng.integers(0, 3, 5)

    def loss():
        probs = tagger.labels(data)[0]
        return -np.log(probs[np.arange(5), :, target]).sum() / data.size

    for name, grad in tagger.gradients(data, target).items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        sides = []
        for step in (1e-3, -2e-3):
            tagger.weights[name][at] += step
            sides.append(loss())
        tagger.weights[name][at] += 1e-3
        assert grad[at] == pytest.approx((sides[0] - sides[1]) / 2e-3, rel=0.02), name


def test_windows_cover_every_position_once():
    tagger, rng = ByteTagger.new(["a", "b", "c"]), np.random.default_rng(2)
    texts = [bytes(rng.integers(32, 127, n).astype(np.uint8)) for n in (1, 63, 64, 65, 300, 640)]
    got = tagger.shares(texts)
    for text, shares in zip(texts, got, strict=True):
        low, total = text.lower(), 0
        if len(low) < 64:
            total = tagger.labels(np.frombuffer(((low + b" ") * 64)[:64], np.uint8)[None])[0][0].mean(0)
        else:
            for at in range(0, len(low), 64):
                start = min(at, len(low) - 64)
                probs = tagger.labels(np.frombuffer(low[start:start + 64], np.uint8)[None])[0][0]
                total = total + probs[at - start:].sum(0) / len(low)
        assert shares == pytest.approx(total, abs=1e-5)


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = jobs.table(spark, folder, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    frame = spark.createDataFrame([(None,), ("",), ("12 !?",), ("ж",), ("a" * 3_000_000,)], "text string")
    tagger = ByteTagger.new(["xx"])
    assert [r.l.lang for r in frame.select(identify_language("text", tagger).alias("l")).collect()] == ["und"] * 3 + ["xx"] * 2
    assert {r.l.lang for r in frame.select(identify_language("text", None).alias("l")).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = jobs.table(spark, folder, "labels")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = {q: np.mean([r.predicted == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert hits[1] > 0.98 and hits[0] > 0.9


def test_quality_without_labels_or_text(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, None), (3, " ")], "doc_id long, text string")
    weights = train_quality(frame, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.s for r in frame.select(quality_score("text", weights).alias("s")).collect()] == [0.5] * 3
    assert follow_the_leader([(np.array([3]), np.array([1.0]), 1)] * 50)[3] > 0


TEXTS = [None, "", "It's don't 'soon ..'s CAFÉ ÑÖß 12a3 (x)", "Ünï ǅ Σας İx K a b\x85c <|endoftext|>x ½ ² ª\x1cz á ́b ‘q’ 漢字",
         "plain words here " * 900, "plain words here " * 900, "x" * 5000]


def test_packing_gives_every_token_once(spark):
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start int, ids string")
    rows = pack_documents(frame, tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == struct.pack(f"<{len(ids)}I", *ids)
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, len(r.ids) // 4) for r in rows if r.sequence_id == sequence)
        ends = np.cumsum([n for _, n in inside])
        assert [o for o, _ in inside] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(frame.limit(0), tokenizer_file()).count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(4).integers(1, 101, 400).tolist()
    places, windows = best_fit(lengths, 100)
    rooms = []
    for size in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms[rooms.index(min(fits))] -= size
        else:
            rooms.append(100 - size)
    used = np.zeros(windows, int)
    np.add.at(used, [w for w, _ in places], lengths)
    assert sorted(100 - used) == sorted(rooms)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(6)
    sizes, shares = rng.integers(0, 500, 300), np.full(300, 0.3)
    after = fly(shares, sizes, rng)
    assert np.sum((after > 0) & (after < 1)) <= 2
    assert after.sum() == pytest.approx(90, abs=1e-6) and after @ sizes == pytest.approx(shares @ sizes, rel=1e-6)
    assert source_targets({"a": 10, "b": 100, None: 0}, (5, 2, 1), 1.5, 2.0) == {"a": 20.0, "b": 145.0, None: 0.0}
    assert source_targets({}, (5,), 1.5, 2.0) == {}


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.mixing.BLOCK_ROWS", 16)
    rng = np.random.default_rng(8)
    rows = [(i, "w " * int(rng.integers(0, 60)), None if i % 7 == 0 else "s" + str(i % 3), "x") for i in range(900)]
    rows += [(900, None, "empty", "x"), (900, None, "empty", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mix_sources(frame).toPandas()
    assert len(mix) == len(rows) and (mix.copies <= 2).all()
    for _, part in mix.groupby("target"):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 60
    again = mix_sources(frame.repartition(5, "text")).toPandas()
    order = ["doc_id", "size", "copies"]
    assert (mix[order].sort_values(order).to_numpy() == again[order].sort_values(order).to_numpy()).all()
    assert mix_sources(frame.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.vector_search.VECTORS_A_BLOCK", 100)
    monkeypatch.setattr("tickloom.llm.vector_search.QUERIES_A_BLOCK", 7)
    rng = np.random.default_rng(9)
    vectors = [(i, rng.normal(0, 0.1, 8).round(2).tolist()) for i in range(400)]
    vectors += [(500, None), (550, [None] * 8), (600, [float("nan")] * 8), (650, [1.0, 2.0]), (651, [0.5, 2.0]), (651, [0.5, 2.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    rows = top_k(frame.withColumn("embedding", quantise("embedding")), F.col("vec_id") % 50 == 0).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors if v and None not in v and v == v and v[0] == v[0]}
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        assert sorted((r.rank, r.id, r.score) for r in rows if r.query_id == q) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert {r.query_id for r in rows} == {i for i in whole if i % 50 == 0}


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_tell_rows_with_the_same_id_apart(spark):
    long_text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "one copy"), (1, "one copy"), (None, long_text), (None, long_text), (None, "a b c d e"), (5, "a b c d e"),
            (3, "A b c d e")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, named in ((corpus_pipeline.drop_exact_copies, 5), (corpus_pipeline.drop_near_copies, 3)):
        kept = [(r.doc_id, r.text.lower()) for r in stage(spark, frame, "").collect()]
        assert sorted(kept, key=str) == sorted([(1, "one copy"), (None, long_text), (named, "a b c d e")], key=str)


def test_mix_counts_each_row_with_a_shared_id(spark):
    rows = [(None if i % 5 == 0 else i % 5, f"{i} " * 10, source) for source in "abc" for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.source: r["count"] for r in corpus_pipeline.mix_to_weights(spark, frame, "").groupBy("source").count().collect()}
    assert taken == {"a": 60, "b": 50, "c": 25}


def test_stages_keep_columns_of_any_name(spark, small_folder):
    docs = jobs.table(spark, small_folder, "documents").withColumns(
        {name: F.lit(name) for name in ("copies", "stage_row", "id", "Times", "key", "size", "text_sha256")})
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, small_folder)
        assert kept.columns == docs.columns
        assert kept.where("copies = 'copies' AND stage_row = 'stage_row' AND id = 'id'").count() == kept.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_folder).count() == 0


def test_mix_with_one_very_long_document(spark):
    rows = [(i, "w " * (5 + i % 40), "a") for i in range(400)] + [(1000, "w " * 9000, "a"), (1001, "w " * 50, "b"), (1002, "w " * 31, "c")]
    rows += [(2000 + i, "w " * (300 * i + 7), "d") for i in range(12)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken = (mix["size"] * mix.copies).groupby([mix.source_size, mix.target]).sum()
    assert (mix.copies.between(0, 2)).all() and len(taken) == 4
    assert all(abs(words - target) <= 0.01 * target for (_, target), words in taken.items()), taken


@pytest.mark.parametrize("wanted", [0, 1, 6.4, 6.6, 17.5, 100])
def test_closest_sum(wanted):
    sizes = [9, 4, 4, 1, 12]
    sums = {sum(s for i, s in enumerate(sizes) if code >> i & 1) for code in range(32)}
    got = int(np.dot(closest_sum(sizes, wanted), sizes))
    assert abs(got - wanted) == min(abs(s - wanted) for s in sums)


def test_texts_stay_in_place_while_rows_are_picked(spark):
    docs = spark.range(0, 100_000, 1, 3).select(F.col("id").alias("doc_id"), F.lit("words").alias("bucket"))
    rows, row = corpus_pipeline.numbered(docs)
    kept = rows.select(row, (F.col("doc_id") % 3).alias("copies"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        taken = corpus_pipeline.keep_rows(rows, kept, row, F.col("copies"))
        plan = taken._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan and taken.columns == docs.columns
    got = {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert got == {i: i % 3 for i in range(100_000) if i % 3}
