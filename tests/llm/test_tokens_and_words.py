"""Token stores, spelling variants and resampling against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickloom.llm import importance, spelling
from tickloom.llm.importance import BucketedRuns, resample
from tickloom.llm.spelling import near_pairs, spelling_groups
from tickloom.llm.token_store import read_token_store, write_token_store
from tickloom.llm.tokens import text_tokens, tokenizer_file

TEXTS = ["It's  fine\n\n  to keep Spaces. ", None, "", "naïve CAFÉ 12345 ×÷ ß", "漢字 and <|endoftext|> as text", "we'll\t\tsee!!! ...",
         "a" * 20_000, "many plain words here " * 3000, "\r\n \x00 \x1c x y"]


def frame(spark, texts, names="doc_id long, text string, n long, ids string"):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], names)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    whole, tokens = Tokenizer.from_file(tokenizer_file(name)), text_tokens(tokenizer_file(name))
    for _ in range(2):  # the second time from what is kept
        for text, ids in zip(TEXTS, tokens.encode([(t or "").encode() for t in TEXTS]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_rare_pieces_do_not_pile_up():
    tokens = text_tokens(tokenizer_file())
    for start in range(0, 150_000, 10_000):
        tokens.encode([" ".join(f"x{i:05x}y".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(start, start + 10_000)).encode()])
    assert len(tokens.known) + len(tokens.known.older) <= 125_000


def test_store_gives_back_every_id_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.llm.token_store.BLOCK_ROWS", 3)
    path, vocabulary = str(tmp_path / "store"), tokenizer_file("byte_bpe_50k.json")
    rows = [(40 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no name"), (40, "same name"), (40, "same name")]
    write_token_store(frame(spark, rows).repartition(3), path, vocabulary)
    got = sorted((tuple(r) for r in read_token_store(spark, path).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r[1] for r in got] == [0, *np.cumsum([len(r[2]) // 4 for r in got])[:-1]]
    whole = Tokenizer.from_file(vocabulary)
    want = Counter((i, tuple([*whole.encode(t or "", add_special_tokens=False).ids, 0])) for i, t in rows)
    assert Counter((r[0], tuple(np.frombuffer(r[2], "<u4").tolist())) for r in got) == want
    some = read_token_store(spark, path, only=[33, 38]).collect()
    assert sorted(tuple(r) for r in some) == [r for r in got if r[0] in (33, 38)]
    spark.createDataFrame([("0" * 64, b"other")], "hash string, body binary").write.mode("overwrite").parquet(f"{path}/dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, path)


def test_empty_store(spark, tmp_path):
    write_token_store(frame(spark, []), str(tmp_path), tokenizer_file("byte_bpe_50k.json"))
    assert read_token_store(spark, str(tmp_path)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:i] + b[i + 1:] for i in range(len(b))}
    if len(a) == len(b):
        return a != b and any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a)))
    return a in cuts


def test_signatures_lose_no_near_pair(spark):
    rng = np.random.default_rng(5)
    words = {"".join("abcé"[c] for c in rng.integers(0, 4, n)) for n in rng.integers(1, 8, 700)} | {"a" * 3000, "a" * 2999, "a" * 2999 + "b"}
    got = [tuple(r) for r in near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 5)
    counts = {"separate": 40, "seperate": 18, "seperat": 8, "seprat": 4, "colour": 9, "color": 9, "colou": 4, "aside": 3, "beside": 2, "four": 50}
    texts = [(i, (w + " ") * n) for i, (w, n) in enumerate(counts.items())] + [(90, None), (91, ""), (92, "SEPARATE Aside,beSide×x")]
    rows = {r.word: tuple(r)[1:] for r in spelling_groups(frame(spark, texts)).collect()}
    assert rows == {
        "separate": (None, "separate", 41, 1, None), "seperate": ("separate", "separate", 18, 2, 41),
        "seperat": ("seperate", "separate", 8, 2, 18), "seprat": ("seperat", "separate", 4, 1, 8),
        "colour": (None, "colour", 9, 2, None), "color": (None, "color", 9, 2, None), "colou": ("color", "color", 4, 2, 9),
        "aside": (None, "aside", 4, 0, None)}
    assert spelling_groups(frame(spark, [])).count() == 0


def plain_runs(text: str | None, longest: int) -> list[int]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 1000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_stay_within_their_text(monkeypatch, longest):
    monkeypatch.setattr(importance, "KNOWN_WORDS", 3)
    texts = [None, "One two THREE four", "", "x", "é-é 1.5\x00y ÿ", "end"]
    for _ in range(2):
        found = BucketedRuns(longest, 1000)([(t or "").encode() for t in texts])
        for i, text in enumerate(texts):
            assert sorted(found.bucket[found.text == i]) == sorted(plain_runs(text, longest)), text
    assert found.words.tolist() == [0, 4, 0, 1, 6, 1]


def test_draw_equals_a_plain_version(spark):
    rng = np.random.default_rng(11)
    texts = [(i, " ".join(f"w{k}" for k in rng.integers(0, 60, rng.integers(0, 60)))) for i in range(300)]
    texts += [(300, None), (301, "w1 " * 30), (301, "w1 " * 30)]
    target = ["w1 w2 w3 " * 20, None]
    rows = resample(frame(spark, texts), frame(spark, enumerate(target)), buckets=1000).collect()
    source, wanted = (Counter(b for t in group for b in plain_runs(t, 1)) for group in ([t for _, t in texts], target))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 1000) / ((source[b] + 1) * (wanted.total() + 1000)))) for b in range(1000)}
    want = []
    for i, text in texts:
        runs = plain_runs(text, 1)
        luck = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs)
        want.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 2 ** 32)))])
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[3], w[0]))
    ranks = {id(w): n + 1 for n, w in enumerate(able[:len(able) // 10])}
    assert sorted(map(tuple, rows), key=str) == sorted(((*w, ranks.get(id(w))) for w in want), key=str)
    assert resample(frame(spark, []), frame(spark, [])).count() == 0
