"""Token ids of whole texts, with each distinct piece of text encoded once.

A vocabulary first splits a text into pieces (words, numbers, marks) and then
merges the bytes within each piece, so a piece has the same ids wherever it
stands. Plain texts are split here by the vocabulary's own pattern; the pieces
that a group of texts brings anew go through the merges in one call, and lately
seen ones are kept in two generations of bounded size. Texts with characters
outside ASCII and the accented Latin-1 letters take the whole tokenizer.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

CACHE_PIECES = 50_000  # the frequent ones; the rest seldom come again and would only fill memory
# Text in which this finds anything isn't plain.
ODD = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f\xc2\xc4-\xff]|\xc3[\x97\xb7]|<\|")
# The vocabularies' letters for bytes: printable Latin-1 stands for itself, the rest follows from 256 on.
OTHERS = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(256 + OTHERS.index(b)) if b in OTHERS else chr(b) for b in range(256))
BREAK = b"\x00"  # between pieces; no plain text has it


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class TextTokens:
    """Ids by the whole tokenizer, for any vocabulary."""

    def __init__(self, whole: Tokenizer):
        self.whole = whole

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.whole.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [packed(e.ids) for e in found]


class KnownPieces(dict):
    """Ids by piece. A piece asked for the first time gets an empty ``bytearray``,
    to be filled once its ids are known; ``older`` is asked before."""

    def __init__(self, older: dict[bytes, bytes]):
        super().__init__()
        self.older, self.new = older, {}

    def __missing__(self, piece: bytes) -> bytes | bytearray:
        found = self.older.get(piece)
        if found is None:
            found = self.new[piece] = bytearray()
        self[piece] = found
        return found


class PieceTokens(TextTokens):
    """Ids of pieces that keep upper case, spaces and line ends."""

    pieces = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\x80-\xff]+| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\xff]+|\s+(?!\S)|\s+")

    def __init__(self, whole: Tokenizer):
        super().__init__(whole)
        self.merges = Tokenizer(whole.model)
        letter = BYTE_LETTERS[BREAK[0]]
        self.merges.pre_tokenizer = Split(letter, "isolated")
        self.gap = whole.token_to_id(letter)
        self.known = KnownPieces({})

    def split(self, text: bytes) -> list[bytes]:
        return self.pieces.findall(text)

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, all from one call."""
        letters = codecs.charmap_decode(BREAK.join(pieces) + BREAK, "strict", BYTE_LETTERS)[0]
        ids = np.array(self.merges.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
        gaps, raw = (4 * np.flatnonzero(ids == self.gap)).tolist(), ids.tobytes()
        return [raw[a + 4:b] for a, b in pairwise([-4, *gaps])]

    def encode_odd(self, text: bytes) -> bytes:
        return super().encode([text])[0]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > CACHE_PIECES:
            self.known.older = {}
            self.known = KnownPieces(self.known)
        known, look_up = self.known, self.known.__getitem__
        found = [None if ODD.search(t) else list(map(look_up, self.split(t))) for t in texts]
        if known.new:
            for (piece, wanted), ids in zip(known.new.items(), self.merged(list(known.new)), strict=True):
                wanted[:] = known[piece] = ids
            known.new = {}
        return [self.encode_odd(t) if f is None else b"".join(f) for t, f in zip(texts, found, strict=True)]


class WordTokens(PieceTokens):
    """Ids of lower-case words whose last token says that it ends them; white space is dropped."""

    pieces = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\xff]+|[0-9]|[^\sa-z0-9\x80-\xff]+")

    def __init__(self, whole: Tokenizer):
        super().__init__(whole)
        self.gap = whole.token_to_id(BYTE_LETTERS[BREAK[0]] + "</w>")

    def split(self, text: bytes) -> list[bytes]:
        return self.pieces.findall(text.lower())

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        return super().merged([p.decode().lower().encode() for p in pieces])  # accented letters too

    def encode_odd(self, text: bytes) -> bytes:
        # Without spaces a text of any length goes through in parts.
        return b"".join(TextTokens.encode(self, text.split(b" ")))


@cache
def text_tokens(path: str) -> TextTokens:
    """Encoder of a vocabulary file, kept for the next task of this worker. The two byte-level kinds whose split pattern
    is known here are encoded by pieces, all others by the whole tokenizer."""
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    if model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"]:
        return PieceTokens(whole)
    if model["type"] == "BPE" and model.get("end_of_word_suffix") == "</w>" and "Lowercase" in json.dumps(spec["normalizer"]):
        return WordTokens(whole)
    return TextTokens(whole)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
