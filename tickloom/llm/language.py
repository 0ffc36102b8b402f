"""Language identification with a bidirectional gated recurrent network.

The network reads the bytes of a text in windows of ``WINDOW`` bytes, which hold
about ten words, forwards and backwards, and labels every position with a
probability for each language; a document's probabilities are the mean over all
its positions. The last window of a text ends where the text ends and counts only
what the window before it left. A text shorter than a window is repeated to fill it.

Training is backpropagation through time in numpy on a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import in_groups
from tickloom.llm.training_sample import sample_by_label

WINDOW = 64
UNITS = 8
SAMPLE_DOCS = 300  # of each language, one passage of each
PASSAGE = 2_000  # characters, from a hashed place in the text
STEPS, WINDOWS_A_STEP = 500, 96
GROUP_BYTES = 1 << 20  # of text labelled together
WINDOWS_AT_ONCE = 1024
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ByteTagger:
    """``weights``: for each direction input rows ``x`` (256, 3U) and recurrent
    ``h`` (U, 3U); ``out`` (2U, languages) and ``bias``."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], units: int = UNITS, seed: int = 5) -> ByteTagger:
        rng = np.random.default_rng(seed)
        shapes = {"x0": (256, 3 * units), "h0": (units, 3 * units), "x1": (256, 3 * units), "h1": (units, 3 * units),
                  "out": (2 * units, len(languages))}
        weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        return cls(languages, weights | {"bias": np.zeros(len(languages), np.float32)})

    def run(self, data: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        """States after each byte of equally long windows, and what the way back needs."""
        units, h_in = self.weights["h0"].shape[0], self.weights[f"h{side}"]
        inputs, state, states, steps = self.weights[f"x{side}"], np.zeros((len(data), units), np.float32), [], []
        for t in range(data.shape[1]):
            x, h = inputs[data[:, t]], state @ h_in
            gates = sigmoid(x[:, :2 * units] + h[:, :2 * units])
            keep, reset = gates[:, :units], gates[:, units:]
            new = np.tanh(x[:, 2 * units:] + reset * h[:, 2 * units:])
            steps.append((state, keep, reset, new, h[:, 2 * units:]))
            state = new + keep * (state - new)
            states.append(state)
        return np.stack(states, 1), steps

    def labels(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Probabilities (window, position, language) of equally long windows."""
        ahead, steps0 = self.run(data, 0)
        back, steps1 = self.run(data[:, ::-1], 1)
        states = np.concatenate([ahead, back[:, ::-1]], 2)
        logits = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True), states, steps0, steps1

    def gradients(self, data: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the cross-entropy over all positions, by backpropagation through time."""
        probs, states, *steps = self.labels(data)
        error = probs.copy()
        error[np.arange(len(data)), :, target] -= 1
        error /= data.size
        grads = {"out": np.einsum("ntu,ntl->ul", states, error), "bias": error.sum((0, 1))}
        pull, units = error @ self.weights["out"].T, self.weights["h0"].shape[0]
        for side in (0, 1):
            part = pull[:, :, side * units:(side + 1) * units]
            view, part = (data[:, ::-1], part[:, ::-1]) if side else (data, part)
            dx, dh = np.zeros_like(self.weights[f"x{side}"]), np.zeros_like(self.weights[f"h{side}"])
            carry = np.zeros((len(data), units), np.float32)
            for t in range(data.shape[1] - 1, -1, -1):
                before, keep, reset, new, hidden = steps[side][t]
                carry = carry + part[:, t]
                d_new = carry * (1 - keep) * (1 - new * new)
                d_keep = carry * (before - new) * keep * (1 - keep)
                d_reset = d_new * hidden * reset * (1 - reset)
                np.add.at(dx, view[:, t], np.concatenate([d_keep, d_reset, d_new], 1))
                d_h = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                dh += before.T @ d_h
                carry = carry * keep + d_h @ self.weights[f"h{side}"].T
            grads |= {f"x{side}": dx, f"h{side}": dh}
        return grads

    def train(self, data: np.ndarray, target: np.ndarray, steps: int = STEPS, seed: int = 3) -> None:
        """Adam over batches of windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, len(data), WINDOWS_A_STEP)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(data[at], target[at]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def states(self, data: np.ndarray, side: int, out: np.ndarray) -> None:
        """What ``run`` gives, as (position, unit, window) in ``out``, without what training needs."""
        units = self.weights["h0"].shape[0]
        half = np.repeat(np.float32([0.5, 1]), [2 * units, units])  # a sigmoid is a tanh of half its input
        table, h_in = (np.ascontiguousarray((self.weights[f"{k}{side}"] * half).T) for k in "xh")
        x, h = np.empty((2, 3 * units, len(data)), np.float32)  # reused: making new arrays costs more than filling them
        state, gates, new = np.zeros((units, len(data)), np.float32), h[:2 * units], h[2 * units:]
        for at, after in zip(np.ascontiguousarray(data.T).astype(np.intp), out, strict=True):
            np.take(table, at, axis=1, out=x, mode="clip")
            np.matmul(h_in, state, out=h)
            gates += x[:2 * units]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new *= gates[units:]
            new += x[2 * units:]
            np.tanh(new, out=new)
            state -= new
            state *= gates[:units]
            state += new
            after[:] = state

    def window_sums(self, data: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Each window's probabilities, summed over its positions from ``skip`` on."""
        units, (count, length) = self.weights["h0"].shape[0], data.shape
        states = np.empty((length, 2 * units, count), np.float32)
        self.states(data, 0, states[:, :units])
        self.states(data[:, ::-1], 1, states[::-1, units:])
        odds = self.weights["out"].T @ states
        odds += self.weights["bias"][:, None]
        odds -= odds.max(1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(1, keepdims=True)
        odds *= (np.arange(length)[:, None] >= skip)[:, None]
        return odds.sum(0, dtype=float).T

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (text, language) over all positions of texts that aren't empty."""
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        parts = ((i, t[at:at + GROUP_BYTES]) for i, t in enumerate(texts) for at in range(0, len(t), GROUP_BYTES))
        for group in in_groups(parts, GROUP_BYTES, lambda part: len(part[1])):
            found = [windows(text) for _, text in group]
            data, skip = (np.concatenate(c) for c in zip(*found, strict=True))
            owner = np.repeat([i for i, _ in group], [len(skip) for _, skip in found])
            for at in range(0, len(data), WINDOWS_AT_ONCE):
                part = slice(at, at + WINDOWS_AT_ONCE)
                np.add.at(total, owner[part], self.window_sums(data[part], skip[part]))
            np.add.at(size, owner, WINDOW - skip)
        return total / size[:, None]


def windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(window, byte) of a text that isn't empty, and how many leading positions
    of each window count elsewhere."""
    low, whole = text.lower(), len(text) // WINDOW
    if not whole:
        low = (low + b" ") * (WINDOW // (len(low) + 1) + 1)
        return np.frombuffer(low[:WINDOW], np.uint8)[None], np.zeros(1, np.int64)
    data = np.frombuffer(low, np.uint8)
    rest = len(low) - whole * WINDOW
    rows, skip = data[:whole * WINDOW].reshape(whole, WINDOW), np.zeros(whole + (rest > 0), np.int64)
    if rest:
        rows, skip[-1] = np.concatenate([rows, data[None, -WINDOW:]]), WINDOW - rest
    return rows, skip


def train_tagger(docs: DataFrame, id_col: str, text_col: str, lang_col: str, sample_docs: int = SAMPLE_DOCS) -> ByteTagger | None:
    """Fit on one passage of about ``sample_docs`` documents of each language.

    Rows without a language or text are left out; None if nothing is left.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    room = F.greatest(F.length(text_col) - PASSAGE, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(id_col, F.lit("passage")), room) + 1
    rows = (sample_by_label(known, lang_col, id_col, sample_docs)
            .select(F.col(lang_col).alias("lang"), F.substr(text_col, start.cast("int"), F.lit(PASSAGE)).alias("text"))
            .collect())
    languages = sorted({r["lang"] for r in rows})
    found = [(windows(r["text"].encode())[0], languages.index(r["lang"])) for r in sorted(rows) if r["text"]]
    if not found:
        return None
    tagger = ByteTagger.new(languages)
    tagger.train(np.concatenate([w for w, _ in found]), np.repeat([i for _, i in found], [len(w) for w, _ in found]))
    return tagger


def has_letter(text: bytes) -> bool:
    return re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_language(text: Column | str, tagger: ByteTagger | None) -> Column:
    """Struct (lang, score) for whole texts; the score is the mean probability
    of the language over all positions. A text that is null or has no letter,
    or any text without a trained tagger, gives ``und`` and 0. Each row is judged
    by its text alone, so repeated rows agree and other columns play no part."""

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = [v.as_py() or b"" for v in column.cast(pa.binary())]
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if has_letter(t)] if tagger else []
            if known:
                shares = tagger.shares([texts[i] for i in known])
                langs[known] = np.array(tagger.languages, object)[shares.argmax(1)]
                scores[known] = np.minimum(shares.max(1), 1)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)
