"""Toxicity scores from a bidirectional recurrent network, trained here in numpy.

A word enters as the sum of its own vector and the mean vector of its character
groups, so that unseen forms of a known word count too. A gated recurrent layer
reads a window of words in both directions, attention weighs its words, and a text
is as toxic as its worst window. Windows overlap, so that every phrase of
``WINDOW - STRIDE`` words lies in one of them; all windows of a text are scored.
Very long words, as in text without blanks, enter as a row of overlapping pieces.

Labels hold for whole texts. Training therefore takes from each toxic text the
window that looks worst, first by how often words and character groups occur in
toxic texts, later by the network itself; from clean texts it takes the worst and
others. It uses at most ``TRAIN_TEXTS`` texts of each label.

Null texts count as empty and get the score of a text without words. Labels other
than 0 and 1 are ignored, as are columns other than the id and the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 32
STRIDE = 24
#: Most training texts of each label.
TRAIN_TEXTS = 2000
GROUP = 5
UNITS = 8
SIZE = 12
GROUP_BUCKETS = 1 << 15
WORD_BUCKETS = 1 << 14
#: Training steps at least; few texts are read more often.
LEAST_STEPS = 100
#: Most bytes of a word; longer ones are read in pieces of ``PIECE`` characters, each starting halfway through the last.
LONGEST = 64
PIECE = 16
#: Words remembered by one worker; about 350 bytes each.
REMEMBERED = 500_000
#: Stripped from the ends of words.
MARKS = ".,;:!?\"'()[]{}<>#*$%&|-_/\\"


def buckets(word: str) -> list[int]:
    """The bucket of a word, then those of its groups of ``GROUP`` bytes, ends marked."""
    plain = b"<%b>" % word.lower().strip(MARKS).encode()
    groups = [crc32(plain[i : i + GROUP]) % GROUP_BUCKETS for i in range(max(1, len(plain) - GROUP + 1))]
    return [crc32(plain) % WORD_BUCKETS, *groups]


def pieces(word: str) -> list[str]:
    """The word itself, or overlapping pieces of one that is too long, as in text without blanks."""
    plain = word.lower().strip(MARKS)
    if len(plain.encode()) <= LONGEST:
        return [word]
    return [plain[i : i + PIECE] for i in range(0, len(plain) - PIECE // 2, PIECE // 2)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Words(dict):
    """Numbers words as they come; ``vocabulary`` keeps the buckets of new ones. Number 0 is a blank."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        self.new.append(word)
        return number

    def numbers(self, text: str) -> np.ndarray:
        words = text.split()
        if max(map(len, words), default=0) > PIECE:
            words = [p for w in words for p in (pieces(w) if len(w) > PIECE else (w,))]
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_new(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word buckets, group buckets and group counts of the words since the last call."""
        found, self.new = [buckets(w) for w in self.new], []
        sizes = np.array([len(f) for f in found], np.int64)
        joined = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        words = np.cumsum(sizes) - sizes
        return joined[words], np.delete(joined, words), sizes - 1


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words joined, the first word and the end of every window's text, and the first window of each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(texts)), counts)
    begin = np.cumsum(sizes) - sizes
    start = begin[text] + (np.arange(len(text)) - first[text]) * STRIDE
    return np.concatenate([*texts, np.zeros(1, np.int64)]), np.stack([start, (begin + sizes)[text]]), first


def window_words(joined: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The word numbers of some windows, one row for each place; 0 after the end of a text."""
    places = spans[0] + np.arange(WINDOW)[:, None]
    return np.where(places < spans[1], joined[np.minimum(places, len(joined) - 1)], 0)


class ToxicityModel:
    """The network's weights. ``inputs`` turns words into what the gates add up, ``logits`` reads windows of it."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {
            "groups": 0.05 * rng.standard_normal((GROUP_BUCKETS, SIZE)).astype(np.float32),
            "words": 0.05 * rng.standard_normal((WORD_BUCKETS, SIZE)).astype(np.float32),
            "in": weights(SIZE, 6 * UNITS),
            "bias": np.zeros(6 * UNITS, np.float32),
            "ahead": weights(UNITS, 3 * UNITS),
            "back": weights(UNITS, 3 * UNITS),
            "attend": weights(2 * UNITS),
            "out": weights(2 * UNITS),
            "base": np.zeros(1, np.float32),
        }
        self.scale, self.shift = 1.0, 0.0

    def vectors(self, words: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Input vectors of words given by their buckets."""
        if not len(words):
            return np.zeros((0, SIZE), np.float32)
        sums = np.add.reduceat(self.weights["groups"][groups], np.cumsum(counts) - counts)
        return self.weights["words"][words] + sums / counts[:, None].astype(np.float32)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["in"] + self.weights["bias"]

    @staticmethod
    def _read(x: np.ndarray, recurrent: np.ndarray, trace: list | None) -> np.ndarray:
        """States after every word of ``x`` (places, windows, gates)."""
        h, states = np.zeros((x.shape[1], UNITS), np.float32), []
        for now in x:
            u = h @ recurrent
            gates = _sigmoid(now[:, : 2 * UNITS] + u[:, : 2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(now[:, 2 * UNITS :] + reset * u[:, 2 * UNITS :])
            if trace is not None:
                trace.append((h, u[:, 2 * UNITS :], keep, reset, new))
            h = new + keep * (h - new)
            states.append(h)
        return np.stack(states)

    def logits(self, x: np.ndarray, real: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """One number for each window; ``real`` marks places that hold a word."""
        steps = {"ahead": None, "back": None} if trace is None else {"ahead": [], "back": []}
        ahead = self._read(x[..., : 3 * UNITS], self.weights["ahead"], steps["ahead"])
        back = self._read(x[::-1, :, 3 * UNITS :], self.weights["back"], steps["back"])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = np.where(real, states @ self.weights["attend"], np.float32(-1e9))
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[..., None] * states).sum(axis=0)
        if trace is not None:
            trace |= steps | {"states": states, "share": share, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["base"]

    def _unread(self, d_states: np.ndarray, recurrent: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gate inputs and of the recurrent weights."""
        d_h, d_recurrent, d_x = np.zeros_like(d_states[0]), np.zeros_like(recurrent), []
        for d_state, (h, u, keep, reset, new) in zip(d_states[::-1], reversed(trace)):
            d_h = d_h + d_state
            d_new = d_h * (1 - keep) * (1 - new * new)
            d_keep = d_h * (h - new) * keep * (1 - keep)
            d_reset = d_new * u * reset * (1 - reset)
            d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_x.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
            d_recurrent += h.T @ d_u
            d_h = d_h * keep + d_u @ recurrent.T
        return np.stack(d_x[::-1]), d_recurrent

    def gradients(self, x: np.ndarray, real: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Gradients of the mean log loss: of the gate inputs, and of the weights behind them."""
        t: dict = {}
        error = ((_sigmoid(self.logits(x, real, t)) - toxic) / len(toxic)).astype(np.float32)
        d_pooled = error[:, None] * self.weights["out"]
        d_share = (d_pooled * t["states"]).sum(axis=2)
        d_scores = t["share"] * (d_share - (t["share"] * d_share).sum(axis=0))
        d_states = t["share"][..., None] * d_pooled + d_scores[..., None] * self.weights["attend"]
        d_ahead, ahead = self._unread(d_states[..., :UNITS], self.weights["ahead"], t["ahead"])
        d_back, back = self._unread(d_states[::-1, :, UNITS:], self.weights["back"], t["back"])
        return np.concatenate([d_ahead, d_back[::-1]], axis=2), {
            "ahead": ahead,
            "back": back,
            "attend": (d_scores[..., None] * t["states"]).sum(axis=(0, 1)),
            "out": t["pooled"].T @ error,
            "base": error.sum(keepdims=True),
        }


def train(texts: list[str], toxic: np.ndarray, rounds: int = 4, batch: int = 128, rate: float = 0.01, seed: int = 0) -> ToxicityModel:
    """Fit a model to texts labelled 1 (toxic) or 0. Without any text, the model gives every text the least score."""
    model, rng, words = ToxicityModel(seed), np.random.default_rng(seed), Words()
    if not texts:
        model.scale, model.shift = 0.0, -np.inf
        return model
    numbers = [words.numbers(t or "") for t in texts]
    word, groups, counts = words.take_new()
    ends = np.cumsum(counts)
    joined, spans, first = windows(numbers)
    owner = np.repeat(np.arange(len(texts)), np.diff([*first, spans.shape[1]]))

    # How much more often a bucket occurs in toxic texts than in clean ones, as a logarithm.
    w = model.weights
    seen = {name: np.zeros((2, size)) for name, size in (("words", WORD_BUCKETS), ("groups", GROUP_BUCKETS))}
    for text, label in zip(numbers, toxic.tolist()):
        if len(text):
            own = np.unique(text) - 1
            seen["words"][label][np.unique(word[own])] += 1
            seen["groups"][label][np.unique(np.concatenate([groups[ends[i] - counts[i] : ends[i]] for i in own]))] += 1
    totals = np.bincount(toxic, minlength=2) + 1.0
    for name, (clean, bad) in seen.items():
        w[name][:, 0] = np.log((bad + 1) / totals[1] / ((clean + 1) / totals[0]))
    table = np.concatenate([np.zeros(1, np.float32), model.vectors(word, groups, counts)[:, 0]])
    looks = np.concatenate([table[window_words(joined, spans[:, i : i + 4096])].max(axis=0) for i in range(0, spans.shape[1], 4096)])

    rounds = max(rounds, LEAST_STEPS * batch // (3 * len(texts) + 1))
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in w.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((rng.random(len(looks)), looks, owner))
        worst = order[np.r_[owner[order][1:] != owner[order][:-1], True]]
        others = rng.permutation(np.flatnonzero(toxic[owner] == 0))[: len(worst)]
        chosen = rng.permutation(np.concatenate([worst, others]))
        for i in range(0, len(chosen), batch):
            rows = chosen[i : i + batch]
            numbers_now = window_words(joined, spans[:, rows])
            used, at = np.unique(numbers_now, return_inverse=True)
            own = used[used > 0] - 1
            picked = np.concatenate([np.arange(ends[j] - counts[j], ends[j]) for j in own]) if len(own) else np.zeros(0, np.int64)
            vectors = np.concatenate([np.zeros((len(used) - len(own), SIZE), np.float32), model.vectors(word[own], groups[picked], counts[own])])
            x = model.inputs(vectors)[at].reshape(*numbers_now.shape, -1)
            d_x, grads = model.gradients(x, numbers_now > 0, toxic[owner[rows]])
            d_table = np.zeros((len(used), d_x.shape[2]), np.float32)
            np.add.at(d_table, at.ravel(), d_x.reshape(-1, d_x.shape[2]))
            grads |= {"in": vectors.T @ d_table, "bias": d_table.sum(axis=0)}
            d_vectors = (d_table @ w["in"].T)[len(used) - len(own) :]
            grads |= {"words": np.zeros_like(w["words"]), "groups": np.zeros_like(w["groups"])}
            np.add.at(grads["words"], word[own], d_vectors)
            np.add.at(grads["groups"], groups[picked], np.repeat(d_vectors / counts[own][:, None].astype(np.float32), counts[own], axis=0))
            step += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                w[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        looks = _window_logits(model, model.inputs(np.concatenate([np.zeros((1, SIZE), np.float32), model.vectors(word, groups, counts)])), joined, spans)

    # Longer texts have more windows, so the worst of them is put on the scale of whole texts.
    worst = np.maximum.reduceat(looks, first)
    for _ in range(500):
        error = _sigmoid(model.scale * worst + model.shift) - toxic
        model.scale -= 0.5 * float((error * worst).mean()) / (1 + float((worst * worst).mean()))
        model.shift -= 0.5 * float(error.mean())
    return model


def _window_logits(model: ToxicityModel, table: np.ndarray, joined: np.ndarray, spans: np.ndarray) -> np.ndarray:
    found = []
    for i in range(0, spans.shape[1], 2048):
        numbers = window_words(joined, spans[:, i : i + 2048])
        found.append(model.logits(table[numbers], numbers > 0))
    return np.concatenate(found)


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = Words(), np.zeros((1 << 16, 6 * UNITS), np.float32)
        table[0] = model.inputs(np.zeros(SIZE, np.float32))
        for batch in batches:
            found, texts, size = [], [], 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(words.numbers(text.as_py() or ""))
                size += len(texts[-1])
                if size >= 200_000 or i == len(batch):
                    first_new = len(words) - len(words.new) + 1
                    if len(words) >= len(table):
                        table = np.concatenate([table, np.zeros((len(words), table.shape[1]), np.float32)])
                    table[first_new : len(words) + 1] = model.inputs(model.vectors(*words.take_new()))
                    joined, spans, first = windows(texts)
                    worst = np.maximum.reduceat(_window_logits(model, table, joined, spans), first)
                    found.append(_sigmoid(model.scale * worst + model.shift))
                    texts, size = [], 0
                    if len(words) > REMEMBERED:
                        words = Words()
            scores = np.concatenate(found).astype(np.float64) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def fit(documents: DataFrame, labels: DataFrame, may_train: Column, most: int = TRAIN_TEXTS) -> ToxicityModel:
    """Train on at most ``most`` documents of each label among those that ``may_train`` allows.

    The choice follows a hash of the id. Only the chosen ids, and then their texts,
    are collected.
    """
    usable = labels.where(may_train & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for t in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def held_out_scores(documents: DataFrame, labels: DataFrame, parts: int = 5) -> DataFrame:
    """Scores of all documents by a model that never saw one part of the labels.

    ``doc_id``, ``held_out`` (CRC-32 of the id as text is divisible by ``parts``),
    ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))
    model = fit(documents, labels, ~held_out)
    return score_texts(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
