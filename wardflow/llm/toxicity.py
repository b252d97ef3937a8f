"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. A word's input is its own vector, the mean
vector of its letter triples, and how much the sample's toxic texts favour its first letters,
so unseen forms of a known stem are recognised. One
recurrent network reads a window forwards and another backwards, attention picks the
places that matter, and a text is as toxic as its worst window.

Labels say only that a text is toxic, not where. Of a toxic text, training therefore takes
the window with the word whose first letters they favour most. Of clean
texts it takes random windows and those that the network wrongly finds worst.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.samples import labelled_texts
from wardflow.llm.workers import held_in_worker

SAMPLE_PER_LABEL = 1500
WINDOW = 32
STEP = 16
WIDTH = 16
HIDDEN = 8
TRIPLES = 1 << 13
# From this many sample documents on, a word gets a vector of its own.
_LEAST_DOCUMENTS = 3
# First letters that stand for a word's stem, whatever its ending.
_STEM = 5
# Words whose inputs a worker keeps.
_KEPT = 100_000
# The log-odds of a score of 0.7, from which on a text counts as toxic.
_THRESHOLD = float(np.log(0.7 / 0.3))
_SIGNS = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum()) + "«»“”„‘’…–—¡¿"


def triple_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of every word's letter triples, and how many each word has (at least one)."""
    codes = np.frombuffer("".join(f"\x02{w or ' '}\x03" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    mixed = codes[:-2] * 2654435761 + codes[1:-1] * 40503 + codes[2:] * 69069
    inside = (codes[:-2] != 3) & (codes[1:-1] != 3)
    return (mixed ^ mixed >> 15)[inside] % TRIPLES, np.array([len(w) or 1 for w in words])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Run a gated recurrent network over ``inputs`` (steps, windows, 3 * HIDDEN); the state after each step."""
    steps, windows, _ = inputs.shape
    state, states = np.zeros((windows, HIDDEN), inputs.dtype), np.empty((steps, windows, HIDDEN), inputs.dtype)
    for t in range(steps):
        past = state @ recurrent
        gates = _sigmoid(inputs[t, :, :2 * HIDDEN] + past[:, :2 * HIDDEN])
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((state, past, hold, reset, fresh))
        state = fresh + hold * (state - fresh)
        states[t] = state
    return states


def _read_back(slopes: np.ndarray, recurrent: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of the recurrent weights, from the slopes of all states."""
    inputs, weights = np.empty((*slopes.shape[:2], 3 * HIDDEN)), np.zeros_like(recurrent)
    carried = np.zeros(slopes.shape[1:])
    for t in reversed(range(len(slopes))):
        state, past, hold, reset, fresh = kept[t]
        total = slopes[t] + carried
        d_fresh = total * (1 - hold) * (1 - fresh ** 2)
        d_hold = total * (state - fresh) * hold * (1 - hold)
        d_reset = d_fresh * past[:, 2 * HIDDEN:] * reset * (1 - reset)
        inputs[t] = np.concatenate((d_hold, d_reset, d_fresh), 1)
        d_past = np.concatenate((d_hold, d_reset, d_fresh * reset), 1)
        weights += state.T @ d_past
        carried = total * hold + d_past @ recurrent.T
    return inputs, weights


@dataclass
class ToxicityModel:
    words: dict[str, int]
    stems: dict[str, float]
    weights: dict[str, np.ndarray]

    def __post_init__(self):
        self.key = crc32(b"".join(np.ascontiguousarray(w).tobytes() for w in self.weights.values()))


class _Reader:
    """A model with the inputs of all words it has met, which most texts share."""

    def __init__(self, model: ToxicityModel):
        self.words, self.stems = model.words, model.stems
        self.weights = {name: w.astype(np.float32) for name, w in model.weights.items()}
        self._reset()

    def _reset(self) -> None:
        self.rows: dict[str, int] = {}
        self.inputs = np.zeros((1 << 14, 6 * HIDDEN), np.float32)
        self.inputs[0] = self.weights["bias"]
        self.size = 1

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The input row of each word; row 0 is padding."""
        split = [(t or "").lower().split() for t in texts]
        new = list({w for own in split for w in own if w not in self.rows})
        if new and self.size + len(new) > _KEPT and self.rows:
            self._reset()
            new = list({w for own in split for w in own})
        for at in range(0, len(new), 20_000):
            self._learn(new[at:at + 20_000])
        return [np.array([self.rows[w] for w in own], np.int64) for own in split]

    def _learn(self, chunks: list[str]) -> None:
        end = self.size + len(chunks)
        if end > len(self.inputs):
            grown = np.zeros((max(end, 2 * len(self.inputs)), 6 * HIDDEN), np.float32)
            grown[:self.size] = self.inputs[:self.size]
            self.inputs = grown
        bare = [c.strip(_SIGNS) for c in chunks]
        triples, counts = triple_rows(bare)
        starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        vectors = np.add.reduceat(self.weights["triples"][triples], starts) / counts[:, None]
        vectors += self.weights["words"][[self.words.get(w, 0) for w in bare]]
        vectors += np.outer([self.stems.get(w[:_STEM], 0.0) for w in bare], self.weights["stems"])
        self.inputs[self.size:end] = vectors @ self.weights["inputs"] + self.weights["bias"]
        self.rows.update(zip(chunks, range(self.size, end)))
        self.size = end

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        found = np.empty(len(windows), np.float32)
        for at in range(0, len(windows), 1024):
            inputs = self.inputs[windows[at:at + 1024].T]
            found[at:at + 1024] = _pool(inputs, self.weights)[0]
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The toxicity of whole texts: that of the worst window."""
        found = np.empty(len(texts))
        for at in range(0, len(texts), 256):
            windows, counts = windows_of(self.ids(texts[at:at + 256]))
            starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
            found[at:at + 256] = np.maximum.reduceat(self.window_scores(windows), starts)
        return _sigmoid(found)


def windows_of(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of each text as rows, padded with 0, and the number of each text."""
    counts = np.array([max(1, -(-(len(own) - STEP) // STEP)) for own in ids])
    padded = np.zeros(int((counts * STEP + WINDOW).sum()), np.int64)
    starts, at = [], 0
    for own, count in zip(ids, counts):
        padded[at:at + len(own)] = own
        starts.append(at + STEP * np.arange(count))
        at += count * STEP + WINDOW
    return padded[np.concatenate(starts)[:, None] + np.arange(WINDOW)], counts


def _pool(inputs: np.ndarray, weights: dict[str, np.ndarray], keep: tuple | None = None) -> tuple[np.ndarray, ...]:
    """Read windows both ways and pool their states by attention."""
    ahead, back = keep or (None, None)
    states = np.concatenate((_read(inputs[:, :, :3 * HIDDEN], weights["ahead"], ahead),
                             _read(inputs[::-1, :, 3 * HIDDEN:], weights["back"], back)[::-1]), 2)
    attention = states @ weights["attention"]
    attention = np.exp(attention - attention.max(0))
    attention /= attention.sum(0)
    pooled = np.einsum("twh,tw->wh", states, attention)
    return pooled @ weights["out"][:-1] + weights["out"][-1], states, attention, pooled


def _slopes(words: np.ndarray, vectors: np.ndarray, labels: np.ndarray, weight: np.ndarray,
            weights: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Slopes of the cross-entropy for windows of rows of ``vectors``."""
    projected = vectors @ weights["inputs"] + weights["bias"]
    kept: tuple[list, list] = ([], [])
    out, states, attention, pooled = _pool(projected[words.T], weights, kept)
    d_out = (_sigmoid(out) - labels) * weight / len(labels)
    d_pooled = d_out[:, None] * weights["out"][:-1]
    d_attention = np.einsum("twh,wh->tw", states, d_pooled)
    d_attention = attention * (d_attention - (attention * d_attention).sum(0))
    d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * weights["attention"]
    ahead, d_ahead = _read_back(d_states[:, :, :HIDDEN], weights["ahead"], kept[0])
    back, d_back = _read_back(d_states[::-1, :, HIDDEN:], weights["back"], kept[1])
    d_inputs = np.concatenate((ahead, back[::-1]), 2).reshape(-1, 6 * HIDDEN)
    d_projected = np.zeros_like(projected)
    np.add.at(d_projected, words.T.ravel(), d_inputs)
    found = {"inputs": vectors.T @ d_projected, "bias": d_projected.sum(0), "ahead": d_ahead, "back": d_back,
             "attention": np.einsum("twh,tw->h", states, d_attention),
             "out": np.concatenate((pooled.T @ d_out, [d_out.sum()]))}
    return found, d_projected @ weights["inputs"].T


def _fit_windows(windows: np.ndarray, labels: np.ndarray, tables: tuple, weights: dict[str, np.ndarray],
                 moments: dict[str, list], steps: int, draw: np.random.Generator) -> None:
    """Adam over batches with as many toxic as clean windows."""
    own_row, leaning, triples, counts, starts = tables
    sides = [np.flatnonzero(labels == side) for side in (0, 1)]
    for _ in range(steps):
        rows = np.concatenate([draw.choice(side, 48) for side in sides])
        used, words = np.unique(windows[rows], return_inverse=True)
        words = words.reshape(len(rows), -1)
        sizes = counts[used]
        flat = triples[np.repeat(starts[used] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())]
        firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        vectors = np.add.reduceat(weights["triples"][flat], firsts) / sizes[:, None] + weights["words"][own_row[used]]
        # Half of the words show their stem's leaning alone, or the network learns a small sample by heart.
        hidden = draw.random(len(used)) < 0.5
        vectors[hidden] = 0
        vectors += np.outer(leaning[used], weights["stems"])
        vectors[used == 0] = 0
        slopes, d_vectors = _slopes(words, vectors, labels[rows], np.ones(len(rows)), weights)
        d_vectors[used == 0] = 0
        slopes["stems"] = leaning[used] @ d_vectors
        d_vectors[hidden] = 0
        for name, at, values in (("triples", flat, np.repeat(d_vectors / sizes[:, None], sizes, 0)),
                                 ("words", own_row[used], d_vectors)):
            slopes[name] = np.zeros_like(weights[name])
            np.add.at(slopes[name], at, values)
        slopes["words"][0] = 0
        moments["step"][0] += 1
        step = moments["step"][0]
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weights[name] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)


def stem_leanings(split: list[list[str]], labels: np.ndarray) -> dict[str, float]:
    """How many standard errors lie between the shares of toxic and of clean texts with a stem, over 5.

    Stems in fewer than _LEAST_DOCUMENTS texts are left out and lean neither way.
    """
    toxic, every = Counter(), Counter()
    for own, label in zip(split, labels):
        stems = {w[:_STEM] for w in own if w}
        every.update(stems)
        if label:
            toxic.update(stems)
    total, bad = len(labels), float(labels.sum())
    found = {}
    for stem, count in every.items():
        if count >= _LEAST_DOCUMENTS:
            share = (count + 1) / (total + 2)
            apart = toxic[stem] / bad - (count - toxic[stem]) / (total - bad)
            found[stem] = apart / np.sqrt(share * (1 - share) * (1 / bad + 1 / (total - bad))) / 5
    return found


def fit_toxicity(texts: list[str], labels: list[int], rounds: int = 3, steps: int = 150, seed: int = 3) -> ToxicityModel:
    """Learn from whole texts labelled 1 (toxic) or 0. Without both labels every text scores the label's share.

    Each round takes ``steps`` batches, or fewer (at least 40) for a sample of under 20 texts a batch.
    """
    draw = np.random.default_rng(seed)
    steps = min(steps, max(40, len(texts) // 20))
    y = np.array(labels, float)
    split = [[w.strip(_SIGNS) for w in t.lower().split()] for t in texts]
    documents: dict[str, int] = {}
    for own in split:
        for word in set(own):
            documents[word] = documents.get(word, 0) + 1
    listed = ["", *sorted(w for w in documents if w)]
    row = {w: i for i, w in enumerate(listed)}
    known = {w: i for i, w in enumerate((w for w in listed if documents.get(w, 0) >= _LEAST_DOCUMENTS), 1)}
    weights = {
        "words": np.zeros((len(known) + 1, WIDTH)), "triples": draw.normal(0, 0.05, (TRIPLES, WIDTH)),
        "stems": draw.normal(0, 1, WIDTH),
        "inputs": draw.normal(0, WIDTH ** -0.5, (WIDTH, 6 * HIDDEN)), "bias": np.zeros(6 * HIDDEN),
        "ahead": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)), "back": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)),
        "attention": draw.normal(0, 0.1, 2 * HIDDEN), "out": np.append(draw.normal(0, 0.3, 2 * HIDDEN), 0.0),
    }
    if len(set(labels)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        weights["out"] = np.append(np.zeros(2 * HIDDEN), np.log(share / (1 - share)))
        return ToxicityModel(known, {}, weights)

    stems = stem_leanings(split, y)
    leaning = np.array([stems.get(w[:_STEM], 0.0) for w in listed])
    triples, counts = triple_rows(listed)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    tables = (np.array([known.get(w, 0) for w in listed]), leaning, triples, counts, starts)
    ids = [np.array([row[w] for w in own], np.int64) for own in split]

    windows, sizes = windows_of(ids)
    firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    document = np.repeat(np.arange(len(sizes)), sizes)

    def worst(scores: np.ndarray) -> np.ndarray:
        """The window with the largest score in each text."""
        order = np.lexsort((-scores, document))
        return order[firsts]

    # A quarter of the texts only sets the threshold.
    aside = np.arange(len(y)) % 4 == 3
    if min((y[aside] == side).sum() for side in (0, 1)) < 10:
        aside[:] = False
    chosen = worst(leaning[windows].max(1))
    toxic = chosen[(y == 1) & ~aside]
    moments: dict[str, list] = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in weights.items()} | {"step": [0]}
    clean = np.flatnonzero((y == 0)[document] & ~aside[document])
    confused = np.zeros(0, np.int64)
    for turn in range(rounds):
        # Clean texts are clean throughout, so random windows of theirs join those ever taken for toxic.
        confused = np.union1d(confused, chosen[(y == 0) & ~aside])
        rows = np.concatenate((toxic, confused, draw.choice(clean, min(len(clean), len(texts)), replace=False)))
        _fit_windows(windows[rows], y[document[rows]], tables, weights, moments, steps, draw)
        scores = _listed_scores(_Reader(ToxicityModel(known, stems, weights)), listed, windows)
        chosen = worst(scores)
    weights["out"][-1] += _THRESHOLD - _best_cut(scores[chosen][aside], y[aside]) if aside.any() else 0
    return ToxicityModel(known, stems, weights)


def _best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts toxic from clean texts at the least cost, in the middle of its gap.

    Taking a share of the clean texts for toxic costs four times as much as missing that share of the toxic ones.
    """
    order = np.argsort(scores)
    ranked, toxic = scores[order], labels[order]
    errors = np.cumsum(toxic) / toxic.sum() - 4 * np.cumsum(1 - toxic) / (1 - toxic).sum()
    best = np.flatnonzero(errors[:-1] <= errors[:-1].min() + 1e-9)
    gaps = ranked[best + 1] - ranked[best]
    at = best[gaps.argmax()]
    return float((ranked[at] + ranked[at + 1]) / 2)


def _listed_scores(reader: _Reader, listed: list[str], windows: np.ndarray) -> np.ndarray:
    """Scores of windows whose numbers are places in ``listed``; place 0 is padding."""
    for at in range(1, len(listed), 20_000):
        reader._learn(listed[at:at + 20_000])
    return reader.window_scores(windows)


def toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on about ``per_label`` documents of each ``labels.toxic``, none of them held out."""
    return fit_toxicity(*labelled_texts(docs, labels, "toxic", per_label))


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from a whole text (null counts as empty) to its probability of being toxic."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = held_in_worker((_Reader, model.key), lambda: _Reader(model))
        for part in texts:
            yield pd.Series(reader.scores(part.tolist()))

    return scored
