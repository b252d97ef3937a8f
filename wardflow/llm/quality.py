"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's context vector is the sum of the random
vectors of its neighbours in the labelled sample, so words used alike are close. A document
is the mean of its words' context vectors. A two-layer network turns that into a score, and a
temperature fitted on rows it hasn't learned from makes the score a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.samples import labelled_texts

SAMPLE_PER_LABEL = 1500
DIMENSIONS = 96
HIDDEN = 32
NEIGHBOURS = 2
_NONZERO = 6
# A word gets its own vector from this many occurrences on; rarer ones share that of their shape.
_LEAST_COUNT = 10

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_SHAPES = ("<lower>", "<Title>", "<UPPER>", "<signs>", "<other>")


def index_vector(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The fixed random vector of a word: the few places that aren't zero, and +1 or -1 for each."""
    draw = np.random.default_rng(crc32(word.encode("utf-8", "replace")))
    return draw.integers(0, DIMENSIONS, _NONZERO), draw.integers(0, 2, _NONZERO) * 2 - 1


def _shape(token: str) -> str:
    if token.islower():
        return _SHAPES[0]
    if token.isupper():
        return _SHAPES[2]
    if token.istitle():
        return _SHAPES[1]
    return _SHAPES[4] if token[0].isalnum() or token[0] == "_" else _SHAPES[3]


def _rows(tokens: list[str], rows: dict[str, int]) -> np.ndarray:
    """The table row of each token."""
    return np.array([rows[t] if t in rows else rows[_shape(t)] for t in tokens], np.int64)


@dataclass
class QualityModel:
    rows: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def pooled(self, text: str | None) -> np.ndarray:
        return _pooled(text, self.rows, self.vectors)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for whole texts."""
        if not len(texts):
            return np.zeros(0)
        features = (np.stack([self.pooled(t) for t in texts]) - self.centre) / self.scale
        return _sigmoid(_forward(features, self.layers)[1] / self.temperature)


def _pooled(text: str | None, rows: dict[str, int], vectors: np.ndarray) -> np.ndarray:
    """The mean context vector, with the share of words that repeat one of the two before and the length."""
    tokens = _TOKENS.findall(text or "")
    if not tokens:
        return np.zeros(vectors.shape[1] + 2, np.float32)
    counts = np.bincount(_rows(tokens, rows), minlength=len(vectors)).astype(np.float32)
    used = np.flatnonzero(counts)
    mean = counts[used] @ vectors[used] / len(tokens)
    again = (sum(map(eq, tokens, tokens[1:])) + sum(map(eq, tokens, tokens[2:]))) / len(tokens)
    return np.concatenate((mean, (again, np.log1p(len(tokens)) / 10))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _forward(features: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    first, first_bias, second, second_bias = layers
    hidden = np.tanh(features @ first + first_bias)
    return hidden, hidden @ second + second_bias[0]


def _context_vectors(texts: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Sum the random vectors of each word's neighbours over the sample."""
    tokens = [_TOKENS.findall(t) for t in texts]
    counts: dict[str, int] = {}
    for own in tokens:
        for token in own:
            counts[token] = counts.get(token, 0) + 1
    words = [*_SHAPES, *sorted(w for w, n in counts.items() if n >= _LEAST_COUNT)]
    rows = {w: i for i, w in enumerate(words)}
    places, signs = map(np.stack, zip(*map(index_vector, words)))
    sums = np.zeros(len(words) * DIMENSIONS)

    def add(at: np.ndarray, neighbours: np.ndarray) -> None:
        cells = at[:, None] * DIMENSIONS + places[neighbours]
        np.add(sums, np.bincount(cells.ravel(), signs[neighbours].ravel(), len(sums)), out=sums)

    add(np.arange(len(words)), np.arange(len(words)))
    for first in range(0, len(tokens), 500):
        located = [_rows(own, rows) for own in tokens[first:first + 500]]
        for distance in range(1, NEIGHBOURS + 1):
            before = np.concatenate([at[:-distance] for at in located])
            after = np.concatenate([at[distance:] for at in located])
            add(after, before)
            add(before, after)
    sums = sums.reshape(len(words), DIMENSIONS)
    return rows, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)


def _train(x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 7) -> list[np.ndarray]:
    """Adam on the cross-entropy, with both labels weighing the same."""
    draw = np.random.default_rng(seed)
    layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6))
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(x), min(256, len(x)))
        hidden, out = _forward(x[rows], layers)
        slope = (_sigmoid(out) - y[rows]) * weight[rows] / len(rows)
        back = slope[:, None] * layers[2] * (1 - hidden ** 2)
        slopes = [x[rows].T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
        for w, g, (mean, square) in zip(layers, slopes, moments):
            g = g + 1e-4 * w
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Learn from texts with labels 0 and 1. A fifth of them only sets the temperature.

    Without texts of both labels there is nothing to tell apart, and every score is the share of
    label 1, or 0.5 without any text.
    """
    y = np.array(labels, float)
    rows, vectors = _context_vectors(texts) if texts else ({s: i for i, s in enumerate(_SHAPES)}, np.zeros((len(_SHAPES), DIMENSIONS)))
    vectors = vectors.astype(np.float32)
    width = vectors.shape[1] + 2
    if len(set(labels)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        flat = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return QualityModel(rows, vectors, np.zeros(width), np.ones(width), flat, 1.0)
    x = np.stack([_pooled(t, rows, vectors) for t in texts]).astype(float)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    aside = np.arange(len(x)) % 5 == 4
    if len(set(y[~aside])) < 2 or aside.sum() < 20:
        return QualityModel(rows, vectors, centre, scale, _train(x, y), 1.0)
    layers = _train(x[~aside], y[~aside])
    out = _forward(x[aside], layers)[1]
    options = np.geomspace(0.25, 8, 41)
    chances = np.clip(_sigmoid(out / options[:, None]), 1e-6, 1 - 1e-6)
    losses = -(y[aside] * np.log(chances) + (1 - y[aside]) * np.log(1 - chances)).mean(1)
    return QualityModel(rows, vectors, centre, scale, layers, float(options[losses.argmin()]))


def quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on about ``per_label`` documents of each ``labels.quality``, none of them held out."""
    return fit_quality(*labelled_texts(docs, labels, "quality", per_label))


def quality_score(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function from a whole text (null counts as empty) to its probability of label 1."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(model.scores(part.tolist()))

    return scored
