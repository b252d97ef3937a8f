"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter triple is the product of
its letters' vectors, each rotated by its place, and a text is the sum of its triples.
A language's prototype is the sum of its sample texts' unit vectors; a text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.samples import class_sample

DIMENSIONS = 512
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_GRAMS_KEPT = 40_000
_gram_rows: dict[int, int] = {}
_gram_vectors = np.zeros((0, DIMENSIONS), np.int8)


@cache
def _letters() -> np.ndarray:
    """True at the code point of every letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _vectors_of(grams: list[int]) -> np.ndarray:
    """The bound vectors of letter triples, kept between texts because texts share most of them."""
    global _gram_vectors
    new = [g for g in grams if g not in _gram_rows]
    if new:
        if len(_gram_rows) + len(new) > _GRAMS_KEPT:
            _gram_rows.clear()
            new = grams
        start, need = len(_gram_rows), len(_gram_rows) + len(new)
        if need > len(_gram_vectors):
            grown = np.zeros((max(need, 2 * len(_gram_vectors), 4096), DIMENSIONS), np.int8)
            grown[:start] = _gram_vectors[:start]
            _gram_vectors = grown
        for row, gram in enumerate(new, start):
            first, second, third = gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF
            _gram_vectors[row] = np.roll(letter_vector(first), 2) * np.roll(letter_vector(second), 1) * letter_vector(third)
            _gram_rows[gram] = row
    return _gram_vectors[[_gram_rows[g] for g in grams]]


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a whole text, or None when it has no letter."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.int64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return None
    grams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(grams), 4096):
        total += counts[at:at + 4096].astype(np.float32) @ _vectors_of(grams[at:at + 4096].tolist()).astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def _bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            vector = text_vector(text)
            if vector is not None:
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    for lang, total in sums.items():
        yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})


def language_prototypes(texts: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One unit vector for each language of ``texts(doc_id, text, lang)``.

    Learns from about ``per_language`` rows of each non-null language. What all languages
    have in common is taken out, so that shared letter triples don't decide.
    """
    sample = class_sample(texts.select("doc_id", "text", "lang"), "doc_id", "lang", per_language)
    sums = (sample.select("lang", "text").mapInPandas(_bundles, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    found = {lang: part.sort_values("place")["value"].to_numpy() for lang, part in sums.groupby("lang")}
    found = {lang: v / np.linalg.norm(v) for lang, v in found.items()}
    shared = sum(found.values()) / len(found) if len(found) > 1 else 0.0
    centred = {lang: v - shared for lang, v in found.items()}
    return {lang: (v / max(float(np.linalg.norm(v)), 1e-9)).astype(np.float32) for lang, v in sorted(centred.items())}


def language_of(prototypes: dict[str, np.ndarray]) -> Callable[[Column | str], Column]:
    """A column function giving ``struct(lang, score)`` of a text.

    ``score`` is the share of the chosen language among the exponentials of all cosines.
    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is no prototype. Equal cosines go to the first language in alphabetical order.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else None

    def judge(text: str | None) -> tuple[str, float]:
        vector = text_vector(text) if names else None
        if vector is None:
            return UNDETERMINED, 0.0
        cosines = matrix @ vector
        best = int(np.argmax(cosines))
        return names[best], float(1 / np.exp(10 * (cosines - cosines[best])).sum())

    @F.pandas_udf("lang string, score double")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([judge(t) for t in part], columns=["lang", "score"])

    return judged
