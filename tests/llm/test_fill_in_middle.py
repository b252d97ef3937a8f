"""Texts rearranged for filling gaps: against a regular expression, and rebuilt exactly."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardflow.llm.fill_in_middle import RankIndex, fill_in_middle, restored, word_ends

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@given(st.text(alphabet="ab \t\n é\U0001f600", max_size=40))
def test_word_ends_are_those_of_the_pattern(text):
    assert word_ends(text).tolist() == [0, *(m.end() for m in WORDS.finditer(text))]


@pytest.mark.parametrize("most_missed", [0, 3, 127])
def test_index_gives_every_offset(most_missed):
    draw = np.random.default_rng(2)
    offsets = np.concatenate([[0], np.cumsum(np.where(draw.random(5000) < 0.01, 4000, draw.integers(1, 9, 5000)))])
    index = RankIndex(offsets, most_missed)
    assert [index.offset(rank) for rank in range(len(offsets))] == offsets.tolist()
    assert np.abs(index.missed).max() <= most_missed


def expected(key, text):
    """The same rearrangement by slicing at matches of the pattern."""
    draws = [int(sha256(f"42:{key}".encode()).hexdigest()[at:at + 8], 16) for at in (0, 8, 16, 24)]
    ends = [0, *(m.end() for m in WORDS.finditer(text))]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    first, second = sorted(ends[d % len(ends)] for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    form = "spm" if draws[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(ends) - 1, form, first, second - first, output


def test_texts_are_rearranged_as_stated_and_rebuilt(spark):
    texts = [None, "", " ", "one", " two  words\n", "has <P> inside", "almost <P <S << M>\r\n  end", "é 😀 " * 500, "x" * 300_000,
             *(f"text {i} with\nsome \t words <" for i in range(200))]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    moved = rows.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("m")).select("doc_id", "text", "m.*")
    got = moved.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text or "")
        assert r.back == (r.text or "")
    assert rows.limit(0).select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
