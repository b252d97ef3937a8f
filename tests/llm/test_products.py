"""Exact vector searches against brute force, with ties, odd rows and vectors of all lengths."""

from __future__ import annotations

import numpy as np
import pytest

from wardflow.llm import vectors as blocks
from wardflow.llm.hard_negatives import hard_negatives
from wardflow.llm.largest_products import allowed_by_coordinates, largest_products

ODD = [(10_000, None), (10_050, [float("nan")] * 6), (None, [1.0] * 6), (10_100, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
       (10_150, [float("inf")] * 6), (10_200, [1.0, 2.0])]


def whole(vectors):
    return np.floor(256 * np.asarray(vectors, np.float64)).astype(np.int64).astype(object)


def made_up(kind):
    draw = np.random.default_rng(3)
    found = draw.normal(size=(700, 6)).astype(np.float32)
    if kind == "all lengths":
        found *= np.exp(draw.normal(0, 2, 700))[:, None].astype(np.float32)
    if kind == "close directions":
        found = (np.ones(6) + found / 50).astype(np.float32) * np.exp(draw.normal(0, 0.2, 700))[:, None].astype(np.float32)
    if kind == "many copies":
        found[100:400] = found[0]
    if kind == "huge":
        found *= np.float32(1e6)
    found[5] = 0
    return found


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so small that every cell is dealt to several."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1)


@pytest.mark.parametrize("kind", ["all lengths", "close directions", "many copies", "huge"])
def test_largest_products_match_brute_force(spark, monkeypatch, small_blocks, kind):
    monkeypatch.setattr("wardflow.llm.largest_products.SEEDS", 20)
    monkeypatch.setattr("wardflow.llm.largest_products.CELL_ROWS", 100)
    vectors = made_up(kind)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[50], *ODD], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in largest_products(table.where("vec_id % 50 = 0"), table).collect())
    numbers = whole(vectors)
    expected = []
    for query in range(0, 700, 50):
        scores = numbers @ numbers[query]
        best = sorted(set(range(700)) - {query}, key=lambda i: (-scores[i], i))[:5]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert got == expected


def test_few_or_no_candidates_give_few_or_no_products(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], "extra"), (1, [0.5, 0.5], "extra")], "vec_id long, embedding array<float>, score string")
    assert [tuple(r) for r in largest_products(table.where("vec_id = 0"), table).collect()] == [(0, 1, 1, 256 * 128 + 512 * 128)]
    assert largest_products(table, table.limit(0)).count() == 0
    assert largest_products(table.limit(0), table).count() == 0
    assert largest_products(table, table.where("vec_id = 5").unionByName(table.selectExpr("vec_id", "cast(array(null, 1.0) as array<float>) embedding", "score"))).count() == 0


def test_coordinates_never_rule_out_a_close_vector():
    draw = np.random.default_rng(9)
    units = draw.normal(size=(3000, 4))
    units /= np.linalg.norm(units, axis=1)[:, None]
    for query in units[:50]:
        for cosine in (0.5, 0.9, 0.99):
            assert allowed_by_coordinates(query, units, cosine)[units @ query >= cosine].all()


@pytest.mark.parametrize("kind", ["all lengths", "close directions", "many copies"])
@pytest.mark.parametrize("codewords", [1, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, small_blocks, kind, codewords):
    monkeypatch.setattr("wardflow.llm.hard_negatives.SEEDS", 40)
    vectors = made_up(kind)
    labels = np.random.default_rng(1).integers(0, 4, 700)
    labels[0] = 99  # an anchor without any row of its label
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(i, v, 1) for i, v in ODD] + [(10_300, [9.0] * 6, None)]
    table = spark.createDataFrame([*rows, rows[100], *odd], "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in hard_negatives(table.where("vec_id % 100 = 0"), table, codewords=codewords).collect())
    numbers, expected = whole(vectors), []
    for anchor in range(0, 700, 100):
        scores = numbers @ numbers[anchor]
        order = sorted(set(range(700)) - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            top = scores[positive]
            fits = [i for i in order if labels[i] != labels[anchor] and 80 * top <= 100 * scores[i] <= 100 * top][:5]
            expected += [(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(fits, 1)]
    assert got == sorted(expected) and got


def test_no_rows_give_no_negatives(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [0.5, 0.5], None)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, table).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0
