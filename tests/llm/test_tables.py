"""Jobs over whole tables, against brute force and with odd rows."""

from __future__ import annotations

import itertools
import json
import os
import re
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import without_copies
from wardflow.llm import near_duplicates, neighbours, vectors
from wardflow.llm.main_text import PageTree, main_text, text_extractor, text_of
from wardflow.llm.near_duplicates import VALUES, band_values, near_duplicate_groups
from wardflow.llm.neighbours import nearest_neighbours
from wardflow.llm.packing import plan_sequences
from wardflow.llm.queries import packed_pieces
from wardflow.llm.url_rules import judge_urls


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(8):
        base = list(draw.choice(words, 120))
        texts.append(" ".join(base))
        for changes in (0, 1, 1, 3, 8):
            copy = list(base)
            for at in draw.integers(0, 120, changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    # Chains in which neighbours share 92 % and 74 % of their shingles, and ends have nothing in common.
    for step in (4, 14):
        chain = [f"{step}-{i}" for i in range(600)]
        texts += [" ".join(chain[at:at + 100]) for at in range(0, 25 * step, step)]
    rows = [*enumerate(texts), (200, None), (201, " \t"), (202, "a b"), (203, "A  b"), (203, "A  b"), (None, "a b")]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        one, two = sets[a], sets[b]
        if one and two and 100 * len(one & two) >= 85 * len(one | two) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    draw = np.random.default_rng(6)
    rows = []
    for pair in range(0, 60, 2):
        base = [f"w{i}" for i in draw.integers(0, 10**9, 94)]
        # 90 shingles, of which ten are changed: 80 of 100 are shared. With 15 changed it is 75 of 105.
        changed = base[:-10 if pair < 40 else -15] + [f"new{i}" for i in range(10 if pair < 40 else 15)]
        rows += [(pair, " ".join(base), "en"), (pair + 1, " ".join(changed), "en")]
    kept = without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 40, 2), *range(40, 60)]


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_pairs_at_the_threshold_share_a_band(percent):
    values = band_values(percent)
    assert (1 - (percent / 100) ** values) ** (VALUES // values) < 3e-4


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(5)
    known = draw.normal(size=(300, 8)).astype(np.float32)
    known[7] = known[50]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (None, [1.0] * 8), (1150, [1.0, None] + [0.0] * 6)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(known)] + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table.where("vec_id % 50 = 0"), table).collect()
    exact = known.astype(float) / np.linalg.norm(known.astype(float), axis=1)[:, None]
    found = {(r.query_id, r.vec_id) for r in got}
    expected = set()
    for query in range(0, 300, 50):
        cosines = exact @ exact[query]
        expected |= {(query, i) for i in sorted(set(range(300)) - {query}, key=lambda i: (-round(cosines[i], 12), i))[:5]}
    assert len(found & expected) >= 0.9 * len(expected) and len(got) == len(expected)
    assert all(abs(r.score - exact[r.query_id] @ exact[r.vec_id]) < 1e-9 for r in got)
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_are_found_in_trees_with_crowded_leaves(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 256)
    draw = np.random.default_rng(8)
    rows = draw.normal(size=(40, 16))[draw.integers(0, 40, 8000)] + draw.normal(0, 0.4, (8000, 16))
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    forest = neighbours.fit_forest(units, len(rows))
    assert forest.inner > 0 and forest.visits < neighbours.TREES * (forest.inner + 1)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table.where("vec_id % 5 = 0"), table).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert len(found) == 1600 and all(len(near) == 5 for near in found.values())
    cosines = units[::5] @ units.T
    cosines[np.arange(1600), np.arange(0, 8000, 5)] = -2
    nearest = np.argsort(-cosines, 1)[:, :5]
    assert np.mean([len(found[5 * i] & set(own)) / 5 for i, own in enumerate(nearest.tolist())]) >= 0.9


def test_leaves_to_visit_do_not_change_what_is_found(spark, monkeypatch):
    draw = np.random.default_rng(9)
    rows = draw.normal(size=(3000, 8)).round(1)
    rows[100], rows[150] = rows[50], rows[7]
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found, held = [], []
    for at_once in (1 << 15, 8):
        monkeypatch.setattr(neighbours, "VISITS_AT_ONCE", at_once)
        near = nearest_neighbours(table.where("vec_id % 50 = 0"), table)
        found.append(sorted(map(tuple, near.collect())))
        held.append(near._jdf.queryExecution().optimizedPlan().toString())
    assert found[0] == found[1] and len(found[0]) == 300
    # What a leaf finds names the asked vector by a number and doesn't repeat its components.
    assert all("FlatMapCoGroupsInPandas" in plan and "[asked#" in plan for plan in held)


def test_packing_keeps_every_token_once_without_gaps(spark):
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    known = Tokenizer.from_str(json.dumps(json.loads(content) | {"truncation": None, "padding": None}))
    texts = [None, "", "one two three", "one two three", "long text here " * 3000, *("word " * n for n in range(5, 900, 60))]
    pieces = packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), content).collect()
    for number, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(known.encode(text or "", add_special_tokens=False).ids) + 1
        assert [p.start for p in own] == [2048 * i for i in range(len(own))]
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(p.length for p in pieces)
    assert len(by_sequence) <= -(-total // 2048) + 1


@pytest.mark.parametrize("counts", [{}, {2048: 5}, {1500: 3, 600: 2, 500: 4, 40: 9}, {1: 5000}])
def test_every_length_is_planned_as_often_as_it_occurs(counts):
    used = {}
    for lengths, times in plan_sequences(counts):
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts


def test_longest_rule_wins_on_hosts_and_subdomains(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://EXAMPLE.com/en/a": ("example.com/en/", "block"), "http://a.www.example.com/en/?q": ("www.example.com/en/", "allow"),
            "https://badexample.com/en/": ("com/", "allow"), "http://example.com/fr": ("com/", "allow"), "http://x.org/en/": (None, "allow"),
            "example.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "clashing name") for u in urls] * 2, "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        assert (row.rule, row.verdict) == urls[row.url], row.url


def test_main_text_leaves_out_everything_around_the_article(spark):
    first = "A long first paragraph of the article, with several sentences. It says &amp; shows a good deal about one matter."
    second = "The second   paragraph goes on\n for a while, so that a reader learns something new from every line of it."
    page = (f"<html><head><title>t</title><style>p {{}}</style></head><body><nav class='menu'><a href='/'>Home</a> <a href='/b'>News</a></nav>"
            f"<article><p>{first}</p><p>{second}</p></article><aside class='sidebar'><a href='/c'>More</a></aside>"
            f"<script>var x = 1;</script><footer class='footer'>Copyright</footer></body></html>")
    rows = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<<<>&#x;</p"), (4, "<div>" * 3000)], "page_id long, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", main_text(text_extractor())("html").alias("text")).collect()}
    assert got[0] == first.replace("&amp;", "&") + "\n\n" + " ".join(second.split())
    assert got[1] == got[2] == got[4] == ""
    assert got[3] is not None


@pytest.mark.parametrize("start", ["<body>", "", "<body><head><title>again</title></head>", "<noscript><img src='a'><body>"])
def test_main_text_of_a_page_that_leaves_out_the_end_of_its_head(start):
    text = "A long paragraph of the article, with several sentences. It says and shows a good deal about one matter."
    page = f"<html><head><meta charset='utf-8'><title>t</title><style>p {{}}</style>{start}<article><p>{text}</p><p>{text}</p></article></html>"
    assert text_extractor().texts([page]) == [f"{text}\n\n{text}"]


def test_words_end_an_open_head():
    tree = PageTree("<head> <title>t</title>\nwords")
    assert [tree.tags[node] for node, _ in tree.pieces] == ["head", "title", "html"]


def test_deeply_nested_elements_are_told_apart():
    deep = 20_000
    tree = PageTree("<p><button>" + "<div>" * deep + "<p>one</p><script>hidden</script><p>two</p>" + "</div>" * deep + "</button>after")
    assert text_of(tree, np.ones(len(tree.tags), bool)) == "one\n\ntwo\n\nafter"
    assert tree.tags[tree.pieces[-1][0]] == "p"
