"""Language, quality, toxicity, coding and fingerprints of single texts, odd ones included."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.byte_pairs import BytePairs, decoder, encoder, round_trip
from wardflow.llm.fingerprints import fingerprint, likeness, signatures, similar_documents
from wardflow.llm.languages import language_of, language_prototypes
from wardflow.llm.packing import ChunkTokenizer
from wardflow.llm.quality import fit_quality, quality_score
from wardflow.llm.toxicity import fit_toxicity, toxicity_score

ODD = [None, "", " \n\t", "?!", "a", "word " * 20_000, "x" * 5000, "Ünï çödé 漢字 🙂 \u0000", "don't  stop\r\n 12345 "]


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("clashing name"))


def test_encoding_matches_the_tokenizers_library(spark):
    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, content = Tokenizer.from_file(str(file)), file.read_text(encoding="utf-8")
    known.no_truncation()
    known.no_padding()
    ids = _texts(spark, ODD).select("doc_id", encoder(content)("text").alias("ids")).orderBy("doc_id")
    audits = _texts(spark, ODD).select("doc_id", round_trip(content)("text").alias("f")).select("doc_id", "f.*").orderBy("doc_id").collect()
    for row, audit in zip(ids.select("doc_id", "ids", decoder(content)("ids").alias("back")).collect(), audits):
        expected = known.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == known.decode(expected, skip_special_tokens=False)
        assert audit == (row.doc_id, len(expected), sha256(",".join(map(str, expected)).encode()).hexdigest(),
                         sha256(row.back.encode()).hexdigest())


def test_languages_are_told_apart_on_unseen_texts(spark):
    # Made up for the test: random words over each language's own letters.
    draw = np.random.default_rng(1)

    def text(letters):
        return " ".join("".join(draw.choice(list(letters), 5)) for _ in range(40))

    known = [(i, text("abcdef" if i % 2 else "uvwxyz"), "one" if i % 2 else "two") for i in range(60)]
    prototypes = language_prototypes(spark.createDataFrame([*known, (99, None, "one"), (None, "abc", None)], "doc_id long, text string, lang string"))
    assert set(prototypes) == {"one", "two"}
    rows = _texts(spark, [text("abcdef"), text("uvwxyz"), *ODD]).select("doc_id", language_of(prototypes)("text").alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in rows[:2]] == ["one", "two"]
    assert [r.f.lang for r in rows[2:6]] == ["und"] * 4
    assert all(0 <= r.f.score <= 1 for r in rows)


def _labelled(mark):
    """Made up for the test: clean random texts, and as many with one of the marked words somewhere."""
    draw = np.random.default_rng(2)
    vocabulary = ["".join(draw.choice(list("aeilmnorst"), 6)) for _ in range(200)]
    texts, labels = [], []
    for i in range(400):
        words = list(draw.choice(vocabulary, 60))
        if i % 2:
            words[draw.integers(60)] = mark
        texts.append(" ".join(words))
        labels.append(i % 2)
    return texts, labels


def test_toxic_word_is_found_anywhere_in_held_out_texts(spark):
    texts, labels = _labelled("zqxjk")
    model = fit_toxicity(texts[:300], labels[:300])
    long = texts[300] + " " + texts[302] * 30 + " zqxjk " + texts[304]
    scores = [r[0] for r in _texts(spark, [*texts[300:], long, *ODD]).orderBy("doc_id").select(toxicity_score(model)("text")).collect()]
    assert np.mean((np.array(scores[:100]) >= 0.7) == (np.array(labels[300:]) == 1)) >= 0.9
    assert scores[100] >= 0.7
    assert all(0 <= s <= 1 for s in scores)


def test_quality_is_learned_from_texts_alone(spark):
    texts, _ = _labelled("plain")
    labels = [i % 2 for i in range(len(texts))]
    # Made up for the test: poor texts mix their words with those of adverts.
    adverts = "click here buy now free offer login cart share like subscribe cookies".split()
    texts = [t if y else " ".join(a + " " + w for a, w in zip(adverts * 3, t.split())) for t, y in zip(texts, labels)]
    model = fit_quality(texts[:300], labels[:300])
    scores = [r[0] for r in _texts(spark, [*texts[300:], *ODD]).orderBy("doc_id").select(quality_score(model)("text")).collect()]
    assert np.mean((np.array(scores[:100]) >= 0.5) == (np.array(labels[300:]) == 1)) >= 0.95
    assert all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_models_without_both_labels_still_score(fit):
    for texts, labels in (([], []), (["only one"], [1])):
        assert fit(texts, labels) is not None


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    text = "the cat sat on the mat and the dog ran to the old red house in a quiet town by the sea " * 2
    pairs = [(text, text), (text, text.replace("dog", "fox")), (text, "nothing of this is shared"), (None, ""), ("", text)]
    found = spark.createDataFrame(pairs, "a string, b string").select(
        (fingerprint(signatures(F.col("a"))) == fingerprint(signatures(F.col("b")))).alias("equal"),
        likeness(signatures(F.col("a")), signatures(F.col("b"))).alias("near")).collect()
    assert [r.equal for r in found] == [True, False, False, True, False]
    assert found[0].near == found[3].near == 1 and 0.4 < found[1].near < 1 and found[2].near == found[4].near == 0


@pytest.mark.parametrize("at_least", [0.3, 0.55, 0.8, 1.0])
def test_search_finds_all_similar_documents(spark, at_least):
    draw = np.random.default_rng(7)
    sets = []
    for _ in range(30):
        base = draw.choice(300, draw.integers(1, 40), replace=False).tolist()
        sets += [sorted(base[cut:] + [1000 + cut] * (cut % 2)) for cut in range(min(6, len(base)))]
    sets += [list(range(2000, 2020)), list(range(2000, 2011)), []]
    rows = [*enumerate(sets), (900, sets[0]), (901, sets[0]), (902, []), (None, sets[0])]
    expected = {(0, 900): 1.0, (0, 901): 1.0}
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            near = len(set(one) & set(other)) / max(len(set(one) | set(other)), 1)
            if near >= at_least:
                expected[b, a] = near
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, signatures array<int>"), at_least).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.other_id): r.likeness for r in found} == expected


def test_ids_equal_the_library_for_signs_and_letters_of_all_kinds():
    """Every code point beside letters, contractions and signs, and many words with and without signs after them."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    points = [chr(i) for i in [*range(1, 0x3000), *range(0xA000, 0xD800, 7), *range(0xE000, 0x11000, 5)]]
    texts = [f"{c}x {c}'s A{c}! É{c}.\u0301" for c in points] + [
        "It'S late, it's LATE; (late) - late!", "İs ΟΔΟΣ, ΟΔΟΣ' e\u0301te\u0301 ét\u0301é.", "x\x1cy <|startoftext|> z", "a\x01b \x01", "12,345.67 ½ x²"]
    for name, encode in (("word_bpe_49k.json", lambda content: lambda some: [np.frombuffer(i, "<u4").tolist() for i in ChunkTokenizer(content).ids(some)]),
                         ("byte_bpe_50k.json", lambda content: lambda some: list(map(list, map(BytePairs(content).encode, some))))):
        content = (folder / name).read_text(encoding="utf-8")
        known = Tokenizer.from_str(json.dumps(json.loads(content) | {"truncation": None, "padding": None}))
        expected = [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]
        wrong = [t for t, one, two in zip(texts, encode(content)(texts), expected) if one != two]
        assert not wrong, wrong[:5]
