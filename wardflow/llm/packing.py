"""Packing documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled greedily with the largest documents that fit. Then its
smallest document gives way to two unpacked ones if they fill the widened gap more tightly.

Only lengths matter for this, so the driver plans with the number of documents of each
length, at most one number for each token of a sequence. A plan of one sequence is applied
as often as the counts allow. Spark numbers the documents of each length and looks up the
place of each.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm.byte_pairs import byte_letters
from wardflow.llm.workers import held_in_worker

SEQUENCE_TOKENS = 2048
SHARES = 256

# White space for Python's split() but not for tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Signs and letters that stay the same letters or signs when texts are composed and lower-cased.
_STEADY = re.compile("[!-~\xa1-\u012f\u0131-\u02ff\u0391-\u03a1\u03a4-\u03c9\u0400-\u0481\u2010-\u2027\u20ac]+")
_WORD_END = "\x01"
# Stretches whose ids a worker keeps, how many it encodes at once, and how many texts it splits at once.
_KEPT = 100_000
_AT_ONCE = 1000
_TEXTS = 100


class WordEncoder:
    """Encodes single words by ranks, much faster than the tokenizer that the ranks are taken from.

    For byte-level vocabularies that mark word ends and list merges in the order of their ids. The mark
    is one more byte, which joins the last letter before anything else is merged.
    """

    def __init__(self, data: dict):
        model, letters = data["model"], byte_letters()
        added = {t["content"] for t in data["added_tokens"]}
        suffix = model["end_of_word_suffix"]
        ranks, self.ends = {}, np.zeros(1 + max(model["vocab"].values()), bool)
        for token, number in model["vocab"].items():
            if token not in added:
                self.ends[number] = token.endswith(suffix)
                spelled = bytes(letters[c] for c in token.removesuffix(suffix))
                ranks[spelled + _WORD_END.encode() if self.ends[number] else spelled] = number
        self.words = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{_WORD_END}]+{_WORD_END}", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def fitting(cls, data: dict) -> WordEncoder | None:
        """The encoder, or None if the tokenizer is of another kind."""
        model, steps = data["model"], (data.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if not model.get("end_of_word_suffix") or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        if [s["type"] for s in (data.get("normalizer") or {}).get("normalizers", [])] != ["NFC", "Replace", "Lowercase"]:
            return None
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [model["vocab"][a + b] for a, b in pairs]
        return cls(data) if merged == sorted(merged) else None

    def encode(self, stretches: list[str]) -> list[bytes]:
        """Ids of stretches that ``_STEADY`` covers."""
        words = [self.words.findall(stretch.lower()) for stretch in stretches]
        if not words:
            return []
        ids = self.encoding.encode_to_numpy(_WORD_END.join(chain.from_iterable(words)) + _WORD_END)
        ends = np.flatnonzero(self.ends[ids])[np.cumsum([len(w) for w in words]) - 1] + 1
        packed, bounds = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        return [packed[a:b] for a, b in zip([0, *bounds], bounds)]


class ChunkTokenizer:
    """Ids of whole texts by a tokenizer that treats stretches between white space one by one."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = WordEncoder.fitting(json.loads(content))
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        steady = [c for c in chunks if _STEADY.fullmatch(c)] if self.fast else []
        for at in range(0, len(steady), _AT_ONCE):
            some = steady[at:at + _AT_ONCE]
            self.known.update(zip(some, self.fast.encode(some)))
        # The others are encoded with an added token between them to tell them apart.
        others = [c for c in chunks if c not in self.known]
        between = self.added[0]
        mark = self.tokenizer.token_to_id(between)
        for at in range(0, len(others), _AT_ONCE):
            some = others[at:at + _AT_ONCE]
            ids = np.array(self.tokenizer.encode(between.join(some), add_special_tokens=False).ids + [mark], "<u4")
            start = 0
            for chunk, end in zip(some, np.flatnonzero(ids == mark).tolist()):
                self.known[chunk] = ids[start:end].tobytes()
                start = end + 1

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        for at in range(0, len(texts), _TEXTS):
            some = texts[at:at + _TEXTS]
            whole = [bool(_SEPARATORS.search(t)) or any(a in t for a in self.added) for t in some]
            parts = [[] if alone else t.split() for t, alone in zip(some, whole)]
            # The stretches of these texts have to stay known until the texts are put together.
            if len(self.known) > _KEPT:
                self.known.clear()
            self._learn([c for c in set(chain.from_iterable(parts)) if c not in self.known])
            for text, alone, own in zip(some, whole, parts):
                yield (np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                       if alone else b"".join([self.known[c] for c in own]))


def token_pieces(docs: DataFrame, content: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut documents that are longer than ``size`` tokens.

    ``content`` is the text of a tokenizer file whose words never span white space. Each document's
    ids are followed by ``end_id``; a null text counts as empty. Returns ``(doc_id, piece, start,
    ids)``, with ``ids`` as binary little-endian 32-bit numbers. All pieces but the last hold ``size`` ids.
    """
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = held_in_worker((ChunkTokenizer, content), lambda: ChunkTokenizer(content))
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some, rows = batch.iloc[first:first + 1000], []
                for doc_id, ids in zip(some["doc_id"], tokenizer.ids([t or "" for t in some["text"]])):
                    ids += end
                    rows += [(doc_id, piece, at // 4, ids[at:at + 4 * size])
                             for piece, at in enumerate(range(0, len(ids), 4 * size))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"]).astype({"doc_id": object})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, ids binary")


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many sequences are filled that way."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths, plans = np.arange(size + 1), []

    while left.any():
        free = left.copy()
        fitting = int(np.flatnonzero(free)[-1])
        chosen, gap = [], size
        while fitting:
            take = min(int(free[fitting]), gap // fitting)
            chosen += [fitting] * take
            free[fitting] -= take
            gap -= take * fitting
            below = np.flatnonzero(free[:gap + 1])
            fitting = int(below[-1]) if len(below) else 0
        if gap:
            smallest = chosen[-1]
            widened = gap + smallest
            # The largest free length up to each number, and the best partner of each free length.
            largest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:widened + 1])
            second = largest[np.minimum(widened - first, np.where(free[first] > 1, first, first - 1))]
            sums = np.where(second > 0, first + second, 0)
            if len(sums) and sums.max() > smallest:
                best = int(sums.argmax())
                chosen[-1:] = [int(first[best]), int(second[best])]
        used, times = np.unique(chosen, return_counts=True)
        repeats = int((left[used] // times).min())
        left[used] -= times * repeats
        plans.append((chosen, repeats))
    return plans


def _places(plans: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): where its documents go, by rank."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for chosen, repeats in plans:
        offset = 0
        for length in chosen:
            rows.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length`` of 1 to ``size``.

    ``order`` names columns that tell rows apart; rows that agree in them and in length may swap
    places. The rows are read several times, so pass a table or a checkpoint. Each length is numbered
    in SHARES parts, so a length that most documents have is not counted in one task.
    """
    share = F.pmod(F.xxhash64(*order), F.lit(SHARES)).cast("int")
    dealt = pieces.withColumn("_share", share)
    sizes = dealt.groupBy("length", "_share").agg(F.count("*").alias("_rows"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_rows")).collect()}
    places = _places(plan_sequences(counts, size))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, ranks in parts:
            found = np.zeros((len(lengths), 2), np.int64)
            for length, rows in lengths.groupby(lengths.to_numpy()).indices.items():
                starts, own = places[length], ranks.to_numpy()[rows]
                at = np.searchsorted(starts[:, 0], own, "right") - 1
                found[rows, 0] = starts[at, 1] + own - starts[at, 0]
                found[rows, 1] = starts[at, 2]
            yield pd.DataFrame(found, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_share", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(starts, ["length", "_share"])
            .withColumn("_place", placed(F.col("length"), F.col("_before") + F.col("_inside") - 1))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
