"""Byte-pair encoding and decoding with a published vocabulary.

A word is held as a column of parts beside the ranks of its adjacent parts. The smallest rank is
looked for again and again; its boundary is deleted and the two neighbouring ranks are refreshed.
Many words go through this side by side, and every worker keeps those it has encoded.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wardflow.llm.workers import held_in_worker

# Contractions, then letters, digits or signs after an optional space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Scripts without newly assigned letters.
_SETTLED = re.compile("[\0-\u052f\u2000-\u206f]*")
# A text without gaps, where no white space follows a space, falls into chunks that start at spaces.
_GAP, _CHUNKS = re.compile(r" (?:\s|\Z)"), re.compile(" ?[^ ]+")
_NEVER = 1 << 60
# From this many bytes on, looking through all ranks for each merge takes too long.
LONG_WORD = 200
_KEPT = 200_000
# Marks a pair of parts that never merges.
_NO_RANK = np.iinfo(np.int32).max
# How many words are merged at once, and how many texts are split at once.
_AT_ONCE = 2000
_TEXTS = 100


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def words_of(text: str) -> list[str]:
    """The words of ``WORDS``, as the tokenizers library splits them.

    It counts code points that had no meaning yet as signs, while newer patterns know some as letters.
    """
    if text.isalpha() or text[:1] == " " and text[1:].isalpha():
        return [text]
    if not _SETTLED.fullmatch(text) and any(category(c) == "Cn" for c in text):
        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    return WORDS.findall(text)


class BytePairs:
    """Encodes and decodes with the content of a tokenizer's JSON file."""

    def __init__(self, content: str):
        data = json.loads(content)
        letters = byte_letters()

        def spelled(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        vocabulary = data["model"]["vocab"]
        self.ids = {spelled(token): i for token, i in vocabulary.items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        self.ranks = {(spelled(a), spelled(b)): rank for rank, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self._split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        # All merges as sorted numbers for pairs of ids, with the rank and the merged id of each.
        self._size = 1 + max(self.tokens)
        pairs = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._order = np.append(pairs[order], _NEVER), np.append(order, _NO_RANK).astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self._known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self._size + right
        at = np.searchsorted(self._pairs, pairs)
        return np.where((self._pairs[at] == pairs) & (right >= 0), self._order[at], _NO_RANK)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of short words as int32, for all words at once.

        Each word is a column of parts beside a column of the ranks of its adjacent parts. Every turn deletes
        the boundary with the first smallest rank from each column, and refreshes the two ranks next to it.
        """
        lengths = np.array([len(w) for w in words])
        found: list[bytes] = [b""] * len(words)
        own, width = np.arange(len(words)), int(lengths.max(initial=0))
        inside = np.arange(width) < lengths[:, None]
        parts = np.full((len(words), width), -1, np.int32)
        parts[inside] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        parts = np.ascontiguousarray(parts.T)
        # The last row never holds a rank, so that words of one part are done too.
        ranks = np.full(parts.shape, _NO_RANK, np.int32)
        ranks[:-1] = self._ranks(parts[:-1], parts[1:])
        while len(own):
            least = ranks.min(0)
            done = least == _NO_RANK
            if done.any():
                ended = parts[:, done].T
                ids, ends = ended[ended >= 0].tobytes(), np.cumsum(4 * (ended >= 0).sum(1)).tolist()
                for word, start, end in zip(own[done].tolist(), [0, *ends], ends):
                    found[word] = ids[start:end]
                left = ~done
                own, parts, ranks, least = own[left], parts[:, left], ranks[:, left], least[left]
                if not len(own):
                    break
            at, every, last = (ranks == least).argmax(0), np.arange(len(own)), len(parts) - 2
            parts[at, every] = self._merged[least]
            places = np.arange(last + 1)[:, None]
            parts = np.where(places <= at, parts[:-1], parts[1:])
            ranks = np.where(places < at, ranks[:-1], ranks[1:])
            after, before = np.flatnonzero(at < last), np.flatnonzero(at > 0)
            ranks[at[after], after] = self._ranks(parts[at[after], after], parts[at[after] + 1, after])
            ranks[at[before] - 1, before] = self._ranks(parts[at[before] - 1, before], parts[at[before], before])
        return found

    def _merged_long(self, word: bytes) -> list[int]:
        """The same merges in the same order, found through a heap of adjacent ranks."""
        n = len(word)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each place
        heap: list[tuple[int, int, int, int]] = []

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < n and (rank := self.ranks.get((word[start:middle], word[middle:ends[middle]]))) is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(n - 1):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
            offer(start)
            if start:
                offer(before[start])
        found, start = [], 0
        while start < n:
            found.append(self.ids[word[start:ends[start]]])
            start = ends[start]
        return found

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks of text, their words in groups of similar length."""
        split = [[w.encode("utf-8", "replace") for w in words_of(chunk)] for chunk in chunks]
        words = sorted({w for own in split for w in own}, key=len)
        short = [w for w in words if len(w) < LONG_WORD]
        ids = {w: np.array(self._merged_long(w), np.int32).tobytes() for w in words[len(short):]}
        for at in range(0, len(short), _AT_ONCE):
            some = short[at:at + _AT_ONCE]
            ids.update(zip(some, self.merged(some)))
        self._known.update((chunk, b"".join([ids[w] for w in own])) for chunk, own in zip(chunks, split))

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one."""
        return words_of(text) if _GAP.search(text) else _CHUNKS.findall(text)

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of every whole text as int32; none for null and empty ones."""
        for at in range(0, len(texts), _TEXTS):
            parts = []
            for text in texts[at:at + _TEXTS]:
                pieces = self._split_added.split(text) if text and self._split_added else [text or ""]
                parts.append(list(chain.from_iterable([piece] if piece in self.added else self._chunks(piece) for piece in pieces)))
            # The chunks of these texts have to stay known until the texts are put together.
            if len(self._known) > _KEPT:
                self._known.clear()
            self._known.update((token, np.int32(i).tobytes()) for token, i in self.added.items())
            self._learn([c for c in set(chain.from_iterable(parts)) if c not in self._known])
            for own in parts:
                yield np.frombuffer(b"".join([self._known[c] for c in own]), np.int32)

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray | list[int] | None) -> str:
        """The text of ids, with added tokens written out. Unknown ids are skipped."""
        found = self.tokens
        listed = [] if ids is None else np.asarray(ids).tolist()
        return b"".join([found.get(i, b"") for i in listed]).decode("utf-8", "replace")


def byte_pairs(content: str) -> BytePairs:
    return held_in_worker((BytePairs, content), lambda: BytePairs(content))


def encoder(content: str) -> Callable[[Column | str], Column]:
    """A column function from text to ``array<int>`` ids; ``content`` is the tokenizer file's text."""

    @F.pandas_udf("array<int>")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(content)
        for part in texts:
            yield pd.Series(list(pairs.encode_all(part.tolist())), dtype=object)

    return encoded


def decoder(content: str) -> Callable[[Column | str], Column]:
    """A column function from ``array<int>`` ids to text; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(content)
        for part in ids:
            yield pd.Series([pairs.decode(i) for i in part], dtype=object)

    return decoded


def round_trip(content: str) -> Callable[[Column | str], Column]:
    """A column function from text to ``(n_tokens, ids_sha256, decoded_sha256)``, to audit an encoding.

    A null text counts as empty. The checksums are those of the decimal ids joined by commas and of the text decoded from them.
    Ids stay in the worker, which holds those of one text at a time.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def audited(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(content)
        decimal = [str(i) for i in range(1 + max(pairs.tokens))]

        def audit(ids: np.ndarray) -> tuple[int, str, str]:
            listed = ",".join([decimal[i] for i in ids.tolist()])
            return len(ids), sha256(listed.encode()).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest()

        for part in texts:
            yield pd.DataFrame([audit(ids) for ids in pairs.encode_all(part.tolist())], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return audited
