"""Fill-in-middle: texts whose middle part stands last, so that a model learns to fill gaps.

A text is cut at boundaries between words. The offsets of all boundaries of a text are held as a
learned index: straight lines from a boundary's rank to its offset, each with a bounded error, and
what every line misses at each rank. A cut is predicted from its line and put right exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Most characters that a line may miss a boundary by; what it misses fits in one byte.
MOST_MISSED = 127


def word_ends(text: str) -> np.ndarray:
    """Offset 0, then the end of every word with the white space before it, and of white space at the end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    white = (points == 32) | ((points >= 9) & (points <= 13))
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.concatenate([[0], ends, [len(points)] if len(points) else []]).astype(np.int64)


class RankIndex:
    """Finds the offset of a boundary by its rank, from error-bounded lines and exact residuals."""

    def __init__(self, offsets: np.ndarray, most_missed: int = MOST_MISSED):
        self.starts: list[int] = []
        self.lines: list[tuple[int, float]] = []
        self.missed = np.zeros(len(offsets), np.int64 if most_missed > 127 else np.int8)
        waiting = [(0, len(offsets))]
        while waiting:
            first, end = waiting.pop()
            base = int(offsets[first])
            slope = (int(offsets[end - 1]) - base) / max(end - first - 1, 1)
            missed = offsets[first:end] - np.rint(base + slope * np.arange(end - first)).astype(np.int64)
            if np.abs(missed).max() <= most_missed:
                self.starts.append(first)
                self.lines.append((base, slope))
                self.missed[first:end] = missed
            else:
                middle = (first + end) // 2
                waiting += [(middle, end), (first, middle)]

    def offset(self, rank: int) -> int:
        line = bisect_right(self.starts, rank) - 1
        base, slope = self.lines[line]
        return round(base + slope * (rank - self.starts[line])) + int(self.missed[rank])


def rearranged(text: str, draws: tuple[int, int, int, int], moved: int, suffix_first: int) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text, decided by four random numbers."""
    ends = word_ends(text)
    n = len(ends) - 1
    if not text or draws[2] % 100 >= moved or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = RankIndex(ends)
    first, second = (index.offset(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(text: Column, key: Column, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> Column:
    """``(n, form, prefix_chars, middle_chars, output)`` of every text.

    ``n`` counts words, where white space at the end counts as one more. Of texts, ``moved`` percent
    get their middle part moved; of those, ``suffix_first`` percent have the suffix before the prefix
    (form ``spm``), the others the prefix first (``psm``). The rest stay as they are (``plain``), as do
    empty texts and those that hold one of the three marks. A null text counts as empty. ``seed`` and
    ``key`` alone decide chance, so equal keys are treated alike on every run; a null key counts as empty.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def moved_texts(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, digests in parts:
            rows = [rearranged(t or "", tuple(int(d[at:at + 8], 16) for at in (0, 8, 16, 24)), moved, suffix_first)
                    for t, d in zip(texts, digests)]
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return moved_texts(text, F.sha2(named.cast("binary"), 256))


def restored(output: Column, form: Column) -> Column:
    """The original text, put together from what ``fill_in_middle`` returned."""
    from_psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2")
    from_spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)
