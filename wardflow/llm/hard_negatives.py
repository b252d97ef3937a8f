"""Hard negatives: rows of another label that score nearly as high as a row of the anchor's own.

An inverted multi-index finds them. Each half of the vectors has a codebook, and a pair of codewords
is a cell. With the distance of its farthest member, a codeword bounds what any member adds to a score.
An anchor visits cells by the sum of both halves' bounds, highest first, through a heap, and stops as
soon as no later cell can hold a score that its window still needs. The results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.vectors import SCORES_AT_ONCE, best_of_each, common_size, in_blocks, matrix, products, whole_vectors

SAMPLE_ROWS = 20_000
# Rows of a cell that are worth a visit of its own, and most codewords of a half.
CELL_ROWS = 4000
CODEWORDS = 48
# How many rows set the first floors.
SEEDS = 4096
# Ends of a window that leaves no score out.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def codebook(vectors: np.ndarray, codewords: int, turns: int = 8, seed: int = 11) -> np.ndarray:
    """Centres of ``vectors`` by a few turns of k-means, from starts spread over the sample."""
    draw = np.random.default_rng(seed)
    centres = vectors[draw.choice(len(vectors), min(codewords, len(vectors)), replace=False)]
    for _ in range(turns):
        own = nearest_codeword(vectors, centres)
        for at in np.unique(own):
            centres[at] = vectors[own == at].mean(0)
    return centres


def nearest_codeword(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * vectors @ centres.T, 1)


def visited_cells(upper: tuple[np.ndarray, np.ndarray], floor: float) -> Iterator[tuple[int, int]]:
    """Pairs of codewords by the sum of their bounds, highest first, until it falls below ``floor``."""
    orders = [np.argsort(-bounds, kind="stable") for bounds in upper]
    first, second = (bounds[order].tolist() for bounds, order in zip(upper, orders))
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        below, i, j = heapq.heappop(heap)
        if -below < floor:
            return
        yield int(orders[0][i]), int(orders[1][j])
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


class MultiIndex:
    """The stored rows with their cells, and what it takes to bound scores in a cell."""

    def __init__(self, rows: DataFrame, size: int, codewords: int | None = None):
        self.size = size
        stored = rows.checkpoint()
        count = stored.count()
        slot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))

        def some(most: int) -> pd.DataFrame:
            share = int((1 << 20) * min(1.0, most / max(count, 1))) + 1
            return stored.where(slot < share).limit(2 * most).select("vec_id", "label", "vector").toArrow().to_pandas().sort_values("vec_id")

        self.seeds = some(SEEDS)
        self.empty = count == 0
        if self.empty:
            return
        codewords = codewords or int(np.clip(np.sqrt(count / CELL_ROWS), 2, CODEWORDS))
        sample = matrix(some(SAMPLE_ROWS)["vector"], size)
        self.books = books = [codebook(half, codewords) for half in halves(sample)]

        def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = {}
                    for name, half, book in zip(("first", "second"), halves(matrix(batch["vector"], size)), books):
                        own = nearest_codeword(half, book)
                        found |= {name: own, f"{name}_away": np.sqrt(((half - book[own]) ** 2).sum(1))}
                    yield batch[["vec_id", "label", "vector"]].assign(**found)

        places = "vec_id long, label long, vector binary, first long, first_away double, second long, second_away double"
        cells = stored.mapInPandas(placed, places).withColumn("cell", F.col("first") * len(self.books[1]) + F.col("second"))
        self.members = cells.checkpoint()
        self.radii = []
        for name, book in zip(("first", "second"), self.books):
            away = np.full(len(book), -np.inf)
            for row in self.members.groupBy(name).agg(F.max(f"{name}_away")).collect():
                away[row[0]] = row[1]
            self.radii.append(away)
        self.members = self.members.select("vec_id", "label", "vector", "cell")

    def search(self, asked: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """``(query_id, window, vec_id, score)``: the best rows in each score window of each asked row.

        ``asked`` holds ``(vec_id, label, vector)`` and arrays ``low`` and ``high``, the ends of its
        windows. Only rows of the same label count, or only those of others. A row never finds itself.
        """
        size, seeds, books, radii = self.size, self.seeds, self.books, self.radii

        def inside(asking: pd.DataFrame, members: pd.DataFrame, floors: np.ndarray, highs: np.ndarray) -> Iterator[pd.DataFrame]:
            """For some asking rows at a time, the best members in each window."""
            queries, others = matrix(asking["vector"], size), matrix(members["vector"], size)
            ids, labels = members["vec_id"].to_numpy(), members["label"].to_numpy()
            step = max(1, SCORES_AT_ONCE // max(len(others), 1))
            for start in range(0, len(queries), step):
                part = slice(start, start + step)
                scores = products(queries[part], others)
                counts = (asking["label"].to_numpy()[part, None] == labels) == same_label
                counts &= asking["vec_id"].to_numpy()[part, None] != ids
                for window in range(floors.shape[1]):
                    query, at = np.nonzero(counts & (scores >= floors[part, window, None]) & (scores <= highs[part, window, None]))
                    found = pd.DataFrame({"query": start + query, "window": window, "vec_id": ids[at], "score": scores[query, at].astype(np.int64)})
                    yield best_of_each(found, ["query", "window"], wanted)

        def ends(asking: pd.DataFrame, name: str) -> np.ndarray:
            """The ends of all windows; rows with fewer windows than others get empty ones."""
            fill = HIGHEST if name == "low" else LOWEST
            ends = np.full((len(asking), max(map(len, asking[name]), default=0)), fill, np.int64)
            for own, values in zip(ends, asking[name]):
                own[:len(values)] = values
            return ends

        def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    some = batch.iloc[start:start + 1000]
                    lows, highs = ends(some, "low"), ends(some, "high")
                    floors = lows.copy()
                    for best in inside(some, seeds, lows, highs):
                        full = best.groupby(["query", "window"])["score"].agg(["size", "min"]).reset_index()
                        full = full[full["size"] == wanted]
                        floors[full["query"], full["window"]] = full["min"]
                    least = np.where(lows <= highs, floors, HIGHEST).min(1, initial=HIGHEST)
                    bounds = [half @ book.T + np.sqrt((half ** 2).sum(1))[:, None] * away
                              for half, book, away in zip(halves(matrix(some["vector"], size)), books, radii)]
                    # Scores are whole numbers, so half of one covers what rounding takes from a bound.
                    found = [[i * len(books[1]) + j for i, j in visited_cells((one, two), floor - 0.5 - 1e-12 * abs(floor))]
                             if floor < HIGHEST else [] for one, two, floor in zip(*bounds, least.tolist())]
                    rows = np.repeat(np.arange(len(some)), [len(cells) for cells in found])
                    yield some.iloc[rows].assign(low=[floors[row] for row in rows], cell=[cell for cells in found for cell in cells])

        def compared(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
            # Of equal vectors only the first few can be among the best.
            members = members.sort_values("vec_id")
            members = members[members.groupby(["vector", "label"]).cumcount() <= wanted]
            parts = [pd.DataFrame({"query": [], "window": [], "vec_id": [], "score": []}, dtype=np.int64)]
            if len(asking) and len(members):
                parts += inside(asking, members, ends(asking, "low"), ends(asking, "high"))
            found = pd.concat(parts)
            return pd.DataFrame({"query_id": asking["vec_id"].to_numpy()[found["query"]]} | {c: found[c].to_numpy() for c in ("window", "vec_id", "score")})

        asking = asked.select("vec_id", "label", "vector", "low", "high").mapInPandas(
            visits, "vec_id long, label long, vector binary, low array<long>, high array<long>, cell long").checkpoint()
        asking, members, keys = in_blocks(asking, self.members, size)
        found = asking.groupBy(keys).cogroup(members.groupBy(keys)).applyInPandas(
            compared, "query_id long, window int, vec_id long, score long")
        best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, codewords: int | None = None) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables hold ``vec_id``, ``label`` and ``embedding``. A score is the inner product with the anchor
    of components taken as ``floor(scale * x)``. An anchor's positives are the other rows of its label
    with the highest scores. For each, its negatives are the best rows of other labels that score at
    most as high as the positive and at least ``least_percent`` of that. Equal scores go by the smaller
    vec_id. A positive without such rows gives none; one with a negative score has no window. Rows with
    a null label, and rows that ``whole_vectors`` can't use, take no part; a repeated vec_id counts once.
    """
    nothing = rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    size = common_size(rows)
    if size is None:
        return nothing
    index = MultiIndex(whole_vectors(rows.where("label is not null"), size, scale), size, codewords)
    if index.empty:
        return nothing
    asked = whole_vectors(anchors.where("label is not null"), size, scale).checkpoint()
    everything = asked.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    found = index.search(everything, True, positives).select("query_id", "vec_id", "score").checkpoint()

    listed = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("own"))
    low = F.transform("own", lambda p: F.ceil(p["score"].cast("double") * least_percent / 100))
    windows = listed.select(F.col("query_id").alias("vec_id"), low.alias("low"), F.col("own.score").alias("high"), "own")
    asked = asked.join(windows, "vec_id")
    mined = index.search(asked, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "query_id": "anchor_id"})
    positive = F.element_at("own", F.col("window") + 1)
    return (mined.join(windows.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
            .select("anchor_id", positive["vec_id"].alias("positive_id"), F.col("rank").cast("int"), "negative_id",
                    positive["score"].alias("positive_score"), "negative_score"))
