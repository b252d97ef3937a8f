"""Exact search for the largest inner products, by groups of vectors of similar length.

Every query starts with a floor: a score that enough of the longest vectors reach. Vectors too short
to reach it are never sent to the query. Within a group the floor and the longest member give the
cosine that a hit needs at least. If that cosine is high, a query only looks at members whose
coordinates allow it; otherwise it takes all members that are long enough. The products of what is
left decide, and raise the floor for the next, shorter group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.vectors import SCORES_AT_ONCE, best_of_each, common_size, in_blocks, matrix, products, whole_vectors

# How many of the longest vectors set the first floors.
SEEDS = 4096
# Lengths are grouped by this many steps for each doubling; there are 31 doublings at most.
STEPS = 64
# Rows from which on a group of lengths stands by itself.
CELL_ROWS = 30_000
# From this cosine on, few vectors pass the test of their coordinates.
SHARP = 0.9
COORDINATES = 3
_NONE = np.iinfo(np.int64).min


def needed_cosines(floors: np.ndarray, lengths: np.ndarray, longest: float) -> np.ndarray:
    """The cosine that a vector no longer than ``longest`` must reach; above 1 if none can."""
    most = lengths * longest
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = floors / most
    return np.where(most > 0, cosines, np.where(floors > 0, 2.0, -2.0))


def allowed_by_coordinates(query: np.ndarray, members: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors may reach ``cosine`` with a unit vector, judged by its largest coordinates."""
    allowed = np.ones(len(members), bool)
    angle = np.arccos(min(cosine, 1.0))
    for at in np.argsort(-np.abs(query))[:COORDINATES]:
        own = np.arccos(np.clip(query[at], -1, 1))
        low, high = np.cos(min(own + angle, np.pi)), np.cos(max(own - angle, 0.0))
        allowed &= (members[:, at] >= low - 1e-9) & (members[:, at] <= high + 1e-9)
    return allowed


def best_products(asking: pd.DataFrame, members: pd.DataFrame, size: int, wanted: int) -> pd.DataFrame:
    """``(query_id, vec_id, score)`` of each query's best members, if they reach its floor."""
    # Of equal vectors only the first few can be among the best.
    members = members.sort_values("vec_id")
    members = members[members.groupby("vector").cumcount() <= wanted].sort_values("length", ascending=False, kind="stable")
    queries, others = matrix(asking["vector"], size), matrix(members["vector"], size)
    query_ids, ids = asking["vec_id"].to_numpy(), members["vec_id"].to_numpy()
    own_lengths, lengths = asking["length"].to_numpy(), members["length"].to_numpy()
    floors = asking["floor"].to_numpy().copy()
    best = pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype=np.int64)
    step = max(64, SCORES_AT_ONCE // max(len(queries), 1))
    for start in range(0, len(others), step):
        group, longest = others[start:start + step], lengths[start]
        cosines = needed_cosines(floors, own_lengths, longest)
        if (cosines > 1 + 1e-9).all():
            break
        sharp = np.flatnonzero((cosines >= SHARP) & (cosines <= 1 + 1e-9))
        found = [(np.zeros(0, np.int64),) * 3]
        if len(sharp):
            units = group / np.maximum(lengths[start:start + step, None], 1e-300)
            for query in sharp:
                at = np.flatnonzero(allowed_by_coordinates(queries[query] / own_lengths[query], units, cosines[query]))
                found.append((np.full(len(at), query), at, products(queries[query:query + 1], group[at])[0]))
        wide = np.flatnonzero(cosines < SHARP)
        if len(wide):
            needed = np.min(floors[wide] / np.maximum(own_lengths[wide], 1e-300))
            enough = int(np.searchsorted(-lengths[start:start + step], -needed * (1 - 1e-9), "right")) if needed > 0 else len(group)
            scores = products(queries[wide], group[:enough])
            at_query, at_member = np.nonzero(scores >= floors[wide, None])
            found.append((wide[at_query], at_member, scores[at_query, at_member]))
        query, at, score = (np.concatenate(column).astype(np.int64) for column in zip(*found))
        fits = (score >= floors[query]) & (query_ids[query] != ids[start + at])
        new = pd.DataFrame({"query": query[fits], "vec_id": ids[start + at[fits]], "score": score[fits]})
        best = best_of_each(pd.concat([best, new]), ["query"], wanted)
        full = best.groupby("query")["score"].agg(["size", "min"])
        full = full[full["size"] == wanted]
        floors[full.index] = np.maximum(floors[full.index], full["min"])
    return pd.DataFrame({"query_id": query_ids[best["query"]], "vec_id": best["vec_id"].to_numpy(), "score": best["score"].to_numpy()})


def largest_products(queries: DataFrame, candidates: DataFrame, wanted: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the rows of ``candidates`` with the largest products, exactly.

    Both hold ``vec_id`` and ``embedding``. ``score`` is the inner product of components taken as
    ``floor(scale * x)``. Equal scores go by the smaller vec_id, and a query is never its own result.
    With fewer candidates than ``wanted``, all are returned. Rows that ``whole_vectors`` can't use take
    no part, and a repeated vec_id counts once.
    """
    spark = candidates.sparkSession
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = common_size(candidates)
    if size is None:
        return nothing
    step = F.when(F.col("length") >= 1, F.floor(F.log2("length") * STEPS)).otherwise(-1)
    index = whole_vectors(candidates, size, scale).drop("label").withColumn("step", step).checkpoint()

    # Neighbouring lengths share a cell until it has enough rows; cells go from long to short.
    cells, longest, rows = [], [], CELL_ROWS
    for at in index.groupBy("step").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).orderBy(F.desc("step")).collect():
        if rows >= CELL_ROWS:
            longest.append(at.longest)
            rows = 0
        rows += at.rows
        cells.append((at.step, len(longest) - 1))
    if not cells:
        return nothing
    members = index.join(F.broadcast(spark.createDataFrame(cells, "step long, cell long")), "step").drop("step")
    seeds = index.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "vector").toArrow().to_pandas()

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's first floor, once for every cell with vectors long enough for it."""
        known, ids = matrix(seeds["vector"], size), seeds["vec_id"].to_numpy()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.iloc[start:start + 1000]
                scores = products(matrix(some["vector"], size), known).astype(np.int64)
                scores[some["vec_id"].to_numpy()[:, None] == ids] = _NONE
                floors = np.partition(scores, -wanted, 1)[:, -wanted] if len(ids) >= wanted else np.full(len(some), _NONE)
                needs = np.stack([needed_cosines(floors, some["length"].to_numpy(), most) for most in longest], 1)
                query, cell = np.nonzero(needs <= 1 + 1e-9)
                yield some.iloc[query].assign(floor=floors[query], cell=cell)

    asked = whole_vectors(queries, size, scale).drop("label")
    asking = asked.mapInPandas(reached, "vec_id long, vector binary, length double, floor long, cell long").checkpoint()
    asking, members, keys = in_blocks(asking, members, size)

    def compared(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return best_products(some, others, size, wanted)

    found = asking.groupBy(keys).cogroup(members.groupBy(keys)).applyInPandas(compared, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
            .select("query_id", "rank", "vec_id", "score"))
