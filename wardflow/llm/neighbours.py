"""Nearest neighbours by cosine from a forest of random-projection trees.

Every inner node of a tree parts its vectors at the median of their projections on the line
between two random ones. A query walks all trees at once through one priority queue that
always opens the branch it was closest to taking, until it has seen enough leaves. The exact
cosine then ranks everything in those leaves.

The trees are fitted on a bounded sample, but every vector is indexed. Larger tables get larger samples and
deeper trees, up to ``MOST_SAMPLE_ROWS``. Queries and vectors of a crowded leaf meet in blocks of bounded size. The number of leaves to
visit is the smallest that finds the wanted share of true neighbours within the sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.vectors import SCORES_AT_ONCE, in_blocks

TREES = 6
SAMPLE_ROWS = 20_000
MOST_SAMPLE_ROWS = 160_000
LEAF_ROWS = 1000
# Sampled vectors that a leaf needs for a sound median.
LEAF_SAMPLE = 32
RECALL = 0.97
# Copies of queries, one for each leaf to visit, that a task holds at once.
VISITS_AT_ONCE = 1 << 15


@dataclass
class Forest:
    lines: np.ndarray  # trees x inner nodes x dimensions
    cuts: np.ndarray
    visits: int = 0

    @property
    def inner(self) -> int:
        return self.lines.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every unit vector in every tree (trees x vectors)."""
        found = np.zeros((len(self.lines), len(vectors)), np.int64)
        for tree, (lines, cuts) in enumerate(zip(self.lines, self.cuts)):
            at = found[tree]
            while len(at) and at[0] < self.inner:
                at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, lines[at]) > cuts[at])
            found[tree] = at
        return found

    def search(self, vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """``(tree, leaf)`` of the leaves to visit, best first, over all trees."""
        margins = self.lines @ vector - self.cuts
        queue = [(0.0, tree, 0) for tree in range(len(self.lines))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < visits:
            missed, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree, node]
                right = int(margin > 0)
                heapq.heappush(queue, (max(missed, abs(margin)), tree, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            found.append((tree, node))
        return found


def fit_forest(vectors: np.ndarray, rows: int, neighbours: int = 5, recall: float = RECALL, seed: int = 5) -> Forest:
    """Fit trees for ``rows`` vectors on a sample of unit vectors, and the number of leaves to visit."""
    draw = np.random.default_rng(seed)
    most = max(0, int(np.log2(max(len(vectors), 1) / LEAF_SAMPLE)))
    depth = min(most, int(np.ceil(np.log2(max(rows / LEAF_ROWS, 1)))))
    inner = 2 ** depth - 1
    forest = Forest(np.zeros((TREES, inner, vectors.shape[1])), np.zeros((TREES, inner)))
    for tree in range(TREES):
        at = np.zeros(len(vectors), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            if len(own) > 1:
                first, second = vectors[draw.choice(own, 2, replace=False)]
                line = first - second
                forest.lines[tree, node] = line / max(float(np.linalg.norm(line)), 1e-12)
            projected = vectors[own] @ forest.lines[tree, node]
            forest.cuts[tree, node] = np.median(projected) if len(own) else 0.0
            at[own] = 2 * node + 1 + (projected > forest.cuts[tree, node])
    leaves = TREES * (inner + 1)
    forest.visits = leaves
    if inner:
        asked = draw.choice(len(vectors), min(200, len(vectors)), replace=False)
        cosines = vectors[asked] @ vectors.T
        cosines[np.arange(len(asked)), asked] = -2
        nearest = np.argpartition(-cosines, neighbours, 1)[:, :neighbours]
        placed, needed = forest.leaves(vectors), []
        for query, true in zip(vectors[asked], nearest):
            order = {leaf: turn for turn, leaf in enumerate(forest.search(query, leaves), 1)}
            needed += [min(order[tree, leaf] for tree, leaf in enumerate(own)) for own in placed[:, true].T.tolist()]
        forest.visits = int(np.quantile(needed, recall))
    return forest


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, neighbours: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows of ``candidates`` to every row of ``queries``.

    Both hold ``vec_id`` and ``embedding``. ``score`` is the cosine in double precision. Equal ones go
    by the smaller vec_id, and a query is never its own neighbour. Rows with a null vec_id and
    vectors that are null, zero, or hold null or non-finite components take no part, nor do vectors
    that differ in length from most. Repeated rows count once.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    known = candidates.select("vec_id", "embedding").where(usable)
    sizes = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return queries.sparkSession.createDataFrame([], result)
    size, rows = sizes
    known = known.where(F.size("embedding") == size)
    asked = queries.select("vec_id", "embedding").where(usable & (F.size("embedding") == size))

    # Of equal vectors only the first few can be among the nearest, whatever their number.
    order = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = (known.withColumn("order", order).where(F.col("order") <= neighbours + 1)
               .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    wanted_rows = min(MOST_SAMPLE_ROWS, max(SAMPLE_ROWS, LEAF_SAMPLE * rows // LEAF_ROWS))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, wanted_rows / rows)) + 1
    sample = known.where(share).limit(2 * wanted_rows).select("embedding").toArrow().column("embedding").to_pylist()
    forest = fit_forest(_unit(np.array(sample, np.float64)), rows, neighbours)
    # From here on a short number stands for each asked vector, so that what is found stays small.
    asked_vectors = asked.select("embedding").distinct().withColumn("asked", F.monotonically_increasing_id()).checkpoint()

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for tree, leaves in enumerate(forest.leaves(_unit(_matrix(batch["embedding"])))):
                    yield batch.assign(tree=tree, leaf=leaves)

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, VISITS_AT_ONCE // max(forest.visits, 1))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.iloc[first:first + step]
                found = [forest.search(q, forest.visits) for q in _unit(_matrix(part["embedding"]))]
                rows = np.repeat(np.arange(len(part)), [len(f) for f in found])
                places = np.array([place for f in found for place in f])
                yield part.iloc[rows].assign(tree=places[:, 0], leaf=places[:, 1])

    def compared(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """The nearest members of one leaf to each query that visits it."""
        if not len(asking) or not len(members):
            return pd.DataFrame({"asked": [], "ids": [], "score": []})
        own, others = _matrix(asking["embedding"]), _matrix(members["embedding"])
        units, wanted, found = _unit(others).T, min(neighbours + 1, len(others)), []
        step = max(1, SCORES_AT_ONCE // len(others))
        for first in range(0, len(own), step):
            cosines = _unit(own[first:first + step]) @ units
            least = np.partition(cosines, -wanted, 1)[:, -wanted]
            near = np.nonzero(cosines >= least[:, None] - 1e-12)
            found.append((near[0] + first, near[1]))
        query, member = map(np.concatenate, zip(*found))
        one, two = own[query], others[member]
        exact = np.einsum("ij,ij->i", one, two) / np.sqrt(np.einsum("ij,ij->i", one, one) * np.einsum("ij,ij->i", two, two))
        return pd.DataFrame({"asked": asking["vec_id"].to_numpy()[query], "ids": members["ids"].to_numpy()[member], "score": exact})

    kind = known.schema["embedding"].dataType.simpleString()
    cell = (F.col("tree") * F.lit(2 * forest.inner + 1) + F.col("leaf")).alias("cell")
    members = (vectors.mapInPandas(indexed, f"embedding {kind}, ids array<long>, tree int, leaf int")
               .select(cell, F.col("ids")[0].alias("vec_id"), "embedding", "ids").checkpoint())
    asking = (asked_vectors.mapInPandas(probes, f"embedding {kind}, asked long, tree int, leaf int")
              .select(cell, F.col("asked").alias("vec_id"), "embedding").checkpoint())
    asking, members, keys = in_blocks(asking, members, size)
    # A vector with more than ``neighbours`` better ones can't be among the nearest; the asked vector itself may be one of these.
    nearest = F.rank().over(Window.partitionBy("asked").orderBy(F.desc("score")))
    found = (asking.groupBy(*keys).cogroup(members.groupBy(*keys))
             .applyInPandas(compared, "asked long, ids array<long>, score double")
             .groupBy("asked", "ids").agg(F.max("score").alias("score"))
             .withColumn("nearest", nearest).where(F.col("nearest") <= neighbours + 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.distinct().join(asked_vectors, "embedding").select(F.col("vec_id").cast("long").alias("query_id"), "asked")
            .join(found, "asked").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
