"""Integer vectors for exact inner products, and comparing many of them in blocks.

Components are scaled and rounded down to whole numbers, so that scores are exact and equal scores
stay equal whatever the order of summation. Each vector travels as the bytes of 32-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of two vectors shorter than this fit in a 64-bit number.
LONGEST = 2.0 ** 31
# Rows of each side that meet in one task, and how many scores a task holds at once.
BLOCK_ROWS = 32_768
BLOCK_BYTES = 1 << 25
SCORES_AT_ONCE = 1 << 22


def common_size(vectors: DataFrame) -> int | None:
    """The number of components that most vectors have; None if there are none."""
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    found = sizes.orderBy(F.desc("count"), "size").first()
    return None if found is None else found[0]


def whole_vectors(vectors: DataFrame, size: int, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector, length)`` of usable rows; label is null if ``vectors`` has none.

    Components become ``floor(scale * x)``. Null ids, null vectors, null or non-finite components and
    vectors that have not ``size`` components or reach ``LONGEST`` take no part. A repeated vec_id
    counts once, with its smallest label and vector.
    """
    label = F.col("label") if "label" in vectors.columns else F.lit(None)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), size), False))
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            numbers = np.floor(scale * values.reshape(batch.num_rows, size))
            with np.errstate(invalid="ignore", over="ignore"):
                lengths = np.sqrt(np.einsum("ij,ij->i", numbers, numbers))
                fine = np.isfinite(numbers).all(1) & (lengths < LONGEST)
            packed = [row.tobytes() for row in numbers[fine].astype("<i4")]
            batch = batch.filter(pa.array(fine))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary()), pa.array(lengths[fine])],
                ["vec_id", "label", "vector", "length"])

    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), label.cast("long").alias("label"), "embedding")
    found = rows.mapInArrow(whole, "vec_id long, label long, vector binary, length double")
    once = found.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("row"))
    return once.select("vec_id", "row.*")


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors stored by ``whole_vectors``, one a row."""
    return np.frombuffer(b"".join(vectors), "<i4").reshape(len(vectors), size).astype(np.float64)


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """All inner products of the rows of both, without rounding."""
    longest = [np.sqrt(np.einsum("ij,ij->i", side, side).max(initial=0)) for side in (one, two)]
    if longest[0] * longest[1] < 2.0 ** 52:
        return one @ two.T
    return one.astype(np.int64) @ two.astype(np.int64).T


def best_of_each(found: pd.DataFrame, keys: list[str], wanted: int) -> pd.DataFrame:
    """The first ``wanted`` rows of each group: higher scores first, then smaller vec_id."""
    found = found.sort_values([*keys, "score", "vec_id"], ascending=[True] * len(keys) + [False, True])
    return found[found.groupby(keys).cumcount() < wanted]


def in_blocks(asking: DataFrame, members: DataFrame, size: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides dealt into blocks, and the columns to cogroup them by.

    Every row of ``asking`` meets every row of ``members`` of its ``cell`` in exactly one group. A group
    holds about ``BLOCK_ROWS`` rows of each side, fewer where vectors are long, however crowded its cell
    is. Rows are copied only as often as the other side of their cell has blocks; those of cells that the
    other side lacks drop out. Both are read twice, so pass stored tables, of at most some ten thousand cells.
    """
    rows = max(256, min(BLOCK_ROWS, BLOCK_BYTES // (4 * max(size, 1))))
    sizes = asking.groupBy("cell").agg(F.ceil(F.count("*") / rows).alias("asking_blocks")).join(
        members.groupBy("cell").agg(F.ceil(F.count("*") / rows).alias("member_blocks")), "cell")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(F.broadcast(sizes), "cell")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .drop("asking_blocks", "member_blocks"))

    return (dealt(asking, "asking_block", "member_block"), dealt(members, "member_block", "asking_block"),
            ["cell", "asking_block", "member_block"])
