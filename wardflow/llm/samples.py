"""Bounded training samples, drawn the same way on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 24


def key_remainder(key: str, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: splits rows into stable folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def class_sample(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of the key.

    Rows with a null label or key are left out. A class with fewer rows is taken whole.
    The result never holds more than twice ``per_class`` rows for each label, whatever
    the size of the input, so it may be collected or broadcast.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not sizes:
        return known.limit(0)
    chosen = F.lit(False)
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(_SLOTS))
    for value, size in sizes.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (slot < F.lit(int(_SLOTS * min(1.0, per_class / size)) + 1)))
    return known.where(chosen).limit(2 * per_class * len(sizes))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: a bounded sample of the labelled rows of two of three folds.

    Rows whose key remainder modulo 3 is 1 are held out. A document labelled twice counts
    once, with its larger label. Null texts count as empty.
    """
    usable = (labels.where((key_remainder("doc_id", 3) != 1) & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    wanted = class_sample(usable, "doc_id", "label", per_class)
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(wanted), "doc_id").dropDuplicates(["doc_id"])
             .select("doc_id", "text", "label").toArrow().sort_by("doc_id"))
    return found.column("text").to_pylist(), found.column("label").to_pylist()
