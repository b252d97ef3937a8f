"""Groups of near-duplicate documents by MinHash and sequential Bayesian verification.

Documents with the same shingles form one node. Nodes that agree in a band of MinHash values
are candidates, and candidates that hang together form a family. As passing likeness can chain much of a
corpus together, a family of more than ``BLOCK`` nodes is split again: each bucket's nodes gather round its smallest
one, and only they are compared. Within a family, signatures are compared a batch of values at a time: a pair is dropped as soon as its chance of reaching
the threshold, given the matches so far, is below the accepted miss probability. What is left
is verified on the full shingle sets. A node that has joined a group isn't compared again with
those already in it, so a group of copies costs few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 85
VALUES = 168
MOST_BAND_VALUES = 7
# How many of the pairs right at the threshold may share no band.
BAND_MISS = 2.5e-4
BATCH = 24
MISS = 1e-4
# Families above this size are split, and no task holds more than about two blocks of this many nodes.
BLOCK = 1000
MOST_BROADCAST = 1_000_000

_draw = np.random.default_rng(20)


def _odd(*shape: int) -> np.ndarray:
    return _draw.integers(0, 1 << 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)


_BYTES = _odd(256)
_BASE = int(_odd(1)[0])
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = _odd(SHINGLE_WORDS)
_FACTORS, _SHIFTS = _odd(VALUES, 1), _odd(VALUES, 1)
_BAND_FACTORS, _BAND_NUMBERS = _odd(MOST_BAND_VALUES), _odd(VALUES)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64."""
    global _powers
    if len(_powers[0]) < length:
        size = max(1 << 16, 2 * length)
        one = np.ones(1, np.uint64)
        _powers = tuple(np.concatenate((one, np.full(size - 1, b, np.uint64))).cumprod(dtype=np.uint64)
                        for b in (_BASE, _BASE_INVERSE))
    return _powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of five words.

    Words are separated by ASCII white space, and A-Z count as a-z. Fewer than five words form one
    shingle; without words there is none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    inside = np.concatenate(([False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(raw) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * powers[:len(raw)], dtype=np.uint64)))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    if len(words) < SHINGLE_WORDS:
        return _mixed((words * _PLACES[:len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words)))
    count = len(words) - SHINGLE_WORDS + 1
    runs = sum(words[i:i + count] * _PLACES[i] for i in range(SHINGLE_WORDS))
    return np.unique(_mixed(runs))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        least = np.minimum(least, (found[at:at + 4096] * _FACTORS + _SHIFTS).min(1))
    return (least >> np.uint64(32)).astype(np.uint32)


def _node(found: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    powers, _ = _power_tables(len(found))
    total = (_mixed(found) * powers[:len(found)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(found))
    return int(_mixed(total).view(np.int64)[0])


def band_values(percent: int) -> int:
    """The most values a band may have so that pairs at the threshold still meet in one of the bands."""
    chance = percent / 100
    return next((n for n in range(MOST_BAND_VALUES, 1, -1) if (1 - chance ** n) ** (VALUES // n) <= BAND_MISS), 1)


def _bands(found: np.ndarray, values: int) -> np.ndarray:
    """One number for each band of ``values`` values of a set's signature."""
    count = VALUES // values
    parts = signature(found)[:count * values].astype(np.uint64).reshape(count, values)
    return _mixed((parts * _BAND_FACTORS[:values]).sum(1, dtype=np.uint64) + _BAND_NUMBERS[:count]).view(np.int64)


def _described(batches: Iterator[pd.DataFrame], values: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text)
            rows.append((len(found), _node(found), _bands(found, values)) if len(found) else (0, None, None))
        sizes, nodes, bands = zip(*rows) if rows else ((), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "node": pd.array(nodes, "Int64"),
                            "bands": pd.Series(bands, dtype=object, index=batch.index)})


@cache
def fewest_matches(percent: int = PERCENT, miss: float = MISS) -> tuple[int, ...]:
    """For each batch, the fewest matches so far with which a pair may still reach the threshold.

    With fewer, the similarity is below the threshold with a probability over 1 - ``miss``, given
    that all similarities were equally likely at first.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for seen in range(BATCH, VALUES + 1, BATCH):
        for matches in range(seen + 1):
            density = matches * np.log(grid) + (seen - matches) * np.log(1 - grid)
            density = np.exp(density - density.max())
            if density[grid >= percent / 100].sum() >= miss * density.sum():
                break
        needed.append(matches)
    return tuple(needed)


def similar(one: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets of shingles reach the threshold, by their full content."""
    small, large = (one, other) if len(one) <= len(other) else (other, one)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(small) + len(large) - shared)


def group_links(nodes: list[int], sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that hold together the groups of similar sets: one for each node but the first of its group."""
    signatures = np.stack([signature(s) for s in sets])
    needed = fewest_matches(percent)
    waiting, links = np.arange(len(nodes)), []
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        reached = [first]
        while reached and len(waiting):
            own = reached.pop()
            left, matches = waiting, np.zeros(len(waiting), np.int64)
            for batch, fewest in enumerate(needed):
                columns = slice(batch * BATCH, (batch + 1) * BATCH)
                matches = matches + (signatures[left, columns] == signatures[own, columns]).sum(1)
                left, matches = left[matches >= fewest], matches[matches >= fewest]
                if not len(left):
                    break
            found = [i for i in left.tolist() if similar(sets[own], sets[i], percent)]
            if found:
                links += [(nodes[i], nodes[first]) for i in found]
                reached += found
                waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def _families(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The nodes and sets of one family (or pair of blocks) after another; the rows come in their order."""
    key, members = None, {}
    for batch in batches:
        for own, node, packed in zip(zip(batch["family"], batch["part"]), batch["node"], batch["shingles"]):
            if own != key:
                if members:
                    yield list(members), list(members.values())
                key, members = own, {}
            members[node] = np.frombuffer(packed, np.uint64)
    if members:
        yield list(members), list(members.values())


def _families_of(candidates: DataFrame) -> DataFrame:
    """``(node, family, blocks)``: which nodes to compare with each other, and in how many blocks.

    ``candidates(a, b)`` are links to the smallest node of a shared bucket. Nodes that they connect form a family,
    named by its smallest node. If it is large, each of its hubs has a family of its own, and a node is in
    as many as it has hubs.
    """
    whole = connected_components(candidates)
    whole = whole.union(whole.select(F.col("root").alias("node"), "root").distinct())
    large = whole.groupBy("root").count().where(F.col("count") > BLOCK).select("root")
    stars = candidates.join(whole.join(large, "root", "left_semi").select(F.col("node").alias("b")), "b")
    families = (whole.join(large, "root", "left_anti").select("node", F.col("root").alias("family"))
                .union(stars.select("a", "b")).union(stars.select("b", "b").distinct()))
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return families.join(blocks, "family").select("node", "family", "blocks")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Rows are linked when their sets of five-word shingles share at least ``percent`` of their union.
    ``component_id`` is the smallest doc_id that links lead to; a row is ``kept`` if that is its own.
    A text without words, null texts included, is linked with nothing, and so is a row without a
    doc_id, whose component_id is null. Repeated rows get the same result each.
    """
    values = band_values(percent)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _described(batches, values)

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t) for t in batch["text"]]
            same = np.array([_node(s) == n for s, n in zip(found, batch["node"])], bool)
            yield batch.assign(shingles=[s.tobytes() for s in found])[same][["family", "part", "node", "shingles"]]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes, sets in _families(batches):
            yield pd.DataFrame(group_links(nodes, sets, percent), columns=["a", "b"], dtype="int64")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    rows = docs.mapInPandas(described, f"doc_id {id_type}, n_shingles long, node long, bands array<long>").checkpoint()
    named = rows.where(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
    smallest = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def links_within(members: DataFrame) -> DataFrame:
        """Compare the nodes of each (family, part) of ``members(node, family, part)``."""
        members = members.join(smallest, "node").select("doc_id", "node", "family", "part").checkpoint()
        few = members.count() <= MOST_BROADCAST
        return (docs.join(F.broadcast(members) if few else members, "doc_id").select("text", "node", "family", "part")
                .mapInPandas(sets_of, "family long, part int, node long, shingles binary")
                .repartition("family", "part").sortWithinPartitions("family", "part")
                .mapInPandas(linked, "a long, b long").checkpoint())

    buckets = named.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    candidates = (buckets.join(shared, "bucket").where("node != hub")
                  .select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct().checkpoint())
    members = _families_of(candidates).checkpoint()
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Each block of a crowded family holds its hub, so nodes like the hub join it without meeting each other.
    parts = F.explode(F.when(F.col("node") == F.col("family"), every).otherwise(F.array(block)))
    links = links_within(members.select("node", "family", parts.alias("part")))
    crowded = members.where("blocks > 1")
    if not crowded.isEmpty():
        # What did not join the hub still has to meet all other blocks.
        joined = crowded.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        hubs = joined.where("node = family").select("family", F.col("root").alias("hub_root"))
        apart = joined.join(hubs, "family").where("root != hub_root").select("node", "family", "blocks").checkpoint()
        counts = apart.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("apart_blocks"))
        own = F.pmod(F.xxhash64("node", F.lit("apart")), F.col("apart_blocks")).cast("int")
        asking = apart.join(counts, "family").select("node", "family", F.explode(F.transform(every, lambda i: own * F.col("blocks") + i)).alias("part"))
        others = F.transform(F.sequence(F.lit(0), F.col("apart_blocks") - 1), lambda i: i * F.col("blocks") + block)
        asked = crowded.join(counts, "family").select("node", "family", F.explode(others).alias("part"))
        links = links.union(links_within(asking.union(asked)))
    groups = connected_components(links)
    groups = groups.union(groups.select(F.col("root").alias("node"), "root").distinct()).join(smallest, "node")
    lowest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = (smallest.join(groups.join(lowest, "root").select("node", "component_id"), "node", "left")
              .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (rows.drop("bands").join(labels, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
