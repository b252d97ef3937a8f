"""Document fingerprints from the words that follow common words.

A common word anchors a chain of the next content words, whatever common words stand
between them. The set of a text's chains is its fingerprint: boilerplate such as menus has
few common words and adds little, and an edit changes only the chains it touches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec ce dans des du elle en est et il la le les ne pas par pour que qui sur un une "
    "al como con de del el es esta las lo los no para por se su y"
).split()

# Besides common words, one content word in this many starts a chain, picked by its hash, so that
# lists and tables without common words get signatures too.
OWN_ANCHOR = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def signatures(text: Column) -> Column:
    """The sorted distinct chain signatures of a text, as an array of int.

    Words are runs of letters and digits in lower case. Each chain holds its anchor (the common
    words before it, if any) and three content words, or fewer at the end. A text with words but
    without a chain has one signature for all its words; a null text or one without a word has none.
    """
    common = "|".join(dict.fromkeys(COMMON_WORDS))
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # "of the cat sat" becomes "of_the_cat sat": a content word with the common words before it.
    joined = F.regexp_replace(words, rf"(?<![^ ])({common}) ", "$1_")

    def chains(parts: Column) -> Column:
        def plain(i: Column) -> Column:
            return F.coalesce(F.substring_index(F.get(parts, i), "_", -1), F.lit(""))

        return F.transform(parts, lambda part, i: F.when(
            F.contains(part, F.lit("_")) | (F.pmod(F.hash(part), F.lit(OWN_ANCHOR)) == 0),
            F.hash(part, plain(i + 1), plain(i + 2))))

    def finished(all_words: Column) -> Column:
        found = F.sort_array(F.array_distinct(F.array_compact(_let(F.split(all_words, " "), chains))))
        return _let(found, lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(all_words))))

    return F.when(words == "", F.array().cast("array<int>")).otherwise(_let(joined, finished))


def fingerprint(found: Column) -> Column:
    """Signatures written as one string: equal texts have equal fingerprints."""
    return F.array_join(found.cast("array<string>"), " ")


def likeness(one: Column, other: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two signature sets, 1 for two empty ones.

    The shorter set's length over the longer's bounds the similarity. Pairs whose bound is below
    ``at_least`` are not compared further and get 0.
    """
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (F.when(longer == 0, 1.0)
            .when((shorter == 0) | (shorter < at_least * longer), 0.0)
            .otherwise(_let(shared, lambda n: n / (shorter + longer - n))))


def similar_documents(docs: DataFrame, at_least: float) -> DataFrame:
    """``(doc_id, other_id, likeness)`` of all ``docs(doc_id, signatures)`` with a likeness of ``at_least``, over 0.

    Documents with equal signatures are each paired with the one of the smallest doc_id only, and that
    one stands for them in pairs with others. Sets are dealt out by length, so that only those of the
    same or the next span can be similar. Similar sets also share one of their rarest signatures, where
    the search looks for them. Documents without signatures have no pairs.
    """
    # Rounding must not drop pairs right at the threshold.
    bound = at_least - 1e-9
    docs = docs.where(F.col("doc_id").isNotNull() & (F.size("signatures") > 0)).select("doc_id", "signatures")
    sets = docs.groupBy("signatures").agg(F.min("doc_id").alias("first")).checkpoint()
    equal = (docs.join(sets, "signatures").where("doc_id != first").distinct()
             .select(F.col("first").alias("doc_id"), F.col("doc_id").alias("other_id"), F.lit(1.0).alias("likeness")))

    length = F.size("signatures")
    single = sets.select("first", length.alias("length"), F.floor(F.log(length) / (1e-9 - math.log(at_least))).alias("span"),
                         F.explode("signatures").alias("signature"))
    rarest = Window.partitionBy("first").orderBy("count", "signature")
    rare = (single.join(single.groupBy("signature").count(), "signature").withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("length") - F.ceil(F.col("length") * bound) + 1).drop("count", "place"))
    longer = rare.select(F.col("first").alias("other"), F.col("length").alias("other_length"), F.col("span").alias("near"), "signature")
    pairs = (rare.withColumn("near", F.explode(F.array("span", F.col("span") + 1))).join(longer, ["signature", "near"])
             .where((F.col("near") > F.col("span")) | (F.col("first") < F.col("other")))
             .where(F.least("length", "other_length") >= bound * F.greatest("length", "other_length"))
             .select(F.least("first", "other").alias("doc_id"), F.greatest("first", "other").alias("other_id")).distinct())
    one = sets.select(F.col("first").alias("doc_id"), F.col("signatures").alias("one"))
    other = sets.select(F.col("first").alias("other_id"), F.col("signatures").alias("other"))
    found = (pairs.join(one, "doc_id").join(other, "other_id")
             .select("doc_id", "other_id", likeness(F.col("one"), F.col("other"), bound).alias("likeness")))
    return found.where(F.col("likeness") >= at_least).unionByName(equal)
