"""URL verdicts from a list of rules on hosts and path prefixes.

The rules' canonical URLs fill a blocked Bloom filter of bounded size. Every host and
path prefix that a page could match is tested against it, and only possible hits go on
to an exact join with the rules, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is eight 64-bit words with one bit set in each for a listed URL.
WORDS = 8
MOST_BLOCKS = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit("bit")), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row ``(block, word_0 .. word_7)`` for each block that a key of ``keys(key)`` falls in."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *(F.bit_or(_bit(F.col("key"), i)).alias(f"word_{i}") for i in range(WORDS)))


def possible_hits(keys: DataFrame, listed: DataFrame, blocks: int) -> DataFrame:
    """Rows of ``keys`` whose ``key`` may be listed: none is lost, a few unlisted ones pass.

    The filter has at most ``blocks`` rows of 72 bytes, under 5 MB, so it is broadcast.
    """
    all_set = F.lit(True)
    for i in range(WORDS):
        all_set = all_set & (F.col(f"word_{i}").bitwiseAND(_bit(F.col("key"), i)) != 0)
    return (keys.withColumn("block", _block(F.col("key"), blocks))
            .join(F.broadcast(bloom_filter(listed, blocks)), "block").where(all_set).select(*keys.columns))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules(host, path, verdict)`` holds rules such as ``("example.com", "/en/", "block")``. A rule
    fits its host and all subdomains where the path starts with the rule's; the longest one wins,
    then the one with the longer host. If a rule is listed with two verdicts, the later in
    alphabetical order counts. Where no rule fits, also for null and malformed URLs, ``rule`` is
    null and the verdict is ``otherwise``. Columns of ``pages`` with the four names are replaced.
    """
    listed = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
              .select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict")
              .groupBy("key").agg(F.max("host_length").alias("host_length"), F.max("verdict").alias("verdict")))
    shape = rules.agg(F.array_sort(F.collect_set(F.length("path"))), F.count("*")).first()
    lengths, count = shape[0], shape[1]
    blocks = min(MOST_BLOCKS, max(1, 1 << (count // 32).bit_length()))
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not lengths:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    # Pages of one host that agree in the part of the path that rules look at share their rule.
    site = F.struct("host", F.substring("path", 1, max(lengths)).alias("start"))
    sites = parsed.where(F.col("host") != "").select(site.alias("site")).distinct()
    labels = F.split("site.host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("site.start")),
        lambda n: F.substring(F.col("site.start"), F.lit(1), n)))
    keys = (sites.select("site", F.explode(suffixes).alias("suffix"))
            .select("site", F.explode(F.transform(prefixes, lambda p: F.concat("suffix", p))).alias("key")))
    fitting = (possible_hits(keys, listed, blocks).join(listed, "key")
               .groupBy("site").agg(F.max(F.struct(F.length("key"), "host_length", "key", "verdict")).alias("best"))
               .select(F.col("site.host").alias("_host"), F.col("site.start").alias("_start"), "best"))
    return (parsed.join(fitting, (F.col("host") == F.col("_host"))
                        & (F.substring("path", 1, max(lengths)) == F.col("_start")), "left")
            .withColumns({"rule": F.col("best.key"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))})
            .drop("_host", "_start", "best"))

