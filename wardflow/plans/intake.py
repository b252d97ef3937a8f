"""Jobs that store what newly landed data changes: checked facts, the trust dimension, the search-interest series."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import model, quality
from wardflow.sources import payloads

log = logging.getLogger(__name__)


def split_fact(spark: SparkSession, fact: DataFrame, orgs: DataFrame, services: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Store every fact row as clean or quarantined in one pass, and return both tables.

    They are the partitions ``state=clean`` and ``state=quarantined`` of ``store``, so each row is in exactly one.
    """
    checked = quality.failed_checks(fact, orgs, services).withColumn(
        "state", F.when(F.col("reasons") == "", "clean").otherwise("quarantined"))
    checked.write.partitionBy("state").parquet(store)
    stored = spark.read.schema(checked.schema).parquet(store)
    return stored.where("state = 'clean'").select(fact.columns), stored.where("state = 'quarantined'").drop("state")


def store_organisations(spark: SparkSession, orgs: DataFrame, fact: DataFrame, extracted: DataFrame, store: str) -> DataFrame:
    """Write the dimension with the trusts of newly extracted workbooks merged in, and return the stored table."""
    model.merge_organisations(orgs, fact, extracted).write.parquet(store)
    return spark.read.parquet(store)


def store_search_interest(spark: SparkSession, landed: DataFrame, store: str) -> DataFrame:
    """Write the rescaled search-interest series of ``landed`` responses, and return it.

    Responses that share no usable week with a newer one can't be put on the common scale. They are kept in
    ``unlinked`` beside the series, and a warning counts them.
    """
    payloads.linked_fetches(landed).write.parquet(f"{store}/fetches")
    fetches = spark.read.parquet(f"{store}/fetches")
    unlinked = fetches.where("scale is null").select("fetch_id", "keyword", "fetched_at")
    unlinked.write.parquet(f"{store}/unlinked")
    count = unlinked.count()
    if count:
        log.warning("%d search-interest responses overlap no newer one and were left out; see %s/unlinked", count, store)
    payloads.rescaled_interest(fetches).write.parquet(f"{store}/series")
    return spark.read.parquet(f"{store}/series")
