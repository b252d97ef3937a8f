"""Keeping region-day bed totals current while long-fact rows stream in.

The state is a trust-day table (date, org_key, maximum beds open, maximum beds
occupied) partitioned by date. Each micro-batch:

1. pre-aggregates its rows to trust-day maxima (map-side combined, so a trust
   that resubmits all day is reduced before the shuffle);
2. merges them with the stored trust-days of the dates it touches, by ``max``,
   which is idempotent, so a replayed batch never double counts;
3. recomputes those dates' region-day totals from the merged trust-days and
   rewrites only those date partitions.

Late corrections for old dates simply touch old partitions; nothing is dropped by
a watermark, because the state is a table rather than in-memory aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.exprs import occupancy_rate
from wardflow.operators.views import pivot_measures
from wardflow.sources.tables import ensure_checkpoint_dir, replace_partitions, table_exists

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("org_key", T.LongType()),
        T.StructField("service_key", T.LongType()),
        T.StructField("trust_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)

_MEASURES = {"ga_beds_open": "beds_open", "ga_beds_occupied": "beds_occupied"}


def region_day_totals(trust_days: DataFrame, orgs: DataFrame) -> DataFrame:
    """Region-day sums of trust-day maxima, the rate and the number of trust-days."""
    rows = trust_days.join(orgs.select("org_key", "region_name"), "org_key")
    agg = rows.groupBy("date", "region_name").agg(
        F.sum("ga_beds_open").alias("Region_Beds_Open"),
        F.sum("ga_beds_occupied").alias("Region_Beds_Occupied"),
        F.count(F.lit(1)).alias("Count_Trusts_Reporting"),
    )
    return agg.select(
        "date", "region_name", "Region_Beds_Open", "Region_Beds_Occupied",
        occupancy_rate("Region_Beds_Occupied", "Region_Beds_Open").alias("Region_Occupancy_Rate"),
        "Count_Trusts_Reporting",
    )


def upsert_occupancy_batch(
    spark: SparkSession, batch: DataFrame, orgs: DataFrame, state_dir: str, result_dir: str
) -> None:
    """Merges one micro-batch of fact rows into the trust-day state and refreshes the touched region-days."""
    ensure_checkpoint_dir(spark)
    known = orgs.select("org_key")
    fresh = pivot_measures(batch, _MEASURES).join(known, "org_key", "left_semi")
    dates = [r["date"] for r in fresh.select("date").distinct().collect()]
    if not dates:
        return
    merged = fresh
    if table_exists(spark, state_dir):
        stored = spark.read.parquet(state_dir).where(F.col("date").isin(dates))
        merged = stored.select(*fresh.columns).unionByName(fresh).groupBy("date", "org_key").agg(
            F.max("ga_beds_open").alias("ga_beds_open"), F.max("ga_beds_occupied").alias("ga_beds_occupied")
        )
    merged = merged.checkpoint()
    replace_partitions(merged, state_dir, "date")
    replace_partitions(region_day_totals(merged, orgs), result_dir, "date")


def start_occupancy_stream(
    spark: SparkSession,
    source_dir: str,
    orgs: DataFrame,
    state_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream from landed fact Parquet files into the region-day table."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(source_dir).select("date", "org_key", "metric_name", "metric_value")
    writer = source.writeStream.foreachBatch(
        lambda df, bid: upsert_occupancy_batch(spark, df, orgs, state_dir, result_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_region_occupancy(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).select(
        "date", "region_name", "Region_Beds_Open", "Region_Beds_Occupied", "Region_Occupancy_Rate",
        "Count_Trusts_Reporting",
    )
