"""Keeping the weather table current as payload files land.

Structured Streaming reads newly landed payload files; each micro-batch is merged
into the maintained table by ``foreachBatch``:

1. the batch's valid payloads are expanded to points (invalid ones quarantined);
2. only the table's month partitions that the batch touches are read back;
3. batch and stored points are reduced per (city, date) by ``max_by`` on
   (fetched_at, fetch_id, position), so an older fetch arriving late never
   replaces a newer one and replaying a batch changes nothing;
4. the merged rows are checkpointed (cutting lineage to the files about to be
   replaced) and written with dynamic partition overwrite.

Progress lives in the stream's checkpoint folder, so a restart resumes with the
files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardflow.sources.payloads import WEATHER_MEASURES, invalid_weather_payloads, weather_points
from wardflow.sources.tables import ensure_checkpoint_dir, replace_partitions, table_exists

WEATHER_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

_STORED = ["date", "city", "latitude", "longitude", *WEATHER_MEASURES, "fetch_id", "fetched_at", "i"]


def _newest(points: DataFrame) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in _STORED if c not in ("city", "date")])
    order = F.struct("fetched_at", "fetch_id", (-F.col("i")).alias("neg_i"))
    best = points.groupBy("city", "date").agg(F.max_by(payload, order).alias("b"))
    return best.select("date", "city", *[F.col(f"b.{c}").alias(c) for c in _STORED if c not in ("city", "date")])


def upsert_weather_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str
) -> None:
    """Merges one micro-batch of payload rows into the weather table (idempotent)."""
    ensure_checkpoint_dir(spark)
    bad = invalid_weather_payloads(batch).withColumn("batch_id", F.lit(batch_id))
    replace_partitions(bad, quarantine_dir, "batch_id")
    fresh = _newest(weather_points(batch).select(*_STORED)).withColumn("month", F.trunc("date", "month"))
    months = [r["month"] for r in fresh.select("month").distinct().collect()]
    if not months:
        return
    merged = fresh
    if table_exists(spark, table_dir):
        stored = spark.read.parquet(table_dir).where(F.col("month").isin(months))
        merged = _newest(stored.select(*_STORED).unionByName(fresh.select(*_STORED))).withColumn(
            "month", F.trunc("date", "month")
        )
    replace_partitions(merged.checkpoint(), table_dir, "month")


def start_weather_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream from landed payload Parquet files into the maintained weather table."""
    reader = spark.readStream.schema(WEATHER_PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(source_dir)
    writer = (
        source.writeStream.foreachBatch(
            lambda df, bid: upsert_weather_batch(spark, df, bid, table_dir, quarantine_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weather_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained weather table in its published columns."""
    return spark.read.parquet(table_dir).select(
        "date", "city", "latitude", "longitude", *WEATHER_MEASURES, "fetch_id"
    )
