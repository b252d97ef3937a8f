"""The analytical view stack: trust-day pivot, capacity view, dashboard and region-day views.

Grain and shuffles:

* ``trust_day_metrics`` aggregates the long fact to one row per (date, org_key)
  *before* joining the trust dimension, so map-side partial aggregation absorbs
  resubmissions and a hot trust never reaches one task with all of its rows.
* Context (weather, search) comes from calendar-sized lookups - region to city,
  weather per city-day, signals per date - joined directly, so the fact is read once
  and the lookups can be broadcast instead of shuffling trust-days to meet them.
* The per-trust window (7-row mean, lag) partitions by trust code; a partition holds
  one row per reported day of one trust, bounded by the calendar, not by data volume.
* Region-day views aggregate the trust-day rows directly and join context at
  region-day grain; they never evaluate the per-trust window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import norm_key, occupancy_rate, pressure_flag, scenario_uplift
from wardflow.operators.enrich import ContextSources, attach_context, regional_context

# Trust-day measure columns and the canonical long-fact metric that feeds each.
PIVOT_MEASURES = {
    "ga_beds_open": "beds_open",
    "ga_beds_occupied": "beds_occupied",
    "cc_beds_open": "cc_adult_beds_open",
    "cc_beds_occupied": "cc_adult_beds_occupied",
    "flu_beds_occupied": "flu_beds_occupied",
}

CAPACITY_COLUMNS = [
    "date", "trust_code", "trust_name", "region_name", "ga_beds_open", "ga_beds_occupied",
    "ga_occupancy_rate", "is_high_pressure_event", "ga_occupancy_7day_avg", "ga_occupied_lag_1",
    "cc_beds_open", "cc_beds_occupied", "cc_occupancy_rate", "flu_beds_occupied",
    "simulated_flu_beds_spike", "region_temp_mean", "region_rain_sum", "trend_ae_wait", "trend_cold_flu",
]

# Dashboard names of the capacity view's measures, in order.
DASHBOARD_NAMES = {
    "ga_beds_open": "Beds_Open_General_Acute",
    "ga_beds_occupied": "Beds_Occupied_General_Acute",
    "ga_occupancy_rate": "Occupancy_Rate_General_Acute",
    "is_high_pressure_event": "Flag_High_Pressure_Event",
    "ga_occupancy_7day_avg": "Occupancy_Rate_7Day_Avg",
    "cc_beds_open": "Beds_Open_Critical_Care",
    "cc_beds_occupied": "Beds_Occupied_Critical_Care",
    "cc_occupancy_rate": "Occupancy_Rate_Critical_Care",
    "flu_beds_occupied": "Beds_Occupied_Flu",
    "simulated_flu_beds_spike": "Simulated_Flu_Spike_5Pct",
    "region_temp_mean": "Weather_Temp_Mean_C",
    "region_rain_sum": "Weather_Rain_Sum_mm",
    "trend_ae_wait": "Google_Trend_AE_Wait_Score",
    "trend_cold_flu": "Google_Trend_Cold_Flu_Score",
}



def pivot_measures(fact: DataFrame, measures: dict[str, str], keys: tuple[str, ...] = ("date", "org_key")) -> DataFrame:
    """Long fact to one row per key with the maximum non-null value of each metric.

    Metric names compare trimmed and case-insensitively. Not pre-filtered, so keys
    with none of the metrics keep a row of NULLs.
    """
    m = norm_key("metric_name")
    aggs = [F.max(F.when(m == src, F.col("metric_value"))).alias(out) for out, src in measures.items()]
    return fact.where(F.col("org_key").isNotNull()).groupBy(*keys).agg(*aggs)


def trust_day_metrics(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    """One row per (date, org_key) with five capacity measures and the trust's attributes.

    Rows with a NULL or unknown org_key are dropped by the inner join.
    """
    wide = pivot_measures(fact.select("date", "org_key", "metric_name", "metric_value"), PIVOT_MEASURES)
    o = orgs.select("org_key", "trust_code", "trust_name", "region_name")
    return wide.join(o, "org_key").select(
        "date", "org_key", "trust_code", "trust_name", "region_name", *PIVOT_MEASURES.keys()
    )


def context_for(trust_days: DataFrame, src: ContextSources) -> DataFrame:
    """Regional context for the (date, region) pairs that the trust-days cover."""
    return regional_context(trust_days.select("date", "region_name"), src)


def with_context(df: DataFrame, src: ContextSources) -> DataFrame:
    """Attach region-day context; a NULL region gets NULL context."""
    return attach_context(df, src)


def trust_rates(trust_days: DataFrame, over: float = 0.85) -> DataFrame:
    """Adds G&A and CC occupancy rates, the high-pressure flag and the flu what-if."""
    return (
        trust_days.withColumn("ga_occupancy_rate", occupancy_rate("ga_beds_occupied", "ga_beds_open"))
        .withColumn("is_high_pressure_event", pressure_flag("ga_occupancy_rate", over))
        .withColumn("cc_occupancy_rate", occupancy_rate("cc_beds_occupied", "cc_beds_open"))
        .withColumn("simulated_flu_beds_spike", scenario_uplift("flu_beds_occupied", 1.05))
    )


def trust_window(rows_before: int | None = None) -> Window:
    w = Window.partitionBy("trust_code").orderBy("date", "org_key")
    return w if rows_before is None else w.rowsBetween(-rows_before, 0)


def capacity_frame(trust_days: DataFrame, context: ContextSources, over: float = 0.85) -> DataFrame:
    """Trust-day rows with rates, flag, 7-row mean, lag, what-if and context (keeps org_key)."""
    df = trust_rates(with_context(trust_days, context), over)
    return df.withColumn(
        "ga_occupancy_7day_avg", F.avg("ga_occupancy_rate").over(trust_window(6))
    ).withColumn("ga_occupied_lag_1", F.lag("ga_beds_occupied", 1).over(trust_window()))


def hospital_capacity_view(trust_days: DataFrame, context: ContextSources) -> DataFrame:
    """The trust-day capacity view with its nineteen columns."""
    return capacity_frame(trust_days, context).select(*CAPACITY_COLUMNS)


def dashboard_capacity_view(capacity: DataFrame) -> DataFrame:
    """The capacity view without its lag column and with dashboard measure names."""
    keep = [F.col(c) for c in ("date", "trust_code", "trust_name", "region_name")]
    return capacity.select(*keep, *[F.col(a).alias(b) for a, b in DASHBOARD_NAMES.items()])


def seasonal_pressure_view(trust_days: DataFrame, context: ContextSources, over: float = 0.85) -> DataFrame:
    """Region-day pressure KPIs, aggregated from trust-days; a NULL region is one group.

    The regional rate is a ratio of sums; the share under pressure is a 0-1 fraction.
    Weather and search context are constant within a region-day, so they are
    attached after the aggregation, at region-day grain.
    """
    rated = trust_rates(trust_days, over)
    agg = rated.groupBy("date", "region_name").agg(
        F.sum("ga_beds_open").alias("Region_Beds_Open"),
        F.sum("ga_beds_occupied").alias("Region_Beds_Occupied"),
        F.sum("is_high_pressure_event").cast("bigint").alias("Count_Trusts_High_Pressure"),
        F.count(F.lit(1)).alias("Count_Trusts_Reporting"),
    )
    agg = agg.withColumn("Region_Occupancy_Rate", occupancy_rate("Region_Beds_Occupied", "Region_Beds_Open"))
    agg = agg.withColumn(
        "Pct_Trusts_Under_Pressure", F.col("Count_Trusts_High_Pressure") / F.col("Count_Trusts_Reporting")
    )
    agg = with_context(agg, context).withColumnRenamed("region_temp_mean", "Region_Avg_Temp_C").withColumnRenamed(
        "trend_ae_wait", "Region_AE_Wait_Trend"
    )
    return agg.select(
        "date", "region_name", "Region_Beds_Open", "Region_Beds_Occupied", "Region_Occupancy_Rate",
        "Count_Trusts_High_Pressure", "Count_Trusts_Reporting", "Pct_Trusts_Under_Pressure",
        "Region_Avg_Temp_C", "Region_AE_Wait_Trend",
    )


def trend_correlation_view(trust_days: DataFrame, context: ContextSources) -> DataFrame:
    """Region-day patient totals beside weather and search signals (no correlation computed)."""
    agg = trust_days.groupBy("date", "region_name").agg(
        F.sum("flu_beds_occupied").alias("Total_Flu_Patients"),
        F.sum("cc_beds_occupied").alias("Total_Critical_Care_Patients"),
        F.sum("ga_beds_occupied").alias("Total_GA_Patients"),
    )
    renamed = {"region_temp_mean": "Avg_Temp_C", "region_rain_sum": "Avg_Rain_mm",
               "trend_cold_flu": "Trend_Cold_Flu", "trend_ae_wait": "Trend_AE_Wait"}
    agg = with_context(agg, context).withColumnsRenamed(renamed)
    return agg.select(
        "date", "region_name", "Total_Flu_Patients", "Total_Critical_Care_Patients", "Total_GA_Patients",
        "Avg_Temp_C", "Avg_Rain_mm", "Trend_Cold_Flu", "Trend_AE_Wait",
    )


def system_daily_overview(trust_days: DataFrame, context: ContextSources, over: float = 0.85) -> DataFrame:
    """System-wide daily totals; the temperature is a trust-weighted mean. Newest date first."""
    rows = trust_rates(with_context(trust_days, context), over)
    return (
        rows.groupBy("date")
        .agg(
            F.sum("ga_beds_open").alias("System_Total_Beds"),
            F.sum("ga_beds_occupied").alias("System_Occupied_Beds"),
            F.sum("is_high_pressure_event").cast("bigint").alias("Trusts_Under_Pressure"),
            F.countDistinct("trust_code").alias("Total_Trusts_Reporting"),
            F.sum("cc_beds_occupied").alias("CC_Patients"),
            F.sum("flu_beds_occupied").alias("Flu_Patients"),
            F.avg("region_temp_mean").alias("Avg_Temperature_C"),
            F.max("trend_cold_flu").alias("Flu_Search_Trend"),
        )
        .withColumn("System_Occupancy_Rate", F.try_divide(F.col("System_Occupied_Beds"), F.col("System_Total_Beds")))
        .select(
            "date", "System_Total_Beds", "System_Occupied_Beds", "System_Occupancy_Rate", "Trusts_Under_Pressure",
            "Total_Trusts_Reporting", "CC_Patients", "Flu_Patients", "Avg_Temperature_C", "Flu_Search_Trend",
        )
        .orderBy(F.col("date").desc())
    )


def feature_table(capacity: DataFrame) -> DataFrame:
    """Thirteen-column trust-day feature table, sorted by trust code and date.

    Rolling values come from the capacity view, computed over all trust-days before
    the sort.
    """
    return capacity.select(
        "date", "trust_code", "region_name", "ga_beds_occupied", "ga_beds_open", "ga_occupancy_rate",
        "is_high_pressure_event", "ga_occupancy_7day_avg", "ga_occupied_lag_1", "region_temp_mean",
        "trend_cold_flu", F.col("flu_beds_occupied").alias("current_flu_beds"),
        scenario_uplift("flu_beds_occupied", 1.05).alias("simulated_flu_beds_spike"),
    ).orderBy("trust_code", "date")


def calendar_7day_occupancy(trust_days: DataFrame, days: int = 7) -> DataFrame:
    """Calendar-true 7-day mean rate per trust code beside the 7-row mean.

    The calendar frame is a RANGE frame over the day number, so gaps in reporting
    shorten the window instead of stretching it.
    """
    df = trust_days.withColumn("rate", occupancy_rate("ga_beds_occupied", "ga_beds_open")).withColumn(
        "day_no", F.unix_date("date")
    )
    cal = Window.partitionBy("trust_code").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return df.select(
        "date", "org_key", "trust_code", "rate",
        F.avg("rate").over(cal).alias("rate_7day_calendar"),
        F.avg("rate").over(trust_window(days - 1)).alias("rate_7day_rows"),
        F.size(F.array_distinct(F.collect_list("date").over(cal))).cast("bigint").alias("days_in_window"),
    )


def impute_regional_mean(trust_days: DataFrame, column: str = "ga_beds_occupied") -> DataFrame:
    """Fills a missing measure with the same day's mean over the region's reporting trusts.

    The regional means are aggregated per (date, region) and joined back, so only
    region-day rows move through the shuffle; NULL regions are never imputed.
    """
    means = (
        trust_days.where(F.col("region_name").isNotNull())
        .groupBy("date", "region_name")
        .agg(F.avg(column).alias("_region_mean"))
    )
    df = trust_days.join(means, ["date", "region_name"], "left")
    imputed = F.col(column).isNull() & F.col("_region_mean").isNotNull()
    return df.select(
        "date", "org_key", "trust_code", "region_name",
        F.coalesce(F.col(column), F.col("_region_mean")).alias(column),
        imputed.alias("is_imputed"),
    )
