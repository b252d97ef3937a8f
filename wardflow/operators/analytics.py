"""Analyses over the view stack: rankings, weekly changes, comparisons and warnings.

Windows here partition by region or by (year, week); their partitions hold one
row per region-day or per region-week, so they are bounded by the calendar and the
number of regions. No window runs without a partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import (
    pct_change,
    season,
    sunday_week,
    temperature_band,
    tolerance_status,
)
from wardflow.operators.views import pivot_measures

SPIKE = "Trend Spike Detected 7 Days Prior"
NO_SPIKE = "No Early Warning"


def with_sunday_week(df: DataFrame, date_col: str = "date") -> DataFrame:
    year, week = sunday_week(date_col)
    return df.withColumn("year", year).withColumn("week_num", week)


def weekly_regional_stats(seasonal: DataFrame) -> DataFrame:
    """Per (year, Sunday week, region): mean daily rate, high-pressure trust-days, days reported."""
    return (
        with_sunday_week(seasonal)
        .groupBy("year", "week_num", "region_name")
        .agg(
            F.avg("Region_Occupancy_Rate").alias("Avg_Weekly_Occupancy"),
            F.sum("Count_Trusts_High_Pressure").cast("bigint").alias("Total_High_Pressure_Days"),
            F.countDistinct("date").alias("Days_Reported"),
        )
    )


def weekly_region_pressure_ranking(seasonal: DataFrame, digits: int = 9) -> DataFrame:
    """Regions ranked within each week: by mean occupancy (gaps after ties) and by high-pressure days (dense).

    Means are ranked after rounding so that summation order cannot split a tie.
    """
    stats = weekly_regional_stats(seasonal)
    w = Window.partitionBy("year", "week_num")
    return stats.select(
        "year", "week_num", "region_name", "Avg_Weekly_Occupancy", "Total_High_Pressure_Days",
        F.rank().over(w.orderBy(F.round("Avg_Weekly_Occupancy", digits).desc())).alias("Pressure_Rank"),
        F.dense_rank().over(w.orderBy(F.col("Total_High_Pressure_Days").desc())).alias("High_Pressure_Days_Rank"),
    )


def weekly_system_stats(seasonal: DataFrame) -> DataFrame:
    """Per (year, Sunday week): first observed date, occupied beds and the plain mean regional rate."""
    return (
        with_sunday_week(seasonal)
        .groupBy("year", "week_num")
        .agg(
            F.min("date").alias("week_start_date"),
            F.sum("Region_Beds_Occupied").alias("Total_Weekly_Occupied"),
            F.avg("Region_Occupancy_Rate").alias("Avg_Weekly_Occupancy"),
        )
    )


def week_over_week(seasonal: DataFrame) -> DataFrame:
    """Weekly totals with the previous observed week's values and the change.

    One ordered window crosses the gaps between observed weeks. It sees at most 54
    rows a year, however large the fact is.
    """
    before = Window.orderBy("year", "week_num")
    df = weekly_system_stats(seasonal).withColumns({
        "Prev_Week_Occupied": F.lag("Total_Weekly_Occupied").over(before),
        "Prev_Week_Occupancy": F.lag("Avg_Weekly_Occupancy").over(before),
    })
    return df.select(
        "year", "week_num", "week_start_date", "Total_Weekly_Occupied", "Avg_Weekly_Occupancy",
        "Prev_Week_Occupied", "Prev_Week_Occupancy",
        (F.col("Total_Weekly_Occupied") - F.col("Prev_Week_Occupied")).alias("WoW_Change_Occupied"),
        pct_change("Total_Weekly_Occupied", "Prev_Week_Occupied").alias("WoW_Pct_Change"),
    )


def weekly_rate_change(wow: DataFrame) -> DataFrame:
    """Week-on-week change of the mean occupancy rate, in percentage points."""
    return wow.select(
        "year", "week_num", "week_start_date", "Avg_Weekly_Occupancy", "Prev_Week_Occupancy",
        ((F.col("Avg_Weekly_Occupancy") - F.col("Prev_Week_Occupancy")) * 100.0).alias("Rate_Change_Points"),
    )


def trust_vs_regional_average(capacity: DataFrame, seasonal: DataFrame, tol: float = 0.05) -> DataFrame:
    """Each trust-day's rate against its region's rate that day, labelled by an absolute band.

    The regional rate counts every trust-day of the region, including the ones this
    report leaves out, because it comes from the region-day view.
    """
    rows = capacity.where(F.col("ga_occupancy_rate").isNotNull() & F.col("region_name").isNotNull())
    reg = seasonal.where(F.col("region_name").isNotNull()).select("date", "region_name", "Region_Occupancy_Rate")
    df = rows.join(reg, ["date", "region_name"])
    return df.select(
        "date", "trust_code", "trust_name", "region_name",
        F.col("ga_occupancy_rate").alias("Trust_Occupancy"),
        F.col("Region_Occupancy_Rate").alias("Regional_Average"),
        (F.col("ga_occupancy_rate") - F.col("Region_Occupancy_Rate")).alias("Variance_From_Regional_Avg"),
        tolerance_status("ga_occupancy_rate", "Region_Occupancy_Rate", tol).alias("Performance_Status"),
    )


def search_early_warning(trend_view: DataFrame, near: int = 7, far: int = 14, factor: float = 1.2) -> DataFrame:
    """Flags region-days whose signal ``near`` rows back exceeds ``factor`` times the one ``far`` rows back."""
    w = Window.partitionBy("region_name").orderBy("date")
    df = trend_view.select(
        "date", "region_name", "Total_Flu_Patients", F.col("Trend_Cold_Flu").alias("Current_Trend"),
        F.lag("Trend_Cold_Flu", near).over(w).alias("Trend_Cold_Flu_7Days_Prior"),
        F.lag("Trend_Cold_Flu", far).over(w).alias("Trend_Cold_Flu_14Days_Prior"),
    ).where(F.col("Trend_Cold_Flu_14Days_Prior").isNotNull())
    spike = F.col("Trend_Cold_Flu_7Days_Prior") > F.lit(float(factor)) * F.col("Trend_Cold_Flu_14Days_Prior")
    return df.withColumn("Early_Warning_Signal", F.when(spike, SPIKE).otherwise(NO_SPIKE))


def lagged_rows_vs_calendar(trend_view: DataFrame, near: int = 7, far: int = 14, factor: float = 1.2) -> DataFrame:
    """The early warning by rows back beside the same warning by calendar days back.

    Where a region skips days, the two look at different signals; ``is_shifted`` marks the rows whose
    warnings then differ. Both kinds of lag share one window order, so each region is sorted once; a
    null region counts as one.
    """
    rows = Window.partitionBy("region_name").orderBy("day")
    signal = F.col("Trend_Cold_Flu")

    def days(back: int):
        return F.max(signal).over(rows.rangeBetween(-back, -back))

    def warning(near_signal: str, far_signal: str):
        spike = F.coalesce(F.col(near_signal) > F.lit(float(factor)) * F.col(far_signal), F.lit(False))
        return F.when(F.col(far_signal).isNotNull(), spike)

    df = trend_view.select("date", "region_name", "Trend_Cold_Flu", F.unix_date("date").alias("day"))
    df = df.select(
        "date", "region_name", F.lag(signal, near).over(rows).alias("trend_7_rows"), F.lag(signal, far).over(rows).alias("trend_14_rows"),
        days(near).alias("trend_7_days"), days(far).alias("trend_14_days"), (F.col("day") - F.lag("day", near).over(rows)).alias("days_spanned"),
    )
    df = df.withColumns({"warning_rows": warning("trend_7_rows", "trend_14_rows"), "warning_days": warning("trend_7_days", "trend_14_days")})
    return df.withColumn("is_shifted", ~F.col("warning_rows").eqNullSafe(F.col("warning_days")))


# Open and occupied beds of each service that has a capacity, by service key.
SERVICE_BEDS = {
    1: ("beds_open", "beds_occupied"),
    2: ("cc_adult_beds_open", "cc_adult_beds_occupied"),
    6: ("cc_paed_beds_open", "cc_paed_beds_occupied"),
}

INFECTION_METRICS = ("flu_beds_occupied", "rsv_beds_occupied", "norovirus_beds_closed")


def trust_service_pressure(fact: DataFrame, orgs: DataFrame, services: DataFrame, over: float = 0.85) -> DataFrame:
    """Per trust and service, how often and how far its occupancy rate exceeds ``over``.

    The metric decides the service. Only trust-days with open beds and a count of occupied ones have a
    rate. The fact is aggregated to trust-days first, so a trust that resubmits all day is combined
    before the shuffle; a trust code with several keys pools their days.
    """
    metrics = {name: name for beds in SERVICE_BEDS.values() for name in beds}
    days = pivot_measures(fact, metrics).join(orgs.select("org_key", "trust_code"), "org_key")
    rates = [F.struct(F.lit(key).cast("bigint").alias("service_key"),
                      F.when(F.col(free) > 0, F.col(used) / F.col(free)).alias("rate")) for key, (free, used) in SERVICE_BEDS.items()]
    rated = days.select("date", "trust_code", F.inline(F.array(*rates))).where("rate is not null")
    found = rated.groupBy("trust_code", "service_key").agg(
        F.count("*").alias("days"), F.avg("rate").alias("mean_rate"), F.count_if(F.col("rate") > over).alias("days_above"),
        F.max(F.struct("rate", (-F.unix_date("date")).alias("earliest"))).alias("peak"))
    return found.join(services.select("service_key", "service_category"), "service_key", "left").select(
        "trust_code", "service_key", "service_category", "days", "mean_rate", "days_above", F.col("peak.rate").alias("peak_rate"),
        F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date"))


def infection_bed_burden(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per day, region and infection, the share of general beds that its patients take up.

    Only trusts that report the infection and have open beds count, so silent ones don't dilute the share.
    """
    days = pivot_measures(fact, {name: name for name in ("beds_open", *INFECTION_METRICS)})
    days = days.where("beds_open > 0").join(orgs.select("org_key", "region_name"), "org_key")
    beds = [F.struct(F.lit(name).alias("metric_name"), F.col(name).alias("beds")) for name in INFECTION_METRICS]
    taken = days.select("date", "region_name", "beds_open", F.inline(F.array(*beds))).where("beds is not null")
    sums = taken.groupBy("date", "region_name", "metric_name").agg(
        F.count("*").alias("trust_days"), F.sum("beds").alias("infection_beds"), F.sum("beds_open").alias("beds_open"))
    return sums.withColumn("share", F.col("infection_beds") / F.col("beds_open"))


def temperature_band_impact(trend_view: DataFrame) -> DataFrame:
    """Mean patients per region-day in five temperature bands, fullest critical care first."""
    return (
        trend_view.where(F.col("Avg_Temp_C").isNotNull())
        .groupBy(temperature_band("Avg_Temp_C").alias("Temperature_Band"))
        .agg(
            F.count(F.lit(1)).alias("Observation_Count"),
            F.avg("Total_Critical_Care_Patients").alias("Avg_CC_Patients"),
            F.avg("Total_Flu_Patients").alias("Avg_Flu_Patients"),
            F.avg("Total_GA_Patients").alias("Avg_GA_Patients"),
        )
        .orderBy(F.col("Avg_CC_Patients").desc())
    )


def headline_kpis(capacity: DataFrame, seasonal: DataFrame, over: float = 0.92) -> DataFrame:
    """One row: mean trust-day rate, share of trusts averaging above ``over``, and the peak regional rate.

    The three parts are single aggregations stacked by name and folded into one row,
    so no cartesian product is planned.
    """
    per_trust = capacity.groupBy("trust_code").agg(F.avg("ga_occupancy_rate").alias("m"))
    trusts = per_trust.agg(
        F.count(F.lit(1)).alias("trusts"), F.count_if(F.col("m") > F.lit(over)).alias("trusts_above")
    )
    mean = capacity.agg(F.avg("ga_occupancy_rate").alias("mean_occupancy"))
    peak_rows = seasonal.where(F.col("region_name").isNotNull() & F.col("Region_Occupancy_Rate").isNotNull())
    best = F.min(F.struct((-F.col("Region_Occupancy_Rate")).alias("r"), F.col("date").alias("d"), F.col("region_name").alias("g")))
    peak = peak_rows.agg(best.alias("p")).select(
        (-F.col("p.r")).alias("peak_regional_rate"), F.col("p.g").alias("peak_region"), F.col("p.d").alias("peak_date")
    )
    stacked = mean.unionByName(trusts, allowMissingColumns=True).unionByName(peak, allowMissingColumns=True)
    one = stacked.agg(
        F.max("mean_occupancy").alias("mean_occupancy"),
        F.max("trusts").alias("trusts"),
        F.max("trusts_above").alias("trusts_above"),
        F.max("peak_regional_rate").alias("peak_regional_rate"),
        F.max("peak_region").alias("peak_region"),
        F.max("peak_date").alias("peak_date"),
    )
    return one.select(
        "mean_occupancy", "trusts", "trusts_above",
        F.try_divide(F.col("trusts_above").cast("double"), F.col("trusts")).alias("share_trusts_above"),
        "peak_regional_rate", "peak_region", "peak_date",
    )


def regional_risk_labels(seasonal: DataFrame, over: float = 0.92) -> DataFrame:
    """Per region: mean daily rate, days, days above ``over`` and a risk label."""
    df = (
        seasonal.where(F.col("region_name").isNotNull())
        .groupBy("region_name")
        .agg(
            F.avg("Region_Occupancy_Rate").alias("mean_rate"),
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("Region_Occupancy_Rate") > F.lit(over)).alias("days_above"),
        )
    )
    m = F.col("mean_rate")
    label = (
        F.when(m > 0.95, "Critical").when(m > 0.92, "High").when(m > 0.90, "Elevated").otherwise("Moderate")
    )
    return df.withColumn("risk_level", label)


def overload_alerts(seasonal: DataFrame, over: float = 0.95) -> DataFrame:
    """Region-days above ``over``, each with that day's least full region (ties to the smaller name)."""
    reg = seasonal.where(F.col("region_name").isNotNull())
    relief = (
        reg.where(F.col("Region_Occupancy_Rate").isNotNull())
        .groupBy("date")
        .agg(F.min(F.struct(F.col("Region_Occupancy_Rate").alias("r"), F.col("region_name").alias("g"))).alias("best"))
        .select("date", F.col("best.g").alias("relief_region"), F.col("best.r").alias("relief_rate"))
    )
    hot = reg.where(F.col("Region_Occupancy_Rate") > F.lit(over)).select("date", "region_name", "Region_Occupancy_Rate")
    return hot.join(relief, "date", "left").select(
        "date", "region_name", "Region_Occupancy_Rate", "relief_region", "relief_rate"
    )


def cold_snap_triggers(context: DataFrame, below: float = 5.0, lead: int = 5) -> DataFrame:
    """Action dates ``lead`` days before each regional run of rows colder than ``below``.

    Runs are found by the gaps-and-islands difference of two row numbers, over rows
    rather than calendar days.
    """
    series = context.where(F.col("region_name").isNotNull() & F.col("region_temp_mean").isNotNull()).select(
        "region_name", "date", "region_temp_mean"
    )
    cold = F.col("region_temp_mean") < F.lit(float(below))
    w_all = Window.partitionBy("region_name").orderBy("date")
    w_cold = Window.partitionBy("region_name", "is_cold").orderBy("date")
    marked = series.withColumn("is_cold", cold).withColumn(
        "island", F.row_number().over(w_all) - F.row_number().over(w_cold)
    )
    spells = (
        marked.where("is_cold")
        .groupBy("region_name", "island")
        .agg(
            F.min("date").alias("spell_start"),
            F.count(F.lit(1)).alias("spell_rows"),
            F.min("region_temp_mean").alias("min_temp"),
        )
    )
    return spells.select(
        "region_name", "spell_start", F.date_sub("spell_start", lead).alias("action_date"), "spell_rows", "min_temp"
    )


def season_weekday_pressure(capacity: DataFrame) -> DataFrame:
    """Mean rate and share of high-pressure trust-days by season and weekday (Monday = 0)."""
    return (
        capacity.groupBy(season("date").alias("season"), F.weekday("date").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("trust_days"),
            F.avg("ga_occupancy_rate").alias("mean_rate"),
            F.avg("is_high_pressure_event").alias("high_pressure_share"),
        )
    )


def year_over_year_pressure(seasonal: DataFrame) -> DataFrame:
    """Regional monthly mean rate against the same month one year earlier, in points."""
    monthly = (
        seasonal.where(F.col("region_name").isNotNull())
        .groupBy("region_name", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.avg("Region_Occupancy_Rate").alias("mean_rate"))
    )
    prev = monthly.select(
        "region_name", (F.col("year") + 1).alias("year"), "month", F.col("mean_rate").alias("prev_year_rate")
    )
    df = monthly.join(prev, ["region_name", "year", "month"], "left")
    return df.select(
        "region_name", "year", "month", "mean_rate", "prev_year_rate",
        ((F.col("mean_rate") - F.col("prev_year_rate")) * 100.0).alias("change_points"),
    )


def early_warning_accuracy(warnings: DataFrame, trend_view: DataFrame, factor: float = 1.2, days: int = 7) -> DataFrame:
    """Confusion counts of warnings against flu surges, with accuracy, precision and recall per region.

    A surge is flu patients above ``factor`` times the region's value ``days``
    calendar days earlier; the earlier value is found by an equi-join on the date.
    """
    w = warnings.where(F.col("region_name").isNotNull()).select(
        "date", "region_name", "Total_Flu_Patients", (F.col("Early_Warning_Signal") == SPIKE).alias("predicted")
    )
    earlier = trend_view.where(F.col("region_name").isNotNull()).select(
        F.date_add("date", days).alias("date"), "region_name", F.col("Total_Flu_Patients").alias("prev_flu")
    )
    ev = w.join(earlier, ["date", "region_name"]).where(
        F.col("Total_Flu_Patients").isNotNull() & F.col("prev_flu").isNotNull()
    )
    ev = ev.withColumn("surge", F.col("Total_Flu_Patients") > F.lit(float(factor)) * F.col("prev_flu"))
    p, s = F.col("predicted"), F.col("surge")
    agg = ev.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(p & s).alias("true_pos"),
        F.count_if(p & ~s).alias("false_pos"),
        F.count_if(~p & s).alias("false_neg"),
        F.count_if(~p & ~s).alias("true_neg"),
    )
    return agg.select(
        "region_name", "evaluated", "true_pos", "false_pos", "false_neg", "true_neg",
        ((F.col("true_pos") + F.col("true_neg")) / F.col("evaluated")).alias("accuracy"),
        F.try_divide(F.col("true_pos").cast("double"), F.col("true_pos") + F.col("false_pos")).alias("precision"),
        F.try_divide(F.col("true_pos").cast("double"), F.col("true_pos") + F.col("false_neg")).alias("recall"),
    )
