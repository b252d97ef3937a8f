"""Plans that capacity teams act on: patient transfers, discharges ahead of cold weather, beds for the winter.

Transfers and discharges match ordered series by one window over their union instead of joining every pair of rows,
so the work stays in proportion to the trust-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.views import pivot_measures

SAFE_PERCENT = 85
CROWDED_PERCENT = 95
# 52 weeks: the same weekday a year before.
YEAR_DAYS = 364


def share_of_beds(beds: str, percent: int) -> Column:
    """``percent`` of the beds, rounded down to whole beds; multiplied first, so that 85 % of 220 is 187."""
    return F.floor(F.col(beds) * percent / 100).cast("double")


def trust_transfer_plan(trust_days: DataFrame) -> DataFrame:
    """Per date and region, the patients that each trust above 95 % sends to trusts below 85 %.

    The largest excess goes first and fills the largest room first; equal ones go by org_key. Patients
    without room in their region are one row per sender, without a receiver.

    Excess and room are laid end to end, each on its own line. Where either line passes to its next trust
    a new transfer begins, and it lasts until the next such point.
    """
    days = trust_days.where("region_name is not null and ga_beds_open > 0 and ga_beds_occupied >= 0").select(
        "date", "region_name", F.struct("org_key", "trust_code").alias("trust"),
        (F.col("ga_beds_occupied") - share_of_beds("ga_beds_open", CROWDED_PERCENT)).alias("excess"),
        (share_of_beds("ga_beds_open", SAFE_PERCENT) - F.col("ga_beds_occupied")).alias("room"))
    sides = days.select(
        "date", "region_name", "trust", (F.col("excess") > 0).alias("sends"), F.greatest("excess", "room").alias("patients"),
    ).where("patients > 0")
    day = ["date", "region_name"]
    filled = Window.partitionBy(*day, "sends").orderBy(F.desc("patients"), "trust")
    placed = sides.withColumn("until", F.sum("patients").over(filled.rowsBetween(Window.unboundedPreceding, 0)))
    # Behind the last trust of either side comes an end mark, a change to no trust.
    ends = placed.groupBy(*day, "sends").agg(F.max("until").alias("at")).withColumn("trust", F.lit(None).cast(placed.schema["trust"].dataType))
    starts = placed.select(*day, "sends", (F.col("until") - F.col("patients")).alias("at"), "trust")
    order = Window.partitionBy(*day).orderBy("at", "sends")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def current(sends: bool) -> Column:
        return F.last(F.when(F.col("sends") == sends, F.struct("trust")), ignorenulls=True).over(so_far)["trust"]

    spans = starts.unionByName(ends).select(
        *day, current(True).alias("sender"), current(False).alias("receiver"), (F.lead("at").over(order) - F.col("at")).alias("patients"))
    return spans.where("sender is not null and patients > 0").select(
        *day, F.col("sender.org_key").alias("from_org_key"), F.col("sender.trust_code").alias("from_trust_code"),
        F.col("receiver.org_key").alias("to_org_key"), F.col("receiver.trust_code").alias("to_trust_code"), "patients")


def cold_snap_discharge_plan(snaps: DataFrame, fact: DataFrame, orgs: DataFrame) -> DataFrame:
    """For each cold snap and trust of its region, the discharges that bring the trust down to 85 %.

    A trust's figures are those of its latest day with open and occupied beds up to the action date. Trusts
    that need no discharge stay listed; those without such a day are left out.
    """
    days = pivot_measures(fact, {
        "beds_open": "beds_open", "beds_occupied": "beds_occupied", "long_stay_patients": "long_stay_21plus",
    }).where("beds_open > 0 and beds_occupied is not null")
    reports = days.select(
        "org_key", "date", F.struct(F.col("date").alias("report_date"), "beds_open", "beds_occupied", "long_stay_patients").alias("report"))
    asked = snaps.join(orgs, "region_name").select(
        "org_key", F.col("action_date").alias("date"), F.struct("region_name", "spell_start", "action_date", "trust_code").alias("snap"))
    so_far = (Window.partitionBy("org_key").orderBy("date", F.col("snap").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    found = (reports.unionByName(asked, allowMissingColumns=True)
             .withColumn("report", F.last("report", ignorenulls=True).over(so_far))
             .where("snap is not null and report is not null"))
    needed = F.greatest(F.col("beds_occupied") - share_of_beds("beds_open", SAFE_PERCENT), F.lit(0.0))
    return found.select("org_key", "snap.*", "report.*").select(
        "region_name", "spell_start", "action_date", "org_key", "trust_code", "report_date", "beds_open", "beds_occupied",
        "long_stay_patients", needed.alias("discharges_needed"))


def winter_bed_forecast(trust_days: DataFrame, split: str = "2025-01-01", last_day: str = "2025-03-31", fewest: int = 28) -> DataFrame:
    """Occupied general beds of every trust for each date from ``split`` to ``last_day``, with a range.

    A trust's usual number of beds is the median of its figures before ``split``. The season moves it as the typical
    trust moved within a week of the same day a year before; without figures from then it stays as it is. The range
    runs from the first to the ninth decile of the trust's own past departures from this pattern, so that
    about four of five days fall into it. Trusts with fewer than ``fewest`` past figures get no forecast.
    """
    figures = trust_days.where("ga_beds_occupied is not null").select("org_key", "trust_code", "date", F.col("ga_beds_occupied").alias("beds"))
    past = figures.where(F.col("date") < F.lit(split).cast("date"))
    usual = past.groupBy("org_key", "trust_code").agg(
        F.greatest(F.median("beds"), F.lit(0.0)).alias("usual"), F.count("*").alias("days")).where(F.col("days") >= fewest)
    ratios = past.join(usual.select("org_key", "usual"), "org_key").select("org_key", "date", F.try_divide("beds", "usual").alias("ratio"))
    typical = ratios.groupBy("date").agg(F.median("ratio").alias("typical"))
    week = F.explode(F.sequence(F.date_sub("date", 7), F.date_add("date", 7)))
    season = typical.select(week.alias("date"), "typical").groupBy("date").agg(F.avg("typical").alias("season"))
    departures = ratios.join(season, "date").groupBy("org_key").agg(
        F.percentile(F.try_divide("ratio", "season"), F.array(F.lit(0.1), F.lit(0.9))).alias("deciles"))
    dates = F.explode(F.sequence(F.lit(split).cast("date"), F.lit(last_day).cast("date")))
    ahead = season.select(F.date_add("date", YEAR_DAYS).alias("date"), "season")
    expected = F.greatest(F.col("usual") * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    planned = (usual.join(departures, "org_key", "left").withColumn("date", dates).join(ahead, "date", "left")
               .withColumn("predicted_beds", expected))
    actual = figures.select("org_key", "date", F.col("beds").alias("actual"))
    low, high = F.coalesce(F.col("deciles")[0], F.lit(1.0)), F.coalesce(F.col("deciles")[1], F.lit(1.0))
    return planned.join(actual, ["org_key", "date"], "left").select(
        "org_key", "trust_code", "date", "predicted_beds",
        (F.col("predicted_beds") * F.greatest(F.least(low, F.lit(1.0)), F.lit(0.0))).alias("low"),
        (F.col("predicted_beds") * F.greatest(high, F.lit(1.0))).alias("high"), "actual")
