"""Enrichment: search signals by week and day, regional weather context, master join.

Weekly search interest is spread over days by exploding each week into its seven
dates and equi-joining, instead of a range join that Spark would plan as a nested
loop. Weather is reduced to one row per (city, date) before it meets the facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import KEYWORD_COLUMNS, norm_key


def weekly_trends_pivot(trends: DataFrame, keywords: dict[str, str] = KEYWORD_COLUMNS) -> DataFrame:
    """One row per week start with the maximum volume of each tracked keyword.

    Keywords compare trimmed and case-insensitively; repeated rows resolve to the
    maximum. A conditional ``max`` keeps this a single aggregation.
    """
    k = norm_key("keyword")
    aggs = [F.max(F.when(k == kw.lower(), F.col("search_volume"))).alias(name) for name, kw in keywords.items()]
    return trends.groupBy(F.col("date").alias("week_start_date")).agg(*aggs)


def fact_calendar(fact: DataFrame) -> DataFrame:
    """Distinct observed dates of the long fact."""
    return fact.select("date").distinct()


def _week_days(weekly: DataFrame, start_col: str, days: int = 7) -> DataFrame:
    """Each weekly row repeated on each of its ``days`` dates, as column ``date``."""
    return weekly.withColumn(
        "date", F.explode(F.sequence(F.col(start_col), F.date_add(F.col(start_col), days - 1)))
    )


def trends_weekly_to_daily(calendar: DataFrame, weekly: DataFrame, days: int = 7) -> DataFrame:
    """One row per (calendar date, covering week): ``week_start <= date < week_start + days``.

    Uncovered dates drop out; a date covered by two weeks gives two rows.
    """
    spread = _week_days(weekly, "week_start_date", days)
    cols = ["date", "week_start_date"] + [c for c in weekly.columns if c != "week_start_date"]
    return spread.join(calendar, "date").select(*cols)


def keyword_signals_by_date(trends: DataFrame, signals: dict[str, str] | None = None, days: int = 7) -> DataFrame:
    """Per date: the maximum volume of each keyword over the weeks covering that date."""
    if signals is None:
        signals = {"trend_ae_wait": KEYWORD_COLUMNS["trend_ae_wait"], "trend_cold_flu": KEYWORD_COLUMNS["trend_cold_flu"]}
    wanted = [kw.lower() for kw in signals.values()]
    k = norm_key("keyword")
    rows = trends.where(k.isin(wanted)).select("date", k.alias("kw"), "search_volume")
    spread = rows.withColumn("day", F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))))
    aggs = [F.max(F.when(F.col("kw") == kw.lower(), F.col("search_volume"))).alias(name) for name, kw in signals.items()]
    return spread.groupBy(F.col("day").alias("date")).agg(*aggs)


def daily_keyword_signals(calendar: DataFrame, trends: DataFrame) -> DataFrame:
    """A&E-wait and cold-and-flu signals on every calendar date, NULL where no week covers it."""
    sig = keyword_signals_by_date(trends)
    return calendar.join(sig, "date", "left").select("date", "trend_ae_wait", "trend_cold_flu")


def weather_by_city_day(weather: DataFrame) -> DataFrame:
    """Mean temperature and rain per (city, date); repeated rows each count."""
    return weather.groupBy("city", "date").agg(
        F.avg("temp_mean").alias("region_temp_mean"),
        F.avg("rain_sum").alias("region_rain_sum"),
    )


@dataclass(frozen=True)
class ContextSources:
    """The inputs of regional context: region-to-city map, daily weather, weekly search interest.

    All three are calendar-sized (cities x days, keywords x weeks), independent of
    the number of trusts or fact rows, so joining them to trust-days lets the
    optimizer broadcast them after checking their size.
    """

    region_cities: DataFrame
    weather: DataFrame
    trends: DataFrame


def attach_context(df: DataFrame, src: ContextSources, signals_without_region: bool = False) -> DataFrame:
    """Adds region_temp_mean, region_rain_sum, trend_ae_wait and trend_cold_flu by (date, region_name).

    The region's proxy city gives the weather (mean over that city-day's rows), the
    date gives the search signals. A NULL region gets NULL weather; its signals are
    kept only with ``signals_without_region``.
    """
    with_city = df.join(src.region_cities.select("region_name", "city"), "region_name", "left")
    wx = with_city.join(weather_by_city_day(src.weather), ["city", "date"], "left").drop("city")
    out = wx.join(keyword_signals_by_date(src.trends), "date", "left")
    if not signals_without_region:
        has_region = F.col("region_name").isNotNull()
        out = out.withColumn("trend_ae_wait", F.when(has_region, F.col("trend_ae_wait"))).withColumn(
            "trend_cold_flu", F.when(has_region, F.col("trend_cold_flu"))
        )
    return out


def regional_context(region_days: DataFrame, src: ContextSources) -> DataFrame:
    """Per (date, region): the proxy city's mean temperature and rain and the two search signals.

    ``region_days`` holds the (date, region_name) pairs to describe. A NULL region
    keeps its row, with NULL weather and the date's search signals.
    """
    rd = region_days.select("date", "region_name").distinct()
    return attach_context(rd, src, signals_without_region=True).select(
        "date", "region_name", "region_temp_mean", "region_rain_sum", "trend_ae_wait", "trend_cold_flu"
    )


def master_linked_facts(
    fact: DataFrame, orgs: DataFrame, region_cities: DataFrame, weather: DataFrame, trends: DataFrame
) -> DataFrame:
    """Every long-fact row with its trust, region, proxy-city weather and daily search signals.

    All joins are left joins on small dimension-sized inputs, so the fact is never
    shuffled when the optimizer broadcasts them. Repeated weather rows and dates
    covered by two weeks multiply rows, as a relational left join does.
    """
    o = orgs.select("org_key", "trust_code", "trust_name", "region_name")
    f = fact.select("date", "org_key", "metric_name", "metric_value")
    linked = f.join(o, "org_key", "left").join(region_cities.select("region_name", "city"), "region_name", "left")
    wx = weather.select("city", "date", "temp_mean", "rain_sum", "wind_speed_max")
    linked = linked.join(wx, ["city", "date"], "left")
    daily = _week_days(weekly_trends_pivot(trends), "week_start_date").select(
        "date", "trend_ae_wait", "trend_cold_flu", "trend_fever"
    )
    linked = linked.join(daily, "date", "left")
    return linked.select(
        "date", "trust_code", "trust_name", "region_name", "metric_name", "metric_value",
        "temp_mean", "rain_sum", "wind_speed_max", "trend_ae_wait", "trend_cold_flu", "trend_fever",
    )
