"""Ready-made jobs: each takes a session and the folder of tables and returns a DataFrame.

The jobs compose the operators into one lazy plan per query; Catalyst prunes the
columns each scan reads and pushes filters into the Parquet readers. Nothing is
collected: callers decide whether to show, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import analytics, enrich, insights, model, planning, quality, risk, views
from wardflow.plans import forecasts, intake
from wardflow.sources import  workbooks
from wardflow.sources.tables import Tables, ensure_checkpoint_dir, fresh_dir


class CapacityStack:
    """The trust-day pivot and its regional context for one folder of tables, built once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        t = Tables(spark, base_dir)
        self.t = t
        self.trust_days = views.trust_day_metrics(t.daily_pressure, t.organisations)
        self.sources = enrich.ContextSources(t.region_cities, t.weather_daily, t.search_trends)

    @property
    def context(self) -> DataFrame:
        """Regional context for every (date, region) that the trust-days cover."""
        return views.context_for(self.trust_days, self.sources)

    def capacity(self) -> DataFrame:
        return views.hospital_capacity_view(self.trust_days, self.sources)

    def seasonal(self) -> DataFrame:
        return views.seasonal_pressure_view(self.trust_days, self.sources)

    def trend_view(self) -> DataFrame:
        return views.trend_correlation_view(self.trust_days, self.sources)


# ---------------------------------------------------------------------------
# Star schema, pivots and enrichment
# ---------------------------------------------------------------------------


def trust_day_metrics_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.trust_day_metrics(t.daily_pressure, t.organisations)


def weekly_trends_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.weekly_trends_pivot(Tables(spark, base_dir).search_trends)


def trends_weekly_to_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich.trends_weekly_to_daily(enrich.fact_calendar(t.daily_pressure), enrich.weekly_trends_pivot(t.search_trends))


def daily_keyword_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich.daily_keyword_signals(enrich.fact_calendar(t.daily_pressure), t.search_trends)


def regional_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return CapacityStack(spark, base_dir).context


def master_linked_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich.master_linked_facts(t.daily_pressure, t.organisations, t.region_cities, t.weather_daily, t.search_trends)


def dim_date_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.dim_date(Tables(spark, base_dir).daily_pressure)


def fact_ga_beds_build(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return model.fact_ga_beds(t.daily_pressure, t.organisations)


def fact_cc_adult_build(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return model.fact_cc_adult(t.daily_pressure, t.organisations)


def fact_flu_beds_build(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return model.fact_flu_beds(t.daily_pressure, t.organisations)


# ---------------------------------------------------------------------------
# Views
# ---------------------------------------------------------------------------


def hospital_capacity_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return CapacityStack(spark, base_dir).capacity()


def dashboard_capacity_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.dashboard_capacity_view(CapacityStack(spark, base_dir).capacity())


def feature_table_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.feature_table(CapacityStack(spark, base_dir).capacity())


def seasonal_pressure_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return CapacityStack(spark, base_dir).seasonal()


def trend_correlation_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return CapacityStack(spark, base_dir).trend_view()


def system_daily_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    s = CapacityStack(spark, base_dir)
    return views.system_daily_overview(s.trust_days, s.sources)


def calendar_7day_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.calendar_7day_occupancy(trust_day_metrics_pivot(spark, base_dir))


def impute_regional_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.impute_regional_mean(trust_day_metrics_pivot(spark, base_dir))


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------


def weekly_region_pressure_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.weekly_region_pressure_ranking(CapacityStack(spark, base_dir).seasonal())


def week_over_week_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.week_over_week(CapacityStack(spark, base_dir).seasonal())


def weekly_rate_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.weekly_rate_change(week_over_week_occupancy(spark, base_dir))


def trust_vs_regional_average(spark: SparkSession, base_dir: str) -> DataFrame:
    s = CapacityStack(spark, base_dir)
    return analytics.trust_vs_regional_average(s.capacity(), s.seasonal())


def search_early_warning(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.search_early_warning(CapacityStack(spark, base_dir).trend_view())


def lagged_rows_vs_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.lagged_rows_vs_calendar(CapacityStack(spark, base_dir).trend_view())


def trust_service_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return analytics.trust_service_pressure(t.daily_pressure, t.organisations, t.services)


def infection_bed_burden(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return analytics.infection_bed_burden(t.daily_pressure, t.organisations)


def temperature_band_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.temperature_band_impact(CapacityStack(spark, base_dir).trend_view())


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    s = CapacityStack(spark, base_dir)
    return analytics.headline_kpis(s.capacity(), s.seasonal())


def regional_risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.regional_risk_labels(CapacityStack(spark, base_dir).seasonal())


def overload_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.overload_alerts(CapacityStack(spark, base_dir).seasonal())


def cold_snap_triggers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cold_snap_triggers(CapacityStack(spark, base_dir).context)


def cold_snap_discharge_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return planning.cold_snap_discharge_plan(cold_snap_triggers(spark, base_dir), t.daily_pressure, t.organisations)


def trust_transfer_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.trust_transfer_plan(trust_day_metrics_pivot(spark, base_dir))


def winter_bed_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return planning.winter_bed_forecast(trust_day_metrics_pivot(spark, base_dir).checkpoint())


def season_weekday_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.season_weekday_pressure(CapacityStack(spark, base_dir).capacity())


def year_over_year_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.year_over_year_pressure(CapacityStack(spark, base_dir).seasonal())


def early_warning_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    tv = CapacityStack(spark, base_dir).trend_view()
    return analytics.early_warning_accuracy(analytics.search_early_warning(tv), tv)


def temperature_cc_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.temperature_cc_lag_correlation(CapacityStack(spark, base_dir).trend_view())


def search_flu_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.search_flu_lag_correlation(CapacityStack(spark, base_dir).trend_view())


def smoothed_daily_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.smoothed_daily_signals(trends_weekly_to_daily(spark, base_dir))


def _region_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region-day view, stored once for a fit and the forecasts made from it: one row per region and date."""
    ensure_checkpoint_dir(spark)
    return CapacityStack(spark, base_dir).seasonal().checkpoint()


def occupancy_forecast_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    days = _region_days(spark, base_dir)
    fitted = forecasts.store_coefficients(days, fresh_dir(spark, "forecast"), insights.FORECAST_SPLIT)
    return insights.occupancy_forecast_alerts(days, coefficients=fitted)


def forecast_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    days = _region_days(spark, base_dir)
    fitted = forecasts.store_coefficients(days, fresh_dir(spark, "forecast"), insights.FORECAST_SPLIT)
    return insights.forecast_error_report(days, coefficients=fitted)


def next_week_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    days, store = _region_days(spark, base_dir), fresh_dir(spark, "forecast")
    forecasts.store_coefficients(days, store)
    return forecasts.forecast_from_store(spark, days, store)


def high_pressure_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    days = risk.labelled_days(CapacityStack(spark, base_dir).capacity()).checkpoint()
    return risk.risk_scores(days, forecasts.store_risk_model(days, fresh_dir(spark, "risk")))


def approx_trusts_reporting(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approx_trusts_reporting(Tables(spark, base_dir).daily_pressure)


def approx_metric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approx_metric_quartiles(Tables(spark, base_dir).daily_pressure)


# ---------------------------------------------------------------------------
# Workbooks and landed payloads
# ---------------------------------------------------------------------------


def sitrep_workbook_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.sitrep_workbook_extract(Tables(spark, base_dir).sheet_cells)


def sitrep_rejected_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.sitrep_rejected_values(Tables(spark, base_dir).sheet_cells)


def sheet_extraction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.sheet_report(Tables(spark, base_dir).sheet_cells)


def national_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.national_total_reconciliation(Tables(spark, base_dir).sheet_cells)


def published_figure_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = Tables(spark, base_dir).sheet_cells
    return workbooks.published_figure_revisions(workbooks.sitrep_workbook_extract(cells), cells.count())


def workbook_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return workbooks.workbook_duplicates(Tables(spark, base_dir).sheet_cells)


def extraction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.extraction_summary(sitrep_workbook_extract(spark, base_dir))


def _extracted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extraction, stored once for all tables that are built from it."""
    ensure_checkpoint_dir(spark)
    return workbooks.extract_cells(Tables(spark, base_dir).sheet_cells).checkpoint()


def dim_organisation_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.dim_organisation(_extracted(spark, base_dir))


def dim_service_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.dim_service(_extracted(spark, base_dir))


def star_schema_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _extracted(spark, base_dir)
    return model.long_fact_from_extract(ex, model.dim_organisation(ex), model.dim_service(ex))


def pressure_fact_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.daily_pressure.count() + t.sheet_cells.count()
    return model.merge_pressure_fact(t.daily_pressure, workbooks.sitrep_workbook_extract(t.sheet_cells), t.organisations, rows)


def search_interest_rescaled(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.store_search_interest(spark, Tables(spark, base_dir).trend_payloads, fresh_dir(spark, "search-interest"))


def organisation_dimension_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    extracted = workbooks.sitrep_workbook_extract(t.sheet_cells)
    return intake.store_organisations(spark, t.organisations, t.daily_pressure, extracted, fresh_dir(spark, "organisations"))


# ---------------------------------------------------------------------------
# Sinks and round trips
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Profiling and quality checks
# ---------------------------------------------------------------------------


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    names = ["daily_pressure", "organisations", "services", "region_cities", "city_regions", "weather_daily", "search_trends"]
    return quality.column_profile({n: getattr(t, n) for n in names})


def date_column_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.date_column_audit(
        {"daily_pressure": t.daily_pressure, "weather_daily": t.weather_daily, "search_trends": t.search_trends},
        t.sheet_cells,
    )


def fact_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.fact_summary(t.daily_pressure, model.wide_facts(t.daily_pressure, t.organisations), {"fact_ga_beds": 4, "fact_flu_beds": 2, "fact_cc_adult": 2})


def external_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.external_summary(t.weather_daily, t.search_trends)


def date_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.date_alignment({"capacity": t.daily_pressure, "weather": t.weather_daily, "search": t.search_trends})


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.value_counts({"city": t.weather_daily, "keyword": t.search_trends})


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.distinct_values({
        "metric_name": (t.daily_pressure, "metric_name"),
        "region_name": (t.organisations, "region_name"),
        "city": (t.weather_daily, "city"),
    })


def orphan_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    f, o, s = t.daily_pressure, t.organisations, t.services
    ensure_checkpoint_dir(spark)
    dd = enrich.fact_calendar(f).checkpoint()
    w = model.wide_facts(t.daily_pressure, t.organisations)
    checks = [
        ("daily_pressure", "org_key -> organisations", f, "org_key", o),
        ("daily_pressure", "service_key -> services", f, "service_key", s),
        ("daily_pressure", "date -> dim_date", f, "date", dd),
    ]
    for name in ("fact_ga_beds", "fact_flu_beds", "fact_cc_adult"):
        checks.append((name, "org_key", w[name], "org_key", o))
        checks.append((name, "date", w[name], "date", dd))
    return quality.orphan_counts(checks)


def null_negative_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    w = model.wide_facts(t.daily_pressure, t.organisations)
    return quality.null_negative_audit(t.daily_pressure, {
        "fact_ga_beds": (w["fact_ga_beds"], ["beds_open", "beds_occupied"]),
        "fact_flu_beds": (w["fact_flu_beds"], ["flu_beds_occupied", "flu_cc_beds_occupied"]),
        "fact_cc_adult": (w["fact_cc_adult"], ["cc_adult_beds_open", "cc_adult_beds_occupied"]),
    })


def fact_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return intake.split_fact(spark, t.daily_pressure, t.organisations, t.services, fresh_dir(spark, "fact"))[1]


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.key_uniqueness({
        "organisations": (t.organisations, "trust_code"), "services": (t.services, "service_category")
    })


def capacity_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    w = model.wide_facts(t.daily_pressure, t.organisations)
    return quality.capacity_consistency({
        "fact_ga_beds": (w["fact_ga_beds"], "beds_open", "beds_occupied"),
        "fact_cc_adult": (w["fact_cc_adult"], "cc_adult_beds_open", "cc_adult_beds_occupied"),
    })


def one_to_one_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.one_to_one_violations(Tables(spark, base_dir).organisations)


def nulls_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.nulls_by_region(Tables(spark, base_dir).daily_pressure)


def nulls_by_date(spark: SparkSession, base_dir: str, over: int = 50) -> DataFrame:
    return quality.nulls_by_date(Tables(spark, base_dir).daily_pressure, over)


def trust_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.trust_reporting_gaps(t.daily_pressure, t.organisations)


def mapping_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.mapping_completeness(t.organisations, t.region_cities)


def weather_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.weather_coverage(t.organisations, t.region_cities, t.city_regions)


def weather_records_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.weather_records_by_region(t.weather_daily, t.city_regions)


def trusts_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.trusts_per_region(Tables(spark, base_dir).organisations)


def latest_rows_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.latest_rows_preview(
        {"daily_pressure": t.daily_pressure, "weather_daily": t.weather_daily, "search_trends": t.search_trends}, n
    )
