"""Physical plan properties: pruned scans, equi-joins for range joins, no Python in the views."""

from __future__ import annotations

import contextlib
import io
import re

from wardflow.operators import model
from wardflow.plans import queries
from wardflow.sources import tables, workbooks


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


def test_weekly_to_daily_has_no_nested_loop(spark, sf001):
    for q in (queries.trends_weekly_to_daily, queries.daily_keyword_signals, queries.regional_context):
        text = plan(q(spark, sf001))
        assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    text = plan(queries.trust_day_metrics_pivot(spark, sf001))
    scan = [line for line in text.splitlines() if "daily_pressure" in line and "ReadSchema" in line]
    assert scan
    assert "trust_code" not in scan[0].split("ReadSchema")[1]
    assert "region_name" not in scan[0].split("ReadSchema")[1]


def test_region_day_views_skip_the_trust_window(spark, sf001):
    text = plan(queries.seasonal_pressure_view(spark, sf001))
    assert "Window" not in text


def test_sheet_filter_reaches_the_scan(spark, sf001):
    text = plan(queries.sitrep_workbook_extract(spark, sf001))
    assert "PushedFilters" in text and "In(sheet" in text


def test_reports_not_using_rolling_columns_skip_the_window(spark, sf001):
    for q in (queries.headline_kpis, queries.season_weekday_pressure, queries.trust_vs_regional_average,
              queries.system_daily_overview):
        assert "Window" not in plan(q(spark, sf001)), q.__name__
    assert "Window" in plan(queries.hospital_capacity_view(spark, sf001))


def test_audits_and_joins_read_the_fact_as_few_times_as_possible(spark, sf001):
    """What a plan reads after the shared aggregation of the wide facts was stored."""
    for q in (queries.fact_summary, queries.null_negative_audit, queries.orphan_key_counts, queries.master_linked_facts):
        assert plan(q(spark, sf001)).count("daily_pressure.parquet") == 1, q.__name__
    for q in (queries.capacity_consistency, queries.occupancy_forecast_alerts, queries.next_week_forecast):
        assert "daily_pressure.parquet" not in plan(q(spark, sf001)), q.__name__


def test_large_tables_are_dealt_to_tasks_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_AT_ONCE", 10)
    figures = spark.range(200).selectExpr("date'2025-01-01' snapshot_date", "date'2024-12-01' date", "concat('T', id) trust_code", "'Flu_Open' metric", "1.0D value")
    assert ", 20), REPARTITION_BY_NUM" in plan(workbooks.published_figure_revisions(figures, 200))
    fact = spark.range(1).selectExpr("date'2024-12-01' date", "1L date_key", "1L org_key", "1L service_key", "'T1' trust_code", "'r' region_name", "'flu_open' metric_name", "1.0D metric_value")
    orgs = spark.range(1).selectExpr("1L org_key", "'T1' trust_code", "'r' region_name")
    assert ", 20), REPARTITION_BY_NUM" in plan(model.merge_pressure_fact(fact, figures, orgs, 200))


def test_both_sides_of_a_join_of_cells_are_dealt_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_AT_ONCE", 2000)
    text = plan(queries.sitrep_workbook_extract(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(file#\d+, sheet#\d+, row_idx#\d+, \d+\), REPARTITION_BY_NUM", text)) == 2


def test_large_tables_are_dealt_without_gathering_rows_in_memory(spark):
    dealt = plan(tables.dealt_by(spark.range(1), 400_000_000, "id"))
    assert f", {tables.DIRECT_PARTITIONS}), REPARTITION_BY_NUM" in dealt
    assert ", 400), REPARTITION_BY_NUM" in plan(tables.dealt_by(spark.range(1), 1_000_000_000, "id"))


def test_trust_names_are_compared_without_the_figures(spark):
    figures = spark.range(20).selectExpr("date'2025-01-01' snapshot_date", "'T1' trust_code", "'One' trust_name", "'r' region")
    assert "Range" not in plan(model.dim_organisation(figures)) and model._names(figures).count() == 1
