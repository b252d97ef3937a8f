"""Transfer and discharge plans, the winter forecast and the jobs that store landed changes, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from wardflow.operators import model, planning
from wardflow.plans import intake, queries

FACT = "date date, org_key long, service_key long, metric_name string, metric_value double"
DAYS = "date date, region_name string, org_key long, trust_code string, ga_beds_open double, ga_beds_occupied double"


def day(number):
    return dt.date(2025, 1, 1) + dt.timedelta(days=number)


def test_the_largest_excess_fills_the_largest_room_first(spark):
    rows = [(day(0), "R", 1, "A", 100.0, 98.0), (day(0), "R", 2, "B", 100.0, 100.0), (day(0), "R", 3, "C", 100.0, 82.0),
            (day(0), "R", 4, "D", 100.0, 81.0), (day(0), "R", 5, "E", 100.0, 90.0), (day(0), "S", 6, "F", 220.0, 215.0),
            (day(0), None, 7, "G", 100.0, 99.0), (day(1), "R", 1, "A", 100.0, 98.0), (day(1), "R", 3, "C", 0.0, 0.0)]
    plan = planning.trust_transfer_plan(spark.createDataFrame(rows, DAYS))
    got = {(r.date, r.from_org_key, r.to_org_key): r.patients for r in plan.collect()}
    # B sends 5: 4 to D and 1 to C; A sends 3: 2 to C, and 1 finds no room. 95 % of 220 is 209.
    assert got == {(day(0), 2, 4): 4, (day(0), 2, 3): 1, (day(0), 1, 3): 2, (day(0), 1, None): 1, (day(0), 6, None): 6, (day(1), 1, None): 3}


def test_discharges_follow_the_latest_full_report_before_the_snap(spark):
    fact = [(day(0), 1, 1, "beds_open", 220.0), (day(0), 1, 1, " Beds_Occupied", 200.0), (day(0), 1, 1, "long_stay_21plus", 30.0),
            (day(5), 1, 1, "beds_open", 220.0), (day(6), 1, 1, "beds_open", 220.0), (day(6), 1, 1, "beds_occupied", 1.0),
            (day(5), 2, 1, "beds_open", 100.0), (day(5), 2, 1, "beds_occupied", 50.0), (day(6), 3, 1, "beds_open", 9.0), (day(6), 3, 1, "beds_occupied", 9.0)]
    orgs = spark.createDataFrame([(1, "A", "R"), (2, "B", "R"), (3, "C", "R"), (4, "D", None)], "org_key long, trust_code string, region_name string")
    snaps = spark.createDataFrame([("R", day(10), day(5))], "region_name string, spell_start date, action_date date")
    got = planning.cold_snap_discharge_plan(snaps, spark.createDataFrame(fact, FACT), orgs).orderBy("org_key").collect()
    assert [(r.org_key, r.report_date, r.long_stay_patients, r.discharges_needed) for r in got] == [(1, day(0), 30.0, 13.0), (2, day(5), None, 0.0)]


def test_the_winter_forecast_beats_last_years_figures_and_its_range_holds(spark, sf001):
    rows = queries.winter_bed_forecast(spark, sf001).collect()
    figures = {(r.org_key, r.date): r.ga_beds_occupied for r in queries.trust_day_metrics_pivot(spark, sf001).collect()}
    known = [r for r in rows if r.actual is not None]
    before = [(r, figures.get((r.org_key, r.date - dt.timedelta(days=364)))) for r in known]
    before = [(r, last) for r, last in before if last is not None]
    assert len(rows) == 90 * len({r.org_key for r in rows}) and len(before) > 100
    assert all(0 <= r.low <= r.predicted_beds <= r.high for r in rows)
    assert sum(abs(r.predicted_beds - r.actual) for r, _ in before) < sum(abs(last - r.actual) for r, last in before)
    assert 0.65 < sum(r.low <= r.actual <= r.high for r in known) / len(known) < 0.95


def test_the_winter_forecast_knows_nothing_of_the_winter(spark):
    past = [(day(-n), "R", 1, "A", 100.0, 80.0 + n % 3) for n in range(1, 29)] + [(day(-n), "R", 2, "B", 100.0, 0.0) for n in range(1, 29)]
    few = [(day(-n), "R", 3, "C", 100.0, 80.0) for n in range(1, 28)]
    plain = planning.winter_bed_forecast(spark.createDataFrame(past + few, DAYS)).collect()
    later = planning.winter_bed_forecast(spark.createDataFrame(past + few + [(day(3), "R", 1, "A", 100.0, 5.0), (day(4), "R", 3, "C", 1.0, 1.0)], DAYS)).collect()
    assert len(plain) == 180 and {r.org_key for r in plain} == {1, 2}
    assert {(r.org_key, r.date, r.predicted_beds, r.low, r.high) for r in plain} == {(r.org_key, r.date, r.predicted_beds, r.low, r.high) for r in later}
    assert [r.actual for r in later if r.actual is not None] == [5.0]
    assert {(r.predicted_beds, r.low, r.high) for r in plain if r.org_key == 2} == {(0.0, 0.0, 0.0)}


def test_every_fact_row_is_either_clean_or_quarantined(spark, tmp_path):
    rows = [(day(0), 1, 1, "beds_open", 10.0), (day(0), 1, 1, "Beds_Occupied ", 11.0), (day(0), 1, 1, "beds_occupied", 10.0), (day(1), 1, 1, "beds_occupied", 99.0),
            (day(0), None, 9, "beds_occupied", -1.0), (day(0), None, 9, "beds_occupied", -1.0), (day(0), 7, None, "x", None), (day(0), 7, 1, "beds_open", 1.0),
            (day(0), 7, 1, "beds_occupied", 5.0)]
    fact, orgs = spark.createDataFrame(rows, FACT), spark.createDataFrame([(1,)], "org_key long")
    services = spark.createDataFrame([(1,)], "service_key long")
    clean, bad = intake.split_fact(spark, fact, orgs, services, str(tmp_path / "fact"))
    assert clean.columns == fact.columns and clean.count() == 3
    assert sorted(r.reasons for r in bad.collect()) == sorted(
        ["over_capacity", "org_key,service_key,negative_value", "org_key,service_key,negative_value", "org_key,service_key,missing_value", "org_key", "org_key"])
    clean, bad = intake.split_fact(spark, fact.limit(0), orgs, services, str(tmp_path / "none"))
    assert (clean.count(), bad.count()) == (0, 0)


def test_new_trusts_never_take_a_key_that_facts_use(spark):
    orgs = spark.createDataFrame([(1, "A", "Old", "R"), (2, "A", "Old", "R"), (3, "B", "B", "S")], "org_key long, trust_code string, trust_name string, region_name string")
    fact = spark.createDataFrame([(9,), (None,)], "org_key long")
    landed = [(None, "A", "Zero", "Z"), (day(0), "A", "First", "Q"), (day(1), "A", "New", None), (day(0), "D", "D", None), (None, "C", "C2", "T"), (None, "C", "C1", None)]
    extracted = spark.createDataFrame(landed, "snapshot_date date, trust_code string, trust_name string, region string")
    merged = model.merge_organisations(orgs, fact, extracted)
    expected = [(1, "A", "Old", "R"), (2, "A", "New", "R"), (3, "B", "B", "S"), (10, "C", "C1", "T"), (11, "D", "D", None)]
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, model.merge_organisations(merged, fact, extracted).collect())) == expected


def test_search_interest_is_chained_over_overlapping_weeks(spark, tmp_path):
    def fetch(number, values, keyword="Flu", part=()):
        return number, keyword, dt.datetime(2025, 1, number), [(day(n), v, n in part) for n, v in values]

    landed = [fetch(9, [(4, 50), (5, 100), (6, 30)], part=(6,)), fetch(8, [(20, 7)]), fetch(7, [(2, 10), (3, 20), (4, 100), (6, 9)], " flu "),
              fetch(6, [(1, 40), (2, 40), (3, 20), (2, 10), (0, None)]), fetch(5, [(1, 0)]), fetch(5, [(1, 0)]), (4, "flu", dt.datetime(2025, 1, 4), None)]
    got = intake.store_search_interest(spark, spark.createDataFrame(
        landed, "fetch_id long, keyword string, fetched_at timestamp_ntz, points array<struct<date date, value long, isPartial boolean>>"), str(tmp_path))
    # Response 8 shares no week with 9. Response 7 is halved (50 against 100); 6 equals 7 where both are known.
    assert {(r.date, r.fetch_id): r.search_interest for r in got.collect()} == pytest.approx({
        (day(4), 9): 50, (day(5), 9): 100, (day(6), 9): 30, (day(2), 7): 5, (day(3), 7): 10, (day(1), 6): 20})
    assert [r.fetch_id for r in spark.read.parquet(str(tmp_path / "unlinked")).collect()] == [8]
