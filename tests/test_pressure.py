"""Reporting gaps, service pressure, infection burden and the two kinds of lag, on small made-up facts."""

from __future__ import annotations

import datetime as dt

from wardflow.operators import analytics, quality

FACT = "date date, org_key long, metric_name string, metric_value double"
ORGS = "org_key long, trust_code string, region_name string"


def day(number):
    return dt.date(2025, 1, 1) + dt.timedelta(days=number)


def test_gaps_count_calendar_dates_from_the_first_to_the_last(spark):
    # The calendar is days 0, 1, 2, 5, 6, 7: nobody reported on days 3 and 4.
    fact = [(day(n), 9, "x", None) for n in (0, 1, 2, 5, 6, 7)] + [
        (day(1), 1, "x", 1.0), (day(1), 1, "x", 1.0), (day(6), 2, "y", 0.0), (day(2), 3, "x", 5.0), (day(0), None, "x", 5.0)]
    orgs = [(1, "T1", None), (2, "T1", None), (3, "T2", "R"), (9, "T3", None)]
    gaps = quality.trust_reporting_gaps(spark.createDataFrame(fact, FACT), spark.createDataFrame(orgs, ORGS))
    assert sorted(map(tuple, gaps.collect()), key=str) == [
        ("T1", 2, 4, 2 / 6, 2, day(6)), ("T2", 1, 5, 1 / 6, 3, day(2)), ("T3", 0, 6, 0.0, 6, None)]
    none = quality.trust_reporting_gaps(spark.createDataFrame([], FACT), spark.createDataFrame(orgs[:1], ORGS))
    assert list(map(tuple, none.collect())) == [("T1", 0, 0, None, 0, None)]


def test_rates_of_a_service_pool_the_keys_of_a_trust(spark):
    fact = [(day(0), 1, "beds_open", 100.0), (day(0), 1, " Beds_Occupied", 80.0), (day(0), 1, "beds_occupied", 90.0),
            (day(1), 2, "beds_open", 10.0), (day(1), 2, "beds_occupied", 9.0), (day(2), 1, "beds_open", 0.0), (day(2), 1, "beds_occupied", 5.0),
            (day(3), 1, "beds_open", 10.0), (day(3), 1, "beds_occupied", 5.0), (day(0), 1, "cc_paed_beds_open", 4.0),
            (day(0), 1, "cc_paed_beds_occupied", 2.0), (day(0), 7, "beds_open", 1.0), (day(0), None, "beds_open", 1.0)]
    services = spark.createDataFrame([(1, "G&A")], "service_key long, service_category string")
    orgs = spark.createDataFrame([(1, "T1", None), (2, "T1", None)], ORGS)
    got = analytics.trust_service_pressure(spark.createDataFrame(fact, FACT), orgs, services).orderBy("service_key").collect()
    assert list(map(tuple, got)) == [("T1", 1, "G&A", 3, (0.9 + 0.9 + 0.5) / 3, 2, 0.9, day(0)), ("T1", 6, None, 1, 0.5, 0, 0.5, day(0))]


def test_trusts_silent_on_an_infection_do_not_dilute_its_share(spark):
    fact = [(day(0), 1, "beds_open", 100.0), (day(0), 1, "flu_beds_occupied", 10.0), (day(0), 2, "beds_open", 900.0),
            (day(0), 2, "rsv_beds_occupied", 9.0), (day(0), 3, "beds_open", 0.0), (day(0), 3, "flu_beds_occupied", 50.0)]
    orgs = spark.createDataFrame([(1, "T1", "R"), (2, "T2", "R"), (3, "T3", "R")], ORGS)
    got = analytics.infection_bed_burden(spark.createDataFrame(fact, FACT), orgs).orderBy("metric_name").collect()
    assert [(r.metric_name, r.trust_days, r.infection_beds, r.beds_open, r.share) for r in got] == [
        ("flu_beds_occupied", 1, 10.0, 100.0, 0.1), ("rsv_beds_occupied", 1, 9.0, 900.0, 0.01)]


def test_a_reporting_gap_shifts_row_lags_but_not_calendar_lags(spark):
    # Signals rise on day 10; the region skips days 12 to 14.
    rows = [(day(n), "R", 10 if n < 10 else 20) for n in range(25) if n not in (12, 13, 14)]
    view = spark.createDataFrame(rows, "date date, region_name string, Trend_Cold_Flu long")
    got = {r.date: r for r in analytics.lagged_rows_vs_calendar(view).collect()}
    assert len(got) == len(rows)
    whole, after = got[day(11)], got[day(18)]
    assert (whole.trend_7_rows, whole.trend_7_days, whole.days_spanned, whole.warning_rows, whole.is_shifted) == (10, 10, 7, None, False)
    # Seven rows before day 18 is day 8, seven days before it is day 11.
    assert (after.trend_7_rows, after.trend_7_days, after.days_spanned) == (10, 20, 10)
    assert (after.warning_rows, after.warning_days, after.is_shifted) == (False, True, True)
