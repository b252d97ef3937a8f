"""Stored models: coefficients that score without a new fit, and pressure risks that beat a constant."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.operators import risk
from wardflow.plans import forecasts, queries

SEASONAL = "region_name string, date date, Region_Occupancy_Rate double, Region_Avg_Temp_C double, Region_AE_Wait_Trend long"


def made_up_region(days=60, skip=()):
    """Rates a week ahead that follow exactly from today's rate, temperature and last week's searches."""
    start, rates, rows = dt.date(2025, 1, 1), [0.8 + 0.01 * (i % 5) for i in range(7)], []
    for i in range(days):
        temperature, searches = float(i * i % 11), (i * 7) % 13
        if i >= 7:
            earlier = rows[i - 7]
            last_week = rows[i - 14][4] if i >= 14 else 0
            rates.append(0.3 + 0.5 * earlier[2] - 0.01 * earlier[3] + 0.02 * last_week if i >= 14 else 0.8 + 0.01 * (i % 4))
        rows.append(("A", start + dt.timedelta(days=i), rates[i], temperature, searches))
    return [row for i, row in enumerate(rows) if i not in skip]


def test_next_week_follows_from_stored_coefficients(spark, tmp_path):
    rows = made_up_region()
    short = [("B", d, 0.9, 5.0, 1) for _, d, *_ in rows[:5]]
    unnamed = [(None, rows[-1][1] + dt.timedelta(days=30), 0.9, 5.0, 1)]
    seasonal = spark.createDataFrame([*rows, *short, *unnamed], SEASONAL)
    store = str(tmp_path / "coefficients")
    forecasts.store_coefficients(seasonal, store)
    got = forecasts.forecast_from_store(spark, seasonal, store).orderBy("date").collect()
    assert [r.date for r in got] == [row[1] for row in rows[-7:]]
    for r, (_, date, rate, temperature, _), earlier in zip(got, rows[-7:], rows[-14:-7]):
        expected = 0.3 + 0.5 * rate - 0.01 * temperature + 0.02 * earlier[4]
        assert r.predicted_rate == pytest.approx(expected, abs=1e-9) and r.alert == (expected > 0.92)
        assert r.target_date == date + dt.timedelta(days=7) and r.training_rows == len(rows) - 14
    # Scoring reads the table and nothing else: changed coefficients change the forecast.
    changed = str(tmp_path / "changed")
    spark.read.parquet(store).withColumns({"intercept": F.lit(1.0), "b1": F.lit(0.0), "b2": F.lit(0.0), "b3": F.lit(0.0)}).write.parquet(changed)
    assert {(r.predicted_rate, r.alert) for r in forecasts.forecast_from_store(spark, seasonal, changed).collect()} == {(1.0, True)}


def test_next_week_needs_last_weeks_signal(spark, tmp_path):
    rows = made_up_region(skip=(50,))  # day 57 has no signal a week before
    seasonal = spark.createDataFrame(rows, SEASONAL)
    store = str(tmp_path / "coefficients")
    forecasts.store_coefficients(seasonal, store)
    assert [r.date.day for r in forecasts.forecast_from_store(spark, seasonal, store).orderBy("date").collect()] == [
        d.day for d in (dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in (53, 54, 55, 56, 58, 59))]


CAPACITY = ("date date, trust_code string, region_name string, ga_beds_open double, ga_beds_occupied double, ga_occupancy_rate double, "
            "is_high_pressure_event int, ga_occupancy_7day_avg double, ga_occupied_lag_1 double, cc_occupancy_rate double, "
            "flu_beds_occupied double, region_temp_mean double, trend_ae_wait long, trend_cold_flu long")


def day(trust, number, flag):
    return (dt.date(2024, 12, 1) + dt.timedelta(days=number), trust, None, 100.0, 80.0 + 10 * flag, 0.8 + 0.1 * flag, flag) + (None,) * 7


def test_labels_are_the_flags_seven_days_on(spark):
    rows = [day("T1", 0, 0), day("T1", 7, 0), day("T1", 7, 1), day("T1", 14, 0), day("T2", 0, 1), day("T2", 8, 1)]
    got = risk.labelled_days(spark.createDataFrame(rows, CAPACITY)).collect()
    assert sorted((r.trust_code, r.date.day, r.actual is None, r.actual or 0, r.pressure_so_far) for r in got) == [
        ("T1", 1, False, 1, 0.0), ("T1", 8, False, 0, 1 / 3), ("T1", 8, False, 0, 1 / 3), ("T1", 15, True, 0, 0.25),
        ("T2", 1, True, 0, 1.0), ("T2", 9, True, 0, 1.0)]


def test_risks_without_or_with_one_kind_of_training_rows(spark, tmp_path):
    late = risk.labelled_days(spark.createDataFrame([day("T1", 40, 1), day("T1", 47, 1)], CAPACITY))
    assert forecasts.store_risk_model(late, str(tmp_path / "none")) is None
    assert [r.risk for r in risk.risk_scores(late, None).collect()] == [0.5, 0.5]
    always = risk.labelled_days(spark.createDataFrame([day("T1", i, 1) for i in range(50)], CAPACITY))
    scored = risk.risk_scores(always, forecasts.store_risk_model(always, str(tmp_path / "one"))).collect()
    assert len(scored) == 19 and all(r.risk > 0.99 for r in scored)


def test_risks_beat_the_training_share(spark, sf001):
    scores = queries.high_pressure_risk_scores(spark, sf001).checkpoint()
    capacity = queries.hospital_capacity_view(spark, sf001)
    assert scores.count() == capacity.where("date >= '2025-01-01'").count()
    days = risk.labelled_days(capacity)
    share = days.where("actual is not null and target_date < '2025-01-01'").agg(F.avg("actual")).first()[0]
    errors = scores.where("actual is not null").agg(
        F.avg((F.col("risk") - F.col("actual")) ** 2), F.avg((F.lit(share) - F.col("actual")) ** 2)).first()
    assert errors[0] < 0.95 * errors[1]
    assert scores.where("risk is null or isnan(risk) or risk < 0 or risk > 1").count() == 0
