"""Hand-computed edge cases for the column expressions and small operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardflow.functions import exprs
from wardflow.operators import analytics, enrich, views


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_occupancy_rate_and_flag(spark):
    rows = [(85.0, 100.0), (86.0, 100.0), (110.0, 100.0), (5.0, 0.0), (5.0, None), (None, 100.0)]
    df = spark.createDataFrame(rows, "used double, cap double")
    out = df.select(
        exprs.occupancy_rate("used", "cap").alias("r"), exprs.pressure_flag(exprs.occupancy_rate("used", "cap")).alias("f")
    ).collect()
    assert [r.r for r in out] == [0.85, 0.86, 1.1, 0.0, 0.0, None]
    assert [r.f for r in out] == [0, 1, 1, 0, 0, 0]


def test_null_safe_ratio_gives_null_on_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (5.0, 10.0)], "a double, b double")
    assert [r[0] for r in df.select(exprs.null_safe_ratio("a", "b")).collect()] == [None, None, 0.5]


def test_sunday_weeks(spark):
    dates = ["2023-12-31", "2024-01-01", "2024-01-06", "2024-01-07", "2000-12-31"]
    df = spark.createDataFrame([(d(x),) for x in dates], "date date")
    year, week = exprs.sunday_week("date")
    assert [r.w for r in df.select(week.alias("w")).collect()] == [53, 1, 1, 2, 54]


def test_sunday_week_matches_day_by_day_count(spark):
    df = spark.range(0, 366 * 6).select(F.date_add(F.lit(d("2019-01-01")), F.col("id").cast("int")).alias("date"))
    _, week = exprs.sunday_week("date")
    got = {r.date: r.w for r in df.select("date", week.alias("w")).collect()}
    for day, w in got.items():
        jan1 = dt.date(day.year, 1, 1)
        # week 1 holds 1 January; every later Sunday of the year starts a new week
        sundays = sum(1 for k in range(1, (day - jan1).days + 1) if (jan1 + dt.timedelta(days=k)).weekday() == 6)
        assert w == 1 + sundays, day


def test_temperature_bands(spark):
    df = spark.createDataFrame([(-0.25,), (0.0,), (5.0,), (10.0,), (15.0,), (None,)], "t double")
    got = [r[0] for r in df.select(exprs.temperature_band("t")).collect()]
    assert got == [*exprs.TEMPERATURE_BANDS, None]


def test_tolerance_status(spark):
    df = spark.createDataFrame([(0.90, 0.80), (0.82, 0.80), (0.70, 0.80)], "x double, b double")
    got = [r[0] for r in df.select(exprs.tolerance_status("x", "b")).collect()]
    assert got == [exprs.STATUS_ABOVE, exprs.STATUS_WITHIN, exprs.STATUS_BELOW]


def test_decimal_parsing_rejects_junk(spark):
    texts = ["12", " 12 ", "-", "1,234", "NaN", "12d", "n/a", "x", "-3.5", "1e3", "\n7\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(exprs.parse_decimal("t")).collect()]
    assert got == [12.0, 12.0, None, None, None, None, None, None, -3.5, 1000.0, 7.0]


def test_epoch_day_is_utc(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (172799,)], "s long")
    assert [r[0] for r in df.select(exprs.epoch_day("s")).collect()] == [
        d("1970-01-01"), d("1970-01-01"), d("1970-01-02"), d("1970-01-02")
    ]


def _fact(spark, rows):
    return spark.createDataFrame(rows, "date date, org_key bigint, metric_name string, metric_value double")


def _orgs(spark, rows):
    return spark.createDataFrame(rows, "org_key bigint, trust_code string, trust_name string, region_name string")


def test_pivot_takes_maximum_and_keeps_other_metric_days(spark):
    fact = _fact(spark, [
        (d("2024-11-25"), 1, "beds_open", 100.0), (d("2024-11-25"), 1, " BEDS_OPEN ", 120.0),
        (d("2024-11-26"), 1, "rsv_beds_occupied", 3.0), (d("2024-11-26"), None, "beds_open", 9.0),
        (d("2024-11-26"), 7, "beds_open", 9.0),
    ])
    orgs = _orgs(spark, [(1, "T1", "Alpha", "London")])
    rows = sorted(views.trust_day_metrics(fact, orgs).collect(), key=lambda r: r.date)
    assert len(rows) == 2
    assert rows[0].ga_beds_open == 120.0
    assert rows[1].ga_beds_open is None and rows[1].flu_beds_occupied is None


def _trust_days(spark, rows):
    schema = (
        "date date, org_key bigint, trust_code string, trust_name string, region_name string, "
        "ga_beds_open double, ga_beds_occupied double, cc_beds_open double, cc_beds_occupied double, "
        "flu_beds_occupied double"
    )
    return spark.createDataFrame(rows, schema)


def _empty_context(spark):
    return enrich.ContextSources(
        spark.createDataFrame([], "region_name string, city string"),
        spark.createDataFrame([], "date date, city string, temp_mean double, rain_sum double"),
        spark.createDataFrame([], "date date, search_volume bigint, keyword string"),
    )


def test_seven_row_average_and_lag(spark):
    # Rates 0.5, NULL, 0, 1 (the zero comes from zero capacity); lag crosses the summer gap.
    td = _trust_days(spark, [
        (d("2024-03-30"), 1, "T1", "A", "R", 100.0, 50.0, None, None, None),
        (d("2024-03-31"), 1, "T1", "A", "R", 100.0, None, None, None, None),
        (d("2024-11-25"), 1, "T1", "A", "R", 0.0, 70.0, None, None, None),
        (d("2024-11-26"), 1, "T1", "A", "R", 100.0, 100.0, None, None, None),
    ])
    rows = sorted(views.hospital_capacity_view(td, _empty_context(spark)).collect(), key=lambda r: r.date)
    assert [r.ga_occupancy_7day_avg for r in rows] == [0.5, 0.5, 0.25, 0.5]
    assert [r.ga_occupied_lag_1 for r in rows] == [None, 50.0, None, 70.0]


def test_region_rate_is_ratio_of_sums_and_counts_null_occupancy(spark):
    td = _trust_days(spark, [
        (d("2024-01-01"), 1, "T1", "A", "R", 100.0, 90.0, None, None, None),
        (d("2024-01-01"), 2, "T2", "B", "R", 100.0, None, None, None, None),
        (d("2024-01-01"), 3, "T3", "C", "Z", 0.0, 5.0, None, None, None),
    ])
    sp = {r.region_name: r for r in views.seasonal_pressure_view(td, _empty_context(spark)).collect()}
    assert sp["R"].Region_Occupancy_Rate == 0.45
    assert sp["R"].Count_Trusts_Reporting == 2
    assert sp["R"].Pct_Trusts_Under_Pressure == 0.5
    assert sp["Z"].Region_Occupancy_Rate == 0.0
    sysd = views.system_daily_overview(td.where("org_key = 3"), _empty_context(spark)).first()
    assert sysd.System_Occupancy_Rate is None


def test_weekly_ranks(spark):
    seasonal = spark.createDataFrame(
        [(d("2024-01-02"), "A", 0.9, 9), (d("2024-01-02"), "B", 0.9, 9), (d("2024-01-02"), "C", 0.8, 8)],
        "date date, region_name string, Region_Occupancy_Rate double, Count_Trusts_High_Pressure bigint",
    )
    got = {r.region_name: (r.Pressure_Rank, r.High_Pressure_Days_Rank)
           for r in analytics.weekly_region_pressure_ranking(seasonal).collect()}
    assert got == {"A": (1, 1), "B": (1, 1), "C": (3, 2)}


def test_early_warning_rule(spark):
    # lag pairs (7, 14): (60, 50) no, (61, 50) spike, (1, 0) spike, (NULL, 50) no, (60, NULL) dropped
    base = d("2024-01-01")
    values = [50, 50, 0, 50, None] + [0] * 2 + [60, 61, 1, None, 60] + [0] * 2 + [0] * 5
    rows = [(base + dt.timedelta(days=i), "R", 1.0, v) for i, v in enumerate(values)]
    tv = spark.createDataFrame(rows, "date date, region_name string, Total_Flu_Patients double, Trend_Cold_Flu bigint")
    out = sorted(analytics.search_early_warning(tv).collect(), key=lambda r: r.date)
    got = [(r.Trend_Cold_Flu_7Days_Prior, r.Trend_Cold_Flu_14Days_Prior, r.Early_Warning_Signal) for r in out[:4]]
    assert got == [
        (60, 50, analytics.NO_SPIKE), (61, 50, analytics.SPIKE), (1, 0, analytics.SPIKE), (None, 50, analytics.NO_SPIKE)
    ]
    assert all(r.Trend_Cold_Flu_14Days_Prior is not None for r in out)


def test_week_over_week_changes(spark):
    rows = [(d("2024-01-02"), 100.0), (d("2024-01-09"), 110.0), (d("2024-01-16"), 0.0), (d("2024-01-23"), 50.0)]
    seasonal = spark.createDataFrame(
        [(a, "R", b, 0.5) for a, b in rows],
        "date date, region_name string, Region_Beds_Occupied double, Region_Occupancy_Rate double",
    )
    out = sorted(analytics.week_over_week(seasonal).collect(), key=lambda r: r.week_num)
    assert [r.WoW_Change_Occupied for r in out] == [None, 10.0, -110.0, 50.0]
    assert [r.WoW_Pct_Change for r in out] == [0.0, 10.0, -100.0, 0.0]


def test_weekly_to_daily_and_keyword_signals(spark):
    cal = spark.createDataFrame([(d(x),) for x in ["2024-11-30", "2024-12-01", "2024-12-07", "2024-12-08"]], "date date")
    trends = spark.createDataFrame(
        [(d("2024-12-01"), 40, " Cold and Flu"), (d("2024-12-01"), 55, "A&E wait times")],
        "date date, search_volume bigint, keyword string",
    )
    spread = enrich.trends_weekly_to_daily(cal, enrich.weekly_trends_pivot(trends))
    assert sorted(r.date for r in spread.collect()) == [d("2024-12-01"), d("2024-12-07")]
    sig = {r.date: (r.trend_ae_wait, r.trend_cold_flu) for r in enrich.daily_keyword_signals(cal, trends).collect()}
    assert sig == {d("2024-11-30"): (None, None), d("2024-12-01"): (55, 40), d("2024-12-07"): (55, 40),
                   d("2024-12-08"): (None, None)}


def test_capacity_consistency_counts_checked_rows_and_peak(spark):
    from wardflow.operators.quality import capacity_consistency

    df = spark.createDataFrame([(110, 100), (5, 0), (50, 100), (None, 100)], "occ bigint, open bigint")
    r = capacity_consistency({"t": (df, "open", "occ")}).first()
    assert (r.total_issues, r.occupancy_exceeds_capacity, r.max_occupancy_rate) == (3, 2, 110.0)
    empty = capacity_consistency({"t": (df.where("occ < 0"), "open", "occ")}).first()
    assert (empty.total_issues, empty.occupancy_exceeds_capacity, empty.max_occupancy_rate) == (0, None, None)


def test_nulls_by_date_threshold_is_strict(spark):
    from wardflow.operators.quality import nulls_by_date

    rows = [(d("2024-01-01"), None)] * 50 + [(d("2024-01-02"), None)] * 51 + [(d("2024-01-02"), 1.0)]
    fact = spark.createDataFrame(rows, "date date, metric_value double")
    assert [(r.date_str, r.null_count) for r in nulls_by_date(fact).collect()] == [("2024-01-02", 51)]


def test_null_region_keeps_its_row_with_null_context(spark):
    td = _trust_days(spark, [(d("2024-12-02"), 1, "T1", "A", None, 100.0, 90.0, None, None, None)])
    src = enrich.ContextSources(
        spark.createDataFrame([("R", "C")], "region_name string, city string"),
        spark.createDataFrame([(d("2024-12-02"), "C", 4.0, 1.0)], "date date, city string, temp_mean double, rain_sum double"),
        spark.createDataFrame([(d("2024-12-01"), 40, "cold and flu")], "date date, search_volume bigint, keyword string"),
    )
    rows = views.hospital_capacity_view(td, src).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.region_temp_mean, r.region_rain_sum, r.trend_ae_wait, r.trend_cold_flu) == (None, None, None, None)
