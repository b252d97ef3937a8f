"""Forecast against a brute-force least-squares fit, and the approximate profiles against exact values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wardflow.operators import insights
from wardflow.plans import queries
from wardflow.sources.tables import Tables


def test_forecast_matches_numpy_least_squares(spark, sf001):
    seasonal = queries.CapacityStack(spark, sf001).seasonal()
    rows = insights.forecast_rows(seasonal).toPandas()
    got = insights.occupancy_forecast_alerts(seasonal).toPandas()
    split = dt.date(2025, 1, 1)
    checked = 0
    for region, grp in rows.groupby("region_name"):
        train = grp[grp["target_date"] < split]
        test = grp[grp["date"] >= split]
        mine = got[got["region_name"] == region].sort_values("date")
        if len(train) < 4:
            assert mine.empty
            continue
        x = np.column_stack([np.ones(len(train)), train[["x1", "x2", "x3"]].to_numpy(float)])
        if np.linalg.matrix_rank(x) < 4:
            assert mine.empty
            continue
        beta, *_ = np.linalg.lstsq(x, train["y"].to_numpy(float), rcond=None)
        xt = np.column_stack([np.ones(len(test)), test.sort_values("date")[["x1", "x2", "x3"]].to_numpy(float)])
        np.testing.assert_allclose(mine["predicted_rate"].to_numpy(), xt @ beta, rtol=1e-6, atol=1e-9)
        assert (mine["alert"].to_numpy() == (xt @ beta > 0.92)).all()
        checked += 1
    assert checked > 0


def test_forecast_skips_singular_and_short_regions(spark):
    base = dt.date(2024, 11, 1)
    rows = []
    for i in range(120):
        d = base + dt.timedelta(days=i)
        # region S has a constant temperature, so its fit is singular; region T has only two days
        rows.append((d, "S", 0.9 + 0.001 * (i % 7), 5.0, 10 + i % 5))
        if i < 2:
            rows.append((d, "T", 0.8, float(i), 3))
    seasonal = spark.createDataFrame(
        pd.DataFrame(rows, columns=["date", "region_name", "Region_Occupancy_Rate", "Region_Avg_Temp_C", "Region_AE_Wait_Trend"])
    )
    assert insights.occupancy_forecast_alerts(seasonal).count() == 0


def test_approx_trusts_within_bounds(spark, sf001):
    fact = Tables(spark, sf001).daily_pressure
    exact = fact.groupBy("date").agg(F.countDistinct("trust_code").alias("n"))
    both = queries.approx_trusts_reporting(spark, sf001).join(exact, "date").toPandas()
    rel = (both["approx_trusts"] - both["n"]) / both["n"]
    assert (rel.abs() <= 0.10).all()
    assert float(np.sqrt((rel ** 2).mean())) <= 0.02


def test_approx_quartiles_are_values_with_close_ranks(spark, sf001):
    fact = Tables(spark, sf001).daily_pressure.select(
        F.lower(F.trim("metric_name")).alias("metric_name"), "metric_value"
    ).where(F.col("metric_value").isNotNull()).toPandas()
    got = queries.approx_metric_quartiles(spark, sf001).toPandas().set_index("metric_name")
    for name, grp in fact.groupby("metric_name"):
        vals = np.sort(grp["metric_value"].to_numpy())
        n = len(vals)
        assert got.loc[name, "n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got.loc[name, col]
            assert v in set(vals)
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_forecast_error_report_matches_alerts(spark, sf001):
    seasonal = queries.CapacityStack(spark, sf001).seasonal()
    alerts = insights.occupancy_forecast_alerts(seasonal).toPandas()
    report = queries.forecast_error_report(spark, sf001).toPandas()
    alerts["err"] = (alerts["predicted_rate"] - alerts["actual_rate"]).abs()
    overall = report[report["region_name"].isna()].iloc[0]
    assert overall["test_rows"] == len(alerts)
    assert abs(overall["mae"] - alerts["err"].mean()) < 1e-12
    for region, grp in alerts.groupby("region_name"):
        row = report[report["region_name"] == region].iloc[0]
        assert row["test_rows"] == len(grp)
        assert abs(row["mae"] - grp["err"].mean()) < 1e-12
