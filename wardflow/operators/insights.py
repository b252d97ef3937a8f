"""What moves demand: lagged correlations, smoothed signals, forecasts and approximate profiles.

Lags are calendar lags found by equi-joins on shifted dates, never by self-joins
that emit all pairs. The forecast fits each region by ordinary least squares from
covariance aggregates that Spark computes in one distributed pass, then solves
the small normal equations with column expressions, so no Python runs on executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import guarded_correlation


def lagged_correlation(
    region_days: DataFrame, predictor: str, target: str, lags: list[int] | tuple[int, ...]
) -> DataFrame:
    """Correlation and slope of ``predictor`` on date d against ``target`` on d + lag, per region and lag.

    Every region and lag gets a row; only complete pairs count, so a region with
    no usable pair reports zero pairs and NULL statistics.
    """
    base = region_days.where(F.col("region_name").isNotNull())
    x = base.select("region_name", "date", F.col(predictor).alias("x")).withColumn(
        "lag_days", F.explode(F.array(*[F.lit(int(v)) for v in lags]))
    ).withColumn("target_date", F.date_add("date", F.col("lag_days")))
    y = base.select("region_name", F.col("date").alias("target_date"), F.col(target).alias("y"))
    pairs = x.join(y, ["region_name", "target_date"], "left")
    n, corr, slope = guarded_correlation("x", "y")
    return pairs.groupBy("region_name", "lag_days").agg(
        n.alias("n_pairs"), corr.alias("correlation"), slope.alias("slope")
    ).select("region_name", F.col("lag_days").cast("int"), "n_pairs", "correlation", "slope")


def temperature_cc_lag_correlation(trend_view: DataFrame, lags: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    return lagged_correlation(trend_view, "Avg_Temp_C", "Total_Critical_Care_Patients", lags)


def search_flu_lag_correlation(trend_view: DataFrame, lag: int = 7) -> DataFrame:
    return lagged_correlation(trend_view, "Trend_Cold_Flu", "Total_Flu_Patients", (lag,)).select(
        "region_name", "lag_days", "n_pairs", "correlation", "slope"
    )


def smoothed_daily_signals(daily: DataFrame, days: int = 7, columns: tuple[str, ...] = ("trend_ae_wait", "trend_cold_flu")) -> DataFrame:
    """Calendar rolling mean of daily signals over the ``days`` days ending on each date.

    Each date's sums and counts are sent forward to the dates whose window holds
    it and re-aggregated there, which parallelises by date instead of running one
    ordered window over the whole series.
    """
    per_day = daily.groupBy("date").agg(
        *[F.sum(c).alias(f"{c}__s") for c in columns], *[F.count(c).alias(f"{c}__n") for c in columns]
    )
    shifted = per_day.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn(
        "target", F.date_add("date", F.col("offset"))
    )
    rolled = shifted.groupBy(F.col("target").alias("date")).agg(
        *[F.sum(f"{c}__s").alias(f"{c}__s") for c in columns], *[F.sum(f"{c}__n").alias(f"{c}__n") for c in columns]
    )
    out = per_day.select("date").join(rolled, "date")
    return out.select(
        "date", *[F.try_divide(F.col(f"{c}__s").cast("double"), F.col(f"{c}__n")).alias(f"{c}_7d") for c in columns]
    )


FORECAST_FEATURES = ("x1", "x2", "x3")
# Forecasts are fitted on rows whose target is before this day, and tested on later ones.
FORECAST_SPLIT = "2025-01-01"


def forecast_features(seasonal: DataFrame, signal_lag: int = 7) -> DataFrame:
    """Complete predictors per region and date, with the rate of any other day in reach of a window.

    x1 is the day's rate, x2 its temperature and x3 the search signal ``signal_lag`` calendar days before.
    Lags are range frames over the day number, so one pass over the region-days finds them all.
    """
    days = Window.partitionBy("region_name").orderBy("day").rangeBetween(-signal_lag, -signal_lag)
    reg = seasonal.where(F.col("region_name").isNotNull()).withColumn("day", F.unix_date("date"))
    return reg.select(
        "region_name", "date", "day", F.col("Region_Occupancy_Rate").alias("x1"), F.col("Region_Avg_Temp_C").alias("x2"),
        F.max("Region_AE_Wait_Trend").over(days).cast("double").alias("x3"),
    )


def complete(*columns: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def forecast_rows(seasonal: DataFrame, horizon: int = 7, signal_lag: int = 7) -> DataFrame:
    """Complete rows (region, date, x1 rate, x2 temperature, x3 earlier search signal, y rate ``horizon`` days on)."""
    ahead = Window.partitionBy("region_name").orderBy("day").rangeBetween(horizon, horizon)
    rows = forecast_features(seasonal, signal_lag).withColumn("y", F.max("x1").over(ahead))
    return rows.where(complete("x1", "x2", "x3", "y")).drop("day").withColumn("target_date", F.date_add("date", horizon))


def _moments(train: DataFrame) -> DataFrame:
    """Per region: count, means and the sample covariances needed by least squares.

    One aggregation with map-side partial aggregation; a region's rows are never
    gathered in one place.
    """
    names = list(FORECAST_FEATURES) + ["y"]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}_{b}"))
    return train.groupBy("region_name").agg(*aggs)


def _det3(m: list[list[F.Column]]) -> F.Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def forecast_coefficients(rows: DataFrame, split: str | None = FORECAST_SPLIT, tolerance: float = 1e-10) -> DataFrame:
    """Per-region intercept and coefficients fitted by least squares on rows whose target date is before ``split``.

    Without a ``split`` all rows are used.

    The slopes solve the 3x3 normal equations in covariance form by Cramer's rule,
    written as column expressions over each region's moment row. A fit is singular
    when the determinant is negligible against the product of the variances (the
    largest a covariance matrix's determinant can be); singular regions and regions
    with fewer than four rows get no coefficients.
    """
    train = rows if split is None else rows.where(F.col("target_date") < F.to_date(F.lit(split)))
    mom = _moments(train)
    feats = list(FORECAST_FEATURES)

    def cov(a: str, b: str) -> F.Column:
        i, j = sorted((feats + ["y"]).index(x) for x in (a, b))
        names = feats + ["y"]
        return F.col(f"c_{names[i]}_{names[j]}")

    sxx = [[cov(a, b) for b in feats] for a in feats]
    sxy = [cov(a, "y") for a in feats]
    det = _det3(sxx)
    scale = cov("x1", "x1") * cov("x2", "x2") * cov("x3", "x3")
    betas = []
    for k in range(3):
        mk = [[sxy[r] if col == k else sxx[r][col] for col in range(3)] for r in range(3)]
        betas.append(_det3(mk) / det)
    intercept = F.col("m_y") - sum((betas[k] * F.col(f"m_{feats[k]}") for k in range(3)), F.lit(0.0))
    ok = (F.col("n") >= 4) & (scale > 0) & (F.abs(det) > F.lit(tolerance) * scale)
    return mom.where(ok).select(
        "region_name", F.col("n").alias("n_train"), intercept.alias("intercept"),
        betas[0].alias("b1"), betas[1].alias("b2"), betas[2].alias("b3"),
    )


def predicted_rate() -> Column:
    """The forecast of a row that holds both its predictors and its region's coefficients."""
    return F.col("intercept") + F.col("b1") * F.col("x1") + F.col("b2") * F.col("x2") + F.col("b3") * F.col("x3")


def occupancy_forecast_alerts(
    seasonal: DataFrame, split: str = FORECAST_SPLIT, horizon: int = 7, over: float = 0.92, coefficients: DataFrame | None = None
) -> DataFrame:
    """Seven-day-ahead regional rate forecasts on the test rows, with an alert above ``over``.

    ``coefficients`` are those that were fitted and stored earlier; without them the fit is made here.
    """
    rows = forecast_rows(seasonal, horizon)
    coef = forecast_coefficients(rows, split) if coefficients is None else coefficients
    test = rows.where(F.col("date") >= F.to_date(F.lit(split)))
    return test.join(coef, "region_name").select(
        "region_name", "date", "target_date", predicted_rate().alias("predicted_rate"), F.col("y").alias("actual_rate"),
        (predicted_rate() > F.lit(over)).alias("alert"),
    )


def next_week_forecast(seasonal: DataFrame, coefficients: DataFrame, horizon: int = 7, over: float = 0.92) -> DataFrame:
    """Forecasts for the days after the last report, from stored coefficients, with an alert above ``over``.

    The last report is the latest date of any named region. Each of the ``horizon`` days up to it
    predicts the day that many days later; region-days without all predictors are left out.
    """
    last = seasonal.where("region_name is not null").agg(F.max("date")).scalar()
    rows = forecast_features(seasonal).where(complete("x1", "x2", "x3") & (F.col("date") > F.date_sub(last, horizon)))
    return rows.join(coefficients, "region_name").select(
        "region_name", "date", F.date_add("date", horizon).alias("target_date"), predicted_rate().alias("predicted_rate"),
        (predicted_rate() > F.lit(over)).alias("alert"), F.col("n_train").alias("training_rows"),
    )


def forecast_error_report(seasonal: DataFrame, split: str = FORECAST_SPLIT, coefficients: DataFrame | None = None) -> DataFrame:
    """Fitted coefficients with test rows and mean absolute error per region, plus an overall row (region NULL)."""
    coef = forecast_coefficients(forecast_rows(seasonal), split) if coefficients is None else coefficients
    alerts = occupancy_forecast_alerts(seasonal, split, coefficients=coef)
    error = F.abs(F.col("predicted_rate") - F.col("actual_rate"))
    errors = alerts.rollup("region_name").agg(F.avg(error).alias("mae"), F.count(F.lit(1)).alias("test_rows"))
    # Only regions with coefficients have forecasts; the row for all regions has none.
    return errors.join(coef, "region_name", "left").select(
        "region_name", "n_train", "intercept", F.col("b1").alias("b_rate"), F.col("b2").alias("b_temp"),
        F.col("b3").alias("b_search"), "test_rows", "mae",
    )


def approx_trusts_reporting(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trust codes per date, by HyperLogLog++ with partial aggregation."""
    return fact.groupBy("date").agg(F.approx_count_distinct("trust_code", rsd).cast("double").alias("approx_trusts"))


def approx_metric_quartiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each metric's values, from mergeable quantile sketches."""
    q = F.percentile_approx("metric_value", [0.25, 0.5, 0.75], accuracy)
    return (
        fact.groupBy(F.lower(F.trim("metric_name")).alias("metric_name"))
        .agg(F.count("metric_value").alias("n"), q.alias("q"))
        .select("metric_name", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )
