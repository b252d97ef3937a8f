"""The risk that a trust will be under high pressure a week from now, learned from its past days.

The model is a logistic regression that Spark fits by summing over all training rows in each step. It is
kept as a pipeline that also holds the means which stand in for missing inputs, so a stored model scores
new days without seeing the old ones again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What is known about a trust on the day itself.
INPUTS = ("ga_occupancy_rate", "ga_occupancy_7day_avg", "is_high_pressure_event",
          "pressure_so_far", "occupancy_so_far", "cc_occupancy_rate", "flu_share", "change_since_yesterday",
          "region_temp_mean", "trend_ae_wait", "trend_cold_flu")


def labelled_days(capacity: DataFrame, horizon: int = 7) -> DataFrame:
    """Capacity rows with numeric inputs and ``actual``: the pressure flag of the trust ``horizon`` days later.

    ``actual`` is null if the trust has no row that day, and the largest flag if it has several.
    """
    trust = Window.partitionBy("trust_code").orderBy("day")
    so_far = trust.rangeBetween(Window.unboundedPreceding, 0)
    days = capacity.withColumns({
        "day": F.unix_date("date"),
        "flu_share": F.try_divide("flu_beds_occupied", "ga_beds_open"),
        "change_since_yesterday": F.try_divide(F.col("ga_beds_occupied") - F.col("ga_occupied_lag_1"), "ga_beds_open"),
    }).withColumns({
        "pressure_so_far": F.avg("is_high_pressure_event").over(so_far), "occupancy_so_far": F.avg("ga_occupancy_rate").over(so_far),
        "actual": F.max("is_high_pressure_event").over(trust.rangeBetween(horizon, horizon)),
    })
    return days.select("date", "trust_code", "region_name", F.date_add("date", horizon).alias("target_date"), "actual",
                       *[F.col(name).cast("double").alias(name) for name in INPUTS])


def fit_risk_model(days: DataFrame, split: str = "2025-01-01") -> PipelineModel | None:
    """A model of labelled days whose target date is before ``split``; None if there are none.

    Inputs that no training day has are left out.
    """
    train = days.where(F.col("actual").isNotNull() & (F.col("target_date") < F.to_date(F.lit(split))))
    known = train.agg(F.count("*").alias("rows"), *[F.count(name).alias(name) for name in INPUTS]).first()
    inputs = [name for name in INPUTS if known[name]]
    if not known["rows"]:
        return None
    filled = [f"{name}_filled" for name in inputs]
    return Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LogisticRegression(labelCol="actual", family="binomial", maxIter=50, regParam=1e-4),
    ]).fit(train)


def risk_scores(days: DataFrame, model: PipelineModel | None, split: str = "2025-01-01") -> DataFrame:
    """The probability of high pressure for every day since ``split``; 0.5 without a model."""
    recent = days.where(F.col("date") >= F.to_date(F.lit(split)))
    if model is None:
        scored = recent.withColumn("risk", F.lit(0.5))
    else:
        scored = model.transform(recent).withColumn("risk", vector_to_array("probability")[1])
    return scored.select("date", "trust_code", "region_name", "target_date", "actual", "risk")
