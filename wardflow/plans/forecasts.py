"""Forecasts from models that are fitted once and stored, then scored by later runs without fitting again."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import insights, risk


def store_coefficients(seasonal: DataFrame, path: str, split: str | None = None) -> DataFrame:
    """Fits each region's occupancy forecast, writes the coefficients as a table and returns what was written."""
    insights.forecast_coefficients(insights.forecast_rows(seasonal), split).write.mode("overwrite").parquet(path)
    return seasonal.sparkSession.read.parquet(path)


def forecast_from_store(spark: SparkSession, seasonal: DataFrame, path: str) -> DataFrame:
    """Next week's occupancy of every region that has stored coefficients."""
    return insights.next_week_forecast(seasonal, spark.read.parquet(path))


def store_risk_model(days: DataFrame, path: str, split: str = "2025-01-01") -> PipelineModel | None:
    """Fits the pressure risk model on ``labelled_days``, stores it and returns it as a later run would load it."""
    model = risk.fit_risk_model(days, split)
    if model is None:
        return None
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
