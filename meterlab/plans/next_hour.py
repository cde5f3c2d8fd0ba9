"""The coming hour's forecast for every meter, from one model of all meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.operators.boosting import Setting, fit_forecaster
from meterlab.operators.features import build_features
from meterlab.plans.chain import Chain
from meterlab.plans.model_shelf import load_model, save_model
from meterlab.schemas import HOURLY_COLUMNS, TARGET

MODEL_NAME = "gbt_next_hour"


def next_hour_features(hourly: DataFrame) -> DataFrame:
    """Features of the hour after each meter's last one, as if a row for it followed."""
    last = hourly.groupBy("meter_id").agg(F.max("hour").alias("last"))
    coming = last.select("meter_id", (F.col("last") + F.expr("INTERVAL 1 HOUR")).alias("hour"))
    rows = hourly.select(*HOURLY_COLUMNS).unionByName(coming, allowMissingColumns=True)
    return build_features(rows).join(coming, ["meter_id", "hour"], "left_semi")


def score_next_hour(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the saved model for the coming hour."""
    rows = next_hour_features(Chain.of(spark, root).hourly())
    scored = load_model(spark, root, MODEL_NAME).transform(rows)
    return scored.select(
        F.lit(MODEL_NAME).alias("model_name"),
        "meter_id",
        "hour",
        F.col("y_kw_mean_lag1").alias("last_kw"),
        F.col("y_kw_mean_roll24_lag1").alias("mean_24_kw"),
        F.col("prediction").alias("pred_value"),
    )


def forecast_next_hour(spark: SparkSession, root: str, setting: Setting = Setting("squared")) -> DataFrame:
    """Train on all labelled hours, save the model, store and return the coming hour's forecasts.

    Without a labelled hour there is nothing to learn from, and no forecast.
    """
    chain = Chain.of(spark, root)
    labelled = chain.features().where(F.col(TARGET).isNotNull())
    if labelled.isEmpty():
        fields = "model_name string, meter_id long, hour timestamp_ntz, last_kw double, mean_24_kw double, pred_value double"
        return spark.createDataFrame([], fields)
    save_model(spark, root, MODEL_NAME, *fit_forecaster(labelled, setting))
    forecasts = score_next_hour(spark, root).checkpoint()
    chain.store().append(forecasts.select("model_name", "meter_id", "hour", "pred_value"))
    return forecasts
