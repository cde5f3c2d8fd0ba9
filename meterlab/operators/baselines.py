"""Baseline forecasts: the previous row's target, and the last known earlier target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.schemas import TARGET

PERSISTENCE_MODEL = "baseline_lag1"
FFILL_MODEL = "baseline_ffill_lag1"


def persistence_forecast(split: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Model 'baseline_lag1': predict each split row by the previous hourly row's target.

    ``split`` is the feature table with its split columns; rows in neither split and rows whose
    previous target is NULL get no prediction.
    """
    return split.where(
        F.col("subset").isNotNull() & F.col(f"{TARGET}_lag1").isNotNull()
    ).select(
        F.lit(PERSISTENCE_MODEL).alias("model_name"), *keys, "hour",
        F.col(f"{TARGET}_lag1").alias("pred_value"),
    )


def last_known_target(hourly: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Add ``last_known``: the latest non-NULL target among strictly earlier rows of the meter."""
    w = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hourly.withColumn("last_known", F.last(TARGET, ignorenulls=True).over(w))


def ffill_forecast(split: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Model 'baseline_ffill_lag1': predict each split row by the last known earlier target.

    The search runs over all earlier rows of the meter, including rows in neither split and
    across the train/test boundary, so ``split`` must still hold those rows
    unless it has the column ``last_known`` already.
    """
    filled = split if "last_known" in split.columns else last_known_target(split, keys)
    return filled.where(
        F.col("subset").isNotNull() & F.col("last_known").isNotNull()
    ).select(
        F.lit(FFILL_MODEL).alias("model_name"), *keys, "hour",
        F.col("last_known").alias("pred_value"),
    )
