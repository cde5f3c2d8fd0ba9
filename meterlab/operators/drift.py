"""Movement of the target and the model inputs between training and test hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.schemas import FEATURE_COLUMNS


def feature_drift(split: DataFrame) -> DataFrame:
    """One row per feature: counts, null rates, means and deviations of both subsets, and the shift.

    The shift is the change of the mean in standard deviations of the training hours.
    """
    names = [c for c in FEATURE_COLUMNS if c not in ("meter_id", "hour")]
    measures = []
    for name in names:
        for subset in ("train", "test"):
            inside = F.col("subset") == subset
            value = F.when(inside, F.col(name).cast("double"))
            measures += [
                F.count(value).alias(f"{name}.{subset}_n"),
                F.try_divide(F.count_if(inside & F.col(name).isNull()), F.count_if(inside)).alias(f"{name}.{subset}_null_rate"),
                F.avg(value).alias(f"{name}.{subset}_mean"),
                F.when(F.count(value) > 1, F.stddev_samp(value)).alias(f"{name}.{subset}_std"),
            ]
    columns = [f"{subset}_{m}" for subset in ("train", "test") for m in ("n", "null_rate", "mean", "std")]
    rows = F.explode(
        F.array(
            *(
                F.struct(F.lit(name).alias("feature"), *(F.col(f"`{name}.{c}`").alias(c) for c in columns))
                for name in names
            )
        )
    )
    table = split.agg(*measures).select(rows.alias("row")).select("row.*")
    moved = (F.col("test_mean") - F.col("train_mean")) / F.nullif("train_std", F.lit(0.0))
    return table.withColumn("shift", moved)
