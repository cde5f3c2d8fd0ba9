"""Leakage-safe hourly features.

Only the target and the calendar fields come from the current hour; every other column is a
value of earlier rows of the same meter. "Earlier" counts rows, not clock hours, so an absent
hour shifts the lags. All lags and trailing means share one window specification
(``partitionBy(meter).orderBy(hour)``) and therefore one exchange, one sort and one ``Window``
operator. A meter's hourly series is bounded by its time span (8,760 rows a year), so a window
partition never holds more than one meter's hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.calendar import day_of_week_sunday0
from meterlab.schemas import (
    FEATURE_COLUMNS,
    LAG1_COMPOSITION,
    LAG1_COVERAGE,
    LAG1_ELECTRICAL,
    LAG1_HOURLY,
    ROLLING_SIZES,
    TARGET,
    TARGET_LAGS,
)


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part / total)


def enrich_hourly(hourly: DataFrame, expected: int = 60) -> DataFrame:
    """Add calendar fields and the same-hour derived columns that are later lagged."""
    y = F.col(TARGET)
    obs = [F.col(f"sub_{i}_wh_obs") for i in (1, 2, 3)]
    est = [F.col(f"sub_{i}_wh_est") for i in (1, 2, 3)]
    tot_obs = obs[0] + obs[1] + obs[2]
    tot_est = est[0] + est[1] + est[2]
    dow = day_of_week_sunday0(F.col("hour"))
    return hourly.select(
        "*",
        F.hour("hour").cast("int").alias("hour_of_day"),
        dow.alias("day_of_week"),
        F.month("hour").cast("int").alias("month_of_year"),
        dow.isin(0, 6).cast("int").alias("is_weekend"),
        (F.lit(expected) - F.col("n_minute_rows")).cast("bigint").alias("minutes_missing"),
        (F.lit(expected) - F.col("n_nonempty_rows")).cast("bigint").alias("minutes_missing_power"),
        F.when(y != 0, F.col("react_power_kw_mean") / y).alias("react_ratio"),
        (F.col("voltage_v_mean") * F.col("intensity_a_mean") / 1000.0).alias("kw_from_vi"),
        tot_obs.alias("sub_total_wh_obs"),
        *[_share(obs[i], tot_obs).alias(f"sub_{i + 1}_share") for i in range(3)],
        (y * 1000.0 - tot_obs).alias("unmetered_wh_est"),
        tot_est.alias("sub_total_wh_est"),
        *[_share(est[i], tot_est).alias(f"sub_{i + 1}_share_est") for i in range(3)],
        (y * 1000.0 - tot_est).alias("unmetered_wh_est_from_est"),
    )


def build_features(hourly: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """The feature table: one row per hourly row, in the declared 38-column order."""
    w = Window.partitionBy(*keys).orderBy("hour")
    enriched = enrich_hourly(hourly)
    lagged = [F.lag(TARGET, n).over(w).alias(f"{TARGET}_lag{n}") for n in TARGET_LAGS]
    rolling = [
        F.avg(TARGET).over(w.rowsBetween(-n, -1)).alias(f"{TARGET}_roll{n}_lag1")
        for n in ROLLING_SIZES
    ]
    previous = [
        F.lag(c, 1).over(w).alias(f"{c}_lag1")
        for c in LAG1_HOURLY + LAG1_COVERAGE + LAG1_ELECTRICAL + LAG1_COMPOSITION
    ]
    out = enriched.select(
        *keys, "hour", TARGET, "hour_of_day", "day_of_week", "month_of_year", "is_weekend",
        *lagged, *rolling, *previous,
    )
    return out.select(*keys, *FEATURE_COLUMNS[1:])
