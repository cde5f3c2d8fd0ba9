"""Hourly rollup of minute readings per meter, with coverage counts and flags.

One ``groupBy(meter, hour)``: Spark aggregates partially on the map side (a landed file holds
one meter's consecutive minutes, so most of an hour collapses before the shuffle) and finishes
after a shuffle on the group key. Keys are bounded at 60-odd readings per meter-hour, so no key
can be hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import hour_start
from meterlab.schemas import HOURLY_COLUMNS

EXPECTED_MINUTES = 60
MIN_OBSERVED_FOR_ESTIMATE = 10


def hourly_rollup(
    readings: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    expected: int = EXPECTED_MINUTES,
    min_observed: int = MIN_OBSERVED_FOR_ESTIMATE,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Roll readings up to one row per key and hour that has at least one reading.

    Means skip NULLs (NULL when nothing was observed); observed sub-meter energy is the sum of
    non-NULL minutes (NULL, not 0, when none). The full-hour estimate scales the observed sum by
    ``expected / n_nonempty_rows`` when more than ``min_observed`` minutes have active power (the
    divisor is the active-power count, not the sub-meter's own). Every reading counts, so 61
    readings in an hour is not a full hour. ``extra`` names further aggregates to add.
    """
    n_obs = F.count("active_kw")
    aggs = [
        F.avg("active_kw").alias("y_kw_mean"),
        F.avg("reactive_kw").alias("react_power_kw_mean"),
        F.avg("voltage_v").alias("voltage_v_mean"),
        F.avg("intensity_a").alias("intensity_a_mean"),
        *[F.sum(f"sub_{i}").alias(f"sub_{i}_wh_obs") for i in (1, 2, 3)],
        *[
            F.when(n_obs > min_observed, F.sum(f"sub_{i}") * (F.lit(float(expected)) / n_obs))
            .alias(f"sub_{i}_wh_est")
            for i in (1, 2, 3)
        ],
        F.count(F.lit(1)).alias("n_minute_rows"),
        n_obs.alias("n_nonempty_rows"),
        (F.count(F.lit(1)) == expected).cast("int").alias("is_full_hour"),
        (n_obs == expected).cast("int").alias("is_full_data_hour"),
    ]
    out = readings.groupBy(*keys, hour_start(F.col("ts")).alias("hour")).agg(
        *aggs, *(column.alias(name) for name, column in (extra or {}).items())
    )
    return out.select(*keys, *HOURLY_COLUMNS[1:], *(extra or {}))
