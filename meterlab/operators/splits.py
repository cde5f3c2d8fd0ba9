"""Chronological train/test splits and time-ordered cross-validation folds.

Positions are computed per meter with one window (``row_number`` and the partition count share
the partitioning and the sort). The shared-calendar split ranks the distinct hours of the fleet,
a set bounded by the calendar (8,760 a year), never by the number of meters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.schemas import TARGET

TRAIN_FRACTION = 0.8


def with_split(
    features: DataFrame, keys: Sequence[str] = ("meter_id",), frac: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``row_num``, ``total_rows``, ``subset`` and the meter's training ``cutoff``.

    Rows go 1..N by hour within each meter (NULL targets included). The first floor(frac * N)
    rows are 'train' when their target is known; later rows are 'test' whatever their target.
    Early rows without a target get ``subset`` NULL: they are in neither split. ``cutoff`` is the
    last training hour of the meter (NULL when it has none).
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    whole = Window.partitionBy(*keys)
    positioned = features.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("row_num"),
        F.count(F.lit(1)).over(whole).alias("total_rows"),
    )
    cut = F.floor(F.col("total_rows") * F.lit(frac))
    subset = (
        F.when(F.col("row_num") > cut, F.lit("test"))
        .when(F.col(TARGET).isNotNull(), F.lit("train"))
    )
    with_subset = positioned.withColumn("subset", subset)
    return with_subset.withColumn(
        "cutoff", F.max(F.when(F.col("subset") == "train", F.col("hour"))).over(whole)
    )


def split_rows(split: DataFrame) -> DataFrame:
    """Rows that belong to the train or the test split."""
    return split.where(F.col("subset").isNotNull())


def calendar_hours(rows: DataFrame, places: Callable[[int], Sequence[int]]) -> list[datetime]:
    """Those of the distinct hours of all meters that stand at some places, counted from 1.

    ``places`` gets the number of distinct hours. Only the hours asked for reach the driver. The
    ranking runs over distinct hours, whose number is bounded by the calendar, not by the fleet.
    """
    hours = rows.select("hour").distinct()
    wanted = [place for place in places(hours.count()) if place > 0]
    ranked = hours.select("hour", F.row_number().over(Window.orderBy("hour")).alias("place"))
    found = {r["place"]: r["hour"] for r in ranked.where(F.col("place").isin(wanted)).collect()} if wanted else {}
    return [found[place] for place in wanted]


def shared_cutoff(features: DataFrame, frac: float = TRAIN_FRACTION) -> datetime | None:
    """The floor(frac * M)-th of the M distinct hours of all meters, or None when that is 0."""
    return next(iter(calendar_hours(features, lambda m: [int(m * frac)])), None)


def calendar_folds(rows: DataFrame, k: int) -> list[tuple[datetime, datetime]]:
    """Last fitted and last scored hour of each of k folds on the calendar that all meters share.

    With M distinct hours and s = M div (k + 1), fold i fits on the first M - (k - i)s hours and is
    scored on the next s. There are no folds when s is 0.
    """
    ends = calendar_hours(rows, lambda m: [m - i * (m // (k + 1)) for i in range(k, -1, -1)] if m > k else [])
    return list(zip(ends, ends[1:], strict=False))


def hour_literal(hour: datetime) -> Column:
    """An hour as a literal. A datetime literal would pass through the session's time zone."""
    return F.lit(hour.isoformat(sep=" ")).cast("timestamp_ntz")


def split_shared_hours(features: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Split on one calendar cutoff: no meter trains on an hour after another meter's test hour."""
    if cutoff is None:
        return features.withColumn("subset", F.lit("test"))
    c = hour_literal(cutoff)
    subset = (
        F.when(F.col("hour") > c, F.lit("test"))
        .when(F.col(TARGET).isNotNull(), F.lit("train"))
    )
    return features.withColumn("subset", subset).where(F.col("subset").isNotNull())


def expanding_folds(
    train: DataFrame, k: int = 3, keys: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Expanding-window folds over each meter's training rows.

    With the rows renumbered 1..n by hour and s = n div (k + 1), fold i (0..k-1) fits on rows
    1..n-(k-i)s and evaluates on the next s rows. Meters with n < k + 1 have no folds. Each row
    is emitted once per fold it takes part in, with role 'fit' or 'eval'.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    numbered = train.select(
        *keys, "hour",
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )
    s = F.floor(F.col("n") / F.lit(k + 1))
    folds = numbered.where(F.col("n") >= k + 1).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    )
    fit_end = F.col("n") - (F.lit(k) - F.col("fold")) * s
    role = (
        F.when(F.col("pos") <= fit_end, F.lit("fit"))
        .when(F.col("pos") <= fit_end + s, F.lit("eval"))
    )
    return (
        folds.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .select(*keys, F.col("fold").cast("int").alias("fold"), "hour", "role")
    )
