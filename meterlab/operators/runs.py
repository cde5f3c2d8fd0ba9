"""Gaps and islands: group time-ordered rows of a key into runs separated by gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.calendar import seconds_between


def number_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap_seconds: int, id_col: str
) -> DataFrame:
    """Add ``id_col``: runs numbered 1, 2, ... per key in time order.

    A run starts at a key's first row and after any gap strictly above ``max_gap_seconds``
    between consecutive rows. Both window passes share one partitioning and ordering, so Spark
    sorts once.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    prev = F.lag(time_col).over(w)
    starts = F.when(
        prev.isNull() | (seconds_between(prev, F.col(time_col)) > max_gap_seconds), 1
    ).otherwise(0)
    flagged = df.withColumn("_start", starts)
    return flagged.withColumn(
        id_col,
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"),
    ).drop("_start")
