"""Zone-free calendar expressions over TIMESTAMP_NTZ values.

Readings and forecasts are wall-clock local times without a zone. Every expression here works on
the NTZ value's fields directly, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its hour, still TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        years=F.year(ts), months=F.month(ts), days=F.dayofmonth(ts),
        hours=F.hour(ts), mins=F.lit(0), secs=F.lit(0),
    )


def day_of_week_sunday0(ts: Column) -> Column:
    """Weekday numbered 0 = Sunday .. 6 = Saturday (the feature table's convention)."""
    return (F.dayofweek(ts) - 1).cast("int")


def day_of_week_monday0(ts: Column) -> Column:
    """Weekday numbered 0 = Monday .. 6 = Sunday (the error reports' convention)."""
    return F.weekday(ts).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's year-month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)
