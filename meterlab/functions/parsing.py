"""Parsing of landed reading text: day-first timestamps and numeric measures.

A timestamp is the reading date (day/month/4-digit year, day and month with one or two digits)
joined with the reading time (hour:minute:second, one or two digits each). Anything else, and any
impossible date or time such as 31/02, 24:00:00 or 12:61, makes the timestamp invalid. A measure
is a number only when, after trimming spaces, it is an optional minus sign, digits and an
optional fraction; everything else (``?``, empty, ``NaN``, ``inf``, ``1,25``, junk) is NULL, so
no NaN or infinity ever reaches an aggregate. That includes digits too many for a double.

Each text is matched and cast once: filters on a parsed column repeat its whole expression, so every
step in it counts for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shapes of valid reading text.
DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
TIME_PATTERN = r"([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
#: Numbers of fewer characters are finite.
SHORT_NUMBER = 300


def _ordered(text: Column, pattern: str, order: str) -> Column:
    """Text of a valid shape with its parts in another order; other text keeps a mark that no cast accepts."""
    return F.regexp_replace(F.concat(F.lit("@"), text), F.lit(rf"^@{pattern}\z"), F.lit(order))


def with_timestamp(df: DataFrame, date_col: str = "reading_date",
                   time_col: str = "reading_time") -> DataFrame:
    """Add ``ts`` (zone-less, NULL when invalid) and ``reason`` ('bad_date', 'bad_time', NULL).

    'bad_date' wins when both parts fail.
    """
    d, t = F.col(date_col), F.col(time_col)
    both = F.concat(d, F.lit(" "), t)
    ts = _ordered(both, f"{DATE_PATTERN} {TIME_PATTERN}", "$3-$2-$1 $4").try_cast("timestamp_ntz")
    day = _ordered(d, DATE_PATTERN, "$3-$2-$1").try_cast("date")
    reason = F.when(ts.isNotNull(), F.lit(None)).when(day.isNull(), F.lit("bad_date")).otherwise(F.lit("bad_time"))
    return df.select("*", ts.alias("ts"), reason.cast("string").alias("reason"))


def measure(text: Column) -> Column:
    """Numeric value of a measure's text, NULL unless it is a plain decimal number."""
    trimmed = F.trim(text)
    number, value = trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double")
    short = F.length(trimmed) < SHORT_NUMBER
    return F.when(short & number, value).when(~short & number & (F.abs(value) < float("inf")), value)
