"""Ingest: landed reading text -> typed, de-duplicated readings.

One pass flags each raw row (timestamp valid or not, measures coerced); valid rows collapse to
one row per ``record_id`` (a redelivered record is one reading), invalid rows go to a quarantine
with their reason, and a per-file audit reconciles both against the landing manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import month_start
from meterlab.functions.parsing import measure, with_timestamp
from meterlab.schemas import MEASURE_COLUMNS, MEASURES, READINGS_COLUMNS


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add ``ts`` (NULL when invalid), ``reason`` and the seven coerced measures to raw rows.

    A measure column absent from ``raw`` is NULL, so callers can prune columns first and keep
    the Parquet scan narrow; unused measures are pruned away by the optimizer.
    """
    stamped = with_timestamp(raw)
    return stamped.select(
        "*",
        *[
            (measure(F.col(src)) if src in raw.columns else F.lit(None).cast("double"))
            .alias(dst)
            for src, dst in MEASURES.items()
        ],
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """One typed reading per ``record_id`` that has at least one copy with a valid timestamp.

    Copies of a record (a file landed twice, or a row repeated within a file) collapse to the copy
    received first (ties: smallest ``file_id``), and ``received_at`` is the earliest receipt.
    Distinct records sharing a meter and minute are all kept.
    """
    return collapse_copies(parse_readings(raw))


def collapse_copies(parsed: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp and collapse copies of a record (see ``clean_readings``).

    Takes the output of ``parse_readings``, so a caller can observe the parsed rows first. Nearly all
    records have one copy, so rows are dealt out by record before they are compared: choosing whole
    rows sorts them, and a large landed file would be sorted for nothing, mostly on disk.
    """
    columns = ("record_id", "file_id", "received_at", "meter_id", "ts", *MEASURE_COLUMNS)
    parsed = parsed.where(F.col("ts").isNotNull()).select(*columns).repartition("record_id")
    payload = F.struct("meter_id", "ts", *MEASURE_COLUMNS)
    order = F.struct("received_at", "file_id")
    best = parsed.groupBy("record_id").agg(
        F.min_by(payload, order).alias("r"),
        F.min("received_at").alias("received_at"),
    )
    return best.select(
        "record_id", "r.meter_id", "r.ts", *[f"r.{c}" for c in MEASURE_COLUMNS], "received_at"
    )


def apply_corrections(readings: DataFrame) -> DataFrame:
    """The reading received last for each meter and minute (ties: largest ``record_id``), whole.

    A measure that the correction lacks stays NULL. ``n_records`` counts the readings of the minute.
    Few minutes are corrected, so readings are dealt out by meter and day before they are compared.
    """
    payload = F.struct("record_id", *MEASURE_COLUMNS, "received_at")
    dealt = readings.withColumn("day", F.to_date("ts")).repartition("meter_id", "day")
    last = dealt.groupBy("meter_id", "day", "ts").agg(
        F.max_by(payload, F.struct("received_at", "record_id")).alias("r"), F.count(F.lit(1)).alias("n_records")
    )
    return last.select("meter_id", "ts", "r.*", "n_records")


def join_history(readings: DataFrame, text: DataFrame, exports: DataFrame) -> DataFrame:
    """All readings, and those of text files for minutes that they lack; ``from_text`` tells which.

    Of several text readings for a meter and minute the one exported last counts (ties: largest
    ``export_id``), and within a file the last line. A reading counts whole, NULL measures included.
    """
    written = text.join(exports.select("export_id", "exported_at"), "export_id")
    last = written.groupBy("meter_id", "ts").agg(
        F.max_by(F.struct(*MEASURE_COLUMNS), F.struct("exported_at", "export_id", "line")).alias("r")
    )
    missing = last.join(readings.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti")
    return readings.select("meter_id", "ts", *MEASURE_COLUMNS, F.lit(False).alias("from_text")).union(
        missing.select("meter_id", "ts", "r.*", F.lit(True))
    )


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Raw rows (repeats included) whose timestamp is invalid, all raw columns plus ``reason``."""
    parsed = parse_readings(raw).where(F.col("ts").isNull())
    return parsed.select(*raw.columns, "reason")


def with_month(readings: DataFrame) -> DataFrame:
    """Add the ``month`` partition column (first day of the reading's month)."""
    return readings.withColumn("month", month_start(F.col("ts")))


def ingest_counts(raw: DataFrame, written: DataFrame) -> DataFrame:
    """One row: raw rows read, rows with a bad timestamp, readings written.

    Law: rows_read = bad_ts + valid raw rows, and rows_written <= valid raw rows (copies of a
    record collapse).
    """
    read = parse_readings(raw.select("reading_date", "reading_time")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("ts").isNull()).alias("bad_ts"),
        F.lit(None).cast("bigint").alias("rows_written"),
    )
    wrote = written.agg(
        F.lit(None).cast("bigint").alias("rows_read"),
        F.lit(None).cast("bigint").alias("bad_ts"),
        F.count(F.lit(1)).alias("rows_written"),
    )
    return read.unionByName(wrote).agg(
        *[F.max(c).alias(c) for c in ("rows_read", "bad_ts", "rows_written")]
    )


def ingest_audit(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: raw rows, rows with bad timestamps, rows kept, and the declared-count check.

    Covers every ``file_id`` in the manifest or in the raw rows. Both sides are aggregated to one
    row per file before the full outer join, so the join moves one row per file, not per reading.
    """
    per_file = (
        parse_readings(raw.select("file_id", "reading_date", "reading_time"))
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("ts").isNull()).alias("bad_ts"),
        )
    )
    declared = files.groupBy("file_id").agg(F.max("declared_rows").alias("declared_rows"))
    joined = per_file.join(declared, "file_id", "full_outer")
    rows_read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    bad_ts = F.coalesce(F.col("bad_ts"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        rows_read.alias("rows_read"),
        bad_ts.alias("bad_ts"),
        (rows_read - bad_ts).alias("rows_ok"),
        "declared_rows",
        F.when(F.col("declared_rows").isNull(), F.lit(None).cast("int"))
        .otherwise((rows_read == F.col("declared_rows")).cast("int"))
        .alias("count_matches"),
    )


def readings_projection(df: DataFrame) -> DataFrame:
    """The readings table's columns in their declared order."""
    return df.select(*READINGS_COLUMNS)
