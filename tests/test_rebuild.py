"""Tables that are written anew by every call, corrections, and readings from text files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlab.operators.ingest import apply_corrections, clean_readings, parse_readings
from meterlab.plans import jobs
from meterlab.plans.chain import Chain
from meterlab.schemas import READINGS
from meterlab.sources.text import export_lines


def test_a_second_ingest_reads_the_changed_input(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/meter_readings.parquet")
    path = f"{tmp_path}/meter_readings.parquet"
    raw.limit(40).write.parquet(path)
    first = jobs.ingest_readings(spark, str(tmp_path))
    before = first.count()
    raw.write.mode("append").parquet(path)
    after = jobs.ingest_readings(spark, str(tmp_path)).count()
    assert after > before == first.count()
    assert Chain.of(spark, str(tmp_path)).hourly().count() > 0


def test_the_last_record_of_a_minute_replaces_it_whole(spark):
    at = dt.datetime(2024, 3, 5, 10)
    rows = [
        (1, 7, at, 1.0, 2.0, None, None, None, None, None, at),
        (2, 7, at, 3.0, None, None, None, None, None, None, at + dt.timedelta(hours=1)),
        (3, 7, at, 4.0, None, None, None, None, None, None, at + dt.timedelta(hours=1)),
        (4, 8, at, None, None, None, None, None, None, None, None),
    ]
    names = "record_id meter_id ts active_kw reactive_kw voltage_v intensity_a sub_1 sub_2 sub_3 received_at".split()
    table = spark.createDataFrame([tuple(dict(zip(names, r))[f] for f in READINGS.fieldNames()) for r in rows], READINGS)
    got = {r["meter_id"]: (r["record_id"], r["active_kw"], r["reactive_kw"], r["n_records"]) for r in apply_corrections(table).collect()}
    assert got == {7: (3, 4.0, None, 3), 8: (4, None, None, 1)}


def test_copies_are_not_sorted_before_the_shuffle(spark, odd, capsys):
    clean_readings(spark.read.parquet(f"{odd}/meter_readings.parquet")).explain()
    assert "Sort" not in capsys.readouterr().out.split("Exchange hashpartitioning(record_id")[1]


def test_corrections_are_not_sorted_before_the_shuffle(spark, capsys):
    apply_corrections(spark.createDataFrame([], READINGS)).explain()
    assert "Sort" not in capsys.readouterr().out.split("Exchange hashpartitioning(meter_id")[1]


def test_a_meters_day_is_stored_in_one_file(spark, sf001, tmp_path):
    """Reports by meter and hour then add up a file's readings to few rows before they shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        readings = Chain(spark, sf001, str(tmp_path)).readings()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = readings.withColumn("file", F.input_file_name()).groupBy("meter_id", F.to_date("ts")).agg(F.count_distinct("file").alias("n"))
    assert files.where("n > 1").isEmpty() and readings.select(F.input_file_name()).distinct().count() > 1


def test_text_files_name_their_own_columns(spark):
    # File contents made up for the test.
    files = [
        (1, 5, "Time;Date;Voltage;Global_active_power\r\n10:00:00;5/3/2024;?;1.5;surplus\r\n10:01:00;5/3/2024\r\n"),
        (2, 5, "Date;Time;Voltage\n31/02/2024;10:00:00;2\n\n5/3/2024;10:02:00;240.1"),
        (3, 5, ""), (4, 5, None), (5, 5, "Date;Time"),
    ]
    lines = parse_readings(export_lines(spark.createDataFrame(files, "export_id long, meter_id long, content string")))
    got = sorted((r["export_id"], r["ts"] and r["ts"].minute, r["active_kw"], r["voltage_v"]) for r in lines.where("ts is not null").collect())
    assert got == [(1, 0, 1.5, None), (1, 1, None, None), (2, 2, None, 240.1)]
    assert lines.count() == 5
