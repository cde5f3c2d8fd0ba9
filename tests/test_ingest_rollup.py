"""Hand-computed cases for parsing, ingest, profiling and the hourly rollup."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlab.operators import ingest as I
from meterlab.operators import profile as P
from meterlab.operators.features import enrich_hourly
from meterlab.operators.rollup import hourly_rollup
from meterlab.schemas import READINGS
from meterlab.sources.text import read_reading_text

# A made-up reading file in the head-end export format, with typical defects.
DIRTY_FILE = """Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3
05/01/2024;10:00:00;1.5;0.25;240;6.5;0;1;17
5/1/2024;10:01:00;2.5;0.25;238;10.5;1;1;18
05/01/2024;10:02:00;?;?;?;?;?;?;
31/02/2024;10:03:00;1;0;240;4;0;0;0
?;10:04:00;1;0;240;4;0;0;0
05/01/2024;10:01:00;NaN;0.5;239;4;0;0;0
05/01/2024;10:04:00;1;0;240;4;0;0;0
"""


@pytest.fixture(scope="module")
def dirty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/readings.txt", "w") as fh:
        fh.write(DIRTY_FILE)
    return read_reading_text(spark, f"{folder}/readings.txt", meter_id=7)


def test_dirty_file_counts(dirty):
    readings = I.clean_readings(dirty)
    counts = I.ingest_counts(dirty, readings).first()
    assert (counts.rows_read, counts.bad_ts, counts.rows_written) == (7, 2, 5)
    assert {r.ts.date() for r in readings.collect()} == {dt.date(2024, 1, 5)}
    dup = P.duplicate_timestamps(readings).first()
    assert (dup.n_rows, dup.n_distinct_ts, dup.n_duplicates) == (5, 4, 1)
    gaps = P.grid_gaps(readings).first()
    assert (gaps.expected, gaps.diff) == (5, 0)
    pattern = P.null_pattern(readings).first()
    assert (pattern.n_empty, pattern.n_partial, pattern.n_full) == (1, 1, 3)


def test_quarantine_reasons(dirty):
    reasons = sorted(r.reason for r in I.quarantine_readings(dirty).collect())
    assert reasons == ["bad_date", "bad_date"]


def test_timestamp_and_measure_rules(spark):
    rows = [
        (1, "05/03/2024", "10:00:00", "1.5"), (2, "5/3/2024", "1:2:3", " 2.25 "),
        (3, "31/02/2024", "10:00:00", "1"), (4, "00/03/2024", "10:00:00", "1"),
        (5, "5/3/2024", "24:00:00", "1"), (6, "5/3/2024", "12:61:00", "1"),
        (7, "5/3/2024", "12:00:60", "1"), (8, "2024-03-05", "10:00:00", "1"),
        (9, "5/3/24", "10:00:00", "1"), (10, "29/02/2024", "23:59:59", "NaN"),
        (11, "1/3/2024", "noon", "inf"), (12, "", "", "1,25"), (13, None, None, "-0.5"),
        (14, "5/3/2024", "10:00:00", "1e3"), (15, "5/3/2024", "10:00:00", ".5"),
    ]
    raw = spark.createDataFrame(rows, "record_id long, reading_date string, reading_time string, "
                                      "global_active_power string")
    got = {r.record_id: (r.ts, r.reason, r.active_kw)
           for r in I.parse_readings(raw).collect()}
    assert got[1] == (dt.datetime(2024, 3, 5, 10), None, 1.5)
    assert got[2] == (dt.datetime(2024, 3, 5, 1, 2, 3), None, 2.25)
    for bad_date in (3, 4, 8, 9, 12, 13):
        assert got[bad_date][0] is None and got[bad_date][1] == "bad_date"
    for bad_time in (5, 6, 7, 11):
        assert got[bad_time][0] is None and got[bad_time][1] == "bad_time"
    assert got[10][0] == dt.datetime(2024, 2, 29, 23, 59, 59)
    for junk in (10, 11, 12, 14, 15):
        assert got[junk][2] is None
    assert got[13][2] == -0.5


def test_redelivered_copies_collapse(spark):
    t0 = dt.datetime(2024, 3, 5, 10, 0, 5)
    rows = [
        (1, 100, 11, "5/3/2024", "10:00:00", "1.0", t0),
        (1, 100, 12, "5/3/2024", "10:00:00", "1.0", t0 + dt.timedelta(hours=3)),
        (1, 100, 11, "5/3/2024", "10:00:00", "1.0", t0),
        (2, 100, 11, "5/3/2024", "10:00:00", "1.2", t0),
        (3, 100, 11, "x", "10:00:00", "1.0", t0),
        (3, 100, 12, "5/3/2024", "10:01:00", "1.0", t0 + dt.timedelta(hours=1)),
    ]
    raw = spark.createDataFrame(rows, "record_id long, meter_id long, file_id long, "
                                      "reading_date string, reading_time string, "
                                      "global_active_power string, received_at timestamp_ntz")
    out = {r.record_id: r for r in I.clean_readings(raw).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].received_at == t0
    assert out[3].ts == dt.datetime(2024, 3, 5, 10, 1)


def _minutes(hour: int, n: int, observed: int, value: float = 2.0):
    base = dt.datetime(2024, 3, 4, hour)
    rows = []
    for i in range(n):
        on = i < observed
        rows.append((hour * 100 + i, 1, base + dt.timedelta(minutes=i % 60),
                     value if on else None, 0.5 * value / 2 if on else None,
                     240.0 if on else None, 10.0 if on else None,
                     1.0 if on else None, 2.0 if on else None, 3.0 if on else None, base))
    return rows


def test_coverage_boundaries(spark):
    rows = (_minutes(0, 60, 60) + _minutes(1, 60, 11) + _minutes(2, 60, 10)
            + _minutes(3, 60, 0) + _minutes(4, 30, 30) + _minutes(5, 60, 60, value=0.0))
    readings = spark.createDataFrame(rows, READINGS)
    hourly = enrich_hourly(hourly_rollup(readings))
    got = {r.hour.hour: r for r in hourly.collect()}
    expect = {  # rows, observed, y, sub1 obs, sub1 est, full, full data, unmetered, from est
        0: (60, 60, 2.0, 60.0, 60.0, 1, 1, 1640.0, 1640.0),
        1: (60, 11, 2.0, 11.0, 60.0, 1, 0, 1934.0, 1640.0),
        2: (60, 10, 2.0, 10.0, None, 1, 0, 1940.0, None),
        3: (60, 0, None, None, None, 1, 0, None, None),
        4: (30, 30, 2.0, 30.0, 60.0, 0, 0, 1820.0, 1640.0),
    }
    for h, e in expect.items():
        r = got[h]
        actual = (r.n_minute_rows, r.n_nonempty_rows, r.y_kw_mean, r.sub_1_wh_obs,
                  r.sub_1_wh_est, r.is_full_hour, r.is_full_data_hour, r.unmetered_wh_est,
                  r.unmetered_wh_est_from_est)
        assert actual == pytest.approx(e) if None not in e else actual == e
    assert got[0].react_ratio == pytest.approx(0.25)
    assert got[0].kw_from_vi == pytest.approx(2.4)
    assert (got[0].sub_1_share, got[0].sub_2_share, got[0].sub_3_share) == pytest.approx(
        (1 / 6, 1 / 3, 1 / 2))
    assert got[5].react_ratio is None
    assert got[5].y_kw_mean == 0.0


def test_histogram_counts_every_value(spark):
    vals = [0.0, 0.1, 0.2, 0.30000000000000004, 1.0, 1.0, 2.5, 10.0, None]
    rows = [(i, 1, dt.datetime(2024, 3, 4, 0, i), v, None, None, None, None, None, None,
             dt.datetime(2024, 3, 4)) for i, v in enumerate(vals)]
    rows += [(100, 2, dt.datetime(2024, 3, 4), 3.0, None, None, None, None, None, None,
              dt.datetime(2024, 3, 4))]
    hist = P.target_histogram(spark.createDataFrame(rows, READINGS))
    per = {m: sum(r.n for r in hist.collect() if r.meter_id == m) for m in (1, 2)}
    assert per == {1: 8, 2: 1}
    # A value lies inside the edges of the bin it was counted in.
    flat = hist.where(F.col("meter_id") == 2).where(F.col("n") > 0).first()
    assert flat.bin_lo <= 3.0 <= flat.bin_hi
    assert hist.groupBy("meter_id").count().where("count != 100").count() == 0


def test_a_filter_on_the_parsed_time_matches_each_text_once(spark, capsys):
    """A filter repeats the expression of the column it tests, so the expression has to be short."""
    raw = spark.createDataFrame([("5/3/2024", "7:00:00")], "reading_date string, reading_time string")
    valid = I.parse_readings(raw).where(F.col("ts").isNotNull()).select("ts")
    valid.explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_replace(") + plan.count("RLIKE(") <= 2
    assert valid.first()[0] == dt.datetime(2024, 3, 5, 7)
