"""Properties: keyed runs equal per-series runs; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from meterlab.operators.features import build_features
from meterlab.operators.ingest import clean_readings
from meterlab.operators.rollup import hourly_rollup
from meterlab.plans import jobs
from meterlab.schemas import METER_READINGS
from meterlab.sources.tables import read_table


def _raw(spark, seed: int):
    """Made-up raw minute rows for three meters, with repeats, gaps and junk values."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    start = dt.datetime(2024, 3, 4)
    for meter in (1, 2, 3):
        for minute in range(0, 60 * 30, rnd.choice([1, 1, 1, 2])):
            ts = start + dt.timedelta(minutes=minute)
            val = rnd.choice(["1.5", "2.25", "?", " 3.000 ", "err", "0.5"])
            rid += 1
            row = (rid, meter, 1 + minute // 120, "GW-1", f"{ts.day}/{ts.month}/{ts.year}",
                   ts.strftime("%H:%M:%S"), val, "0.1", "240", "5", "0", "1", "2",
                   ts + dt.timedelta(seconds=30))
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(row[:2] + (row[2] + 1000,) + row[3:])
    return spark.createDataFrame(rows, METER_READINGS)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_run_equals_per_meter_runs(spark):
    hourly = hourly_rollup(clean_readings(_raw(spark, 1)))
    together = build_features(hourly)
    apart = None
    for m in (1, 2, 3):
        part = build_features(hourly.where(F.col("meter_id") == m))
        apart = part if apart is None else apart.unionByName(part)
    assert _sorted(together) == _sorted(apart)


def test_results_do_not_depend_on_partitioning(spark):
    raw = _raw(spark, 2)
    a = build_features(hourly_rollup(clean_readings(raw.repartition(1))))
    b = build_features(hourly_rollup(clean_readings(raw.repartition(7, "record_id")
                                                     .orderBy(F.rand(3)))))
    cols = [c for c in a.columns]
    ra, rb = _sorted(a.select(cols)), _sorted(b.select(cols))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for p, q in zip(x, y):
            assert (p is None and q is None) or (p == q) or abs(p - q) < 1e-9


def test_ad_hoc_query_binds_parameters(spark, sf001):
    meter = read_table(spark, sf001, "meters").first()["meter_id"]
    out = jobs.query(spark, sf001,
                     "SELECT count(*) AS n FROM hourly WHERE meter_id = :m", {"m": meter})
    direct = jobs.build_hourly(spark, sf001).where(F.col("meter_id") == meter).count()
    assert out.first()["n"] == direct
    names = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"readings", "hourly", "features", "features_train", "features_test",
            "residuals", "predictions"} <= names


def test_results_do_not_depend_on_session_time_zone(spark):
    from meterlab.operators.splits import shared_cutoff, split_shared_hours

    raw = _raw(spark, 3)
    before = spark.conf.get("spark.sql.session.timeZone")

    def run():
        features = build_features(hourly_rollup(clean_readings(raw)))
        cut = shared_cutoff(features)
        return _sorted(split_shared_hours(features, cut).select("meter_id", "hour", "subset"))

    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == new_york
