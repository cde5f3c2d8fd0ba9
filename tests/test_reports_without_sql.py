"""Reports without a reference query, checked against brute-force values and their laws."""

from __future__ import annotations

import bisect
import datetime as dt

from compare import assert_same
from pyspark.sql import functions as F

from meterlab.operators.ingest import join_history
from meterlab.plans import jobs
from meterlab.schemas import MEASURE_COLUMNS


def _within_rank(values: list[float], got: float, q: float, tol: float = 0.01) -> bool:
    """``got`` is one of ``values`` and its rank is within tol * n of the exact rank q * n."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_history_adds_only_minutes_that_readings_lack(spark, sf001):
    hourly = jobs.build_hourly(spark, sf001)
    longer = jobs.backfill_history(spark, sf001)
    same = longer.where("n_text_rows = 0").drop("n_text_rows")
    keys = ["meter_id", "hour"]
    assert longer.count() > hourly.count() and hourly.join(longer, keys, "left_anti").isEmpty()
    assert_same(same, hourly.join(same.select(keys), keys, "left_semi").toPandas())


def test_history_takes_the_last_line_of_the_last_export(spark):
    """Made-up readings: minute 1 is known, minute 2 stands in two files and twice in the later one."""
    def at(minute):
        return dt.datetime(2024, 2, 5, 10, minute)

    fields = "meter_id long, ts timestamp_ntz, active_kw double"
    others = {c: F.lit(None).cast("double") for c in MEASURE_COLUMNS[1:]}
    known = spark.createDataFrame([(7, at(1), None), (7, at(1), 1.0)], fields).withColumns(others)
    lines = [(1, 0, 7, at(2), 5.0), (2, 0, 7, at(2), 6.0), (2, 1, 7, at(2), None), (1, 1, 7, at(1), 8.0), (3, 0, 7, at(3), 9.0)]
    text = spark.createDataFrame(lines, f"export_id long, line int, {fields}").withColumns(others)
    exports = spark.createDataFrame([(i, at(i)) for i in (1, 2, 3)], "export_id long, exported_at timestamp_ntz")
    got = {(r.ts.minute, r.active_kw, r.from_text) for r in join_history(known, text, exports).collect()}
    assert got == {(1, None, False), (1, 1.0, False), (2, None, True), (3, 9.0, True)}


def test_describe_target_approx(spark, sf001):
    exact = {r.meter_id: r for r in jobs.describe_target(spark, sf001).collect()}
    approx = {r.meter_id: r for r in jobs.describe_target_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    values = {}
    for r in jobs.ingest_readings(spark, sf001).where(F.col("active_kw").isNotNull()).collect():
        values.setdefault(r.meter_id, []).append(r.active_kw)
    for m, e in exact.items():
        a = approx[m]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        assert abs(a.mean - e.mean) < 1e-9
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within_rank(values[m], a[name], q)


def test_distinct_timestamps_approx(spark, sf001):
    exact = {r.meter_id: r for r in jobs.duplicate_timestamps(spark, sf001).collect()}
    for r in jobs.distinct_timestamps_approx(spark, sf001).collect():
        e = exact[r.meter_id]
        assert r.n_rows == e.n_rows
        assert abs(r.n_distinct_ts_approx - e.n_distinct_ts) <= 0.05 * e.n_distinct_ts


def test_error_quantiles_approx(spark, sf001):
    resid = jobs.residuals(spark, sf001).where(F.col("abs_resid").isNotNull()).collect()
    groups = {}
    for r in resid:
        groups.setdefault((r.model_name, r.subset), []).append(r.abs_resid)
    got = {(r.model_name, r.subset): r for r in jobs.error_quantiles_approx(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        assert got[k].n_nonnull == len(vals)
        assert _within_rank(vals, got[k].error_med, 0.5)
        assert _within_rank(vals, got[k].error_q95, 0.95)


def test_empty_rate_matrix_agrees_with_daily_rates(spark, sf001):
    matrix = jobs.empty_rate_matrix(spark, sf001)
    daily = {(r.meter_id, r.day): r.empty_rate for r in jobs.empty_rate_day(spark, sf001).collect()}
    months = [c for c in matrix.columns if c not in ("meter_id", "day_of_month")]
    assert months
    seen = 0
    for r in matrix.collect():
        for ym in months:
            year, month = map(int, ym.split("-"))
            try:
                day = dt.date(year, month, r.day_of_month)
            except ValueError:
                assert r[ym] is None
                continue
            expect = daily.get((r.meter_id, day))
            if expect is None:
                assert r[ym] is None
            else:
                seen += 1
                assert abs(r[ym] - expect) < 1e-12
    assert seen == len(daily)


def test_model_wins_count_every_meter_once(spark, sf001):
    best = jobs.best_model_per_meter(spark, sf001).collect()
    wins = {r.model_name: r.n_meters for r in jobs.model_wins(spark, sf001).collect()}
    expect = {}
    for r in best:
        expect[r.model_name] = expect.get(r.model_name, 0) + 1
    assert wins == expect


def test_full_refresh_reports_every_stage(spark, sf001):
    stages = {r.stage: r.n_rows for r in jobs.full_refresh(spark, sf001).collect()}
    assert stages["readings"] == jobs.ingest_readings(spark, sf001).count()
    assert stages["hourly"] == stages["features"] == jobs.build_hourly(spark, sf001).count()
    assert stages["residuals"] == jobs.residuals(spark, sf001).count()
    assert stages["alerts"] == jobs.classify_alerts(spark, sf001).count()


def test_alert_laws(spark, sf001):
    alerts = jobs.classify_alerts(spark, sf001)
    per_meter_alerts = {r.meter_id: r.n for r in
                        alerts.where("alert = 1").groupBy("meter_id").agg(F.count("*").alias("n")).collect()}
    durations = {r.meter_id: r.total for r in jobs.alert_incidents(spark, sf001)
                 .groupBy("meter_id").agg(F.sum("duration_hrs").alias("total")).collect()}
    assert durations == per_meter_alerts
    hours = {r.meter_id: r.n for r in alerts.groupBy("meter_id").agg(F.count("*").alias("n")).collect()}
    counted = {r.meter_id: r.total for r in jobs.alert_counts(spark, sf001)
               .groupBy("meter_id").agg(F.sum("n_hours").alias("total")).collect()}
    assert counted == hours
    shares = [r.share for r in jobs.incident_durations(spark, sf001).collect()]
    assert not shares or abs(sum(shares) - 1.0) < 1e-12


def test_keyed_stages_never_window_in_one_partition(spark, sf001):
    from meterlab.operators.baselines import last_known_target
    from meterlab.operators.features import build_features
    from meterlab.operators.splits import with_split
    from meterlab.plans.chain import Chain

    chain = Chain.of(spark, sf001)
    for df in (build_features(chain.hourly()),
               last_known_target(with_split(chain.features()))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
        assert "hashpartitioning(meter_id" in plan
