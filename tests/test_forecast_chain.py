"""Hand-computed cases for features, splits, baselines, the store, metrics and alerts."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlab.operators import alerts as A
from meterlab.operators import evaluate as E
from meterlab.operators import store as S
from meterlab.operators.baselines import ffill_forecast, last_known_target, persistence_forecast
from meterlab.operators.features import build_features
from meterlab.operators.quantiles import grouped_percentiles, ranked_percentiles
from meterlab.operators.splits import expanding_folds, with_split
from meterlab.plans.chain import Chain
from meterlab.plans.prediction_store import PredictionStore, StoreError
from meterlab.plans.workspace import checkpoint_root
from meterlab.schemas import HOURLY_COLUMNS

T0 = dt.datetime(2024, 3, 4)
TARGETS = [1, 2, None, 4, 6, 5, 7, 8, 9, None, None, 12]


def _hourly(spark, targets, meter=1, start=T0):
    rows = []
    for i, y in enumerate(targets):
        rows.append((meter, start + dt.timedelta(hours=i), None if y is None else float(y),
                     *([None] * 9), 60, 0 if y is None else 60, 1, int(y is not None)))
    schema = ("meter_id long, hour timestamp_ntz, y_kw_mean double, react_power_kw_mean double, "
              "voltage_v_mean double, intensity_a_mean double, sub_1_wh_obs double, "
              "sub_2_wh_obs double, sub_3_wh_obs double, sub_1_wh_est double, "
              "sub_2_wh_est double, sub_3_wh_est double, n_minute_rows long, "
              "n_nonempty_rows long, is_full_hour int, is_full_data_hour int")
    return spark.createDataFrame(rows, schema).select(*HOURLY_COLUMNS)


@pytest.fixture(scope="module")
def split(spark):
    return last_known_target(with_split(build_features(_hourly(spark, TARGETS)))).cache()


def _by_row(df, col):
    return [r[col] for r in df.orderBy("hour").collect()]


def test_lags_trailing_means_and_split(split):
    assert _by_row(split, "y_kw_mean_lag1") == [None, 1, 2, None, 4, 6, 5, 7, 8, 9, None, None]
    roll = _by_row(split, "y_kw_mean_roll3_lag1")
    expect = [None, 1, 1.5, 1.5, 3, 5, 5, 6, 20 / 3, 8, 8.5, 9]
    assert roll[0] is None and all(math.isclose(a, b) for a, b in zip(roll[1:], expect[1:]))
    assert _by_row(split, "last_known") == [None, 1, 2, 2, 4, 6, 5, 7, 8, 9, 9, 9]
    assert _by_row(split, "subset") == ["train", "train", None] + ["train"] * 6 + ["test"] * 3


def _rows_of(df):
    return sorted((r.hour - T0).seconds // 3600 + 1 for r in df.collect())


def test_baselines_predict_the_listed_rows(split):
    hours = _rows_of
    assert hours(persistence_forecast(split)) == [2, 5, 6, 7, 8, 9, 10]
    assert hours(ffill_forecast(split)) == [2, 4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_ffill_metrics(split):
    resid = E.residuals(ffill_forecast(split), split)
    m = {r.subset: r for r in E.error_metrics(resid).collect()}
    tr, te = m["train"], m["test"]
    assert tr.n == 7 and tr.n_nonnull == 7
    assert tr.bias == pytest.approx(8 / 7) and tr.mae == pytest.approx(10 / 7)
    assert tr.rmse == pytest.approx(math.sqrt(16 / 7))
    assert tr.error_med == pytest.approx(1) and tr.error_q95 == pytest.approx(2)
    assert (te.n, te.n_nonnull) == (3, 1) and te.mae == pytest.approx(3)


def test_expanding_folds(spark):
    train = _hourly(spark, list(range(1, 11))).withColumn("meter_id", F.lit(1).cast("long"))
    folds = expanding_folds(train, 3).collect()
    got = {}
    for r in folds:
        got.setdefault((r.fold, r.role), []).append((r.hour - T0).seconds // 3600 + 1)
    assert sorted(got[(0, "fit")]) == [1, 2, 3, 4] and sorted(got[(0, "eval")]) == [5, 6]
    assert sorted(got[(1, "fit")]) == list(range(1, 7)) and sorted(got[(1, "eval")]) == [7, 8]
    assert sorted(got[(2, "fit")]) == list(range(1, 9)) and sorted(got[(2, "eval")]) == [9, 10]
    short = _hourly(spark, [1, 2, 3])
    assert expanding_folds(short, 3).count() == 0


def _preds(spark, model, hours, value=1.0, meter=1):
    return spark.createDataFrame(
        [(model, meter, T0 + dt.timedelta(hours=h), value) for h in hours],
        "model_name string, meter_id long, hour timestamp_ntz, pred_value double",
    )


def test_store_versions_and_latest(spark):
    store = PredictionStore(spark, f"{checkpoint_root(spark)}/test-store-{uuid.uuid4().hex[:8]}")
    store.append(_preds(spark, "a", [0, 1, 2]))
    store.append(_preds(spark, "a", [1, 2], value=2.0))
    store.append(_preds(spark, "b", [0]))
    rows = store.rows()
    versions = {(r.model_name, r.model_ver) for r in rows.collect()}
    assert versions == {("a", 0), ("a", 1), ("b", 0)}
    latest = {(r.model_name, r.hour.hour, r.pred_value) for r in S.latest_versions(rows).collect()}
    assert latest == {("a", 1, 2.0), ("a", 2, 2.0), ("b", 0, 1.0)}
    nxt = {(r.model_name, r.next_version) for r in S.next_versions(rows).collect()}
    assert nxt == {("a", 2), ("b", 1)}
    with pytest.raises(StoreError):
        store.append(_preds(spark, "c", [0, 0]))
    with pytest.raises(StoreError):
        store.append(_preds(spark, "c", [0], value=None))
    assert {r.model_name for r in store.rows().collect()} == {"a", "b"}


def test_batches_are_numbered_by_their_earliest_row(spark):
    """Batch 11 has the earlier row for meter 1, but batch 10 began earlier, with meter 2."""
    rows = [(10, 9, 1), (10, 7, 2), (11, 8, 1)]
    batches = spark.createDataFrame(
        [("a", meter, T0, 1.0, batch, T0 + dt.timedelta(hours=h)) for batch, h, meter in rows],
        "model_name string, meter_id long, hour timestamp_ntz, pred_value double, batch_id long, submitted_at timestamp_ntz",
    )
    got = {(r.meter_id, r.batch_id): r.model_ver for r in S.version_index(batches).collect()}
    assert got == {(1, 10): 0, (1, 11): 1, (2, 10): 0}


def test_later_sessions_continue_the_versions_in_folders_of_their_own(spark, tmp_path):
    root = str(tmp_path)
    for session in (spark, spark.newSession()):
        store = Chain(session, root)._predictions
        PredictionStore(session, store).append(_preds(session, "a", [0, 1]))
    rows = PredictionStore(spark, store).read().withColumn("folder", F.regexp_replace(F.input_file_name(), "/[^/]*$", ""))
    assert {r.model_ver for r in rows.collect()} == {0, 1}
    assert rows.groupBy("folder").agg(F.count_distinct("model_ver").alias("n")).where("n > 1").isEmpty()


def test_batch_validation_reasons(spark):
    rows = [
        (1, "gbt_mae", 1, 0, 1.0), (1, "gbt_mae", 1, 1, 1.0),
        (2, "gbt_mae", 1, 0, None),
        (3, "gbt_mae", 1, 0, 1.0), (3, "gbt_rmse", 1, 1, 1.0),
        (4, "../x", 1, 0, 1.0), (5, "..", 1, 0, 1.0),
        (6, "gbt_mae", 1, 0, 1.0), (6, "gbt_mae", 1, 0, 1.0),
        (7, "Gbt-Mae.v2", 1, 0, 1.0), (8, "", 1, 0, 1.0),
    ]
    df = spark.createDataFrame(
        [(b, m, T0, meter, T0 + dt.timedelta(hours=h), v) for b, m, meter, h, v in rows],
        "batch_id long, model_name string, submitted_at timestamp_ntz, meter_id long, "
        "hour timestamp_ntz, pred_value double",
    )
    got = {r.batch_id: (r.accepted, r.reason, r.model_name) for r in S.validate_batches(df).collect()}
    assert got[1] == (True, None, "gbt_mae")
    assert got[2][1] == "null_field"
    assert got[3] == (False, "mixed_model", None)
    assert got[4][1] == "bad_name" and got[5][1] == "bad_name" and got[8][1] == "bad_name"
    assert got[6][1] == "repeated_hour"
    assert got[7] == (True, None, "Gbt-Mae.v2")


def test_alert_backtest(spark):
    train = spark.createDataFrame(
        [("gbt_mae_tuned", 1, "train", T0 + dt.timedelta(hours=h), e, e)
         for h, e in enumerate([1.0, 2.0, 3.0, 10.0])],
        "model_name string, meter_id long, subset string, hour timestamp_ntz, gt double, "
        "abs_resid double",
    )
    assert A.alert_thresholds(train).first().threshold == pytest.approx(8.95)

    gts = [3, 2, 2.5, 4, None, None, 5, 1.5, None, 1]
    resid = spark.createDataFrame(
        [("gbt_mae_tuned", 1, "test", T0 + dt.timedelta(hours=h), None if g is None else float(g),
          1.0, None if g is None else g - 1.0, None if g is None else abs(g - 1.0),
          None if g is None else (g - 1.0) ** 2) for h, g in enumerate(gts)],
        "model_name string, meter_id long, subset string, hour timestamp_ntz, gt double, "
        "pred double, resid double, abs_resid double, sq_resid double",
    )
    thresholds = spark.createDataFrame([(1, 1.0, 4)], "meter_id long, threshold double, n_train long")
    alerts = A.classify_alerts(resid, thresholds).cache()
    assert _by_row(alerts, "alert") == [1, 0, 1, 1, 2, 2, 1, 0, 2, 0]
    inc = A.alert_incidents(alerts).orderBy("incident_id").collect()
    assert [(r.start.hour, r.end.hour, r.duration_hrs) for r in inc] == [(0, 0, 1), (2, 3, 2), (6, 6, 1)]
    assert [r.mean_abs_error for r in inc] == pytest.approx([2, 2.25, 4])
    out = A.outage_intervals(alerts).orderBy("outage_id").collect()
    assert [(r.start.hour, r.end.hour) for r in out] == [(4, 5), (8, 8)]
    s = A.alert_summary(alerts).first()
    assert s.missing_rate == pytest.approx(0.3) and s.alert_rate == pytest.approx(4 / 7)
    assert s.mean_err_alerts == pytest.approx(2.625) and s.mean_err == pytest.approx(12 / 7)
    assert s.q_err == pytest.approx(3.7) and s.max_err == pytest.approx(4)
    counts = {r.alert: r.n_hours for r in A.alert_counts(alerts).collect()}
    assert counts == {0: 3, 1: 4, 2: 3}
    top = A.incident_context(A.top_incidents(A.alert_incidents(alerts)), resid).collect()
    ctx = {r.start.hour: (r.prev_gt, r.delta_gt) for r in top}
    assert ctx[0] == (None, None) and ctx[2] == (2.0, pytest.approx(0.5)) and ctx[6] == (None, None)
    durations = {r.duration_hrs: r.n_incidents for r in A.incident_durations(A.alert_incidents(alerts)).collect()}
    assert durations == {1: 2, 2: 1}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 50))),
                min_size=1, max_size=120),
       st.integers(1, 9))
def test_distributed_quantiles_equal_percentile(spark, values, parts):
    df = spark.createDataFrame([(g, None if v is None else v / 4.0) for g, v in values],
                               "g int, v double")
    qs, names = (0.0, 0.5, 0.95, 1.0), ("a", "b", "c", "d")
    exact = {r.g: tuple(r[1:]) for r in grouped_percentiles(df, ["g"], "v", qs, names).collect()}
    ranked = {r.g: tuple(r[1:]) for r in
              ranked_percentiles(df, ["g"], "v", qs, names, num_partitions=parts).collect()}
    assert exact.keys() == ranked.keys()
    for g in exact:
        assert ranked[g] == pytest.approx(exact[g])


def test_features_never_look_ahead(spark):
    base = [float(i % 7) for i in range(200)]
    changed = base[:150] + [99.0] * 50
    cols = [c for c in build_features(_hourly(spark, base)).columns
            if c not in ("y_kw_mean", "hour_of_day", "day_of_week", "month_of_year", "is_weekend")]
    a = build_features(_hourly(spark, base)).where(F.col("hour") <= T0 + dt.timedelta(hours=150))
    b = build_features(_hourly(spark, changed)).where(F.col("hour") <= T0 + dt.timedelta(hours=150))
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_feature_plan_has_one_window_and_no_python(spark):
    plan = build_features(_hourly(spark, TARGETS))._jdf.queryExecution().executedPlan().toString()
    window_nodes = [line for line in plan.splitlines() if "Window [" in line]
    assert len(window_nodes) == 1, plan
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan
