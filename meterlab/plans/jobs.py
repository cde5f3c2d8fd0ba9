"""Job entry points: each takes a session and a folder of landed tables and returns a DataFrame.

Jobs share the stored stages of ``Chain`` (built once per session and input folder), so a
report reads stored hourly, feature or residual tables rather than re-deriving them from raw
readings. Jobs whose purpose is to write (ingest, rollup, features, the store) do so and return
what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.operators import alerts as A
from meterlab.operators import evaluate as E
from meterlab.operators import ingest as I
from meterlab.operators import profile as P
from meterlab.operators import splits as SP
from meterlab.operators import store as S
from meterlab.operators import drift
from meterlab.operators.rollup import hourly_rollup
from meterlab.plans.chain import Chain
from meterlab.plans.incremental import IncrementalChain
from meterlab.plans.refresh import full_refresh as run_full_refresh
from meterlab.plans.workspace import fresh_folder
from meterlab.streaming.jobs import StreamingChain, alert_model_predictions
from meterlab.schemas import FEATURE_COLUMNS, HOURLY_COLUMNS, STORE_COLUMNS
from meterlab.sources.tables import read_table


#: Landed files that the first increment applies; later ones catch up with a backlog.
FILES_PER_COMMIT = 500
#: Micro-batches in which a stream takes the files that have landed, however many there are.
STREAM_BATCHES = 4


def register_views(spark: SparkSession, chain: Chain) -> None:
    """Expose the readings, hourly, feature, train and test relations by name."""
    split = chain.split()
    chain.readings().createOrReplaceTempView("readings")
    chain.hourly().createOrReplaceTempView("hourly")
    chain.features().createOrReplaceTempView("features")
    cols = [*FEATURE_COLUMNS, "row_num", "total_rows"]
    split.where(F.col("subset") == "train").select(*cols).createOrReplaceTempView("features_train")
    split.where(F.col("subset") == "test").select(*cols).createOrReplaceTempView("features_test")


def query(spark: SparkSession, root: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run an ad-hoc SELECT over the named relations of an input folder.

    Registers ``readings``, ``hourly``, ``features``, ``features_train``, ``features_test``,
    ``residuals`` and ``predictions`` (the store's rows) as temporary views, then runs ``sql``
    with named parameters bound by Spark (``:name`` markers), never spliced into the text.
    """
    chain = Chain.of(spark, root)
    register_views(spark, chain)
    chain.residuals().createOrReplaceTempView("residuals")
    chain.store().rows().createOrReplaceTempView("predictions")
    return spark.sql(sql, args=args or None)


def query_named_tables(
    spark: SparkSession, root: str, statement: str = "SELECT * FROM power_features_test"
) -> DataFrame:
    """Run one SELECT over the readings, hourly, feature, split and prediction tables by name."""
    chain = Chain.of(spark, root)
    columns = [*FEATURE_COLUMNS, "row_num", "total_rows"]
    tables = {
        "raw_power": chain.readings(),
        "power_hourly": chain.hourly(),
        "power_features": chain.features(),
        "power_features_train": chain.split().where(F.col("subset") == "train").select(*columns),
        "power_features_test": chain.split().where(F.col("subset") == "test").select(*columns),
        "model_predictions": chain.store().rows(),
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(statement)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the target and each model input moved between training and test hours."""
    return drift.feature_drift(Chain.of(spark, root).split())


# -- ingest ------------------------------------------------------------------------------------
def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings table: one row per record with a valid timestamp (written, read back)."""
    return Chain.of(spark, root).outdate("readings").readings()


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The current reading of every meter and minute, so that corrected minutes count once."""
    return Chain.of(spark, root).current_readings()


def ingest_readings_text(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the exported text files, cleaned by the rules of the landed table."""
    return Chain.of(spark, root).text_readings().drop("line")


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table over the readings and the older ones of exported text files, no minute twice.

    ``n_text_rows`` counts an hour's readings from text files. The joined readings and the longer
    hourly table are stored as ``history`` and ``history_hourly``, beside the readings.
    """
    chain = Chain.of(spark, root)
    history = I.join_history(chain.readings(), chain.text_readings(), chain.raw("reading_exports"))
    from_text = {"n_text_rows": F.count_if("from_text")}
    return chain.replace("history_hourly", hourly_rollup(chain.replace("history", history), extra=from_text))


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows set aside because their timestamp cannot be parsed, with the reason."""
    q = Chain.of(spark, root).quarantine()
    return q.select("record_id", "meter_id", "file_id", "reading_date", "reading_time", "reason")


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows present, bad timestamps, rows kept and the declared-count check."""
    chain = Chain.of(spark, root)
    return I.ingest_audit(chain.raw("meter_readings"), chain.raw("landed_files"))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rows with bad timestamps and readings written by the ingest.

    The counts are observed while the readings table is written, not by a second pass.
    """
    return Chain.of(spark, root).ingest_report()


def _incremental(spark: SparkSession, root: str, purpose: str, hourly: bool,
                 features: bool) -> IncrementalChain:
    """Run the incremental chain in a new state folder, stopping once and resuming.

    The first run stops after one committed increment, as an interrupted job would; a second
    run over the same state picks up the remaining files.
    """
    state = fresh_folder(spark, root, purpose)

    def make() -> IncrementalChain:
        return IncrementalChain(spark, root, state, FILES_PER_COMMIT, hourly, features)

    make().run(max_increments=1)
    chain = make()
    chain.run()
    return chain


def ingest_resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Readings ingested file by file in landing order, across a stop and a restart."""
    return _incremental(spark, root, "ingest", False, False).readings()


def upsert_hourly_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table kept current by merging recomputed meter-hours as files land."""
    return _incremental(spark, root, "hourly", True, False).hourly()


def refresh_features_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Feature table kept current by recomputing only the rows late readings can affect."""
    chain = _incremental(spark, root, "features", True, True)
    return chain.features()


def _stream(spark: SparkSession, root: str, purpose: str, **kwargs) -> StreamingChain:
    """Consume the landed readings as a stream, then restart it once from its checkpoint.

    Each micro-batch looks up what is stored, so more files make larger batches instead of more.
    """
    state = fresh_folder(spark, root, purpose)
    files = -(-len(read_table(spark, root, "meter_readings").inputFiles()) // STREAM_BATCHES)
    StreamingChain(spark, root, state, **kwargs).run(max_files_per_trigger=files)
    chain = StreamingChain(spark, root, state, **kwargs)
    chain.run(max_files_per_trigger=files)
    return chain


def stream_ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings ingested from a stream of landed rows, exactly once across restarts."""
    return _stream(spark, root, "stream-ingest").readings()


def stream_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup maintained over streamed readings; late rows update their hour."""
    return _stream(spark, root, "stream-hourly", hourly=True).hourly()


def stream_would_alert(spark: SparkSession, root: str) -> DataFrame:
    """Alert classes of test hours, reclassified as streamed readings arrive."""
    chain = Chain.of(spark, root)
    thresholds = chain.thresholds()
    predictions = alert_model_predictions(chain.batch_versions())
    stream = _stream(spark, root, "stream-alerts", thresholds=thresholds,
                     predictions=predictions)
    return stream.alert_classes()


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole chain in order; one row per stage with its stored row count."""
    return run_full_refresh(spark, root)


def gateway_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and day: raw rows, bad timestamps, fully empty rows, files and meters."""
    raw = Chain.of(spark, root).raw("meter_readings")
    return P.gateway_daily_health(I.parse_readings(raw))


# -- profiling ---------------------------------------------------------------------------------
def _readings(spark: SparkSession, root: str) -> DataFrame:
    return Chain.of(spark, root).readings()


def time_extent(spark, root):
    """Per meter: readings, first and last timestamp."""
    return P.time_extent(_readings(spark, root))


def duplicate_timestamps(spark, root):
    """Per meter: readings, distinct timestamps and repeated-timestamp readings."""
    return P.duplicate_timestamps(_readings(spark, root))


def grid_gaps(spark, root):
    """Per meter: readings against a complete one-minute grid over the span."""
    return P.grid_gaps(_readings(spark, root))


def null_pattern(spark, root):
    """Per meter: fully empty, partly empty and complete readings."""
    return P.null_pattern(_readings(spark, root))


def empty_rate_month(spark, root):
    """Share of readings without active power per meter and month."""
    return P.empty_rate(_readings(spark, root), "month")


def empty_rate_day(spark, root):
    """Share of readings without active power per meter and day."""
    return P.empty_rate(_readings(spark, root), "day")


def empty_rate_matrix(spark, root):
    """Daily empty rates, day of month by year-month, per meter."""
    readings = _readings(spark, root)
    months = [
        r["ym"] for r in readings.select(F.date_format("ts", "yyyy-MM").alias("ym"))
        .distinct().orderBy("ym").collect()
    ]
    return P.empty_rate_matrix(readings, months)


def describe_target(spark, root):
    """Per meter summary of minute active power with exact quartiles."""
    return P.describe_target(_readings(spark, root))


def describe_target_approx(spark, root):
    """Per meter summary of minute active power with sketch-based quartiles."""
    return P.describe_target_approx(_readings(spark, root))


def null_count_target(spark, root):
    """Per meter: readings without active power."""
    return P.null_count_target(_readings(spark, root))


def target_histogram(spark, root):
    """Per meter 100-bin histogram of minute active power."""
    return P.target_histogram(_readings(spark, root))


def hour_of_day_profile(spark, root):
    """Per meter mean minute active power by hour of day."""
    return P.hour_of_day_profile(_readings(spark, root))


def empty_minute_runs(spark, root):
    """Outages at minute grain: runs of fully empty minutes."""
    return P.empty_minute_runs(_readings(spark, root))


def distinct_timestamps_approx(spark, root):
    """Per meter sketch estimate of distinct reading timestamps."""
    return P.distinct_timestamps_approx(_readings(spark, root))


def unregistered_meter_readings(spark, root):
    """Meters that send readings but are absent from the register."""
    chain = Chain.of(spark, root)
    return P.unregistered_meter_readings(chain.readings(), chain.raw("meters"))


def readings_outside_service(spark, root):
    """Per registered meter: readings before installation or after removal."""
    chain = Chain.of(spark, root)
    return P.readings_outside_service(chain.readings(), chain.raw("meters"))


def gateway_pairing(spark, root):
    """Raw rows per meter and relaying gateway, flagged against the meter's home gateway."""
    chain = Chain.of(spark, root)
    return P.gateway_pairing(chain.raw("meter_readings"), chain.raw("meters"))


def late_arrivals(spark, root):
    """Per meter and day: how late readings reached the head-end."""
    return P.late_arrivals(_readings(spark, root))


# -- hourly, features, splits ------------------------------------------------------------------
def build_hourly(spark, root):
    """The stored hourly table (replaced as a whole)."""
    return Chain.of(spark, root).outdate("hourly").hourly().select(*HOURLY_COLUMNS)


def hourly_coverage_summary(spark, root):
    """Per meter counts of complete, data-complete, target-less and estimable hours."""
    return P.hourly_coverage_summary(Chain.of(spark, root).hourly())


def fleet_hourly_load(spark, root):
    """Fleet load per hour with the number of meters reporting."""
    return E.fleet_hourly_load(Chain.of(spark, root).hourly())


def build_features(spark, root):
    """The stored leakage-safe feature table (replaced as a whole)."""
    return Chain.of(spark, root).outdate("features").features()


def split_train_test(spark, root):
    """Per-meter chronological 80/20 split; also registers the relations by name."""
    chain = Chain.of(spark, root)
    register_views(spark, chain)
    return SP.split_rows(chain.split()).select("meter_id", "hour", "row_num", "total_rows", "subset")


def split_shared_hours(spark, root):
    """Split on the fleet's shared calendar: every train hour precedes every test hour."""
    return Chain.of(spark, root).shared_split().select("meter_id", "hour", "subset")


def expanding_folds(spark, root, k: int = 3):
    """Time-ordered expanding-window folds over each meter's training rows."""
    train = Chain.of(spark, root).split().where(F.col("subset") == "train")
    return SP.expanding_folds(train, k)


# -- baselines and the store -------------------------------------------------------------------
def _baseline(spark, root, which: str) -> DataFrame:
    chain = Chain.of(spark, root)
    rows = chain.persistence() if which == "persistence" else chain.ffill()
    chain.store().append(rows)
    return rows


def persistence_forecast(spark, root):
    """Baseline 'baseline_lag1' for every split row; appended to the store as a new version."""
    return _baseline(spark, root, "persistence")


def ffill_forecast(spark, root):
    """Baseline 'baseline_ffill_lag1' for every split row; appended to the store."""
    return _baseline(spark, root, "ffill")


def validate_forecast_batches(spark, root):
    """Accepted and rejected forecast batches with the reason."""
    return Chain.of(spark, root).batch_report()


def append_predictions(spark, root):
    """Accepted forecast batches in the versioned store."""
    return Chain.of(spark, root).batch_versions().select(*STORE_COLUMNS)


def next_version(spark, root):
    """Version the next batch of each stored model and meter would receive."""
    return S.next_versions(Chain.of(spark, root).batch_versions())


def latest_predictions(spark, root):
    """The newest stored batch of every model for every meter, whole."""
    return S.latest_versions(Chain.of(spark, root).batch_versions()).select(*STORE_COLUMNS)


def prediction_versions(spark, root):
    """Stored versions with batch, submission time, size and hour range."""
    rows = Chain.of(spark, root).batch_versions()
    index = rows.groupBy("model_name", "meter_id", "model_ver").agg(
        F.min("submitted_at").alias("submitted_at")
    )
    return S.version_report(rows, index)


def compare_versions(spark, root):
    """Test error of every stored forecast version beside that of the version it replaced."""
    chain = Chain.of(spark, root)
    return E.compare_versions(chain.batch_versions(), chain.split())


# -- evaluation --------------------------------------------------------------------------------
def residuals(spark, root):
    """Errors of every prediction against the actual hourly load."""
    return Chain.of(spark, root).residuals()


def error_metrics(spark, root):
    """Fleet-wide error metrics per model and subset."""
    return E.error_metrics(Chain.of(spark, root).residuals())


def meter_error_metrics(spark, root):
    """Error metrics per model, meter and subset."""
    return E.meter_error_metrics(Chain.of(spark, root).residuals())


def leaderboard(spark, root):
    """Train and test metrics side by side per model, ranked by test MAE."""
    return E.leaderboard(E.error_metrics(Chain.of(spark, root).residuals()))


def model_wins(spark, root):
    """How many meters each model wins on test MAE."""
    return E.model_wins(E.best_model_per_meter(E.test_mae_by_meter(
        Chain.of(spark, root).residuals())))


def best_model_per_meter(spark, root):
    """Per meter the model with the lowest test MAE and the runner-up MAE."""
    return E.best_model_per_meter(E.test_mae_by_meter(Chain.of(spark, root).residuals()))


def mae_by_hour_of_day(spark, root):
    """Test MAE per hour of day for the compared models."""
    return E.mae_by(Chain.of(spark, root).residuals(), "hour_of_day")


def mae_by_day_of_week(spark, root):
    """Test MAE per weekday (0 = Monday) for the compared models."""
    return E.mae_by(Chain.of(spark, root).residuals(), "day_of_week")


def mae_by_month(spark, root):
    """Test MAE per year-month for the compared models."""
    return E.mae_by(Chain.of(spark, root).residuals(), "month")


def metrics_by_tariff(spark, root):
    """Test error metrics per model and tariff group."""
    chain = Chain.of(spark, root)
    return E.metrics_by_tariff(chain.residuals(), chain.raw("meters"))


def forecast_coverage(spark, root):
    """Per model and meter: share of the meter's test hours that have a forecast."""
    chain = Chain.of(spark, root)
    return E.forecast_coverage(chain.predictions(), chain.split())


def error_quantiles_approx(spark, root):
    """Sketch-based median and 95th percentile of absolute error per model and subset."""
    return E.error_quantiles_approx(Chain.of(spark, root).residuals())


# -- alerts ------------------------------------------------------------------------------------
def alert_threshold(spark, root):
    """Per meter alert threshold from the alert model's training errors."""
    return Chain.of(spark, root).thresholds()


def classify_alerts(spark, root):
    """Alert class of every test hour of the alert model."""
    return Chain.of(spark, root).alerts()


def alert_counts(spark, root):
    """Test hours per meter and alert class, all classes shown."""
    return A.alert_counts(Chain.of(spark, root).alerts())


def alert_summary(spark, root):
    """One-line alert backtest summary per meter."""
    return A.alert_summary(Chain.of(spark, root).alerts())


def alert_incidents(spark, root):
    """Runs of consecutive alert hours with error statistics."""
    return Chain.of(spark, root).incidents()


def incident_durations(spark, root):
    """Number and share of incidents per duration."""
    return A.incident_durations(Chain.of(spark, root).incidents())


def outage_intervals(spark, root):
    """Runs of test hours with a prediction but no ground truth."""
    return A.outage_intervals(Chain.of(spark, root).alerts())


def top_incidents(spark, root, k: int = 10):
    """The k incidents with the largest maximum absolute error."""
    return A.top_incidents(Chain.of(spark, root).incidents(), k)


def top_incidents_with_context(spark, root, k: int = 10):
    """Top incidents with actual, forecast and previous actual at their first hour."""
    chain = Chain.of(spark, root)
    return A.incident_context(A.top_incidents(chain.incidents(), k), chain.residuals())

