"""The forecasting chain as stored stages.

``Chain`` knows how to derive each stage from the landed tables of one input folder and stores
every stage it builds under the session's checkpoint folder, so later reports read the stored
table (lineage cut, nothing recomputed from raw after an executor loss). Reports share a stage until
a job rebuilds it or one that it derives from:

    meter_readings -> readings (+ quarantine) -> hourly -> features -> split (+ baselines)
    forecast_batches -> batch report -> prediction store
    store + baselines + split -> residuals -> alerts

Stored tables are partitioned by month where a month is the natural unit of late-data merges.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlab.functions.calendar import month_start
from meterlab.operators import alerts as A
from meterlab.operators import baselines as B
from meterlab.operators import evaluate as E
from meterlab.operators import ingest as I
from meterlab.operators import store as S
from meterlab.operators.features import build_features
from meterlab.operators.rollup import hourly_rollup
from meterlab.operators.splits import shared_cutoff, split_shared_hours, with_split
from meterlab.plans.prediction_store import PredictionStore
from meterlab.plans.workspace import checkpoint_root, predictions_for, warehouse_for
from meterlab.schemas import FEATURE_COLUMNS, HOURLY_COLUMNS, MEASURE_COLUMNS, PREDICTION_COLUMNS, READINGS_COLUMNS
from meterlab.sources.tables import read_table, spread
from meterlab.sources.text import export_lines

_CHAINS: dict[tuple[str, str], "Chain"] = {}
_CHAINS_LOCK = threading.Lock()

#: Stages in the order in which they derive from each other.
DERIVED = ("readings", "ingest_report", "hourly", "features", "split", "tuning", "residuals", "thresholds", "alerts", "incidents")


class Chain:
    """Stored stages derived from the landed tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.warehouse = (warehouse or warehouse_for(spark, self.root)).rstrip("/")
        # Predictions outlast the session, unless the chain has a folder of its own.
        self._predictions = self.path("prediction_store") if warehouse else predictions_for(spark, self.root)
        self._built: set[str] = set()
        self._schemas: dict[str, object] = {}
        self._paths: dict[str, str] = {}
        # Reports may run from several threads of one application; a stage is built once.
        self._lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Chain":
        """The session's chain for ``root`` (stages are shared between reports)."""
        key = (checkpoint_root(spark), root.rstrip("/"))
        with _CHAINS_LOCK:
            if key not in _CHAINS or _CHAINS[key].spark is not spark:
                _CHAINS[key] = cls(spark, root)
            return _CHAINS[key]

    # -- helpers ---------------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return spread(df) if name == "meter_readings" else df

    def path(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Build and store a named stage once per session; read it back from storage."""
        return self._stage(name, build, partition_by)

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Store a table under a name, in place of what stood there, and read it back."""
        with self._lock:
            self._built.discard(name)
            return self._stage(name, lambda: table)

    def _stage(self, name: str, build: Callable[[], DataFrame],
               partition_by: tuple[str, ...] = ()) -> DataFrame:
        with self._lock:
            return self._stage_locked(name, build, partition_by)

    def _stage_locked(self, name: str, build: Callable[[], DataFrame],
                      partition_by: tuple[str, ...]) -> DataFrame:
        if name not in self._built:
            df = build()
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            # A table that is built again gets a new folder: earlier results may still be read.
            path = self.path(name) if name not in self._paths else f"{self.path(name)}-{uuid.uuid4().hex[:12]}"
            writer.parquet(path)
            self._paths[name] = path
            self._schemas[name] = df.schema
            self._built.add(name)
        return self._stored(name)

    def _stored(self, name: str) -> DataFrame:
        """A stage built in this session, read back with the plan's schema (not inference,
        so an empty stage with no files still reads as empty)."""
        return self.spark.read.schema(self._schemas[name]).parquet(self._paths[name])

    def outdate(self, name: str) -> "Chain":
        """Have a stage, and those that derive from it, built anew from the current input."""
        with self._lock:
            self._built.difference_update(DERIVED[DERIVED.index(name):])
        return self

    # -- ingest ----------------------------------------------------------------------------
    def readings(self) -> DataFrame:
        """Typed readings, one per record, stored by month of ``ts`` and clustered by meter.

        Files are sorted by meter and time within each month, so Parquet row-group statistics
        let a scan for some meters or hours skip most of the table. A meter's day lies in one file,
        so that reports by meter and hour add up nearly all rows before they shuffle. The ingest counts (rows
        read, bad timestamps, rows written) are observed during the same write and stored as
        the ``ingest_report`` table.
        """
        with self._lock:
            if "readings" not in self._built:
                read_obs, written_obs = Observation("ingest_read"), Observation("ingest_written")
                parsed = I.parse_readings(self.raw("meter_readings")).observe(
                    read_obs, F.count(F.lit(1)).alias("rows_read"),
                    F.count_if(F.col("ts").isNull()).alias("bad_ts"),
                )
                cleaned = I.collapse_copies(parsed).observe(
                    written_obs, F.count(F.lit(1)).alias("rows_written")
                )
                self._stage(
                    "readings",
                    lambda: I.with_month(cleaned)
                    .repartition("meter_id", F.to_date("ts"))
                    .sortWithinPartitions("month", "meter_id", "ts"),
                    ("month",),
                )
                read, written = read_obs.get, written_obs.get
                report = [(read["rows_read"], read["bad_ts"], written["rows_written"])]
                self._stage(
                    "ingest_report",
                    lambda: self.spark.createDataFrame(
                        report, "rows_read long, bad_ts long, rows_written long"
                    ),
                )
        return self._stored("readings").select(*READINGS_COLUMNS)

    def ingest_report(self) -> DataFrame:
        """Rows read, rows with bad timestamps and readings written by this chain's ingest."""
        self.readings()
        return self._stored("ingest_report")

    def current_readings(self) -> DataFrame:
        """One reading per meter and minute, stored beside the readings."""
        with self._lock:
            self._built.discard("current_readings")
            return self._stage("current_readings", lambda: I.apply_corrections(self.readings()))

    def text_readings(self) -> DataFrame:
        """Readings of the exported text files; the table is replaced by every call."""
        with self._lock:
            self._built.difference_update(("text_readings", "text_report"))
            read, written = Observation("text_read"), Observation("text_written")
            lines = I.parse_readings(export_lines(self.raw("reading_exports"))).observe(
                read, F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("ts").isNull()).alias("bad_ts")
            )
            rows = lines.where(F.col("ts").isNotNull()).select("export_id", "line", "meter_id", "ts", *MEASURE_COLUMNS)
            table = self._stage(
                "text_readings", lambda: rows.observe(written, F.count(F.lit(1)).alias("rows_written"))
            )
            report = [(read.get["lines_read"], read.get["bad_ts"], written.get["rows_written"])]
            fields = "lines_read long, bad_ts long, rows_written long"
            self._stage("text_report", lambda: self.spark.createDataFrame(report, fields))
        return table

    def quarantine(self) -> DataFrame:
        """Raw rows with invalid timestamps and their reason."""
        return self._stage(
            "quarantine", lambda: I.quarantine_readings(self.raw("meter_readings"))
        )

    # -- hourly and features ---------------------------------------------------------------
    def hourly(self) -> DataFrame:
        """Meter-hours with means, sub-meter energy and coverage, partitioned by month."""
        df = self._stage(
            "hourly",
            lambda: hourly_rollup(self.readings())
            .withColumn("month", month_start(F.col("hour")))
            .sortWithinPartitions("month", "meter_id", "hour"),
            ("month",),
        )
        return df.select(*HOURLY_COLUMNS)

    def features(self) -> DataFrame:
        """The leakage-safe feature table."""
        return self._stage("features", lambda: build_features(self.hourly())).select(
            *FEATURE_COLUMNS
        )

    def split(self) -> DataFrame:
        """Features with row position, subset, training cutoff and last known target.

        ``with_split`` and ``last_known_target`` use the same window partitioning and order, so
        the stage sorts each meter's hours once.
        """
        return self._stage(
            "split", lambda: B.last_known_target(with_split(self.features()))
        )

    def shared_split(self) -> DataFrame:
        """Features with their subset on the calendar that all meters share."""
        return split_shared_hours(self.features(), shared_cutoff(self.features()))

    # -- forecasts and the store -----------------------------------------------------------
    def persistence(self) -> DataFrame:
        return B.persistence_forecast(self.split())

    def ffill(self) -> DataFrame:
        return B.ffill_forecast(self.split())

    def batch_report(self) -> DataFrame:
        """Validation report of the submitted forecast batches."""
        return self._stage("batch_report", lambda: S.validate_batches(self.raw("forecast_batches")))

    def store(self) -> PredictionStore:
        """The prediction store, with every accepted forecast batch (new ones are added once per session)."""
        store = PredictionStore(self.spark, self._predictions)
        with self._lock:
            if "store" not in self._built:
                batches = self.raw("forecast_batches")
                store.append(S.accepted_rows(batches, self.batch_report()))
                self._built.add("store")
        return store

    def batch_versions(self) -> DataFrame:
        """Stored rows of accepted forecast batches (baseline appends excluded)."""
        accepted = self.batch_report().where("accepted").select("batch_id")
        return self.store().read().join(accepted, "batch_id", "left_semi")

    def predictions(self) -> DataFrame:
        """Latest stored batch of every model and meter, plus both baselines."""
        latest = S.latest_versions(self.batch_versions()).select(*PREDICTION_COLUMNS)
        return latest.unionByName(self.persistence()).unionByName(self.ffill())

    def residuals(self) -> DataFrame:
        """Errors of every prediction against the actual load, labelled train or test."""
        return self._stage("residuals", lambda: E.residuals(self.predictions(), self.split()))

    # -- alerts ----------------------------------------------------------------------------
    def thresholds(self) -> DataFrame:
        return self._stage("thresholds", lambda: A.alert_thresholds(self.residuals()))

    def alerts(self) -> DataFrame:
        """Test hours of the alert model with their threshold and class."""
        return self._stage(
            "alerts", lambda: A.classify_alerts(self.residuals(), self.thresholds())
        )

    def incidents(self) -> DataFrame:
        return self._stage("incidents", lambda: A.alert_incidents(self.alerts()))
