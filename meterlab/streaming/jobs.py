"""Streaming ingest, hourly rollup and would-alert classification over landed readings.

Exactly once: Spark's checkpoint makes each micro-batch id run until it commits, and this sink
is idempotent per batch id. Batch ids already recorded in the sink's log are skipped; a batch
interrupted before it was recorded is applied again, which changes nothing: readings are stored
once, the quarantine of a batch is overwritten as a whole, and readers take the last written row
of each hour and the last written classes of each meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlab.operators.alerts import ALERT_MODEL, classify_alerts
from meterlab.operators.evaluate import residuals
from meterlab.operators.ingest import parse_readings
from meterlab.operators.splits import with_split
from meterlab.operators.store import latest_versions
from meterlab.plans.incremental import IncrementalChain, growing_table
from meterlab.schemas import METER_READINGS, PREDICTION_COLUMNS, TARGET
from meterlab.sources.tables import spread, stream_path

_BATCHES = T.StructType([T.StructField("batch_id", T.LongType())])


class StreamingChain:
    """Micro-batch sink that keeps readings (and optionally hourly rows and alerts) current.

    ``thresholds`` (meter_id, threshold) and ``predictions`` (model_name, meter_id, hour,
    pred_value) enable alert classification; both are fixed inputs of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, state: str, hourly: bool = False,
                 thresholds: DataFrame | None = None, predictions: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = state.rstrip("/")
        self.alerting = thresholds is not None and predictions is not None
        self.chain = IncrementalChain(
            spark, root, state, maintain_hourly=hourly or self.alerting, maintain_features=False
        )
        self.thresholds = thresholds
        self.predictions = predictions
        if self.alerting:
            none = residuals(predictions.limit(0), self._split(self.chain.hourly().limit(0)))
            classes = classify_alerts(none, thresholds.limit(0)).schema
            self._classes = T.StructType([*classes.fields, T.StructField("run", T.LongType())])

    # -- sink --------------------------------------------------------------------------------
    def _last_batch(self) -> int:
        """The largest batch id applied so far; Spark numbers micro-batches in order."""
        last = growing_table(self.spark, f"{self.state}/_batches", _BATCHES).agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def process(self, raw: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw rows (the ``foreachBatch`` function)."""
        if batch_id <= self._last_batch():
            return
        # Parsed once; only rows for the quarantine keep their text.
        texts = [f.name for f in raw.schema if isinstance(f.dataType, T.StringType)]
        parsed = parse_readings(spread(raw)).withColumns({c: F.when(F.col("ts").isNull(), F.col(c)) for c in texts}).persist()
        bad = parsed.where(F.col("ts").isNull()).select(*raw.columns, "reason")
        bad.write.mode("overwrite").parquet(f"{self.state}/quarantine/batch_id={batch_id}")
        run = self.chain.next_run()
        touched = self.chain.apply_rows(parsed, run)
        parsed.unpersist()
        if self.alerting:
            self._reclassify(touched.select("meter_id").distinct(), run)
        self.spark.createDataFrame([(batch_id,)], _BATCHES).write.mode("append").parquet(f"{self.state}/_batches")

    @staticmethod
    def _split(hourly: DataFrame) -> DataFrame:
        return with_split(hourly.select("meter_id", "hour", TARGET))

    def _reclassify(self, meters: DataFrame, run: int) -> None:
        """Recompute the alert classes of every test hour of the touched meters.

        A meter's test hours follow from its whole series (the split is by position), so all its
        rows are replaced together.
        """
        series = self.chain.hourly().join(meters, "meter_id", "left_semi")
        preds = self.predictions.join(meters, "meter_id", "left_semi")
        classes = classify_alerts(residuals(preds, self._split(series)), self.thresholds)
        classes.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.state}/alerts")

    # -- running -----------------------------------------------------------------------------
    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Consume everything available now, in micro-batches, then stop."""
        reader = self.spark.readStream.schema(METER_READINGS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(stream_path(self.root, "meter_readings"))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.state}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # -- results -----------------------------------------------------------------------------
    def readings(self) -> DataFrame:
        return self.chain.readings()

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/quarantine")

    def hourly(self) -> DataFrame:
        return self.chain.hourly()

    def alert_classes(self) -> DataFrame:
        rows = growing_table(self.spark, f"{self.state}/alerts", self._classes)
        last = rows.groupBy("meter_id").agg(F.max("run").alias("run"))
        return rows.join(last, ["meter_id", "run"], "left_semi").drop("run")


def alert_model_predictions(store_rows: DataFrame, model: str = ALERT_MODEL) -> DataFrame:
    """Rows of the newest stored version of the alert model, per meter."""
    return latest_versions(store_rows.where(F.col("model_name") == model)).select(
        *PREDICTION_COLUMNS
    )
