"""The versioned prediction store on plain Parquet.

Layout: every append writes a new folder ``commit=<seq>-<token>``, with one folder for each model and
version in it, and then records the commit in a small log under ``_log``. Readers only read folders named in
the log, so a crashed append leaves an orphan folder nobody reads, never a half-visible version.
Data folders are never overwritten. Appends of batches already in the store are skipped, so
re-running a load is harmless. The store assumes one writer per model at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlab.operators.store import stamp_versions, validate_store_rows, version_index
from meterlab.schemas import STORE_COLUMNS

_STORE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model_ver", T.IntegerType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("pred_value", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])
_LOG_SCHEMA = "seq long, commit string"


class StoreError(ValueError):
    """Rows violate the store's constraints; nothing was written."""


class PredictionStore:
    """Append-only, versioned predictions at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> list[tuple[int, str]]:
        """Committed folders in commit order (one small row per append)."""
        log = f"{self.path}/_log"
        # Starts the log of a new store, and leaves one that exists as it is.
        self.spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(log)
        return sorted((r["seq"], r["commit"]) for r in self.spark.read.schema(_LOG_SCHEMA).parquet(log).collect())

    def read(self) -> DataFrame:
        """All committed rows, with ``submitted_at``."""
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], _STORE_SCHEMA)
        dirs = [f"{self.path}/commit={c}" for _, c in commits]
        df = self.spark.read.schema(_STORE_SCHEMA).option("basePath", self.path).parquet(*dirs)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in _STORE_SCHEMA.fields])

    def rows(self) -> DataFrame:
        """Committed rows in the store's column order."""
        return self.read().select(*STORE_COLUMNS)

    def index(self) -> DataFrame:
        """One row per stored version."""
        return self.read().groupBy("model_name", "meter_id", "model_ver").agg(
            F.min("batch_id").alias("batch_id"), F.min("submitted_at").alias("submitted_at")
        )

    def append(self, rows: DataFrame) -> str:
        """Append prediction rows as new versions; returns the commit's folder name.

        ``rows`` carry model_name, meter_id, hour, pred_value and optionally batch_id and
        submitted_at. Rows without a batch get one batch per model and meter of this append,
        stamped now. Batches already stored are skipped. Versions continue each model and
        meter's numbering in submission order. Rows are validated before anything is written.
        """
        token = uuid.uuid4().hex[:12]
        if "batch_id" not in rows.columns:
            rows = rows.withColumn("batch_id", F.lit(None).cast("bigint"))
        if "submitted_at" not in rows.columns:
            rows = rows.withColumn("submitted_at", F.lit(None).cast("timestamp_ntz"))
        rows = rows.select(
            "model_name", "meter_id", "hour", "pred_value",
            F.coalesce(
                F.col("batch_id"), F.abs(F.xxhash64("model_name", "meter_id", F.lit(token)))
            ).alias("batch_id"),
            F.coalesce(F.col("submitted_at"), F.localtimestamp()).alias("submitted_at"),
        )
        commits = self.commits()
        if commits:
            current = self.read()
            rows = rows.join(current.select("batch_id").distinct(), "batch_id", "left_anti")
            index = version_index(rows, current.select("model_name", "meter_id", "model_ver"))
        else:
            index = version_index(rows)
        # Validated, then written: computed once.
        stamped = stamp_versions(rows, index).join(
            index.select("model_name", "meter_id", "batch_id", "submitted_at"),
            ["model_name", "meter_id", "batch_id"],
        ).cache()
        if not validate_store_rows(stamped.select(*STORE_COLUMNS)).isEmpty():
            stamped.unpersist()
            raise StoreError("prediction rows have NULL fields or repeated hours")
        seq = (commits[-1][0] + 1) if commits else 0
        commit = f"{seq:08d}-{token}"
        out = stamped.select(*[f.name for f in _STORE_SCHEMA.fields])
        out.write.mode("errorifexists").partitionBy("model_name", "model_ver").parquet(
            f"{self.path}/commit={commit}"
        )
        stamped.unpersist()
        self.spark.createDataFrame([(seq, commit)], _LOG_SCHEMA).write.mode("append").parquet(
            f"{self.path}/_log"
        )
        return commit
