"""Streaming jobs end where the batch jobs end, across micro-batches, restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pyspark.sql import functions as F

from meterlab.operators.ingest import parse_readings
from meterlab.plans import jobs
from meterlab.plans.workspace import checkpoint_root
from meterlab.sources.tables import read_table
from meterlab.streaming.jobs import StreamingChain


def _land(spark, source: str, target: str, chunks: list[int]) -> None:
    """Copy chunks of the raw readings (by file id modulo 4) into a landing folder as files."""
    raw = read_table(spark, source, "meter_readings")
    folder = f"{target}/meter_readings.parquet"
    os.makedirs(folder, exist_ok=True)
    for c in chunks:
        part = raw.where(F.col("file_id") % 4 == c).toPandas()
        part.to_parquet(f"{folder}/chunk-{c}.parquet", index=False, coerce_timestamps="us")
    for t in ("meters", "landed_files", "forecast_batches"):
        if not os.path.exists(f"{target}/{t}.parquet"):
            shutil.copy(f"{source}/{t}.parquet", f"{target}/{t}.parquet")


def test_replayed_batch_id_is_applied_once(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    state = f"{checkpoint_root(spark)}/test-replay-{os.getpid()}"
    chain = StreamingChain(spark, source, state)
    raw = read_table(spark, source, "meter_readings")
    chain.process(raw, 0)
    n = chain.readings().count()
    chain.process(raw, 0)
    assert chain.readings().count() == n
