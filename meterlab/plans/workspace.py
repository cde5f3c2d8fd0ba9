"""Where jobs keep their stored tables.

Stored stages (readings, hourly, features, residuals) are written under
the folder the cluster names in ``spark.checkpoint.dir``: a shared, durable location, so a lost
executor recomputes from a stored table instead of from the raw landing zone. Each input folder
gets its own subfolder, so several inputs can be processed by one session.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the cluster names none."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the whole cluster"
        )
    return folder.rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """A folder that later sessions find again.

    Spark keeps each session's checkpoints in a subfolder of its own; this is the folder above.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def input_tag(root: str) -> str:
    """A short, path-safe tag for an input folder."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", root.rstrip("/").rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def warehouse_for(spark: SparkSession, root: str) -> str:
    """Folder of the stored stages derived from input folder ``root``."""
    return f"{checkpoint_root(spark)}/meterlab/{input_tag(root)}"


def predictions_for(spark: SparkSession, root: str) -> str:
    """Folder of the predictions for input folder ``root``, which later sessions find again."""
    return f"{durable_root(spark)}/meterlab-predictions/{input_tag(root)}"


def fresh_folder(spark: SparkSession, root: str, purpose: str) -> str:
    """A new, unused folder for one run's state (never reused, never cleared)."""
    return f"{warehouse_for(spark, root)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
