"""Declared-schema Parquet readers for the landed tables.

Each table is read with its declared schema rather than an inferred one, so a column whose type
drifts in a new file fails loudly instead of silently changing every downstream plan. Reading
through ``spark.read`` keeps filter and column pruning at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlab.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of landed tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``root`` with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A path pattern matching table ``name`` under ``root`` for a file stream source.

    File stream sources read folders or glob patterns; the pattern matches the table whether it
    landed as a single Parquet file or as a folder of files.
    """
    return f"{root.rstrip('/')}/{name}.parq[u]et"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer splits than cores.

    Parsing landed text is CPU-heavy per row. A landing of many files already splits into many
    tasks; a small landing (a few large row groups) would otherwise be parsed by one or two
    tasks, so it is redistributed round-robin first. Large inputs are left untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
