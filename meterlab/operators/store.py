"""Versioned prediction store: batch validation, version numbering and version reads.

A forecast batch is all rows sharing a ``batch_id``. Batches are validated as a whole; accepted
batches get, per model and meter, versions 0, 1, 2, ... in submission order. Versions are
numbered on a small index (one row per model, meter and batch), never on the prediction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.names import model_name_is_valid
from meterlab.schemas import STORE_COLUMNS

REASONS = ("null_field", "mixed_model", "bad_name", "repeated_hour")


def validate_batches(batches: DataFrame) -> DataFrame:
    """One row per batch: model name, rows, accepted flag and the first failing reason.

    Reasons in order: 'null_field' (a NULL model_name, meter_id, hour or pred_value),
    'mixed_model' (more than one model name), 'bad_name' (the name is unsafe as a path part),
    'repeated_hour' (a meter and hour twice, exact repeats included). Two partial aggregations:
    per (batch, meter, hour), then per batch.
    """
    any_null = (
        F.col("model_name").isNull() | F.col("meter_id").isNull()
        | F.col("hour").isNull() | F.col("pred_value").isNull()
    )
    per_hour = batches.groupBy("batch_id", "meter_id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("n_null"),
        F.min("model_name").alias("name_lo"),
        F.max("model_name").alias("name_hi"),
    )
    per_batch = per_hour.groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        F.max("n").alias("max_per_hour"),
        F.min("name_lo").alias("name_lo"),
        F.max("name_hi").alias("name_hi"),
    )
    single = F.col("name_lo").isNotNull() & (F.col("name_lo") == F.col("name_hi"))
    reason = (
        F.when(F.col("n_null") > 0, F.lit("null_field"))
        .when(F.col("name_lo") != F.col("name_hi"), F.lit("mixed_model"))
        .when(~model_name_is_valid(F.col("name_lo")), F.lit("bad_name"))
        .when(F.col("max_per_hour") > 1, F.lit("repeated_hour"))
    )
    return per_batch.select(
        "batch_id",
        F.when(single, F.col("name_lo")).alias("model_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def accepted_rows(batches: DataFrame, report: DataFrame) -> DataFrame:
    """Rows of accepted batches only (a semi-join on the batch id)."""
    ok = report.where("accepted").select("batch_id")
    return batches.join(ok, "batch_id", "left_semi")


def version_index(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Assign versions to new batches, continuing each model and meter's existing numbering.

    ``rows`` are accepted prediction rows (model_name, meter_id, batch_id, submitted_at...);
    ``existing`` is the current store index (model_name, meter_id, model_ver). Batches order by
    their smallest ``submitted_at`` over all meters, then ``batch_id``. The window runs over the index (one row
    per model, meter and batch), bounded by how many batches a meter receives.
    """
    pairs = rows.groupBy("model_name", "meter_id", "batch_id").agg(F.min("submitted_at").alias("submitted_at"))
    submitted = pairs.groupBy("batch_id").agg(F.min("submitted_at").alias("submitted_at"))
    index = pairs.drop("submitted_at").join(submitted, "batch_id")
    w = Window.partitionBy("model_name", "meter_id").orderBy("submitted_at", "batch_id")
    ranked = index.withColumn("rank0", F.row_number().over(w) - 1)
    if existing is None:
        return ranked.select(
            "model_name", "meter_id", "batch_id", "submitted_at",
            F.col("rank0").cast("int").alias("model_ver"),
        )
    base = existing.groupBy("model_name", "meter_id").agg(
        (F.max("model_ver") + 1).alias("base")
    )
    return ranked.join(base, ["model_name", "meter_id"], "left").select(
        "model_name", "meter_id", "batch_id", "submitted_at",
        (F.coalesce(F.col("base"), F.lit(0)) + F.col("rank0")).cast("int").alias("model_ver"),
    )


def stamp_versions(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the assigned ``model_ver`` to every prediction row of its batch."""
    return rows.join(
        index.select("model_name", "meter_id", "batch_id", "model_ver"),
        ["model_name", "meter_id", "batch_id"],
    ).select(*STORE_COLUMNS)


def validate_store_rows(store_rows: DataFrame) -> DataFrame:
    """Violations of the store's constraints: NULL fields or a repeated (model, meter, ver, hour).

    Returns one row per violating key; an empty result means the rows may be written.
    """
    nulls = store_rows.where(
        F.greatest(*[F.col(c).isNull().cast("int") for c in STORE_COLUMNS]) == 1
    ).select(*STORE_COLUMNS[:4], F.lit("null_field").alias("violation"))
    dup = (
        store_rows.groupBy("model_name", "meter_id", "model_ver", "hour").count()
        .where("count > 1")
        .select("model_name", "model_ver", "meter_id", "hour",
                F.lit("repeated_hour").alias("violation"))
    )
    return nulls.unionByName(dup)


def latest_versions(store: DataFrame) -> DataFrame:
    """Every row of each model and meter's newest version; older versions never come back.

    A semi-join with the (small) per-pair max version: an hour only present in an older version
    is not returned.
    """
    newest = store.groupBy("model_name", "meter_id").agg(F.max("model_ver").alias("model_ver"))
    return store.join(newest, ["model_name", "meter_id", "model_ver"], "left_semi")


def next_versions(store: DataFrame) -> DataFrame:
    """Version the next batch of each stored model and meter would receive."""
    return store.groupBy("model_name", "meter_id").agg(
        (F.max("model_ver") + 1).cast("int").alias("next_version")
    )


def version_report(store: DataFrame, index: DataFrame) -> DataFrame:
    """One row per stored version: batch, submission time, size, hour range and latest flag."""
    sizes = store.groupBy("model_name", "meter_id", "model_ver").agg(
        F.min("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )
    sub = index.select("model_name", "meter_id", "model_ver", "submitted_at")
    w = Window.partitionBy("model_name", "meter_id")
    return (
        sizes.join(sub, ["model_name", "meter_id", "model_ver"], "left")
        .withColumn("is_latest", F.col("model_ver") == F.max("model_ver").over(w))
        .select("model_name", "meter_id", "model_ver", "batch_id", "submitted_at", "n_rows",
                "first_hour", "last_hour", "is_latest")
    )
