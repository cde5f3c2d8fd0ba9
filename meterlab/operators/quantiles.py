"""Exact, linearly interpolated quantiles at any group size.

Two plans compute the same numbers (``(n - 1) * q`` positions, interpolated between the two
neighbouring order statistics, as Spark's ``percentile``):

- ``grouped``: Spark's ``percentile`` aggregate. Each group's distinct values meet in one task's
  buffer, so it is meant for groups bounded by construction (one meter's hours or minutes).
- ``ranked``: a distributed selection for pooled groups that grow with the fleet. Values are
  range-partitioned and sorted by (group, value), each partition counts its rows per group, a
  running sum over those counts gives every partition's starting rank, and only the (at most two
  per quantile) rows at the wanted ranks are picked out. No task ever holds a whole group; the
  only extra data are per-partition counts and the wanted ranks, both proportional to the number
  of groups, and Spark's adaptive execution broadcasts them only when their measured size allows.
  The ranked rows are checkpointed so every branch reads the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact quantiles per group with Spark's ``percentile`` (bounded groups)."""
    arr = F.percentile(value, F.array(*[F.lit(float(q)) for q in qs]))
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(arr.alias("_p"))
    return out.select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def ranked_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles per group by distributed rank selection (unbounded groups)."""
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    parts = num_partitions or vals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Positions are materialised once (a reliable checkpoint in the cluster's checkpoint
    # folder): both branches below must see the same range bounds and row positions, and a
    # recomputed range shuffle would sample new bounds.
    ordered = (
        vals.repartitionByRange(int(parts), *keys, "_v")
        .sortWithinPartitions(*keys, "_v")
        .select(
            *keys, "_v",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint(eager=True)
    )
    blocks = ordered.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_first")
    )
    wk = Window.partitionBy(*keys)
    blocks = blocks.select(
        "*",
        F.coalesce(
            F.sum("_cnt").over(wk.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
        F.sum("_cnt").over(wk).alias("_n"),
    )
    positions = F.array(*[
        F.struct(F.lit(i).alias("qi"), ((F.col("_n") - 1) * F.lit(float(q))).alias("pos"))
        for i, q in enumerate(qs)
    ])
    wanted = (
        blocks.select(*keys, "_n").distinct()
        .select(*keys, "_n", F.explode(positions).alias("_w"))
        .select(*keys, "_n", F.col("_w.qi").alias("_qi"), F.col("_w.pos").alias("_pos"))
    )
    ranks = wanted.select(
        "*", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))).alias("_r")
    )
    located = ranks.join(blocks.drop("_n"), keys).where(
        (F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("_cnt"))
    ).select(*keys, "_pid", "_qi", "_pos", "_r",
             (F.col("_first") + F.col("_r") - F.col("_start")).alias("_mono"))
    picked = located.join(ordered, [*keys, "_pid", "_mono"]).select(
        *keys, "_qi", "_pos", "_r", "_v"
    )
    lo, hi = F.floor("_pos"), F.ceil("_pos")
    per_q = picked.groupBy(*keys, "_qi", "_pos").agg(
        F.max(F.when(F.col("_r") == lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_r") == hi, F.col("_v"))).alias("_hi"),
    )
    interp = (
        F.when(lo == hi, F.col("_lo"))
        .otherwise((hi - F.col("_pos")) * F.col("_lo") + (F.col("_pos") - lo) * F.col("_hi"))
    )
    result = per_q.select(*keys, "_qi", interp.alias("_q"))
    return result.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )
