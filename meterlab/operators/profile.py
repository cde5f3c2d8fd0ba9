"""Data-quality profiling of typed readings, per meter.

All profiles group by meter (and a calendar bucket), so Spark aggregates partially on the map
side and shuffles one partial row per meter and bucket per task. Exact quartiles and histograms
start from counts of a meter's values, so even a meter holding a large share of all readings is
never gathered into one task. The ``approx`` variants keep fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.calendar import month_start, seconds_between
from meterlab.operators.runs import number_runs
from meterlab.schemas import MEASURE_COLUMNS

HISTOGRAM_BINS = 100


def present_count():
    """Number of non-NULL measures of a reading, 0-7."""
    return sum(F.col(c).isNotNull().cast("int") for c in MEASURE_COLUMNS)


def time_extent(readings: DataFrame) -> DataFrame:
    """Per meter: readings, first and last timestamp."""
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Per meter: readings, distinct timestamps and readings that repeat a timestamp."""
    out = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ts").alias("n_distinct_ts")
    )
    return out.withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct_ts"))


def grid_gaps(readings: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Per meter: readings against the size of a complete grid over the meter's span."""
    ext = time_extent(readings)
    expected = (F.floor(seconds_between(F.col("first_ts"), F.col("last_ts")) / step_seconds) + 1)
    return ext.select(
        "meter_id", "n_rows", expected.cast("bigint").alias("expected"),
    ).withColumn("diff", F.col("n_rows") - F.col("expected"))


def null_pattern(readings: DataFrame) -> DataFrame:
    """Per meter: readings with all seven measures missing, some missing, none missing."""
    k = present_count()
    return readings.groupBy("meter_id").agg(
        F.count_if(k == 0).alias("n_empty"),
        F.count_if((k > 0) & (k < len(MEASURE_COLUMNS))).alias("n_partial"),
        F.count_if(k == len(MEASURE_COLUMNS)).alias("n_full"),
    )


def empty_rate(readings: DataFrame, grain: str) -> DataFrame:
    """Share of readings without active power per meter and month or day, in time order."""
    bucket = month_start(F.col("ts")) if grain == "month" else F.to_date("ts")
    out = readings.groupBy("meter_id", bucket.alias(grain)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("active_kw").isNull().cast("double")).alias("empty_rate"),
    )
    return out.orderBy("meter_id", grain)


def empty_rate_matrix(readings: DataFrame, months: list[str]) -> DataFrame:
    """Daily empty rates per meter: day of month as rows, one column per year-month.

    ``months`` are the 'yyyy-MM' labels to show (the pivot values, a calendar-sized list). A
    date without readings is NULL.
    """
    daily = readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.avg(F.col("active_kw").isNull().cast("double")).alias("empty_rate")
    )
    return (
        daily.withColumn("ym", F.date_format("day", "yyyy-MM"))
        .groupBy("meter_id", F.dayofmonth("day").alias("day_of_month"))
        .pivot("ym", months)
        .agg(F.first("empty_rate"))
        .orderBy("meter_id", "day_of_month")
    )


def value_counts(readings: DataFrame) -> DataFrame:
    """Readings per meter and value of active power.

    Meters send three decimals, so a meter has few values however many readings it has. Readings are
    counted before the shuffle.
    """
    known = readings.where(F.col("active_kw").isNotNull())
    return known.groupBy("meter_id", "active_kw").agg(F.count("*").alias("n"))


def describe_target(readings: DataFrame) -> DataFrame:
    """Per meter summary of minute active power: n, mean, sample std, min, quartiles, max.

    The quartiles are exact: running counts over a meter's values tell which value stands at a place.
    """
    meter = Window.partitionBy("meter_id")
    value, n = F.col("active_kw"), F.col("n")
    ranked = value_counts(readings).select(
        "meter_id", "active_kw", "n",
        F.sum("n").over(meter.orderBy("active_kw")).alias("until"),
        F.sum("n").over(meter).alias("total"),
        (F.sum(value * n).over(meter) / F.sum("n").over(meter)).alias("mean"),
    )

    def quantile(q: float) -> Column:
        place = (F.col("total") - 1) * F.lit(q)
        share = place - F.floor(place)

        def at(index: Column) -> Column:
            return F.max(F.when((index < F.col("until")) & (index >= F.col("until") - n), value))

        return (1 - F.max(share)) * at(F.floor(place)) + F.max(share) * at(F.ceil(place))

    spread = F.sum(n * F.pow(value - F.col("mean"), F.lit(2))) / F.nullif(F.max("total") - 1, F.lit(0))
    return ranked.groupBy("meter_id").agg(
        F.max("total").alias("n"), F.max("mean").alias("mean"), F.sqrt(spread).alias("std"), F.min(value).alias("min"),
        quantile(0.25).alias("q25"), quantile(0.5).alias("q50"), quantile(0.75).alias("q75"), F.max(value).alias("max"),
    )


def describe_target_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Like ``describe_target``, with quartiles from a sketch."""
    value = F.col("active_kw")
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return readings.where(value.isNotNull()).groupBy("meter_id").agg(
        F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
        *(quartiles[i].alias(f"q{25 * (i + 1)}") for i in range(3)), F.max(value).alias("max"),
    )


def null_count_target(readings: DataFrame) -> DataFrame:
    """Per meter: readings whose active power is missing."""
    return readings.groupBy("meter_id").agg(
        F.count_if(F.col("active_kw").isNull()).alias("n_null")
    )


def target_histogram(readings: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per meter, an equal-width histogram of active power from its minimum to its maximum.

    Bin b covers [lo + (b-1)w, lo + bw), the last bin also holds the maximum; a constant meter
    gets the range [v - 0.5, v + 0.5]. Empty bins are listed with n = 0. Bins are filled from the
    counts of a meter's values. The bin of a value is corrected against the edges returned, so that
    a value never lands outside the bin its edges describe.
    """
    meter = Window.partitionBy("meter_id")
    value, lo, hi, b = (F.col(c) for c in ("active_kw", "lo", "hi", "b"))
    least, most = F.min(value).over(meter), F.max(value).over(meter)
    half = F.when(least == most, 0.5).otherwise(0.0)
    width = (hi - lo) / bins
    ranged = value_counts(readings).select("meter_id", value, "n", (least - half).alias("lo"), (most + half).alias("hi"))
    placed = ranged.withColumn("b", F.greatest(F.lit(1), F.least(F.floor((value - lo) / width) + 1, F.lit(bins))))
    fixed = (
        F.when((b > 1) & (value < lo + (b - 1) * width), b - 1)
        .when((b < bins) & (value >= lo + b * width), b + 1)
        .otherwise(b)
    )
    filled = placed.groupBy("meter_id", "lo", "hi", fixed.cast("int").alias("b")).agg(F.sum("n").alias("n"))
    counts = F.map_from_entries(F.collect_list(F.struct("b", "n"))).alias("counts")  # at most one entry for each bin
    every = filled.groupBy("meter_id", "lo", "hi").agg(counts).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return every.select(
        "meter_id", "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("counts")[F.col("bin")], F.lit(0)).alias("n"),
    )


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Per meter and hour of day: mean of minute active power (not of hourly means), and count."""
    return readings.groupBy("meter_id", F.hour("ts").cast("int").alias("hour_of_day")).agg(
        F.avg("active_kw").alias("mean_kw"), F.count("active_kw").alias("n")
    )


def empty_minute_runs(readings: DataFrame) -> DataFrame:
    """Outages at minute grain: runs of consecutive minutes whose readings are all fully empty."""
    k = present_count()
    minutes = readings.groupBy("meter_id", "ts").agg(F.max(k).alias("k")).where(F.col("k") == 0)
    runs = number_runs(minutes, ["meter_id"], "ts", 60, "run_id")
    return runs.groupBy("meter_id", "run_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("n_minutes"),
    )


def hourly_coverage_summary(hourly: DataFrame, min_observed: int = 10) -> DataFrame:
    """Per meter: hourly rows, full hours, full-data hours, hours without target, estimable hours."""
    return hourly.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if(F.col("is_full_hour") == 1).alias("n_full_hours"),
        F.count_if(F.col("is_full_data_hour") == 1).alias("n_full_data_hours"),
        F.count_if(F.col("y_kw_mean").isNull()).alias("n_null_target"),
        F.count_if(F.col("n_nonempty_rows") > min_observed).alias("n_estimable"),
    )


def distinct_timestamps_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per meter: exact readings and a HyperLogLog++ estimate of distinct timestamps."""
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ts", rsd).cast("double").alias("n_distinct_ts_approx"),
    )


def unregistered_meter_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Meters that send readings but are missing from the register.

    Readings are reduced to one row per meter before the anti-join with the register.
    """
    per_meter = time_extent(readings).withColumnRenamed("n_rows", "n_readings")
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per meter and day: readings, those over an hour and over a day late, and the worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay_us > 3600 * 1_000_000).alias("n_late_1h"),
        F.count_if(delay_us > 86400 * 1_000_000).alias("n_late_1d"),
        F.floor(F.max(delay_us) / 1_000_000).cast("bigint").alias("max_delay_s"),
    )


def gateway_daily_health(parsed_raw: DataFrame) -> DataFrame:
    """Per gateway and day: raw rows, bad timestamps, fully empty rows, files and meters.

    Works on raw rows already passed through the ingest parser, repeats included; rows with an
    invalid timestamp fall in day NULL. Distinct counts expand into partial aggregations, so a
    gateway that relays a tenth of all rows is still spread over many tasks.
    """
    k = present_count()
    return parsed_raw.groupBy("gateway_code", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("bad_ts"),
        F.count_if(k == 0).alias("empty_rows"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("meter_id").alias("meters"),
    )



def readings_outside_service(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Per registered meter with readings: readings before installation or after removal.

    Readings are reduced per meter (counts against the service dates need the dates, so the
    register, one row per meter, is joined first; Spark broadcasts it only when small).
    """
    register = meters.select("meter_id", "installed_at", "removed_at")
    joined = readings.select("meter_id", "ts").join(register, "meter_id")
    return joined.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("ts") < F.col("installed_at")).alias("n_before_install"),
        F.count_if(F.col("removed_at").isNotNull() & (F.col("ts") > F.col("removed_at")))
        .alias("n_after_removal"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def gateway_pairing(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Raw rows per meter and relaying gateway, flagged when it is not the meter's home gateway.

    ``is_home`` is NULL for meters missing from the register. Raw rows are aggregated per meter
    and gateway before the join, so the join moves one row per pair.
    """
    pairs = raw.groupBy("meter_id", "gateway_code").agg(F.count(F.lit(1)).alias("rows"))
    homes = meters.select("meter_id", "home_gateway")
    return pairs.join(homes, "meter_id", "left").select(
        "meter_id", "gateway_code", "rows",
        F.when(F.col("home_gateway").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("gateway_code") == F.col("home_gateway")).alias("is_home"),
    )
