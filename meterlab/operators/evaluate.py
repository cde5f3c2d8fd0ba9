"""Forecast evaluation: residuals, error metrics, leaderboard and error slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.calendar import day_of_week_monday0, month_start
from meterlab.functions.names import tariff_group
from meterlab.operators.quantiles import grouped_percentiles, ranked_percentiles
from meterlab.schemas import RESIDUAL_COLUMNS, TARGET

METRICS = ["bias", "rmse", "mae", "error_med", "error_q95"]
COMPARED_MODELS = ("baseline_lag1", "gbt_mae", "gbt_mae_tuned")


def exact_mean(value: Column) -> Column:
    """Mean of a column that does not depend on the order of the rows, so that equal errors tie.

    Values are added as decimals. Where one is too large for that, the mean is the usual one.
    """
    exact = value.try_cast("decimal(38,18)")
    total = F.try_sum(exact).cast("double")
    return F.when(F.count(exact) == F.count(value), F.coalesce(total / F.count(value), F.avg(value))).otherwise(F.avg(value))


def residuals(predictions: DataFrame, split: DataFrame) -> DataFrame:
    """Attach the actual load to every prediction and compute its errors.

    ``split`` is the feature table with the split's ``cutoff`` per meter. Predictions without a
    feature row are dropped; ``gt`` may be NULL, and then every error column is NULL. ``subset``
    is 'train' up to the meter's last training hour, else 'test'. Positive ``resid`` means the
    forecast was too low. One shuffle join on (meter, hour).
    """
    actual = split.select("meter_id", "hour", F.col(TARGET).alias("gt"), "cutoff")
    joined = predictions.join(actual, ["meter_id", "hour"])
    resid = F.col("gt") - F.col("pred_value")
    return joined.select(
        "model_name", "meter_id",
        F.when(F.col("hour") <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("test"))
        .alias("subset"),
        "hour", "gt", F.col("pred_value").alias("pred"),
        resid.alias("resid"), F.abs(resid).alias("abs_resid"), (resid * resid).alias("sq_resid"),
    ).select(*RESIDUAL_COLUMNS)


def _moments(keys: Sequence[str]) -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count("gt").alias("n_nonnull"),
        F.avg("resid").alias("bias"),
        F.sqrt(F.avg("sq_resid")).alias("rmse"),
        exact_mean(F.col("abs_resid")).alias("mae"),
    ]


def error_metrics(
    resid: DataFrame, keys: Sequence[str] = ("model_name", "subset"), pooled: bool = True
) -> DataFrame:
    """Counts, bias, RMSE, MAE and exact median / 95th percentile of the absolute error.

    ``pooled`` groups (models across the fleet) grow with the data, so their quantiles use the
    distributed rank selection; per-meter groups are bounded and use ``percentile``.
    """
    keys = list(keys)
    moments = resid.groupBy(*keys).agg(*_moments(keys))
    quant = ranked_percentiles if pooled else grouped_percentiles
    q = quant(resid, keys, "abs_resid", (0.5, 0.95), ("error_med", "error_q95"))
    return moments.join(q, keys, "left").select(*keys, "n", "n_nonnull", *METRICS)


def meter_error_metrics(resid: DataFrame) -> DataFrame:
    """Error metrics per model, meter and subset."""
    return error_metrics(resid, ("model_name", "meter_id", "subset"), pooled=False)


def leaderboard(metrics: DataFrame) -> DataFrame:
    """One row per model: train and test metrics side by side, ranked by test MAE.

    A conditional aggregate per model replaces a pivot; the ranking runs over one row per model.
    """
    cols = ["n", "n_nonnull", *METRICS]
    wide = metrics.groupBy("model_name").agg(*[
        F.max(F.when(F.col("subset") == s, F.col(c))).alias(f"{s}_{c}")
        for s in ("train", "test") for c in cols
    ])
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("test_mae"), "model_name"))
    return wide.select(
        "model_name", rank.cast("int").alias("rank"),
        *[f"{s}_{c}" for s in ("train", "test") for c in cols],
    )


def test_mae_by_meter(resid: DataFrame) -> DataFrame:
    """Test MAE per model and meter (what model choice per meter needs, and nothing more)."""
    return (
        resid.where(F.col("subset") == "test")
        .groupBy("model_name", "meter_id")
        .agg(exact_mean(F.col("abs_resid")).alias("mae"))
        .withColumn("subset", F.lit("test"))
    )


def best_model_per_meter(meter_metrics: DataFrame) -> DataFrame:
    """Per meter, the model with the lowest test MAE (ties: smaller name) and the runner-up MAE.

    ``meters_won`` is the number of meters that the row's model wins.
    """
    test = meter_metrics.where((F.col("subset") == "test") & F.col("mae").isNotNull())
    w = Window.partitionBy("meter_id").orderBy("mae", "model_name")
    ranked = test.select("meter_id", "model_name", F.col("mae").alias("best_mae"), F.lead("mae").over(w).alias("runner_up_mae"), F.row_number().over(w).alias("place"))
    best = ranked.where("place = 1").drop("place")
    wins = best.groupBy("model_name").agg(F.count("*").alias("meters_won"))
    return best.join(wins, "model_name").select("meter_id", "model_name", "best_mae", "runner_up_mae", "meters_won")


def compare_versions(store: DataFrame, split: DataFrame) -> DataFrame:
    """Error of every stored version but the first, beside that of the version before it.

    Compared are hours that both versions hold and whose load is known, after the meter's last
    training hour. The versions of an hour are looked at side by side, so the store is shuffled once.
    """
    hour = Window.partitionBy("model_name", "meter_id", "hour").orderBy("model_ver")
    older = F.lag(F.struct("model_ver", "pred_value")).over(hour)
    actual = split.select("meter_id", "hour", F.col(TARGET).alias("gt"))
    cutoffs = split.groupBy("meter_id").agg(F.max("cutoff").alias("cutoff"))
    rows = store.withColumn("older", older).where("model_ver > 0")
    rows = rows.join(actual, ["meter_id", "hour"], "left").join(cutoffs, "meter_id", "left")
    after = F.col("cutoff").isNull() | (F.col("hour") > F.col("cutoff"))
    both = (F.col("older.model_ver") == F.col("model_ver") - 1) & F.col("gt").isNotNull() & after
    return rows.groupBy("model_name", "meter_id", "model_ver").agg(
        F.count_if(both).alias("n_hours"),
        F.avg(F.when(both, F.abs(F.col("gt") - F.col("older.pred_value")))).alias("mae_old"),
        F.avg(F.when(both, F.abs(F.col("gt") - F.col("pred_value")))).alias("mae_new"),
    )


def model_wins(best: DataFrame) -> DataFrame:
    """How many meters each model wins."""
    return best.select("model_name", F.col("meters_won").alias("n_meters")).distinct()


def _slice(by: str):
    """Bucket of an hour for an error slice."""
    if by == "hour_of_day":
        return F.hour("hour").cast("int")
    if by == "day_of_week":
        return day_of_week_monday0(F.col("hour"))
    if by == "month":
        return month_start(F.col("hour"))
    raise ValueError(f"unknown slice {by!r}")


def mae_by(resid: DataFrame, by: str, models: Sequence[str] = COMPARED_MODELS) -> DataFrame:
    """Test MAE per slice (hour of day, weekday 0 = Monday, or year-month), one column per model.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    test = resid.where((F.col("subset") == "test") & F.col("model_name").isin(*models))
    wide = (
        test.groupBy(_slice(by).alias(by))
        .pivot("model_name", list(models))
        .agg(F.avg("abs_resid"))
    )
    return wide.select(by, *[F.col(f"`{m}`").alias(f"mae_{m}") for m in models])


def metrics_by_tariff(resid: DataFrame, meters: DataFrame) -> DataFrame:
    """Test error metrics per model and canonical tariff group.

    The register is reduced to one tariff group per meter before the join; Spark broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    groups = meters.select("meter_id", tariff_group(F.col("tariff")).alias("tariff_group"))
    test = resid.where(F.col("subset") == "test").join(groups, "meter_id", "left").withColumn(
        "tariff_group", F.coalesce(F.col("tariff_group"), F.lit("unknown"))
    )
    keys = ["model_name", "tariff_group"]
    moments = test.groupBy(*keys).agg(
        F.count_distinct("meter_id").alias("n_meters"), *_moments(keys)
    )
    q = ranked_percentiles(test, keys, "abs_resid", (0.5, 0.95), ("error_med", "error_q95"))
    return moments.join(q, keys, "left").select(
        *keys, "n_meters", "n", "n_nonnull", *METRICS
    )


def error_quantiles_approx(resid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of absolute error per model and subset.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error about 1 / accuracy), so
    it merges in constant memory whatever the fleet size.
    """
    return (
        resid.where(F.col("abs_resid").isNotNull())
        .groupBy("model_name", "subset")
        .agg(
            F.count(F.lit(1)).alias("n_nonnull"),
            F.percentile_approx("abs_resid", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
            .alias("_p"),
        )
        .select("model_name", "subset", "n_nonnull",
                F.col("_p")[0].alias("error_med"), F.col("_p")[1].alias("error_q95"))
    )


def fleet_hourly_load(hourly: DataFrame) -> DataFrame:
    """Fleet load per hour: meters reporting, meters with a target, their total and full-data count."""
    return hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.count(TARGET).alias("n_with_target"),
        F.sum(TARGET).alias("total_kw"),
        F.count_if(F.col("is_full_data_hour") == 1).alias("n_full_data"),
    )


def forecast_coverage(predictions: DataFrame, split: DataFrame) -> DataFrame:
    """Per model and meter: test hours, how many have a forecast, and the covered share.

    Test hours come from the split (the meter's rows after its cut). Forecasts are counted
    once per hour (a semi-join), and only model-meter pairs with any forecast are listed.
    """
    test = split.where(F.col("subset") == "test").select("meter_id", "hour")
    n_test = test.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_test_hours"))
    pairs = predictions.select("model_name", "meter_id").distinct()
    hit = (
        predictions.select("model_name", "meter_id", "hour").distinct()
        .join(test, ["meter_id", "hour"], "left_semi")
        .groupBy("model_name", "meter_id").agg(F.count(F.lit(1)).alias("n_forecast"))
    )
    return (
        pairs.join(n_test, "meter_id", "left").join(hit, ["model_name", "meter_id"], "left")
        .select(
            "model_name", "meter_id",
            F.coalesce(F.col("n_test_hours"), F.lit(0)).cast("bigint").alias("n_test_hours"),
            F.coalesce(F.col("n_forecast"), F.lit(0)).cast("bigint").alias("n_forecast"),
        )
        .withColumn("coverage", F.when(F.col("n_test_hours") > 0,
                                       F.col("n_forecast") / F.col("n_test_hours")))
    )
