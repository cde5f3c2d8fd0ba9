"""Would-alert backtest: thresholds from training errors, classes, incidents and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.operators.quantiles import grouped_percentiles
from meterlab.operators.runs import number_runs
from meterlab.schemas import TARGET

ALERT_MODEL = "gbt_mae_tuned"
ALERT_QUANTILE = 0.95
NORMAL, ALERT, NO_TRUTH = 0, 1, 2


def alert_thresholds(resid: DataFrame, model: str = ALERT_MODEL,
                     q: float = ALERT_QUANTILE) -> DataFrame:
    """Per meter: the exact q-quantile of the model's absolute training error, and its count.

    The threshold comes from in-sample errors by design, so an overfitted model gets a low one.
    One meter's training hours are bounded by its span, so ``percentile`` per meter is safe.
    """
    train = resid.where((F.col("model_name") == model) & (F.col("subset") == "train"))
    quant = grouped_percentiles(train, ["meter_id"], "abs_resid", [q], ["threshold"])
    counts = train.groupBy("meter_id").agg(F.count("abs_resid").alias("n_train"))
    return quant.join(counts, "meter_id").select("meter_id", "threshold", "n_train")


def classify_alerts(resid: DataFrame, thresholds: DataFrame,
                    model: str = ALERT_MODEL) -> DataFrame:
    """Classify the model's test hours: 2 without ground truth, 1 above threshold, else 0."""
    test = resid.where((F.col("model_name") == model) & (F.col("subset") == "test"))
    joined = test.join(thresholds.select("meter_id", "threshold"), "meter_id", "left")
    alert = (
        F.when(F.col("gt").isNull(), F.lit(NO_TRUTH))
        .when(F.col("abs_resid") > F.col("threshold"), F.lit(ALERT))
        .otherwise(F.lit(NORMAL))
    )
    return joined.select("meter_id", "hour", "gt", "pred", "abs_resid", "threshold",
                         alert.cast("int").alias("alert"))


def alerts_of_forecasts(scored: DataFrame, q: float = ALERT_QUANTILE) -> DataFrame:
    """Errors, the meter's threshold and, on test rows, the alert class of scored feature rows.

    The threshold is the exact q-quantile of the meter's absolute training errors.
    """
    rows = scored.select(
        "meter_id", "hour", "subset", F.col(TARGET).alias("gt"), F.col("prediction").alias("pred"),
        F.abs(F.col(TARGET) - F.col("prediction")).alias("abs_resid"),
    )
    quantile = grouped_percentiles(rows.where("subset = 'train'"), ["meter_id"], "abs_resid", [q], ["threshold"])
    above = F.coalesce(F.col("abs_resid") > F.col("threshold"), F.lit(False))
    alert = F.when(F.col("gt").isNull(), NO_TRUTH).when(above, ALERT).otherwise(NORMAL)
    return rows.join(quantile, "meter_id", "left").select(
        *rows.columns, "threshold", F.when(F.col("subset") == "test", alert).cast("int").alias("alert")
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Test hours per meter and class, with all three classes always present (zeros kept)."""
    counts = alerts.groupBy("meter_id", "alert").agg(F.count(F.lit(1)).alias("n_hours"))
    domain = alerts.select("meter_id").distinct().withColumn(
        "alert", F.explode(F.array(F.lit(NORMAL), F.lit(ALERT), F.lit(NO_TRUTH)))
    )
    return domain.join(counts, ["meter_id", "alert"], "left").select(
        "meter_id", F.col("alert").cast("int").alias("alert"),
        F.coalesce(F.col("n_hours"), F.lit(0)).cast("bigint").alias("n_hours"),
    )


def alert_summary(alerts: DataFrame, model: str = ALERT_MODEL,
                  q: float = ALERT_QUANTILE) -> DataFrame:
    """One line per meter: rows, labelled and missing hours and rate, alerts and rate, errors.

    The missing rate divides by all test hours, the alert rate by labelled hours only.
    """
    labelled = F.col("alert") < NO_TRUTH
    base = alerts.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(F.col("alert") == NO_TRUTH).alias("n_missing"),
        F.count_if(F.col("alert") == ALERT).alias("n_alerts"),
        F.max("threshold").alias("threshold"),
        F.avg(F.when(F.col("alert") == ALERT, F.col("abs_resid"))).alias("mean_err_alerts"),
        F.avg(F.when(labelled, F.col("abs_resid"))).alias("mean_err"),
        F.max(F.when(labelled, F.col("abs_resid"))).alias("max_err"),
    )
    qerr = grouped_percentiles(alerts.where(labelled), ["meter_id"], "abs_resid", [q], ["q_err"])
    return base.join(qerr, "meter_id", "left").select(
        "meter_id", F.lit(model).alias("model_name"), F.lit(float(q)).alias("q"),
        "n_rows", "n_labelled", "n_missing",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_rate"),
        "n_alerts",
        F.when(F.col("n_labelled") > 0, F.col("n_alerts") / F.col("n_labelled"))
        .alias("alert_rate"),
        "threshold", "mean_err_alerts", "mean_err", "q_err", "max_err",
    )


def _intervals(rows: DataFrame, id_col: str) -> DataFrame:
    runs = number_runs(rows, ["meter_id"], "hour", 3600, id_col)
    return runs.groupBy("meter_id", id_col)


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive alert hours per meter, with duration and error statistics."""
    grouped = _intervals(alerts.where(F.col("alert") == ALERT), "incident_id")
    return grouped.agg(
        F.min("hour").alias("start"), F.max("hour").alias("end"),
        F.count(F.lit(1)).alias("duration_hrs"),
        F.avg("abs_resid").alias("mean_abs_error"), F.max("abs_resid").alias("max_abs_error"),
    )


def outage_intervals(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive test hours that have a prediction but no ground truth."""
    grouped = _intervals(alerts.where(F.col("alert") == NO_TRUTH), "outage_id")
    return grouped.agg(
        F.min("hour").alias("start"), F.max("hour").alias("end"),
        F.count(F.lit(1)).alias("duration_hrs"),
    )


def incident_durations(incidents: DataFrame) -> DataFrame:
    """Number and share of incidents per duration, pooled across meters."""
    counts = incidents.groupBy("duration_hrs").agg(F.count(F.lit(1)).alias("n_incidents"))
    return counts.select(
        "duration_hrs", "n_incidents",
        (F.col("n_incidents") / F.sum("n_incidents").over(Window.partitionBy())).alias("share"),
    )


def top_incidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The k incidents with the largest maximum error (ties: earlier start, smaller meter).

    ``orderBy().limit()`` plans as a distributed top-k; only k rows reach the final ranking.
    """
    order = [F.desc("max_abs_error"), F.asc("start"), F.asc("meter_id"), F.asc("incident_id")]
    top = incidents.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "meter_id", "incident_id", "start", "end", "duration_hrs",
        "mean_abs_error", "max_abs_error",
    )


def with_previous_actual(test_resid: DataFrame) -> DataFrame:
    """Add ``prev_gt``: the actual of the previous test row of the same meter and model."""
    w = Window.partitionBy("model_name", "meter_id").orderBy("hour")
    return test_resid.withColumn("prev_gt", F.lag("gt").over(w))


def incident_context(top: DataFrame, resid: DataFrame, model: str = ALERT_MODEL) -> DataFrame:
    """Top incidents with the actual, forecast and previous actual at their first hour.

    Only the meters of the top list (at most k) need the previous-actual window, so the test
    residuals are semi-joined with them first; the list's size is bounded by k.
    """
    test = resid.where((F.col("model_name") == model) & (F.col("subset") == "test"))
    test = test.join(top.select("meter_id").distinct(), "meter_id", "left_semi")
    ctx = with_previous_actual(test).select(
        "meter_id", F.col("hour").alias("start"), "gt", "pred", "resid", "prev_gt"
    )
    return top.drop("end").join(ctx, ["meter_id", "start"]).select(
        "rank", "meter_id", "incident_id", "start", "duration_hrs", "mean_abs_error",
        "max_abs_error", "gt", "pred", "resid", "prev_gt",
        (F.col("gt") - F.col("prev_gt")).alias("delta_gt"),
    ).orderBy("rank")

