"""The coming hour's forecast, feature drift, and text that only looks valid."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlab.functions.names import model_name_is_valid
from meterlab.functions.parsing import measure, with_timestamp
from meterlab.operators.drift import feature_drift
from meterlab.plans.chain import Chain
from meterlab.plans.next_hour import forecast_next_hour


def test_drift_of_one_feature(spark, odd):
    values = [("train", 1.0), ("train", 3.0), ("train", None), ("test", 5.0)]
    rows = spark.createDataFrame(values, "subset string, y_kw_mean double")
    split = Chain.of(spark, odd).split().limit(0).unionByName(rows, allowMissingColumns=True)
    row = feature_drift(split).where("feature = 'y_kw_mean'").first()
    assert (row["train_n"], row["train_mean"], row["test_mean"], row["test_std"]) == (2, 2.0, 5.0, None)
    assert row["shift"] == pytest.approx(3 / 2**0.5) and row["train_null_rate"] == pytest.approx(1 / 3)


def test_a_closing_line_end_makes_text_invalid(spark):
    rows = [("05/03/2024\n", "10:00:00", "1.5\n", "gbt\n"), ("05/03/2024", "10:00:00\n", "9" * 400, "gbt")]
    table = with_timestamp(spark.createDataFrame(rows, "reading_date string, reading_time string, m string, name string"))
    got = table.select("reason", measure(F.col("m")).alias("m"), model_name_is_valid(F.col("name")).alias("ok")).collect()
    assert [tuple(r) for r in got] == [("bad_date", None, False), ("bad_time", None, True)]
