"""Declared schemas at every I/O boundary and the column lists of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw tables as they land. Measures stay text: they are coerced by the ingest step.
METER_READINGS = _struct(
    ("record_id", _L), ("meter_id", _L), ("file_id", _L), ("gateway_code", _S),
    ("reading_date", _S), ("reading_time", _S),
    ("global_active_power", _S), ("global_reactive_power", _S), ("voltage", _S),
    ("global_intensity", _S), ("sub_metering_1", _S), ("sub_metering_2", _S),
    ("sub_metering_3", _S), ("received_at", _TS),
)

METERS = _struct(
    ("meter_id", _L), ("serial_no", _S), ("home_gateway", _S), ("tariff", _S),
    ("site_label", _S), ("phases", _I), ("contracted_kva", _D),
    ("installed_at", _TS), ("removed_at", _TS),
)

LANDED_FILES = _struct(
    ("file_id", _L), ("path", _S), ("gateway_code", _S), ("landed_at", _TS),
    ("declared_rows", _L), ("byte_size", _L), ("checksum", _S),
)

FORECAST_BATCHES = _struct(
    ("batch_id", _L), ("model_name", _S), ("submitted_at", _TS), ("meter_id", _L),
    ("hour", _TS), ("pred_value", _D),
)

READING_EXPORTS = _struct(
    ("export_id", _L), ("meter_id", _L), ("file_name", _S), ("exported_at", _TS), ("content", _S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": METER_READINGS,
    "meters": METERS,
    "landed_files": LANDED_FILES,
    "forecast_batches": FORECAST_BATCHES,
    "reading_exports": READING_EXPORTS,
}

# Raw measure text column -> typed reading column.
MEASURES: dict[str, str] = {
    "global_active_power": "active_kw",
    "global_reactive_power": "reactive_kw",
    "voltage": "voltage_v",
    "global_intensity": "intensity_a",
    "sub_metering_1": "sub_1",
    "sub_metering_2": "sub_2",
    "sub_metering_3": "sub_3",
}
MEASURE_COLUMNS = list(MEASURES.values())

READINGS_COLUMNS = ["record_id", "meter_id", "ts", *MEASURE_COLUMNS, "received_at"]

READINGS = _struct(
    ("record_id", _L), ("meter_id", _L), ("ts", _TS),
    *[(c, _D) for c in MEASURE_COLUMNS], ("received_at", _TS),
)

HOURLY_COLUMNS = [
    "meter_id", "hour", "y_kw_mean", "react_power_kw_mean", "voltage_v_mean", "intensity_a_mean",
    "sub_1_wh_obs", "sub_2_wh_obs", "sub_3_wh_obs", "sub_1_wh_est", "sub_2_wh_est", "sub_3_wh_est",
    "n_minute_rows", "n_nonempty_rows", "is_full_hour", "is_full_data_hour",
]

TARGET = "y_kw_mean"
TARGET_LAGS = (1, 2, 24, 168)
ROLLING_SIZES = (3, 6, 24, 168)

# Hourly columns whose previous-row value is a feature, in feature-table order.
LAG1_HOURLY = [
    "react_power_kw_mean", "voltage_v_mean", "intensity_a_mean",
    "sub_1_wh_obs", "sub_2_wh_obs", "sub_3_wh_obs", "sub_1_wh_est", "sub_2_wh_est", "sub_3_wh_est",
]
LAG1_COVERAGE = ["minutes_missing", "minutes_missing_power"]
LAG1_ELECTRICAL = ["react_ratio", "kw_from_vi"]
LAG1_COMPOSITION = [
    "sub_total_wh_obs", "sub_1_share", "sub_2_share", "sub_3_share", "unmetered_wh_est",
    "sub_total_wh_est", "sub_1_share_est", "sub_2_share_est", "sub_3_share_est",
    "unmetered_wh_est_from_est",
]
CALENDAR_COLUMNS = ["hour_of_day", "day_of_week", "month_of_year", "is_weekend"]

FEATURE_INPUTS = (
    CALENDAR_COLUMNS
    + [f"{TARGET}_lag{n}" for n in TARGET_LAGS]
    + [f"{TARGET}_roll{n}_lag1" for n in ROLLING_SIZES]
    + [f"{c}_lag1" for c in LAG1_HOURLY + LAG1_COVERAGE + LAG1_ELECTRICAL + LAG1_COMPOSITION]
)
"""The 35 model inputs: every feature column except the keys and the target."""

FEATURE_COLUMNS = ["meter_id", "hour", TARGET, *FEATURE_INPUTS]

PREDICTION_COLUMNS = ["model_name", "meter_id", "hour", "pred_value"]
STORE_COLUMNS = ["model_name", "model_ver", "meter_id", "hour", "pred_value", "batch_id"]
RESIDUAL_COLUMNS = [
    "model_name", "meter_id", "subset", "hour", "gt", "pred", "resid", "abs_resid", "sq_resid",
]
