"""Headed delimited text files of minute readings, as a head-end exports them.

The files carry a header row with ``Date``, ``Time`` and seven measures, use ``;`` as separator
and ``?`` for missing values. Every field is read as text: the ingest step parses timestamps and
coerces measures with the same rules it applies to the landed table, so text files and the
landed table go through one cleaning path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of a reading file, in file order, and the landed-table column each becomes.
TEXT_COLUMNS = {
    "Date": "reading_date",
    "Time": "reading_time",
    "Global_active_power": "global_active_power",
    "Global_reactive_power": "global_reactive_power",
    "Voltage": "voltage",
    "Global_intensity": "global_intensity",
    "Sub_metering_1": "sub_metering_1",
    "Sub_metering_2": "sub_metering_2",
    "Sub_metering_3": "sub_metering_3",
}


def read_reading_text(
    spark: SparkSession,
    path: str,
    meter_id: int | None = None,
    sep: str = ";",
    null_token: str = "?",
) -> DataFrame:
    """Read headed delimited reading files into the landed ``meter_readings`` layout.

    ``null_token`` fields become NULL. ``record_id`` is derived from the file path and line
    position so that re-reading the same file yields the same ids; ``file_id`` is a hash of the
    path. ``meter_id`` is attached when the files belong to one meter.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", null_token)
        .option("enforceSchema", False)
        .csv(path)
    )
    df = df.select([F.col(k).alias(v) for k, v in TEXT_COLUMNS.items()])
    source = F.input_file_name()
    return df.select(
        F.xxhash64(source, F.monotonically_increasing_id()).alias("record_id"),
        F.lit(meter_id).cast("bigint").alias("meter_id"),
        F.xxhash64(source).alias("file_id"),
        F.lit(None).cast("string").alias("gateway_code"),
        *TEXT_COLUMNS.values(),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def export_lines(exports: DataFrame, sep: str = ";") -> DataFrame:
    """The lines after the header of whole text files held in a table, in landed column names.

    ``content`` holds a file; its first line names the columns, in any order. A field that the
    header or a short line lacks is NULL. Lines end in LF or CR LF; an ending last line is no
    further line. Null and empty files have no lines. ``line`` numbers the lines of a file.
    """
    lines = F.split(F.regexp_replace("content", r"\r?\n\z", ""), r"\r?\n")
    files = exports.select("export_id", "meter_id", lines.alias("lines"))
    header = F.split(F.col("lines")[0], sep)
    each = files.select(
        "export_id", "meter_id", header.alias("header"),
        F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line", "content"),
    ).where("content is not null").withColumn("fields", F.split("content", sep))
    place = {name: F.array_position("header", F.lit(name)).cast("int") for name in TEXT_COLUMNS}
    return each.select(
        "export_id", "meter_id", "line",
        *[F.get("fields", place[name] - 1).alias(column) for name, column in TEXT_COLUMNS.items()],
    )
