"""Declared schemas of the telemetry tables and typed readers for them.

Every table is read with its declared schema, never with inferred types, so a
stray value cannot change a column's type and the plan is fixed before any
file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattsight.functions.faults import MEASURES
from wattsight.session import table_path

_D = T.DoubleType()

QOS_LOG = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("User_ID", T.StringType()),
        T.StructField("Application_Type", T.StringType()),
        T.StructField("Signal_Strength", _D),
        T.StructField("Latency", _D),
        T.StructField("Required_Bandwidth", T.StringType()),
        T.StructField("Allocated_Bandwidth", _D),
    ]
)

GRID_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(m, _D) for m in MEASURES]
)

FAULT_TRAINING = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(m, _D) for m in MEASURES]
    + [T.StructField("fault_type", T.IntegerType())]
)

GRID_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BANDWIDTH_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("predicted", _D),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

FAULT_SCALER = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("min_value", _D),
        T.StructField("max_value", _D),
    ]
)

FAULT_MODEL = T.StructType(
    [
        T.StructField("layer", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("in_unit", T.IntegerType()),
        T.StructField("weight", _D),
    ]
)

#: One record of the log's CSV export in each row, header included.
QOS_LOG_CSV = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

#: What the streams wrote to the time-series store, repeated writes included.
GRID_STORE = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("fault_type", T.IntegerType()),
        T.StructField("stream", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "qos_log": QOS_LOG,
    "grid_readings": GRID_READINGS,
    "fault_training": FAULT_TRAINING,
    "grid_points": GRID_POINTS,
    "bandwidth_forecasts": BANDWIDTH_FORECASTS,
    "fault_scaler": FAULT_SCALER,
    "fault_model": FAULT_MODEL,
    "qos_log_csv": QOS_LOG_CSV,
    "grid_store": GRID_STORE,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_qos_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a QoS log CSV with a header.

    Every column is read as text and typed afterwards with the lenient
    parsers, because CSV inference would turn a time of day into a timestamp on
    today's date and one stray 'NA' into a text column.
    """
    from pyspark.sql import functions as F

    from wattsight.functions.text import lenient_number

    raw = spark.read.option("header", True).schema(
        T.StructType([T.StructField(f.name, T.StringType()) for f in QOS_LOG.fields])
    ).csv(path)
    typed = []
    for f in QOS_LOG.fields:
        if isinstance(f.dataType, T.StringType):
            typed.append(F.col(f.name))
        elif isinstance(f.dataType, T.LongType):
            typed.append(F.col(f.name).try_cast("bigint").alias(f.name))
        else:
            typed.append(lenient_number(f.name).alias(f.name))
    return raw.select(*typed)
