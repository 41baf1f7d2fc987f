"""Reading points exported from the time-series store.

Each exported line holds a JSON body ``{"measurement", "tags", "fields"}``.
The body is parsed with a declared schema; a body that is not valid JSON is
quarantined with its ``point_id``. A point written twice (same time and body,
new ``point_id``) is one point and keeps its smallest ``point_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsight.functions.faults import MEASURES

MEASUREMENT = "grid_data"

POINT_BODY = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("tags", T.StructType([T.StructField("fault_type", T.StringType()), T.StructField("meter", T.StringType())])),
        T.StructField("fields", T.StructType([T.StructField(m, T.DoubleType()) for m in MEASURES])),
    ]
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Single quotes and bare NaN or Infinity are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: Column | str) -> Column:
    """The body parsed with the declared schema; a field of another type than declared is NULL."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, POINT_BODY, STRICT_JSON)


def is_json_object(text: Column | str) -> Column:
    """Whether the text is exactly one valid JSON object, whatever the types of its values.

    The JSON reader stops after the first complete value. So the text is read
    inside an array and inside an object: what may follow the first value in one
    of them is an error in the other.
    """
    c = F.col(text) if isinstance(text, str) else text
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"body":'), c, F.lit("}")), "map<string,map<string,string>>", STRICT_JSON)
    return listed.isNotNull() & F.coalesce(named["body"].isNotNull(), F.lit(False))


def integer_text(c: Column) -> Column:
    """An integer written as text, or NULL when the text is not an integer."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def typed_points(points: DataFrame) -> DataFrame:
    """Parse every point: ``point_id, time, valid_json, measurement, fault_type, meter`` and the eight fields.

    Works on batch and streaming frames.
    """
    j = points.withColumn("_j", parse_body("body"))
    return j.select(
        "point_id",
        "time",
        "body",
        is_json_object("body").alias("valid_json"),
        F.col("_j.measurement").alias("measurement"),
        integer_text(F.col("_j.tags.fault_type")).alias("fault_type"),
        F.col("_j.tags.meter").alias("meter"),
        *[F.col(f"_j.fields.{m}").alias(m) for m in MEASURES],
    )


def collapse_rewrites(points: DataFrame) -> DataFrame:
    """One row per (time, body): the smallest ``point_id``."""
    return points.groupBy("time", "body").agg(F.min("point_id").alias("point_id"))


def kept_points(points: DataFrame) -> DataFrame:
    """Distinct points with a valid body of the grid measurement, fields typed."""
    typed = typed_points(collapse_rewrites(points))
    return typed.where(F.col("valid_json") & (F.col("measurement") == F.lit(MEASUREMENT))).select(
        "point_id", "time", "fault_type", "meter", *MEASURES
    )


def unreadable_points(points: DataFrame) -> DataFrame:
    """Points whose body is not valid JSON, with their ``point_id``."""
    return typed_points(points).where(~F.col("valid_json")).select("point_id", "time", "body")
