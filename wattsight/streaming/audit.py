"""Streaming audit of stored points: deployed-model class, threshold-rule class and reward.

Points are parsed as they arrive and appended to an audit table with a
checkpoint (a restart adds no duplicate rows). A point written twice carries
the same time and body under a new ``point_id``; the audit table keeps a
digest of the body, and the final view keeps the smallest ``point_id`` of
each (time, body), whatever order the copies arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators.network import FaultClassifier
from wattsight.plans.grid_jobs import load_classifier
from wattsight.plans.point_jobs import model_audit
from wattsight.session import new_work_dir
from wattsight.sources.points import MEASUREMENT, typed_points
from wattsight.streaming.sources import table_stream

AUDIT_COLUMNS = ["point_id", "time", "stored_type", "model_type", "rule_type", "reward"]


def start_audit_stream(points: DataFrame, classifier: FaultClassifier, out_dir: str, checkpoint: str, available_now: bool = True):
    typed = typed_points(points).where(F.col("valid_json") & (F.col("measurement") == F.lit(MEASUREMENT))).withColumn("body_digest", F.sha2("body", 256))
    scored = model_audit(typed, classifier, keep=("body_digest",))
    writer = (
        scored.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit table with rewritten points collapsed to their smallest point_id."""
    rows = spark.read.parquet(out_dir)
    first = rows.groupBy("time", "body_digest").agg(
        F.min_by(F.struct(*AUDIT_COLUMNS), F.col("point_id")).alias("a")
    )
    return first.select("a.*")


def stream_model_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model class, rule class and reward of every stored point, computed on the point stream."""
    root = new_work_dir(spark, "model-audit")
    start_audit_stream(table_stream(spark, tables_dir, "grid_points"), load_classifier(spark, tables_dir), f"{root}/audit", f"{root}/checkpoint")
    return read_audit(spark, f"{root}/audit")
