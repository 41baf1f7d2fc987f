"""Continuously maintained latest reading.

One global aggregate keeps a single row of state: the reading with the
greatest ``(time, reading_id)`` seen so far. A late delivery of an older
reading never replaces it, and the state survives a restart from the
checkpoint. Each micro-batch rewrites the one-row result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.session import new_work_dir
from wattsight.sources.tables import GRID_READINGS
from wattsight.streaming.sources import table_stream

READING_COLUMNS = [f.name for f in GRID_READINGS.fields]


def latest_of(readings: DataFrame) -> DataFrame:
    """Global aggregate: the reading with the greatest (time, reading_id); batch or stream."""
    return readings.agg(F.max_by(F.struct(*READING_COLUMNS), F.struct("time", "reading_id")).alias("latest"))


def start_latest_stream(readings: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.where(F.col("latest").isNotNull()).select("latest.*").coalesce(1).write.mode("overwrite").parquet(out_dir)

    writer = latest_of(readings).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(GRID_READINGS).parquet(out_dir).select(*READING_COLUMNS)


def stream_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest live reading by measurement time, maintained over the reading stream."""
    root = new_work_dir(spark, "latest-reading")
    start_latest_stream(table_stream(spark, tables_dir, "grid_readings"), f"{root}/latest", f"{root}/checkpoint")
    return read_latest(spark, f"{root}/latest")
