"""Fault episodes: runs of consecutive faulty readings of a meter.

A meter's timeline is cut into hours, so that a busy meter never forms one
window partition. Runs of one fault class are found inside each hour. Only an
hour's first and last run can go on in a neighbouring hour, so only these, at
most two an hour, are followed along the whole timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.plans.grid_jobs import STREAM_FAULT_CLASSIFICATION_SQL, classified_readings
from wattsight.session import checkpoint_root


def episodes(readings: DataFrame) -> DataFrame:
    """One row per longest run of readings that share a fault class of 1 or more.

    ``readings`` holds ``meter_id, reading_id, time, fault_type``, one row per
    reading; its order does not matter. Readings of one time follow each other
    by ``reading_id``. An empty table gives no episodes.
    """
    hour = Window.partitionBy("meter_id", "hour")
    inside = hour.orderBy("time", "reading_id")
    begins = ~F.col("fault_type").eqNullSafe(F.lag("fault_type").over(inside))
    runs = (
        readings.select("meter_id", "reading_id", "time", "fault_type", F.floor(F.unix_micros("time") / F.lit(3_600_000_000)).alias("hour"))
        .withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(inside))
        .groupBy("meter_id", "hour", "run", "fault_type")
        .agg(F.min(F.struct("time", "reading_id")).alias("first_reading"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("n_readings"))
        .withColumn("at_edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(hour)))
        .where("at_edge OR fault_type > 0")
    )
    # Both branches below read the runs; the checkpoint spares classifying the readings twice.
    checkpoint_root(readings.sparkSession)
    runs = runs.checkpoint()
    along = Window.partitionBy("meter_id").orderBy("hour", "run")
    continues = F.col("fault_type").eqNullSafe(F.lag("fault_type").over(along)) & (F.lag("hour").over(along) < F.col("hour"))
    joined = (
        runs.where("at_edge")
        .withColumn("begins", F.when(continues, 0).otherwise(1))
        .withColumn("episode", F.sum("begins").over(along))
        .groupBy("meter_id", "episode", "fault_type")
        .agg(F.min("first_reading").alias("first_reading"), F.max("end_time").alias("end_time"), F.sum("n_readings").alias("n_readings"))
    )
    columns = ["meter_id", "fault_type", "first_reading", "end_time", "n_readings"]
    return (
        joined.select(*columns).unionByName(runs.where("NOT at_edge").select(*columns)).where("fault_type > 0")
        .select("meter_id", F.col("first_reading.reading_id").alias("first_reading_id"), "fault_type",
                F.col("first_reading.time").alias("start_time"), "end_time", "n_readings")
    )


def fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, the runs of consecutive faulty live readings with start, end, fault class and reading count."""
    return episodes(classified_readings(spark, tables_dir))


FAULT_EPISODES_SQL = f"""
WITH c AS ({STREAM_FAULT_CLASSIFICATION_SQL}),
s AS (SELECT *, CASE WHEN fault_type IS DISTINCT FROM lag(fault_type) OVER (PARTITION BY meter_id ORDER BY time, reading_id) THEN 1 ELSE 0 END AS begins FROM c),
r AS (SELECT *, sum(begins) OVER (PARTITION BY meter_id ORDER BY time, reading_id ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT meter_id, first(reading_id ORDER BY time, reading_id) AS first_reading_id, fault_type, min(time) AS start_time, max(time) AS end_time, count(*) AS n_readings
FROM r WHERE fault_type > 0 GROUP BY meter_id, run, fault_type
"""
