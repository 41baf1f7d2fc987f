"""Hourly figures of the live feed for long-term storage, corrected by readings that come late.

The stream remembers every reading it has counted and the figures of every
meter's hours, on the executors' disks. Each micro-batch writes the days that it
changes anew, into a folder named by its number, from the newest version of
these days before it. A batch that is run again replaces its own folder, so a
restart counts no reading twice. Of each day, the last folder holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.faults import MEASURES
from wattsight.functions.instants import utc_date, utc_hour_start
from wattsight.functions.text import nan_to_null
from wattsight.session import is_directory, new_work_dir, state_on_disk
from wattsight.streaming.sources import table_stream

HOURLY_SCHEMA = "meter_id long, hour timestamp, measure string, n_values long, min_value double, max_value double, mean_value double"
HOURLY_COLUMNS = [column.split()[0] for column in HOURLY_SCHEMA.split(", ")]


def hourly_figures(readings: DataFrame) -> DataFrame:
    """Count, lowest, highest and mean value per meter, UTC hour and measure; batch or stream.

    Each ``reading_id`` counts once. NULL and NaN are no values, and a measure
    without values in an hour has no row.
    """
    figures = []
    for m in MEASURES:
        value = nan_to_null(m)
        figures.append(F.struct(
            F.lit(m).alias("measure"), F.count(value).alias("n_values"), F.min(value).alias("min_value"),
            F.max(value).alias("max_value"), F.avg(value).alias("mean_value"),
        ).alias(m))
    hours = readings.dropDuplicates(["reading_id"]).groupBy("meter_id", utc_hour_start("time").alias("hour")).agg(*figures)
    return hours.select("meter_id", "hour", F.inline(F.array(*MEASURES))).where("n_values > 0")


def _days(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The newest version of each day, of all batches or of those before a number."""
    rows = spark.read.schema(f"{HOURLY_SCHEMA}, batch long, date date").parquet(folder)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.join(rows.groupBy("date").agg(F.max("batch").alias("batch")), ["date", "batch"], "left_semi")


def start_rollup_stream(readings: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Keep the table of hourly figures in ``folder`` up to date with a stream of readings."""

    def correct(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("date", utc_date("hour")).persist()
        days = [r[0] for r in changed.select("date").distinct().collect()]
        rows = changed
        if number and is_directory(spark, folder):
            kept = _days(spark, folder, number).where(F.col("date").isin(days)).join(changed, ["meter_id", "hour"], "left_anti")
            rows = changed.unionByName(kept.select(*changed.columns))
        rows.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{folder}/batch={number}")
        changed.unpersist()

    with state_on_disk(readings.sparkSession):
        writer = hourly_figures(readings).writeStream.outputMode("update").foreachBatch(correct).option("checkpointLocation", checkpoint)
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
        if available_now:
            query.awaitTermination()
    return query


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The table of hourly figures as of its last batch."""
    return _days(spark, folder).select(*HOURLY_COLUMNS)


def meter_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and mean value of each measure per meter and hour, maintained over the reading stream."""
    root = new_work_dir(spark, "hourly-rollup")
    start_rollup_stream(table_stream(spark, tables_dir, "grid_readings"), f"{root}/figures", f"{root}/checkpoint")
    return read_rollup(spark, f"{root}/figures")


#: The same figures over the whole table at once.
METER_HOURLY_ROLLUP_SQL = f"""
SELECT meter_id, date_trunc('hour', time) AS hour, measure, count(*) AS n_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (UNPIVOT (SELECT meter_id, time, {', '.join(MEASURES)} FROM grid_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
      ON {', '.join(MEASURES)} INTO NAME measure VALUE v)
WHERE CAST(v AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY ALL
"""
