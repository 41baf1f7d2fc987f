"""Live fault classification into a partitioned time-series store, with alerts and running counts.

Readings are classified as they arrive and appended to a versioned Parquet
store partitioned by ``date`` and ``fault_type``, the table that the batch
backfill also merges into. Each micro-batch drops repeated deliveries within
itself and readings that the store already holds, however late they come, so
that a restart or a replayed batch adds nothing. Readings with a missing input
go to the quarantine table in the same way. Alerts and running counts follow the
store's commits and take from each the readings that were new to the store, so a
backfill in between repeats nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsight.functions.faults import MEASURES, fault_message
from wattsight.operators.network import FaultClassifier
from wattsight.plans.grid_jobs import CLASSIFIED_COLUMNS, classify_readings, load_classifier
from wattsight.functions.instants import utc_date
from wattsight.session import is_directory, new_work_dir
from wattsight.sources.store import VersionedTable
from wattsight.streaming.sources import file_stream, table_stream

STORE_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("probabilities", T.ArrayType(T.DoubleType())),
        T.StructField("date", T.DateType()),
        T.StructField("fault_type", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one deployment of the classification stream."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _run(writer, available_now: bool = True, wait: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now and wait:
        q.awaitTermination()
    return q


def _quarantine(incomplete: DataFrame, folder: str) -> None:
    """Append the readings that the quarantine table doesn't hold yet on their dates."""
    spark = incomplete.sparkSession
    incomplete = incomplete.withColumn("date", utc_date("time"))
    if is_directory(spark, folder):
        dates = [r[0] for r in incomplete.select("date").distinct().collect()]
        held = spark.read.schema(incomplete.schema).parquet(folder).where(F.col("date").isin(dates))
        incomplete = incomplete.join(held.select("reading_id"), "reading_id", "left_anti").select(*incomplete.columns)
    incomplete.write.mode("append").partitionBy("date").parquet(folder)


def store_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """The store of classified readings in a folder."""
    return VersionedTable(spark, store_dir, STORE_SCHEMA)


def start_store_stream(readings: DataFrame, classifier: FaultClassifier, paths: StreamPaths, available_now: bool = True):
    """Classify a reading stream and append it to the store; readings with a missing input go to quarantine."""

    def store(batch: DataFrame, _number: int) -> None:
        classified, incomplete = classify_readings(batch.dropDuplicates(["reading_id"]), classifier)
        classified = classified.persist()
        store_table(batch.sparkSession, paths.store).append_new(classified)
        classified.unpersist()
        _quarantine(incomplete, paths.quarantine)

    return _run(readings.writeStream.foreachBatch(store).option("checkpointLocation", paths.checkpoint("store")), available_now)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The classified readings in a store, with their declared types."""
    return store_table(spark, store_dir).read().select(*CLASSIFIED_COLUMNS)


def start_alert_stream(spark: SparkSession, paths: StreamPaths, available_now: bool = True, console: bool = False):
    """One alert for each reading that comes into the store, normal ones included, in the alert table.

    A batch that is run again after a failure replaces what it wrote. With
    ``console`` the alerts are printed as they arrive instead (for an operator's
    terminal).
    """
    store = store_table(spark, paths.store)

    def alert(commits: DataFrame, number: int) -> None:
        readings = F.array(*[F.col(m) for m in MEASURES])
        alerts = store.first_stored(commits).select(
            "reading_id", "time", "fault_type", fault_message("fault_type").alias("message"), readings.alias("readings")
        )
        if console:
            alerts.select("reading_id", "time", "message").show(100, truncate=False)
        else:
            alerts.write.mode("overwrite").parquet(f"{paths.alerts}/batch={number}")

    name = "console-alerts" if console else "alerts"
    return _run(store.commits().writeStream.foreachBatch(alert).option("checkpointLocation", paths.checkpoint(name)), available_now)


def start_count_stream(spark: SparkSession, paths: StreamPaths, available_now: bool = True):
    """Running count per fault class of the readings that came into the store, by the class they came with.

    Each batch writes the counts up to its end, from those of the batch before.
    """
    store = store_table(spark, paths.store)

    def count(commits: DataFrame, number: int) -> None:
        new = store.first_stored(commits).groupBy("fault_type").agg(F.count(F.lit(1)).alias("n"))
        if number:
            new = new.unionByName(spark.read.parquet(f"{paths.counts}/batch={number - 1}"))
        counts = new.groupBy("fault_type").agg(F.sum("n").alias("n"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{paths.counts}/batch={number}")

    return _run(store.commits().writeStream.foreachBatch(count).option("checkpointLocation", paths.checkpoint("counts")), available_now)


def read_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``fault_type, n`` as of the last batch."""
    counts = spark.read.parquet(paths.counts)
    return counts.join(counts.agg(F.max("batch").alias("batch")), "batch").select("fault_type", "n")


def classify_table_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamPaths:
    """Run the store and quarantine streams over the ``grid_readings`` table until it is consumed."""
    paths = StreamPaths(root or new_work_dir(spark, "fault-stream"))
    readings = table_stream(spark, tables_dir, "grid_readings", max_files_per_trigger)
    start_store_stream(readings, load_classifier(spark, tables_dir), paths)
    return paths


def stream_fault_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live readings classified as they arrive and appended to the time-series store (final store content).

    Readings with a missing input go to the quarantine table, and the alert
    stream emits one alert per stored reading.
    """
    paths = classify_table_stream(spark, tables_dir)
    start_alert_stream(spark, paths)
    return read_store(spark, paths.store)


def fault_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status message of every classified live reading, as written to the alert table."""
    paths = classify_table_stream(spark, tables_dir)
    start_alert_stream(spark, paths)
    return spark.read.parquet(paths.alerts).select("reading_id", "time", "fault_type", "message", "readings")


def stream_fault_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of classified live readings per predicted class."""
    paths = classify_table_stream(spark, tables_dir)
    start_count_stream(spark, paths)
    return read_counts(spark, paths)


def readings_folder_stream(spark: SparkSession, folder: str, classifier: FaultClassifier, root: str,
                           max_files_per_trigger: int | None = None) -> StreamPaths:
    """Run the store and quarantine streams over a folder of reading files."""
    from wattsight.sources.tables import GRID_READINGS

    paths = StreamPaths(root)
    start_store_stream(file_stream(spark, folder, GRID_READINGS, max_files_per_trigger), classifier, paths)
    return paths
