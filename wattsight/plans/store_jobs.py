"""Batch work on the time-series store: backfill of classified readings, and compaction.

Both write the store as a whole new version, while streams may go on adding to
it. A run that stops midway changes nothing, and a second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsight.functions.instants import utc_date
from wattsight.plans.grid_jobs import CLASSIFIED_COLUMNS, classify_readings, distinct_readings, load_classifier
from wattsight.session import new_work_dir
from wattsight.sources.store import VersionedTable
from wattsight.sources.tables import GRID_STORE, read_table
from wattsight.streaming.classify import read_store, store_table

#: What several streams write: the class that one gave a reading, and when.
WRITES_SCHEMA = T.StructType([*GRID_STORE.fields, T.StructField("date", T.DateType())])


def upsert_store(spark: SparkSession, rows: DataFrame, store_dir: str) -> None:
    """Merge classified rows into the store keyed by ``reading_id``; a stored row is replaced, not duplicated."""
    store_table(spark, store_dir).merge(rows.dropDuplicates(["reading_id"]).select(*CLASSIFIED_COLUMNS))


def backfill(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Classify every distinct reading of ``tables_dir`` and merge it into the store; return the store."""
    classified, _ = classify_readings(
        distinct_readings(read_table(spark, tables_dir, "grid_readings")), load_classifier(spark, tables_dir)
    )
    upsert_store(spark, classified, store_dir)
    return read_store(spark, store_dir)


def grid_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill: all readings classified and merged into a time-series store keyed by reading."""
    return backfill(spark, tables_dir, new_work_dir(spark, "grid-store"))


def compacted_store(spark: SparkSession, store_dir: str, days: list) -> DataFrame:
    """Leave one row of each reading in the partitions of ``days``, the one written last, and return the whole store."""
    store = VersionedTable(spark, store_dir, WRITES_SCHEMA)
    store.compact(days, latest=["written_at", "write_id"])
    return store.read()


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store that several streams wrote, compacted on all its days: one row per reading, the one written last."""
    store_dir = new_work_dir(spark, "written-store")
    writes = read_table(spark, tables_dir, "grid_store").withColumn("date", utc_date("time"))
    store = VersionedTable(spark, store_dir, WRITES_SCHEMA)
    for stream in [r[0] for r in writes.select("stream").distinct().orderBy("stream").collect()]:
        store.add(writes.where(F.col("stream") == stream))
    days = [r[0] for r in writes.select("date").distinct().collect()]
    return compacted_store(spark, store_dir, days).select("write_id", "reading_id", "time", "date", "fault_type", "stream", "written_at")


#: What is left of ``grid_store`` once all its days are compacted.
STORE_COMPACTION_SQL = """
SELECT write_id, reading_id, time, CAST(time AS DATE) AS date, fault_type, stream, written_at
FROM grid_store
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY written_at DESC, write_id DESC) = 1
"""
