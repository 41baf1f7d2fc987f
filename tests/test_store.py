"""The store takes backfills, streams and compactions at once, and keeps one row for each reading."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wattsight.plans.grid_jobs import classified_readings
from wattsight.plans.store_jobs import STORE_COMPACTION_SQL, WRITES_SCHEMA, backfill, compacted_store, store_compaction, upsert_store
from wattsight.sources.store import VersionedTable
from wattsight.sources.tables import read_table
from wattsight.streaming.classify import classify_table_stream, read_counts, read_store, start_alert_stream, start_count_stream, store_table


def test_backfill_replaces_and_is_idempotent(spark, small_tables, scratch):
    store = f"{scratch}/store"
    classified = classified_readings(spark, small_tables)
    stale = classified.limit(20).withColumn("voltage_R", F.lit(-1.0))
    upsert_store(spark, stale, store)
    assert read_store(spark, store).count() == 20
    first = backfill(spark, small_tables, store)
    rows_first = sorted(first.collect())
    second = backfill(spark, small_tables, store)
    assert sorted(second.collect()) == rows_first
    assert second.count() == classified.count() == second.select("reading_id").distinct().count()
    assert second.where(F.col("voltage_R") == -1.0).count() == 0


def test_backfill_moves_rows_whose_class_or_date_changed(spark, small_tables, scratch):
    store = f"{scratch}/store"
    classified = classified_readings(spark, small_tables)
    moved = classified.limit(20).withColumn("fault_type", F.lit(9)).withColumn("date", F.date_sub("date", 400))
    upsert_store(spark, moved, store)
    upsert_store(spark, classified, store)
    after = read_store(spark, store)
    assert after.count() == classified.count() == after.select("reading_id").distinct().count()
    assert after.where("fault_type = 9").count() == 0


def test_stream_and_backfill_share_a_store(spark, small_tables, scratch):
    paths = classify_table_stream(spark, small_tables, scratch)
    streamed = read_store(spark, paths.store).count()
    assert backfill(spark, small_tables, paths.store).count() == streamed
    again = classify_table_stream(spark, small_tables, scratch)
    assert read_store(spark, again.store).count() == streamed


def classes(spark, paths):
    return {r["fault_type"]: r["n"] for r in read_counts(spark, paths).collect()}


def test_a_backfill_repeats_no_alerts_or_counts(spark, small_tables, scratch):
    paths = classify_table_stream(spark, small_tables, scratch)
    start_alert_stream(spark, paths)
    start_count_stream(spark, paths)
    before, counts = spark.read.parquet(paths.alerts).count(), classes(spark, paths)
    # Twenty readings get new values, as many new ones come in, and a compaction rewrites every partition.
    stored = read_store(spark, paths.store).limit(20).checkpoint()
    new = stored.withColumn("reading_id", -F.col("reading_id") - 1)
    upsert_store(spark, stored.withColumn("voltage_R", F.lit(-1.0)).unionByName(new), paths.store)
    days = [r[0] for r in read_store(spark, paths.store).select("date").distinct().collect()]
    store_table(spark, paths.store).compact(days, ["time"])
    start_alert_stream(spark, paths)
    start_count_stream(spark, paths)
    alerts = spark.read.parquet(paths.alerts)
    assert alerts.count() == alerts.select("reading_id").distinct().count() == before + 20 == read_store(spark, paths.store).count()
    assert sum(classes(spark, paths).values()) == sum(counts.values()) + 20


def test_streams_that_write_during_a_backfill_lose_nothing(spark, small_tables, scratch, monkeypatch):
    store = store_table(spark, f"{scratch}/store")
    rows = classified_readings(spark, small_tables).limit(60).checkpoint()
    store.append_new(rows.where("reading_id % 3 = 0"))
    written, calls = VersionedTable.written, []

    def written_while_others_write(self, frame):
        """Both a reading of the backfill and another one arrive after the backfill has read the store."""
        folders = written(self, frame)
        calls.append(1)
        if len(calls) == 1:
            store.append_new(rows.where("reading_id % 3 < 2"))
        return folders

    monkeypatch.setattr(VersionedTable, "written", written_while_others_write)
    store.merge(rows.where("reading_id % 3 > 0").withColumn("voltage_R", F.lit(-1.0)))
    after = store.read()
    assert sorted(r[0] for r in after.select("reading_id").collect()) == sorted(r[0] for r in rows.select("reading_id").collect())
    assert after.where("voltage_R = -1").count() == rows.where("reading_id % 3 > 0").count()


def test_a_stopped_run_changes_nothing(spark, small_tables, scratch, monkeypatch):
    store = store_table(spark, f"{scratch}/store")
    rows = classified_readings(spark, small_tables).limit(30).checkpoint()
    store.append_new(rows)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(VersionedTable, "_take", stopped)
        store.merge(rows.withColumn("fault_type", F.lit(9)))
    assert sorted(store.read().collect()) == sorted(rows.select(*store.schema.names).collect())
    store.merge(rows.withColumn("fault_type", F.lit(9)))
    version = store.version()
    store.merge(rows.withColumn("fault_type", F.lit(9)))
    assert store.version() == version and store.read().where("fault_type <> 9").isEmpty()


def test_compaction_keeps_the_last_write_and_other_days(spark, small_tables, scratch):
    assert assert_same(store_compaction(spark, small_tables), duck(small_tables), STORE_COMPACTION_SQL) > 0
    store = VersionedTable(spark, f"{scratch}/writes", WRITES_SCHEMA)
    writes = read_table(spark, small_tables, "grid_store").withColumn("date", F.to_date("time"))
    repeated = writes.unionByName(writes.withColumn("write_id", -F.col("write_id")))
    store.add(repeated)
    day, other = [r[0] for r in writes.select("date").distinct().orderBy("date").limit(2).collect()]
    after = compacted_store(spark, store.root, [day])
    assert after.where(F.col("date") == day).count() == writes.where(F.col("date") == day).select("reading_id").distinct().count()
    assert after.where(F.col("date") == other).count() == repeated.where(F.col("date") == other).count()
    version = store.version()
    store.compact([day], ["written_at", "write_id"])
    assert store.version() == version
