"""Streams give the batch result, survive a restart from their checkpoint and ignore late older rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wattsight.functions.faults import MEASURES
from wattsight.plans.grid_jobs import classified_readings, load_classifier
from wattsight.plans.point_jobs import kept_points, model_audit
from wattsight.sources.tables import GRID_POINTS, GRID_READINGS, read_table
from wattsight.streaming.audit import read_audit, start_audit_stream
from wattsight.streaming.classify import (
    StreamPaths,
    read_counts,
    read_store,
    readings_folder_stream,
    start_alert_stream,
    start_count_stream,
)
from wattsight.streaming.latest import read_latest, start_latest_stream
from wattsight.streaming.sources import file_stream


def _utc(pdf):
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64") and pdf[c].dt.tz is None:
            pdf[c] = pdf[c].dt.tz_localize("UTC")
    return pdf


def _write_parts(spark, df, folder, n_parts, order_col):
    os.makedirs(folder, exist_ok=True)
    pdf = _utc(df.toPandas()).sort_values(order_col).reset_index(drop=True)
    size = -(-len(pdf) // n_parts)
    chunks = [pdf.iloc[i * size:(i + 1) * size] for i in range(n_parts)]
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), os.path.join(folder, f"part-{i}.parquet"), coerce_timestamps="us")
    return len(chunks)


def _move_in(src_folder, dst_folder, name):
    os.makedirs(dst_folder, exist_ok=True)
    os.rename(os.path.join(src_folder, name), os.path.join(dst_folder, name))


def test_classification_stream_equals_batch_across_restart(spark, small_tables, scratch):
    readings = read_table(spark, small_tables, "grid_readings")
    staged, live = f"{scratch}/staged", f"{scratch}/live"
    _write_parts(spark, readings, staged, 3, "received_at")
    clf = load_classifier(spark, small_tables)
    root = f"{scratch}/stream"
    for name in ("part-0.parquet", "part-1.parquet"):
        _move_in(staged, live, name)
    readings_folder_stream(spark, live, clf, root, max_files_per_trigger=1)
    first = read_store(spark, StreamPaths(root).store).count()
    _move_in(staged, live, "part-2.parquet")
    readings_folder_stream(spark, live, clf, root, max_files_per_trigger=1)
    readings_folder_stream(spark, live, clf, root, max_files_per_trigger=1)
    store = read_store(spark, StreamPaths(root).store)
    batch = classified_readings(spark, small_tables)
    assert first < store.count()
    assert store.count() == store.select("reading_id").distinct().count()
    cols = ["reading_id", "fault_type", "date"]
    assert sorted(store.select(*cols).collect()) == sorted(batch.select(*cols).collect())

    paths = StreamPaths(root)
    start_alert_stream(spark, paths)
    start_count_stream(spark, paths)
    start_alert_stream(spark, paths)
    start_count_stream(spark, paths)
    alerts = spark.read.parquet(paths.alerts)
    assert alerts.count() == batch.count() == alerts.select("reading_id").distinct().count()
    counts = {r["fault_type"]: r["n"] for r in read_counts(spark, paths).collect()}
    want = {r["fault_type"]: r["count"] for r in batch.groupBy("fault_type").count().collect()}
    assert counts == want
    quarantined = spark.read.parquet(paths.quarantine)
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull() & ~F.isnan(m)
    assert quarantined.count() > 0
    assert quarantined.where(complete).count() == 0


def test_latest_reading_keeps_newer_row_against_late_older_file(spark, scratch):
    rows = [
        (1, 7, "2026-03-02 10:00:00", "2026-03-02 10:00:01", 230.0),
        (2, 7, "2026-03-01 09:00:00", "2026-03-03 09:00:00", 231.0),
        (3, 8, "2026-03-02 10:00:00", "2026-03-02 10:00:05", float("nan")),
    ]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, t string, r string, voltage_R double").select(
        "reading_id", "meter_id", F.to_timestamp("t").alias("time"), F.to_timestamp("r").alias("received_at"), "voltage_R",
        *[F.lit(None).cast("double").alias(m) for m in MEASURES if m != "voltage_R"],
    ).select(*[f.name for f in GRID_READINGS.fields])
    folder = f"{scratch}/readings"
    os.makedirs(folder)
    newest = _utc(df.where("reading_id in (1, 3)").toPandas())
    older = _utc(df.where("reading_id = 2").toPandas())
    pq.write_table(pa.Table.from_pandas(newest, preserve_index=False), f"{folder}/a.parquet", coerce_timestamps="us")
    out, ck = f"{scratch}/latest", f"{scratch}/ck"
    start_latest_stream(file_stream(spark, folder, GRID_READINGS), out, ck)
    assert read_latest(spark, out).first()["reading_id"] == 3
    pq.write_table(pa.Table.from_pandas(older, preserve_index=False), f"{folder}/b.parquet", coerce_timestamps="us")
    start_latest_stream(file_stream(spark, folder, GRID_READINGS), out, ck)
    latest = read_latest(spark, out).collect()
    assert len(latest) == 1 and latest[0]["reading_id"] == 3


def test_model_audit_stream_restart_adds_no_duplicates(spark, small_tables, scratch):
    points = read_table(spark, small_tables, "grid_points")
    staged, live = f"{scratch}/staged", f"{scratch}/live"
    _write_parts(spark, points, staged, 2, "point_id")
    clf = load_classifier(spark, small_tables)
    out, ck = f"{scratch}/audit", f"{scratch}/ck"
    _move_in(staged, live, "part-0.parquet")
    start_audit_stream(file_stream(spark, live, GRID_POINTS), clf, out, ck)
    _move_in(staged, live, "part-1.parquet")
    start_audit_stream(file_stream(spark, live, GRID_POINTS), clf, out, ck)
    start_audit_stream(file_stream(spark, live, GRID_POINTS), clf, out, ck)
    got = read_audit(spark, out)
    want = model_audit(kept_points(points), clf)
    assert got.count() == got.select("point_id").distinct().count()
    assert sorted(got.select("point_id", "model_type", "reward").collect()) == sorted(
        want.select("point_id", "model_type", "reward").collect()
    )
