"""Hourly figures across restarts and late readings; the class mix drawn from the feed."""

from pyspark.sql import functions as F

from wattsight.functions.faults import MEASURES, is_missing
from wattsight.plans.training_sets import class_mix, labelled_readings
from wattsight.sources.tables import GRID_READINGS, read_table
from wattsight.streaming.rollup import hourly_figures, read_rollup, start_rollup_stream
from wattsight.streaming.sources import file_stream


def _figures(frame):
    return {tuple(r)[:3]: (r["n_values"], r["min_value"], r["max_value"], round(r["mean_value"], 9)) for r in frame.collect()}


def test_late_readings_correct_written_hours(spark, small_tables, scratch):
    readings = read_table(spark, small_tables, "grid_readings").coalesce(1)
    folder, figures, checkpoint = f"{scratch}/readings", f"{scratch}/figures", f"{scratch}/checkpoint"
    # Every part holds readings of all days, and the last one repeats some of the first.
    for part in ("reading_id % 3 = 0", "reading_id % 3 = 1", "reading_id % 3 = 2 OR reading_id % 9 = 0"):
        readings.where(part).write.mode("append").parquet(folder)
        start_rollup_stream(file_stream(spark, folder, GRID_READINGS), figures, checkpoint)
        assert _figures(read_rollup(spark, figures)) == _figures(hourly_figures(spark.read.schema(GRID_READINGS).parquet(folder)))
    start_rollup_stream(file_stream(spark, folder, GRID_READINGS), figures, checkpoint)
    expected = readings.groupBy().agg(*[F.count_distinct(F.when(~is_missing(m), F.col("reading_id"))).alias(m) for m in MEASURES]).first().asDict()
    assert dict(read_rollup(spark, figures).groupBy("measure").agg(F.sum("n_values")).collect()) == expected


def test_class_mix_is_exact(spark):
    rows = [(i, 0 if i < 60 else 1 + i % 3) for i in range(80)]
    samples = spark.createDataFrame(rows, "sample_id long, fault_type int")
    drawn = class_mix(samples)
    assert dict(drawn.groupBy("fault_type").count().collect()) == {0: 42, 1: 6, 2: 6, 3: 6}
    assert class_mix(samples.where("fault_type <> 2")).count() == 0
    assert class_mix(samples.limit(0)).count() == 0


def test_readings_between_normal_and_fault_are_unclear(spark):
    volts = [(1, 230.0, 230.0, 230.0), (2, 230.0, 219.9, 230.0), (3, 20.0, 230.0, 215.0), (4, 20.0, 100.0, 230.0), (4, 20.0, 100.0, 230.0), (5, None, 230.0, 230.0)]
    readings = spark.createDataFrame(volts, "reading_id long, voltage_R double, voltage_Y double, voltage_B double").withColumns(
        {m: F.lit(None).cast("double") if m == "neutral_current" else F.lit(9.0) for m in MEASURES if not m.startswith("voltage")}
    )
    found = labelled_readings(readings).orderBy("sample_id").select("sample_id", "fault_type", "unclear", "neutral_current").collect()
    assert [tuple(r) for r in found] == [(1, 0, False, 3.0), (2, 0, True, 3.0), (3, 1, False, 3.0), (4, 0, True, 3.0)]
