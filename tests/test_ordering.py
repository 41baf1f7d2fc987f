"""Positions without gaps, whatever the keys; the latest point found in a short time range."""

import datetime

from pyspark.sql import functions as F

from wattsight.operators.ordering import gap_free_index, key_bucket, quantile_borders
from wattsight.plans.point_jobs import kept_points, latest_kept_point, latest_point
from wattsight.sources.tables import read_table


def test_one_huge_key_leaves_the_other_buckets_even(spark):
    keys = [*range(-200, 3000), 2**62]
    frame = spark.createDataFrame([(k,) for k in keys], "row_id long").repartition(5)
    bucket = key_bucket("row_id", quantile_borders(frame, "row_id"))
    assert frame.groupBy(bucket.alias("b")).count().agg(F.max("count")).first()[0] <= 10
    got = gap_free_index(frame, ["row_id"], bucket).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(k, i) for i, k in enumerate(keys)]
    assert quantile_borders(frame.limit(0), "row_id") == []


def test_the_latest_point_is_found_behind_unreadable_ones(spark, small_tables):
    points = read_table(spark, small_tables, "grid_points")
    later = points.limit(5).withColumns({"body": F.lit("{"), "time": F.lit(datetime.datetime(2026, 5, 1))})
    for table in (points, points.unionByName(later), later, points.limit(0)):
        assert latest_kept_point(table).collect() == latest_point(kept_points(table)).collect()
