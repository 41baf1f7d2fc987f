"""Connected components of links between identifiers, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import written


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, component`` for every identifier in ``links`` (``a, b``): the smallest one reachable.

    Each round hangs the larger neighbours of every identifier below its
    smallest neighbour, then does the same with its smaller neighbours, until
    all trees are one level deep. That takes a number of rounds that grows with
    the logarithm of the longest chain. Links to itself and repeated links do no
    harm.
    """
    edges = written(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = written(spark, larger, "links")
        least = larger.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        joined = larger.join(least, F.col("a") == F.col("hub"))
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select(F.col("hub").alias("a"), F.col("least").alias("b")))
        edges = written(spark, smaller.where("a <> b").distinct(), "links")
    trees = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return trees.unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
