"""Whether new log lines still look like those that the bandwidth models learnt from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.operators.ordering import key_bucket
from wattsight.plans.qos_jobs import qos_scan
from wattsight.session import written
from wattsight.sources.csv_records import parsed_records, typed_records
from wattsight.sources.tables import read_table

NUMBERS = ("signal", "latency", "required_mbps", "allocated")
CATEGORY = "application"


def value_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """``feature, number, text, n_old, n_new``: how many old and new lines hold each value; a missing value has neither number nor text."""
    names = [*NUMBERS, CATEGORY]
    lines = old.select(*names, F.lit(False).alias("is_new")).unionByName(new.select(*names, F.lit(True).alias("is_new")))
    values = [
        F.struct(F.lit(n).alias("feature"), (F.lit(None).cast("double") if n == CATEGORY else F.col(n).cast("double")).alias("number"),
                 (F.col(n) if n == CATEGORY else F.lit(None).cast("string")).alias("text"))
        for n in names
    ]
    return lines.select("is_new", F.inline(F.array(*values))).groupBy("feature", "number", "text").agg(
        F.count_if(~F.col("is_new")).alias("n_old"), F.count_if("is_new").alias("n_new")
    )


def _gap(old: Column, new: Column) -> Column:
    """Distance of two shares, each a count over the feature's values of that side."""
    return F.abs(old / F.col("all_old") - new / F.col("all_new"))


def _number_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Greatest distance between the cumulative shares of old and new values.

    Values are cut into ranges of about as many distinct values each. Running
    sums are taken inside a range and start from the sums of the lower ranges,
    so that no task sees all values of a feature.
    """
    numbers = counts.where("number IS NOT NULL")
    shares = [i / 1024 for i in range(1, 1024)]
    borders = numbers.groupBy("feature").agg(F.percentile_approx("number", shares, 100_000)).collect()
    bucket = F.lit(0)
    for feature, cuts in borders:
        bucket = F.when(F.col("feature") == feature, key_bucket("number", cuts)).otherwise(bucket)
    ranged = numbers.withColumn("range", bucket)
    lower = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("feature", "range").agg(F.sum("n_old").alias("old"), F.sum("n_new").alias("new"))
    starts = sums.select("feature", "range", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")])
    upto = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("feature", "range", F.sum("n_old").over(upto).alias("old"), F.sum("n_new").over(upto).alias("new"))
    gap = _gap(F.col("old") + F.col("old_before"), F.col("new") + F.col("new_before"))
    return running.join(starts, ["feature", "range"]).join(totals, "feature").groupBy("feature").agg(F.max(gap).alias("distance"))


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``feature, missing_old, missing_new, distance`` between typed old and new lines.

    For numbers the distance is the greatest difference of the two cumulative
    distributions, for the category half the summed differences of the shares.
    It is NULL where a side has no values; a share of no lines is NULL.
    """
    counts = written(value_counts(old, new), "value-counts")
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(f"n_{side}").alias(f"lines_{side}") for side in ("old", "new")],
        *[F.nullif(F.sum(F.when(present, F.col(f"n_{side}")).otherwise(0)), F.lit(0)).alias(f"all_{side}") for side in ("old", "new")],
    )
    texts = counts.where("text IS NOT NULL").join(totals, "feature").groupBy("feature").agg((F.sum(_gap(F.col("n_old"), F.col("n_new"))) / 2).alias("distance"))
    distances = _number_distances(counts, totals.select("feature", "all_old", "all_new")).unionByName(texts)
    features = counts.sparkSession.createDataFrame([(n,) for n in [*NUMBERS, CATEGORY]], "feature string")

    def missing(side: str) -> Column:
        lines = F.nullif(F.col(f"lines_{side}"), F.lit(0))
        return (1 - F.coalesce(f"all_{side}", F.lit(0)) / lines).alias(f"missing_{side}")

    return features.join(totals, "feature", "left").join(distances, "feature", "left").select("feature", missing("old"), missing("new"), "distance")


def bandwidth_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every feature and the label from the QoS log to the well-formed lines of its newest export."""
    exported = typed_records(parsed_records(read_table(spark, tables_dir, "qos_log_csv")))
    return feature_drift(qos_scan(spark, tables_dir), exported.where(~F.col("malformed")))
