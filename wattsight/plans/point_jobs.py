"""Jobs over the points exported from the time-series store: scan, latest point, audits, shares."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.faults import MEASURES, all_present, detection_reward, rule_fault_label
from wattsight.functions.instants import utc_date, utc_hour_start
from wattsight.operators.network import FaultClassifier
from wattsight.plans.grid_jobs import classified_readings, load_classifier
from wattsight.plans.sql_parts import network_sql, rule_sql
from wattsight.session import new_work_dir
from wattsight.sources.points import MEASUREMENT, kept_points, unreadable_points
from wattsight.sources.tables import read_table

POINT_COLUMNS = ["point_id", "time", "fault_type", "meter", *MEASURES]


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grid_points")


def grid_points_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported points as typed fields, rewrites collapsed; unreadable bodies go to a quarantine table."""
    points = _points(spark, tables_dir)
    unreadable_points(points).write.parquet(new_work_dir(spark, "point-quarantine"))
    return kept_points(points).select(*POINT_COLUMNS)


def latest_point(points: DataFrame) -> DataFrame:
    """The kept point with the greatest time, ties to the greater point_id; no row when there is none."""
    cols = ["point_id", "time", "fault_type", *MEASURES]
    best = points.agg(F.max_by(F.struct(*cols), F.struct("time", "point_id")).alias("p"))
    return best.where(F.col("p").isNotNull()).select("p.*")


def latest_kept_point(points: DataFrame, hours: int = 1) -> DataFrame:
    """The latest point among raw exported ones, searched for backwards from the newest time.

    Only the last ``hours`` are read at first, and eight times as many again as
    long as they hold no valid point. Files of other times are skipped by their
    statistics.
    """
    oldest, newest = points.agg(F.min("time"), F.max("time")).first()
    if newest is None:
        return latest_point(kept_points(points))
    while True:
        since = newest - datetime.timedelta(hours=hours)
        found = latest_point(kept_points(points.where(F.col("time") >= F.lit(since))))
        if since <= oldest or not found.isEmpty():
            return found
        hours *= 8


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent point in the time-series store."""
    return latest_kept_point(_points(spark, tables_dir))


def stored_audit(points: DataFrame) -> DataFrame:
    """Stored class against the threshold rule for points with all three voltages."""
    v = points.where(F.col("voltage_R").isNotNull() & F.col("voltage_Y").isNotNull() & F.col("voltage_B").isNotNull())
    return v.select(
        "point_id",
        "time",
        F.col("fault_type").alias("stored_type"),
        rule_fault_label().alias("rule_type"),
    ).withColumn("reward", detection_reward("stored_type", "rule_type"))


def stored_prediction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes already stored with each point judged against the threshold rule."""
    return stored_audit(kept_points(_points(spark, tables_dir)))


def store_fault_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each stored fault class per UTC day."""
    p = kept_points(_points(spark, tables_dir))
    counts = p.groupBy(utc_date("time").alias("date"), "fault_type").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("date")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(day))


def model_audit(points: DataFrame, classifier: FaultClassifier, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deployed-model class, rule class and reward for points with all eight fields; works on streams.

    ``keep`` names extra columns carried through.
    """
    complete = points.where(all_present([F.col(m) for m in MEASURES]))
    scored = classifier.score(complete.withColumnRenamed("fault_type", "stored_type"))
    return scored.select(
        "point_id",
        "time",
        *keep,
        "stored_type",
        F.col("fault_type").alias("model_type"),
        rule_fault_label().alias("rule_type"),
    ).withColumn("reward", detection_reward("model_type", "rule_type"))


def audit_reward_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly total and mean detection reward of the deployed model over the stored points."""
    audit = model_audit(kept_points(_points(spark, tables_dir)), load_classifier(spark, tables_dir))
    return audit.groupBy(utc_hour_start("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("reward").alias("reward_sum"),
        F.count(F.when(F.col("reward") < 0, 1)).alias("n_disagree"),
    ).select("hour", "n_points", "reward_sum", (F.col("reward_sum") / F.col("n_points")).alias("mean_reward"), "n_disagree")


def point_bodies(classified: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """Each classified reading shaped into a time-series point body of measurement, tags and fields."""
    body = F.to_json(
        F.struct(
            F.lit(measurement).alias("measurement"),
            F.struct(F.col("fault_type").cast("string").alias("fault_type")).alias("tags"),
            F.struct(*[F.col(m) for m in MEASURES]).alias("fields"),
        )
    )
    return classified.select("reading_id", "time", body.alias("body"))


def shape_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classified live reading as a JSON point body."""
    return point_bodies(classified_readings(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements of the same results
def _field_sql(m: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.fields.{m}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(body, '$.fields.{m}') AS DOUBLE) END AS {m}"
    )


_KEPT_SQL = f"""
SELECT point_id, time,
       TRY_CAST(CASE WHEN regexp_matches(json_extract_string(body, '$.tags.fault_type'), '^[+-]?[0-9]+$')
                     THEN json_extract_string(body, '$.tags.fault_type') END AS INT) AS fault_type,
       json_extract_string(body, '$.tags.meter') AS meter,
       {', '.join(_field_sql(m) for m in MEASURES)}
FROM (SELECT min(point_id) AS point_id, time, body FROM grid_points GROUP BY time, body)
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.measurement') = 'grid_data'
"""

GRID_POINTS_SCAN_SQL = _KEPT_SQL

LATEST_READING_SQL = f"""
SELECT point_id, time, fault_type, {', '.join(MEASURES)} FROM ({_KEPT_SQL}) ORDER BY time DESC, point_id DESC LIMIT 1
"""

STORED_PREDICTION_AUDIT_SQL = f"""
SELECT point_id, time, fault_type AS stored_type, {rule_sql()} AS rule_type,
       CASE WHEN fault_type = {rule_sql()} THEN 1.0 ELSE -1.0 END AS reward
FROM ({_KEPT_SQL}) WHERE voltage_R IS NOT NULL AND voltage_Y IS NOT NULL AND voltage_B IS NOT NULL
"""

STORE_FAULT_SHARE_SQL = f"""
SELECT date, fault_type, n, n / sum(n) OVER (PARTITION BY date) AS share
FROM (SELECT CAST(time AS DATE) AS date, fault_type, count(*) AS n FROM ({_KEPT_SQL}) GROUP BY 1, 2)
"""

_COMPLETE_POINTS_SQL = f"SELECT * FROM ({_KEPT_SQL}) WHERE {' AND '.join(f'{m} IS NOT NULL' for m in MEASURES)}"

_MODEL_AUDIT_SQL = f"""
SELECT k.point_id, k.time, k.fault_type AS stored_type, n.predicted AS model_type, {rule_sql('k.voltage_R', 'k.voltage_Y', 'k.voltage_B')} AS rule_type,
       CASE WHEN n.predicted = {rule_sql('k.voltage_R', 'k.voltage_Y', 'k.voltage_B')} THEN 1.0 ELSE -1.0 END AS reward
FROM ({_COMPLETE_POINTS_SQL}) k JOIN ({network_sql(_COMPLETE_POINTS_SQL, "point_id")}) n ON k.point_id = n.point_id
"""

STREAM_MODEL_AUDIT_SQL = _MODEL_AUDIT_SQL

AUDIT_REWARD_SUMMARY_SQL = f"""
SELECT date_trunc('hour', time) AS hour, count(*) AS n_points, sum(reward) AS reward_sum,
       sum(reward) / count(*) AS mean_reward, count(*) FILTER (WHERE reward < 0) AS n_disagree
FROM ({_MODEL_AUDIT_SQL}) GROUP BY ALL
"""


def stored_model_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (stored class, current deployed-model class) over the stored points with all eight fields.

    Shows whether the classes already in the store still agree with the model
    now deployed; NULL stored classes form their own row.
    """
    audit = model_audit(kept_points(_points(spark, tables_dir)), load_classifier(spark, tables_dir))
    return audit.groupBy("stored_type", "model_type").agg(F.count(F.lit(1)).alias("n"))


STORED_MODEL_CONFUSION_SQL = f"SELECT stored_type, model_type, count(*) AS n FROM ({_MODEL_AUDIT_SQL}) GROUP BY ALL"


def threshold_rewards(points: DataFrame, classifier: FaultClassifier, steps: int = 10) -> DataFrame:
    """Detection counts and reward of every class at the thresholds ``1/steps, 2/steps, ... 1``.

    A class is detected in a point when its probability exceeds the threshold.
    Each point is counted once per class, by how many thresholds its probability
    exceeds; the sums for all thresholds follow from those few counts.
    """
    spark = points.sparkSession
    complete = points.where(all_present([F.col(m) for m in MEASURES]))
    scored = classifier.score(complete.withColumnRenamed("fault_type", "stored_type"))
    thresholds = F.array(*[F.lit(i / steps) for i in range(1, steps + 1)])
    passed = scored.select(rule_fault_label().alias("rule_type"), F.posexplode("probabilities").alias("class", "p")).select(
        "class", (F.col("rule_type") == F.col("class")).alias("is_class"), F.size(F.filter(thresholds, lambda t: F.col("p") > t)).alias("passed")
    )
    counts = passed.groupBy("class", "is_class", "passed").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(4).select(F.col("id").cast("int").alias("fault_type"), F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    detected = F.col("passed") >= F.col("step")
    right = detected == F.col("is_class")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    sums = grid.join(counts, F.col("fault_type") == F.col("class"), "left").groupBy("fault_type", "step").agg(
        total(detected).alias("n_detected"),
        total(detected & F.col("is_class")).alias("n_correct"),
        (total(right) - total(~right)).cast("double").alias("reward_sum"),
    )
    by_reward = Window.partitionBy("fault_type").orderBy(F.desc("reward_sum"), "step")
    return sums.select(
        "fault_type", (F.col("step") / steps).cast("decimal(2,1)").alias("threshold"), "n_detected", "n_correct", "reward_sum",
        (F.row_number().over(by_reward) == 1).alias("best"),
    )


def detection_threshold_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fault class, the reward that each detection threshold earns over the stored points, the best one marked."""
    return threshold_rewards(kept_points(_points(spark, tables_dir)), load_classifier(spark, tables_dir))


DETECTION_THRESHOLD_TUNING_SQL = f"""
WITH scored AS (
  SELECT n.probabilities AS p, {rule_sql('k.voltage_R', 'k.voltage_Y', 'k.voltage_B')} AS rule_type
  FROM ({_COMPLETE_POINTS_SQL}) k JOIN ({network_sql(_COMPLETE_POINTS_SQL, "point_id")}) n ON k.point_id = n.point_id),
grid AS (SELECT CAST(c.range AS INT) AS fault_type, t.range AS step FROM range(4) c, range(1, 11) t),
sums AS (
  SELECT fault_type, step, count(*) FILTER (WHERE p[fault_type + 1] > step / 10) AS n_detected,
         count(*) FILTER (WHERE p[fault_type + 1] > step / 10 AND rule_type = fault_type) AS n_correct,
         coalesce(sum(CASE WHEN (p[fault_type + 1] > step / 10) = (rule_type = fault_type) THEN 1.0 WHEN p IS NOT NULL THEN -1.0 END), 0) AS reward_sum
  FROM grid LEFT JOIN scored ON true GROUP BY fault_type, step)
SELECT fault_type, CAST(step / 10 AS DECIMAL(2, 1)) AS threshold, n_detected, n_correct, CAST(reward_sum AS DOUBLE) AS reward_sum,
       row_number() OVER (PARTITION BY fault_type ORDER BY reward_sum DESC, step) = 1 AS best
FROM sums
"""
