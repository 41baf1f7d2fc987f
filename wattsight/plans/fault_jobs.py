"""Jobs over the labelled fault readings and the deployed fault classifier.

Scoring uses the deployed scaler bounds and dense network; the metrics are
single-pass aggregates over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.faults import MEASURES, all_present, filled_neutral, one_hot_label, rule_fault_label
from wattsight.operators.metrics import clipped_log_loss
from wattsight.operators.scaling import fit_minmax
from wattsight.plans.grid_jobs import load_classifier
from wattsight.plans.sql_parts import network_sql, rule_sql
from wattsight.session import new_work_dir
from wattsight.sources.tables import read_table


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fault_training")


def complete_samples(df: DataFrame) -> DataFrame:
    """Labelled samples with the neutral current filled; samples with a NULL or NaN measure are left out."""
    filled = df.withColumn("neutral_current", filled_neutral())
    return filled.where(all_present([F.col(m) for m in MEASURES]))


def scored_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete labelled samples scored by the deployed classifier: probabilities and predicted class."""
    clf = load_classifier(spark, tables_dir)
    samples = complete_samples(_training(spark, tables_dir)).withColumnRenamed("fault_type", "label")
    return clf.score(samples).withColumnRenamed("fault_type", "predicted").withColumnRenamed("label", "fault_type")


def batch_fault_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities, predicted class and label of every complete labelled sample."""
    return scored_samples(spark, tables_dir).select("sample_id", "probabilities", "predicted", "fault_type")


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of complete labelled samples the deployed classifier gets right."""
    s = scored_samples(spark, tables_dir)
    return s.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("fault_type")).cast("double")).alias("accuracy"),
    )


def classifier_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clipped categorical cross-entropy of the deployed classifier on the labelled samples."""
    s = scored_samples(spark, tables_dir)
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg(clipped_log_loss("probabilities", "fault_type")).alias("cross_entropy"))


def classifier_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (label, predicted class) over the complete labelled samples."""
    s = scored_samples(spark, tables_dir)
    return s.groupBy("fault_type", "predicted").agg(F.count(F.lit(1)).alias("n"))


def training_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of every class in the labelled readings."""
    counts = _training(spark, tables_dir).groupBy("fault_type").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return counts.withColumn("share", F.col("n") / F.sum("n").over(total))


def label_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: how often the threshold rule gives the same class."""
    t = _training(spark, tables_dir)
    agree = (rule_fault_label() == F.col("fault_type"))
    return t.groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(agree, 1)).alias("n_agree")
    ).withColumn("share", F.col("n_agree") / F.col("n"))


def fault_label_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width one-hot vector of every sample's class; a class outside 0-3 fails the job."""
    return _training(spark, tables_dir).select("sample_id", one_hot_label("fault_type").alias("label_vector"))


def training_matrix(samples: DataFrame):
    """Min-max scaled feature vectors and one-hot labels; returns (matrix, fitted bounds)."""
    kept = complete_samples(samples)
    bounds = fit_minmax(kept, list(MEASURES))
    matrix = kept.select(
        "sample_id", bounds.vector().alias("features"), one_hot_label("fault_type").alias("label_vector")
    )
    return matrix, bounds


def fault_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's training matrix; the bounds are saved to travel with a model trained on it."""
    matrix, bounds = training_matrix(_training(spark, tables_dir))
    bounds.save(spark, new_work_dir(spark, "fault-training-matrix") + "/scaler")
    return matrix


# ---------------------------------------------------------------- SQL statements of the same results
_FILLED = ", ".join(
    "coalesce(neutral_current, abs(current_R - current_Y + current_B) / 3) AS neutral_current" if m == "neutral_current" else m
    for m in MEASURES
)
_COMPLETE = " AND ".join(f"{m} IS NOT NULL AND NOT (CAST({m} AS VARCHAR) IN ('nan', '-nan'))" for m in MEASURES)


_SAMPLES_SQL = f"SELECT sample_id, {_FILLED}, fault_type FROM fault_training"
_SCORED_SQL = f"""
SELECT n.sample_id, n.probabilities, n.predicted, t.fault_type
FROM ({network_sql(f"SELECT * FROM ({_SAMPLES_SQL}) WHERE {_COMPLETE}", "sample_id")}) n
JOIN fault_training t ON t.sample_id = n.sample_id
"""

BATCH_FAULT_SCORING_SQL = _SCORED_SQL

CLASSIFIER_ACCURACY_SQL = f"""
SELECT count(*) AS n, avg(CASE WHEN predicted = fault_type THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({_SCORED_SQL})
"""

CLASSIFIER_CROSS_ENTROPY_SQL = f"""
SELECT count(*) AS n, avg(-ln(least(greatest(probabilities[fault_type + 1], 1e-7), 1 - 1e-7))) AS cross_entropy
FROM ({_SCORED_SQL})
"""

CLASSIFIER_CONFUSION_SQL = f"SELECT fault_type, predicted, count(*) AS n FROM ({_SCORED_SQL}) GROUP BY ALL"

TRAINING_CLASS_BALANCE_SQL = """
SELECT fault_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM fault_training GROUP BY fault_type
"""

LABEL_RULE_AGREEMENT_SQL = f"""
SELECT fault_type, count(*) AS n, count(*) FILTER (WHERE {rule_sql()} = fault_type) AS n_agree,
       count(*) FILTER (WHERE {rule_sql()} = fault_type) / count(*) AS share
FROM fault_training GROUP BY fault_type
"""

FAULT_LABEL_ONE_HOT_SQL = """
SELECT sample_id, [CASE WHEN fault_type = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN fault_type = 1 THEN 1.0 ELSE 0.0 END,
                   CASE WHEN fault_type = 2 THEN 1.0 ELSE 0.0 END, CASE WHEN fault_type = 3 THEN 1.0 ELSE 0.0 END] AS label_vector
FROM fault_training
"""

FAULT_TRAINING_MATRIX_SQL = f"""
WITH k AS (SELECT * FROM ({_SAMPLES_SQL}) WHERE {_COMPLETE}),
b AS (SELECT {', '.join(f'min({m}) AS lo_{m}, max({m}) AS hi_{m}' for m in MEASURES)} FROM k)
SELECT sample_id,
       [{', '.join(f"({m} - lo_{m}) / (CASE WHEN hi_{m} = lo_{m} THEN 1 ELSE hi_{m} - lo_{m} END)" for m in MEASURES)}] AS features,
       [CASE WHEN fault_type = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN fault_type = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN fault_type = 2 THEN 1.0 ELSE 0.0 END, CASE WHEN fault_type = 3 THEN 1.0 ELSE 0.0 END] AS label_vector
FROM k CROSS JOIN b
"""
