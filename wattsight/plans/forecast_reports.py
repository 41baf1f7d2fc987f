"""Reports over the logged bandwidth forecasts of every model.

A forecast log is append-only: a line may be re-scored later and some
predictions are NULL or NaN. The current forecast of a (line, model) pair is
the valid one with the latest ``scored_at`` (ties to the larger
``forecast_id``), chosen with one partial ``max_by`` aggregate. Pairs join
the QoS log on ``row_id``; every metric is a partial aggregate per model, so
a model holding most of the rows does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.functions.text import bandwidth_mbps, format_time_of_day, nan_to_null, time_of_day_hour
from wattsight.operators.metrics import regression_scores
from wattsight.operators.ordering import gap_free_index, key_bucket, quantile_borders
from wattsight.operators.splits import train_test_split
from wattsight.plans.sql_parts import TOD_RE_SQL, mbps_sql, nan_null_sql, tod_format_sql, tod_ok_sql
from wattsight.sources.tables import read_table

# Models in the order they are evaluated; it breaks ties between equal scores.
MODEL_ORDER = ("SVM", "GBT", "KNN", "Random Forest", "Neural Network")
# Output column of each model's prediction in the timeline.
TIMELINE_COLUMNS = {
    "SVM": "pred_svm",
    "GBT": "pred_gbt",
    "KNN": "pred_knn",
    "Random Forest": "pred_random_forest",
    "Neural Network": "pred_neural_network",
}
PREVIEW_ROWS = 10


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per (row_id, model): the latest valid forecast with its id and time."""
    valid = forecasts.where(F.col("predicted").isNotNull() & ~F.isnan("predicted"))
    best = F.max_by(
        F.struct("forecast_id", "predicted", "scored_at"), F.struct("scored_at", "forecast_id")
    ).alias("f")
    return valid.groupBy("row_id", "model").agg(best).select("row_id", "model", "f.*")


def forecast_pairs(qos: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Current forecasts joined to their QoS line: actual is the allocated bandwidth, NULL or NaN as 0."""
    lines = qos.select(
        "row_id",
        "Application_Type",
        "Timestamp",
        F.coalesce(nan_to_null("Allocated_Bandwidth"), F.lit(0.0)).alias("actual"),
    )
    return current_forecasts(forecasts).join(lines, "row_id", "inner")


def model_rank(model: str = "model"):
    """Sort key of a model name: the evaluation order, then other names by code point."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col(model))
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "qos_log"), read_table(spark, tables_dir, "bandwidth_forecasts")


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current forecast of each model for each log line."""
    return current_forecasts(read_table(spark, tables_dir, "bandwidth_forecasts")).select(
        "row_id", "model", "forecast_id", "predicted", "scored_at"
    )


def scorecard(pairs: DataFrame) -> DataFrame:
    return regression_scores(pairs, ["model"]).select("model", "n", "mse", "mae", "r2")


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and R² of every logged model against the actual allocated bandwidth."""
    return scorecard(forecast_pairs(*_tables(spark, tables_dir)))


def best_of(scores: DataFrame) -> DataFrame:
    """The row with the lowest mse; ties to the model evaluated first."""
    return scores.orderBy("mse", model_rank(), "model").limit(1).select("model", "mse", "mae", "r2")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged model with the lowest mean squared error."""
    return best_of(model_scorecard(spark, tables_dir))


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model metrics in long form: three rows per model (MSE, MAE, R2)."""
    s = model_scorecard(spark, tables_dir).select("model", F.col("mse").alias("MSE"), F.col("mae").alias("MAE"), F.col("r2").alias("R2"))
    return s.unpivot("model", ["MSE", "MAE", "R2"], "metric", "value")


def metric_series_for(series: DataFrame, model: str) -> DataFrame:
    """The metric rows of one model."""
    return series.where(F.col("model") == F.lit(model))


def _test_pairs(qos: DataFrame, forecasts: DataFrame) -> DataFrame:
    split, _ = train_test_split(qos.select("row_id"))
    test = split.where("is_test").select("row_id", "split_rank")
    return forecast_pairs(qos, forecasts).join(test, "row_id", "inner")


def test_split_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard of the logged models restricted to the held-out test lines."""
    return scorecard(_test_pairs(*_tables(spark, tables_dir)))


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted bandwidth per model and line, with a gap-free sample index per model."""
    qos, forecasts = _tables(spark, tables_dir)
    pairs = forecast_pairs(qos, forecasts).select("model", "row_id", "actual", "predicted")
    indexed = gap_free_index(pairs, ["row_id"], key_bucket("row_id", quantile_borders(qos, "row_id")), partition_cols=["model"], out="sample_index")
    return indexed.select("model", "row_id", "sample_index", "actual", "predicted")


def prediction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten test lines per model in split order, prediction rounded half-to-even to 2 decimals."""
    pairs = _test_pairs(*_tables(spark, tables_dir))
    first = Window.partitionBy("model").orderBy("split_rank")
    top = pairs.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= F.lit(PREVIEW_ROWS))
    return top.select(
        "model",
        (F.col("_rn") - F.lit(1)).cast("int").alias("position"),
        "row_id",
        "actual",
        F.bround("predicted", 2).alias("predicted_2dp"),
    )


def prediction_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log line: time of day, required and allocated bandwidth and each model's current forecast."""
    qos, forecasts = _tables(spark, tables_dir)
    current = current_forecasts(forecasts).where(F.col("model").isin(*TIMELINE_COLUMNS))
    wide = current.groupBy("row_id").agg(
        *[F.max(F.when(F.col("model") == F.lit(m), F.col("predicted"))).alias(c) for m, c in TIMELINE_COLUMNS.items()]
    )
    lines = qos.select(
        "row_id",
        format_time_of_day("Timestamp").alias("time_of_day"),
        bandwidth_mbps("Required_Bandwidth").alias("required_mbps"),
        nan_to_null("Allocated_Bandwidth").alias("allocated"),
    )
    return lines.join(wide, "row_id", "left").select(
        "row_id", "time_of_day", "required_mbps", "allocated", *TIMELINE_COLUMNS.values()
    )


def forecast_metrics_by_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error per model and application category (taken as is; NULL its own group)."""
    pairs = forecast_pairs(*_tables(spark, tables_dir))
    err = F.col("predicted") - F.col("actual")
    return pairs.groupBy("model", F.col("Application_Type").alias("application")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_error"),
    )


def forecast_metrics_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error per model and hour of day of the line (NULL hour for an invalid time)."""
    pairs = forecast_pairs(*_tables(spark, tables_dir))
    err = F.col("predicted") - F.col("actual")
    return pairs.groupBy("model", time_of_day_hour("Timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")
    )


def forecast_error_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of absolute forecast error per model (rank error about n / accuracy)."""
    pairs = forecast_pairs(*_tables(spark, tables_dir))
    err = F.abs(F.col("actual") - F.col("predicted"))
    q = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(err, [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("model", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- SQL statements of the same results
_CURRENT_SQL = """
SELECT row_id, model, forecast_id, predicted, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id, model ORDER BY scored_at DESC, forecast_id DESC) AS rn
  FROM bandwidth_forecasts WHERE predicted IS NOT NULL AND NOT (CAST(predicted AS VARCHAR) IN ('nan', '-nan'))) WHERE rn = 1
"""

_PAIRS_SQL = f"""
SELECT c.model, c.row_id, c.predicted, q.Application_Type, q.Timestamp,
       coalesce(CASE WHEN (CAST(q.Allocated_Bandwidth AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE q.Allocated_Bandwidth END, 0) AS actual
FROM ({_CURRENT_SQL}) c JOIN qos_log q ON c.row_id = q.row_id
"""

_SCORES_SQL = """
SELECT model, count(*) AS n, avg((actual - predicted) * (actual - predicted)) AS mse,
       avg(abs(actual - predicted)) AS mae,
       CASE WHEN var_pop(actual) = 0 THEN (CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
FROM p GROUP BY model
"""

LATEST_FORECASTS_SQL = _CURRENT_SQL

MODEL_SCORECARD_SQL = f"WITH p AS ({_PAIRS_SQL}) {_SCORES_SQL}"

BEST_MODEL_SQL = f"""
WITH p AS ({_PAIRS_SQL}), s AS ({_SCORES_SQL})
SELECT model, mse, mae, r2 FROM s
ORDER BY mse, CASE model WHEN 'SVM' THEN 1 WHEN 'GBT' THEN 2 WHEN 'KNN' THEN 3 WHEN 'Random Forest' THEN 4
                         WHEN 'Neural Network' THEN 5 ELSE 6 END, model COLLATE "C"
LIMIT 1
"""

METRIC_SERIES_SQL = f"""
WITH p AS ({_PAIRS_SQL}), s AS ({_SCORES_SQL})
SELECT model, 'MSE' AS metric, mse AS value FROM s
UNION ALL SELECT model, 'MAE', mae FROM s
UNION ALL SELECT model, 'R2', r2 FROM s
"""

_TEST_ROWS_SQL = """
SELECT row_id, split_rank FROM (
  SELECT row_id, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT), row_id) - 1 AS split_rank,
         count(*) OVER () AS n FROM qos_log) WHERE split_rank < ceil(n / 5.0)
"""

TEST_SPLIT_SCORECARD_SQL = f"""
WITH p AS (SELECT x.* FROM ({_PAIRS_SQL}) x JOIN ({_TEST_ROWS_SQL}) t ON x.row_id = t.row_id)
{_SCORES_SQL}
"""

ACTUAL_VS_PREDICTED_SQL = f"""
SELECT model, row_id, row_number() OVER (PARTITION BY model ORDER BY row_id) - 1 AS sample_index, actual, predicted
FROM ({_PAIRS_SQL})
"""

PREDICTION_PREVIEW_SQL = f"""
SELECT model, CAST(rn - 1 AS INT) AS position, row_id, actual, round_even(predicted, 2) AS predicted_2dp FROM (
  SELECT x.*, row_number() OVER (PARTITION BY x.model ORDER BY t.split_rank) AS rn
  FROM ({_PAIRS_SQL}) x JOIN ({_TEST_ROWS_SQL}) t ON x.row_id = t.row_id) WHERE rn <= 10
"""

FORECAST_METRICS_BY_APPLICATION_SQL = f"""
SELECT model, Application_Type AS application, count(*) AS n,
       avg((predicted - actual) * (predicted - actual)) AS mse, avg(abs(predicted - actual)) AS mae,
       avg(predicted - actual) AS mean_error
FROM ({_PAIRS_SQL}) GROUP BY model, Application_Type
"""

FORECAST_METRICS_BY_HOUR_SQL = f"""
SELECT model,
       CASE WHEN {tod_ok_sql('Timestamp')} THEN CAST(regexp_extract(Timestamp, {TOD_RE_SQL}, 1) AS INT) END AS hour,
       count(*) AS n, avg((predicted - actual) * (predicted - actual)) AS mse, avg(abs(predicted - actual)) AS mae
FROM ({_PAIRS_SQL}) GROUP BY ALL
"""

PREDICTION_TIMELINE_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT q.row_id, {tod_format_sql('q.Timestamp')} AS time_of_day, {mbps_sql('q.Required_Bandwidth')} AS required_mbps,
       {nan_null_sql('q.Allocated_Bandwidth')} AS allocated,
       max(CASE WHEN c.model = 'SVM' THEN c.predicted END) AS pred_svm,
       max(CASE WHEN c.model = 'GBT' THEN c.predicted END) AS pred_gbt,
       max(CASE WHEN c.model = 'KNN' THEN c.predicted END) AS pred_knn,
       max(CASE WHEN c.model = 'Random Forest' THEN c.predicted END) AS pred_random_forest,
       max(CASE WHEN c.model = 'Neural Network' THEN c.predicted END) AS pred_neural_network
FROM qos_log q LEFT JOIN c ON q.row_id = c.row_id
GROUP BY q.row_id, q.Timestamp, q.Required_Bandwidth, q.Allocated_Bandwidth
"""


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: how much of the QoS log its forecasts cover, and how many log rows were invalid or re-scored.

    ``n_lines`` counts the log's lines, ``n_covered`` those with a current
    valid forecast of the model; ``n_logged`` counts the model's forecast rows,
    ``n_invalid`` those with a NULL or NaN prediction, ``n_unmatched`` those for
    a line absent from the log and ``n_rescored`` the (line, model) pairs with
    more than one valid forecast.
    """
    qos, forecasts = _tables(spark, tables_dir)
    lines = qos.select("row_id").distinct()
    n_lines = lines.count()
    valid = F.col("predicted").isNotNull() & ~F.isnan("predicted")
    per_pair = forecasts.groupBy("model", "row_id").agg(
        F.count(F.lit(1)).alias("logged"), F.count(F.when(valid, 1)).alias("valid")
    )
    marked = per_pair.join(lines.withColumn("in_log", F.lit(True)), "row_id", "left")
    return marked.groupBy("model").agg(
        F.lit(n_lines).cast("bigint").alias("n_lines"),
        F.count(F.when((F.col("valid") > 0) & F.col("in_log").isNotNull(), 1)).alias("n_covered"),
        F.sum("logged").alias("n_logged"),
        F.sum(F.col("logged") - F.col("valid")).alias("n_invalid"),
        F.sum(F.when(F.col("in_log").isNull(), F.col("logged")).otherwise(F.lit(0))).alias("n_unmatched"),
        F.count(F.when(F.col("valid") > 1, 1)).alias("n_rescored"),
    ).withColumn("coverage", F.when(F.col("n_lines") > 0, F.col("n_covered") / F.col("n_lines"))).select(
        "model", "n_lines", "n_covered", "coverage", "n_logged", "n_invalid", "n_unmatched", "n_rescored"
    )


FORECAST_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT row_id FROM qos_log),
p AS (SELECT model, row_id, count(*) AS logged,
             count(*) FILTER (WHERE predicted IS NOT NULL AND CAST(predicted AS VARCHAR) NOT IN ('nan', '-nan')) AS valid
      FROM bandwidth_forecasts GROUP BY model, row_id),
m AS (SELECT p.*, l.row_id IS NOT NULL AS in_log FROM p LEFT JOIN l ON p.row_id = l.row_id)
SELECT model, (SELECT count(*) FROM l) AS n_lines,
       count(*) FILTER (WHERE valid > 0 AND in_log) AS n_covered,
       count(*) FILTER (WHERE valid > 0 AND in_log) / (SELECT count(*) FROM l) AS coverage,
       sum(logged) AS n_logged, sum(logged - valid) AS n_invalid,
       coalesce(sum(logged) FILTER (WHERE NOT in_log), 0) AS n_unmatched,
       count(*) FILTER (WHERE valid > 1) AS n_rescored
FROM m GROUP BY model
"""
