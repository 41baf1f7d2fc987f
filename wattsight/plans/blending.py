"""One forecast out of five: a weighted blend of the logged bandwidth models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators.metrics import regression_scores
from wattsight.operators.splits import test_flags
from wattsight.plans.forecast_reports import TIMELINE_COLUMNS, forecast_pairs
from wattsight.session import new_work_dir, written
from wattsight.sources.tables import read_table

#: Directions in which the forecasts vary by less than this share of the widest one count as constant.
LEAST_VARIANCE = 1e-12


def complete_lines(qos: DataFrame, forecasts: DataFrame) -> DataFrame:
    """``row_id, is_test, actual`` and a column per model, for the log lines that every model has a current forecast of."""
    flags, _ = test_flags(qos.select("row_id"))
    columns = [F.max(F.when(F.col("model") == name, F.col("predicted"))).alias(column) for name, column in TIMELINE_COLUMNS.items()]
    pairs = forecast_pairs(qos, forecasts).where(F.col("model").isin(*TIMELINE_COLUMNS))
    wide = pairs.groupBy("row_id").agg(F.first("actual").alias("actual"), *columns).dropna(subset=list(TIMELINE_COLUMNS.values()))
    return wide.join(flags.select("row_id", "is_test"), "row_id")


def least_squares(lines: DataFrame, inputs: list[str], target: str) -> tuple[float, list[float]] | None:
    """Intercept and weights with the least squared error, of several the smallest weights; None without rows.

    Spark sums up means and covariances; only these reach the driver.
    """
    columns = [*inputs, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = lines.agg(F.count("*"), *[F.avg(c) for c in columns], *[F.covar_pop(a, b) for a, b in pairs]).first()
    if not sums[0]:
        return None
    means, spread = np.array(sums[1 : len(columns) + 1]), np.zeros((len(columns), len(columns)))
    for (a, b), value in zip(pairs, sums[len(columns) + 1 :]):
        i, j = columns.index(a), columns.index(b)
        spread[i, j] = spread[j, i] = value
    weights = np.linalg.pinv(spread[:-1, :-1], rcond=LEAST_VARIANCE, hermitian=True) @ spread[:-1, -1]
    return float(means[-1] - means[:-1] @ weights), weights.tolist()


def blend_scores(lines: DataFrame, intercept: float, weights: list[float], blend: Column) -> DataFrame:
    """The blend and each of its models scored on the test lines, with its weight (for the blend, the intercept)."""
    forecasts = [(name, weight, F.col(column)) for (name, column), weight in zip(TIMELINE_COLUMNS.items(), weights)]
    each = F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(weight).alias("weight"), forecast.alias("predicted"))
        for name, weight, forecast in [*forecasts, ("Blend", intercept, blend)]
    ])
    long = lines.where("is_test").select("actual", F.inline(each))
    return regression_scores(long, ["model", "weight"], n_name="n_test").select("model", "weight", "n_test", "mse", "mae", "r2")


def forecast_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a blend of the five logged models on the training lines and score all six on the test lines.

    The blended forecast of every line is written as a table of ``row_id,
    model, predicted`` below the checkpoint root. No rows come back if there are
    no training or no test lines.
    """
    lines = written(complete_lines(read_table(spark, tables_dir, "qos_log"), read_table(spark, tables_dir, "bandwidth_forecasts")), "blend-lines")
    columns = list(TIMELINE_COLUMNS.values())
    fit = least_squares(lines.where("NOT is_test"), columns, "actual")
    intercept, weights = fit or (0.0, [0.0] * len(columns))
    blend = sum((F.col(c) * F.lit(w) for c, w in zip(columns, weights)), F.lit(intercept))
    if fit is None:
        lines = lines.limit(0)
    lines.select("row_id", F.lit("Blend").alias("model"), blend.alias("predicted")).write.parquet(new_work_dir(spark, "blended-forecasts"))
    return blend_scores(lines, intercept, weights, blend)
