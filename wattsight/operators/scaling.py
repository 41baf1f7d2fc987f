"""Fitted column scalers: z-score and min-max.

Fitting is one aggregate over the table (two statistics per column reach the
driver); applying is a projection, so a fitted scaler also runs on streams.
NaN counts as missing in both the fit and the transform. The fitted values are
saved as a small Parquet table and loaded back for later rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.text import nan_to_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class ZScoreModel:
    """Per-column mean and population standard deviation."""

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def scaled(self, name: str, value: Column | str | None = None) -> Column:
        """(x - mean) / std; 0 for every present value when std is 0; NULL when x is missing."""
        i = self.columns.index(name)
        x = nan_to_null(_col(name if value is None else value))
        mean, std = self.means[i], self.stds[i]
        if mean is None or std is None:
            return F.lit(None).cast("double")
        if std == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, outputs: dict[str, str] | None = None) -> DataFrame:
        outputs = outputs or {c: c for c in self.columns}
        return df.withColumns({out: self.scaled(src) for src, out in outputs.items()})

    def save(self, spark: SparkSession, path: str) -> None:
        rows = list(zip(self.columns, self.means, self.stds))
        spark.createDataFrame(rows, "column string, mean double, std double").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ZScoreModel":
        rows = spark.read.parquet(path).collect()
        return ZScoreModel(tuple(r["column"] for r in rows), tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows))


def fit_zscore(df: DataFrame, columns: dict[str, Column | str] | list[str]) -> ZScoreModel:
    """Fit mean and population deviation over the non-missing values of each column."""
    if not isinstance(columns, dict):
        columns = {c: c for c in columns}
    aggs = []
    for i, (name, expr) in enumerate(columns.items()):
        x = nan_to_null(_col(expr))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    names = tuple(columns)
    return ZScoreModel(names, tuple(row[f"m{i}"] for i in range(len(names))), tuple(row[f"s{i}"] for i in range(len(names))))


@dataclass(frozen=True)
class MinMaxModel:
    """Per-column minimum and maximum; scaled value is (x - min) / (max - min), unclipped."""

    columns: tuple[str, ...]
    mins: tuple[float | None, ...]
    maxs: tuple[float | None, ...]

    def scaled(self, name: str, value: Column | str | None = None) -> Column:
        """(x - min) / range, divisor 1 for a zero range; NULL when x is missing."""
        i = self.columns.index(name)
        x = nan_to_null(_col(name if value is None else value))
        lo, hi = self.mins[i], self.maxs[i]
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        span = hi - lo
        return (x - F.lit(lo)) / F.lit(span if span != 0.0 else 1.0)

    def vector(self, values: dict[str, Column | str] | None = None) -> Column:
        """All columns scaled, as an array in column order."""
        values = values or {}
        return F.array(*[self.scaled(c, values.get(c)) for c in self.columns])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, c, lo, hi) for i, (c, lo, hi) in enumerate(zip(self.columns, self.mins, self.maxs))]
        spark.createDataFrame(rows, "position int, feature string, min_value double, max_value double").coalesce(1).write.parquet(path)

    @staticmethod
    def from_table(df: DataFrame) -> "MinMaxModel":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return MinMaxModel(tuple(r["feature"] for r in rows), tuple(r["min_value"] for r in rows), tuple(r["max_value"] for r in rows))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "MinMaxModel":
        return MinMaxModel.from_table(spark.read.parquet(path))


def fit_minmax(df: DataFrame, columns: dict[str, Column | str] | list[str]) -> MinMaxModel:
    """Fit min and max over the non-missing values of each column."""
    if not isinstance(columns, dict):
        columns = {c: c for c in columns}
    aggs = []
    for i, expr in enumerate(columns.values()):
        x = nan_to_null(_col(expr))
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    names = tuple(columns)
    return MinMaxModel(names, tuple(row[f"lo{i}"] for i in range(len(names))), tuple(row[f"hi{i}"] for i in range(len(names))))
