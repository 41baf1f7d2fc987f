"""One-hot encoding of a category over its full, code-point-ordered vocabulary.

The vocabulary is every distinct value as it is (case, spaces and Unicode
untouched), sorted by code point, with NULL as one more category placed last
when it occurs. No category is dropped. It is a table that rows are joined to, so
its size is limited neither by the driver nor by the plan. A value outside a
fitted vocabulary fails the job rather than encoding silently to all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators.ordering import gap_free_index
from wattsight.session import written


@dataclass(frozen=True)
class OneHotModel:
    """A fitted vocabulary: a table of ``position, value`` and its size."""

    column: str
    vocabulary: DataFrame
    size: int

    def feature_names(self, null_name: str = "nan") -> list[str]:
        """The name of every category's feature, in order. This collects the vocabulary."""
        rows = self.vocabulary.orderBy("position").collect()
        return [f"{self.column}_{null_name if r['value'] is None else r['value']}" for r in rows]

    def indexed(self, df: DataFrame, out: str) -> DataFrame:
        """Add ``out``, the 0-based vocabulary position of each row's value; an unseen value or unseen NULL fails."""
        known = self.vocabulary.select(F.col("position").alias("_position"), F.col("value").alias("_value"))
        joined = df.join(known, F.col(self.column).eqNullSafe(F.col("_value")), "left")
        unseen = F.raise_error(F.concat(F.lit(f"unknown {self.column} value: "), F.coalesce(F.col(self.column), F.lit("NULL")))).cast("int")
        return joined.withColumn(out, F.coalesce("_position", unseen)).drop("_position", "_value")

    def known_rows(self, df: DataFrame, column: str, known: bool = True) -> DataFrame:
        """The rows whose ``column`` is in the vocabulary, or those whose isn't."""
        values = self.vocabulary.select(F.col("value").alias("_value"))
        return df.join(values, F.col(column).eqNullSafe(F.col("_value")), "left_semi" if known else "left_anti")

    def vector(self, position: Column | str) -> Column:
        """The indicators of all categories as one array: 1.0 at the position, 0.0 elsewhere."""
        at = F.col(position) if isinstance(position, str) else position
        return F.concat(F.array_repeat(F.lit(0.0), at), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.lit(self.size - 1) - at))

    def sparse_vector(self, position: Column | str) -> Column:
        """The same indicators as ``size, indices, values``, which stays small whatever the vocabulary."""
        at = F.col(position) if isinstance(position, str) else position
        return F.struct(F.lit(self.size).alias("size"), F.array(at).alias("indices"), F.array(F.lit(1.0)).alias("values"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, column: str) -> "OneHotModel":
        vocabulary = spark.read.parquet(path)
        return OneHotModel(column, vocabulary, vocabulary.count())


def fit_one_hot(df: DataFrame, column: str) -> OneHotModel:
    """All distinct values of ``column``, numbered by code point."""
    values = df.select(F.col(column).alias("value")).distinct()
    # The first character is in the order of the values, and NULL comes last.
    bucket = F.coalesce(F.ascii("value"), F.lit(2**31 - 1))
    numbered = gap_free_index(values, [F.col("value").isNull(), F.col("value")], bucket)
    vocabulary = written(numbered.select(F.col("position").cast("int").alias("position"), "value"), "vocabulary")
    return OneHotModel(column, vocabulary, vocabulary.count())
