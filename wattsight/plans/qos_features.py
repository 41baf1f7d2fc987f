"""Cleaning and feature preparation of the network QoS log.

The job's established order is kept on purpose: bandwidth text is converted
to Mbps first, the numeric features are z-scored over *all* rows and the
category is one-hot encoded over all rows, and only then is the log split. Missing
features become 0 after scaling (so they impute the mean); a missing label
becomes a literal 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.text import bandwidth_mbps, format_time_of_day, nan_to_null
from wattsight.operators.encoding import OneHotModel, fit_one_hot
from wattsight.operators.scaling import ZScoreModel, fit_zscore
from wattsight.operators.sparse import sparse_column
from wattsight.operators.splits import SplitSizes, test_flags, train_test_split
from wattsight.session import written

CATEGORY = "Application_Type"
LABEL = "Allocated_Bandwidth"
#: Feature values at most that a task makes when rows get all of theirs.
VALUES_PER_TASK = 4_000_000
# The z-scored numeric features and the cleaned column each one is fitted on.
NUMERIC_FEATURES = {"Signal_Strength": "signal", "Latency": "latency", "Required_Bandwidth": "required_mbps"}


def clean_qos(df: DataFrame) -> DataFrame:
    """Typed, cleaned columns of the QoS log; no row is dropped.

    ``signal``, ``latency`` and ``allocated`` have NaN as NULL, ``required_mbps``
    is the bandwidth in Mbps (NULL when missing or malformed) and ``label`` is
    the allocated bandwidth with NULL or NaN as 0.
    """
    allocated = nan_to_null("Allocated_Bandwidth")
    return df.select(
        "row_id",
        "Timestamp",
        F.col(CATEGORY),
        nan_to_null("Signal_Strength").alias("signal"),
        nan_to_null("Latency").alias("latency"),
        bandwidth_mbps("Required_Bandwidth").alias("required_mbps"),
        allocated.alias("allocated"),
        F.coalesce(allocated, F.lit(0.0)).alias("label"),
    )


@dataclass(frozen=True)
class QosFeatureModel:
    """Fitted state of the feature preparation: z-score statistics and the category vocabulary."""

    zscore: ZScoreModel
    category: OneHotModel | None

    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        if self.category is not None:
            names += self.category.feature_names()
        return names

    def transform(self, cleaned: DataFrame, sparse: bool = False) -> DataFrame:
        """Add ``features``: the scaled numeric features then one indicator per category.

        With ``sparse`` they are ``size, indices, values``, whose length doesn't grow with the categories.
        """
        numbers = F.array(*[F.coalesce(self.zscore.scaled(c), F.lit(0.0)) for c in NUMERIC_FEATURES.values()])
        if self.category is None:
            scaled = cleaned.withColumn("features", numbers)
            return scaled.withColumn("features", sparse_column(scaled)) if sparse else scaled
        indexed = self.category.indexed(cleaned, "_category_index")
        if not sparse:
            return indexed.withColumn("features", F.concat(numbers, self.category.vector("_category_index"))).drop("_category_index")
        scaled = indexed.withColumn("features", numbers)
        number, category = sparse_column(scaled), self.category.sparse_vector("_category_index")
        features = F.struct(
            (number["size"] + category["size"]).alias("size"),
            F.concat(number["indices"], F.transform(category["indices"], lambda i: i + len(NUMERIC_FEATURES))).alias("indices"),
            F.concat(number["values"], category["values"]).alias("values"),
        )
        return scaled.withColumn("features", features).drop("_category_index")

    def all_values(self, features: str = "features") -> Column:
        """The array of all features from their ``size, indices, values``."""
        vector, n = F.col(features), len(NUMERIC_FEATURES)
        place = lambda i: (F.array_position(vector["indices"], F.lit(i)) - 1).cast("int")
        numbers = F.array(*[F.coalesce(F.get(vector["values"], place(i)), F.lit(0.0)) for i in range(n)])
        # The category's indicator always comes last.
        return numbers if self.category is None else F.concat(numbers, self.category.vector(F.element_at(vector["indices"], -1) - n))

    def save(self, spark: SparkSession, path: str) -> None:
        self.zscore.save(spark, f"{path}/zscore")
        if self.category is not None:
            self.category.save(spark, f"{path}/categories")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "QosFeatureModel":
        """Load a saved preparation state, to encode later log lines exactly as the fitted ones."""
        from wattsight.session import is_directory

        zscore = ZScoreModel.load(spark, f"{path}/zscore")
        categories = f"{path}/categories"
        category = OneHotModel.load(spark, categories, CATEGORY) if is_directory(spark, categories) else None
        return QosFeatureModel(zscore, category)


def fit_qos_features(cleaned: DataFrame) -> QosFeatureModel:
    """Fit the z-score statistics and, when the column exists, the category vocabulary."""
    import warnings

    zscore = fit_zscore(cleaned, list(NUMERIC_FEATURES.values()))
    zscore = ZScoreModel(tuple(NUMERIC_FEATURES.values()), zscore.means, zscore.stds)
    if CATEGORY in cleaned.columns:
        category = fit_one_hot(cleaned, CATEGORY)
    else:
        warnings.warn(f"column {CATEGORY} is absent; one-hot encoding skipped")
        category = None
    return QosFeatureModel(zscore, category)


@dataclass
class QosModelTable:
    """The model-ready QoS table with its fitted state and split sizes."""

    table: DataFrame
    features: QosFeatureModel
    sizes: SplitSizes

    @property
    def train(self) -> DataFrame:
        return self.table.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("is_test"))


def qos_model_table(qos: DataFrame, positions: bool = False, path: str | None = None) -> QosModelTable:
    """Clean, fit, encode and split: ``row_id, features, label, is_test`` plus report columns.

    With ``positions`` the table also carries ``split_rank``, each line's
    0-based position in split order (one more window over all rows); without
    it only the test flag is computed. The table is written to ``path`` or else to
    a new shared folder, as learners read it more than once; its features are sparse.
    """
    cleaned = clean_qos(qos)
    model = fit_qos_features(cleaned)
    # Rows are split before they are encoded, while they are short.
    split, sizes = train_test_split(cleaned) if positions else test_flags(cleaned)
    if path:
        # Whoever reads the features with all their values gets as many tasks as these need.
        width = len(NUMERIC_FEATURES) + (model.category.size if model.category else 0)
        split = split.repartition(max(1, math.ceil(sizes.n * width / VALUES_PER_TASK)))
    table = model.transform(split, sparse=True).select(
        "row_id",
        format_time_of_day("Timestamp").alias("time_of_day"),
        "required_mbps",
        "features",
        "label",
        *(["split_rank"] if positions else []),
        "is_test",
    )
    return QosModelTable(written(table, "model-table", path), model, sizes)
