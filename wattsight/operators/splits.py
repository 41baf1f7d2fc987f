"""Seeded, exactly sized train / test / validation splits and k-fold assignment.

The split order is ``(hash32(seed, key), key)``: a deterministic shuffle that
does not depend on partitioning or file order. The first ``ceil(f * n)`` rows
of that order are the test set; the training rows keep the same order for the
validation hold-out and for contiguous cross-validation folds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsight.functions.hashing import hash32
from wattsight.operators.ordering import gap_free_index, hash_bucket

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = "0.2"
DEFAULT_VALIDATION_SHARE = "0.2"


def _fraction(share: str | float) -> Fraction:
    return Fraction(str(share))


def test_size(n: int, share: str | float = DEFAULT_TEST_SHARE) -> int:
    """Number of test rows: ``ceil(share * n)``, computed exactly."""
    return math.ceil(_fraction(share) * n)


def split_rank(df: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED, out: str = "split_rank") -> DataFrame:
    """Add ``out``: the 0-based position of each row in split order."""
    hashed = df.withColumn("_split_hash", hash32(seed, key))
    ranked = gap_free_index(hashed, ["_split_hash", key], hash_bucket("_split_hash"), out=out)
    return ranked.drop("_split_hash")


@dataclass(frozen=True)
class SplitSizes:
    """Row counts of a split."""

    n: int
    n_test: int

    @property
    def n_train(self) -> int:
        return self.n - self.n_test


def train_test_split(
    df: DataFrame,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    test_share: str | float = DEFAULT_TEST_SHARE,
) -> tuple[DataFrame, SplitSizes]:
    """Add ``split_rank`` and ``is_test``; return the frame and the split sizes.

    One count is needed to size the test set exactly.
    """
    n = df.count()
    sizes = SplitSizes(n, test_size(n, test_share))
    ranked = split_rank(df, key, seed)
    return ranked.withColumn("is_test", F.col("split_rank") < F.lit(sizes.n_test)), sizes


def split_segments(df: DataFrame, cuts: list[int], key: str = "row_id", seed: int = DEFAULT_SEED,
                   out: str = "segment") -> DataFrame:
    """Add ``out``: how many of the split-order positions ``cuts`` lie at or before each row's position.

    With ``cuts = [n_test]`` segment 0 is the test set and 1 the training set.
    Unlike :func:`split_rank` no window runs over all rows: per-bucket counts
    locate the bucket holding each cut, and only the rows of those few buckets
    are ranked. Every row is then compared with the last one before each cut, so
    whole rows are neither joined nor shuffled.
    """
    hashed = df.select(key, hash32(seed, key).alias("_split_hash")).withColumn("_bucket", hash_bucket("_split_hash"))
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_after", F.sum("_n").over(upto)).withColumn("_before", F.col("_after") - F.col("_n"))
    local = Window.partitionBy("_bucket").orderBy("_split_hash", key)
    segment = F.lit(0)
    for c in cuts:
        edge = cum.where((F.col("_before") < F.lit(c)) & (F.col("_after") >= F.lit(c))).select("_bucket", "_before").first()
        if edge is None:
            past = F.lit(c <= 0)
        else:
            ranked = hashed.where(F.col("_bucket") == F.lit(edge["_bucket"])).withColumn("_local", F.row_number().over(local))
            last = ranked.where(F.col("_local") == F.lit(c - edge["_before"])).first()
            at = F.col("_split_hash")
            past = (at > F.lit(last["_split_hash"])) | ((at == F.lit(last["_split_hash"])) & (F.col(key) > F.lit(last[key])))
        segment = segment + past.cast("int")
    return df.withColumn("_split_hash", hash32(seed, key)).withColumn(out, segment).drop("_split_hash")


def test_flags(df: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
               test_share: str | float = DEFAULT_TEST_SHARE) -> tuple[DataFrame, SplitSizes]:
    """Add ``is_test`` only (no split positions), for jobs that do not need the order itself."""
    n = df.count()
    sizes = SplitSizes(n, test_size(n, test_share))
    seg = split_segments(df, [sizes.n_test], key, seed)
    return seg.withColumn("is_test", F.col("segment") == F.lit(0)).drop("segment"), sizes


def validation_roles(
    df: DataFrame,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    test_share: str | float = DEFAULT_TEST_SHARE,
    validation_share: str | float = DEFAULT_VALIDATION_SHARE,
) -> DataFrame:
    """Add ``role``: 'test', then 'train' for the first ``floor((1 - v) * m)`` training rows, then 'validation'."""
    split, sizes = train_test_split(df, key, seed, test_share)
    m = sizes.n_train
    n_fit = math.floor((1 - _fraction(validation_share)) * m)
    pos = F.col("split_rank") - F.lit(sizes.n_test)
    role = (
        F.when(F.col("is_test"), F.lit("test"))
        .when(pos < F.lit(n_fit), F.lit("train"))
        .otherwise(F.lit("validation"))
    )
    return split.withColumn("role", role)


def fold_of(position, m: int, k: int = 3):
    """Fold of a 0-based training position: k contiguous runs, the first ``m mod k`` one row longer."""
    q, r = divmod(m, k)
    pos = F.col(position) if isinstance(position, str) else position
    big = F.lit(r * (q + 1))
    long_fold = pos / F.lit(q + 1)
    if q == 0:
        return F.floor(long_fold).cast("int")
    short_fold = F.lit(r) + (pos - big) / F.lit(q)
    return F.when(pos < big, F.floor(long_fold)).otherwise(F.floor(short_fold)).cast("int")


def kfold_assign(
    df: DataFrame,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    test_share: str | float = DEFAULT_TEST_SHARE,
    k: int = 3,
) -> DataFrame:
    """Training rows only, with ``fold`` in [0, k) and ``train_position`` in split order."""
    split, sizes = train_test_split(df, key, seed, test_share)
    train = split.where(~F.col("is_test")).withColumn("train_position", F.col("split_rank") - F.lit(sizes.n_test))
    return train.withColumn("fold", fold_of("train_position", sizes.n_train, k))
