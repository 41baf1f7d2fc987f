"""Gap-free positions under a global order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are cut into buckets that are monotone in the order, each
bucket is numbered on its own (a window partitioned by bucket), and the count
of all earlier buckets is added. Only the per-bucket counts, at most
``2^BUCKET_BITS`` per group, are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20


def gap_free_index(
    df: DataFrame,
    order_cols: list[Column | str],
    bucket: Column,
    partition_cols: list[str] | None = None,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order_cols`` order.

    ``bucket`` must be non-decreasing along the order within each group of
    ``partition_cols``; positions restart at 0 in every group.
    """
    groups = list(partition_cols or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols)
    numbered = b.withColumn("_rn", F.row_number().over(local))
    return (
        numbered.join(offsets, [*groups, "_bucket"], "inner")
        .withColumn(out, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def hash_bucket(hash_col: Column | str) -> Column:
    """Bucket of an unsigned 32-bit hash: its top :data:`BUCKET_BITS` bits."""
    c = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.shiftright(c, 32 - BUCKET_BITS)


def quantile_borders(df: DataFrame, key: str, bits: int = 10) -> list[int]:
    """``2^bits - 1`` keys that cut the rows into about equal parts, in order; none for an empty table."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    return df.agg(F.percentile_approx(key, shares, 100 * 2**bits)).first()[0] or []


def key_bucket(key: Column | str, borders: list[int]) -> Column:
    """Bucket of a key: how many of the sorted ``borders`` lie below it, by binary search."""
    c = F.col(key) if isinstance(key, str) else key
    if not borders:
        return F.lit(0)
    steps = F.array(*[F.lit((len(borders) + 1) >> i) for i in range(1, (len(borders) + 1).bit_length())])
    listed = F.lit(borders)
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(listed, at + step - 1) < c, step).otherwise(0))
