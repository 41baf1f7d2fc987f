"""What searches by inner product share: whole-number vectors, exact scores and merged top lists."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each component counts as the whole number below this many times its value.
SCALE = 256
#: Top lists merged by one task at each level of the tree.
FAN_IN = 16


def usable(vectors: DataFrame) -> DataFrame:
    """The rows with a ``vec_id`` whose ``embedding`` and all its components are present and finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", number), F.lit(False)))


def shard_of(key: str, shards: int) -> Column:
    """The shard, from 0, that a key falls into."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def whole_numbers(table: pa.Table, width: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each ``vec_id`` in rising order, their vectors as a matrix of whole numbers, and the table's rows that they come from.

    The matrix has at least ``width`` columns. Missing components at the end of
    shorter vectors count as 0. Of rows that share a ``vec_id``, the one with
    the smallest vector counts.
    """
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty((0, width)), np.empty(0, np.int64)
    lists = table["embedding"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    x[np.arange(x.shape[1]) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64))
    keys = table["vec_id"].to_numpy()
    order = np.argsort(keys, kind="stable")
    if (keys[order][1:] == keys[order][:-1]).any():
        order = np.lexsort((*x.T[::-1], keys))
        order = order[np.unique(keys[order], return_index=True)[1]]
    return keys[order], x[order], order


def exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact also where doubles would round."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * width < 2**53:
        return queries @ rows.T
    integers = np.vectorize(int, otypes=[object])
    return integers(queries) @ integers(rows).T


def merged_tops(found: DataFrame, keys: list[str], k: int, shards: int) -> DataFrame:
    """``keys, rank, score, vec_id``: the highest ``k`` scores of each key, equal ones by ``vec_id``.

    ``found`` holds the best of each ``shard``. They are merged in a tree, so
    that no task holds more than the lists of ``FAN_IN`` shards for a key.
    """
    tops = found.select(*keys, "shard", F.array(F.struct((-F.col("score")).alias("minus"), "vec_id")).alias("tops"))
    while True:
        shards = math.ceil(shards / FAN_IN)
        joined = F.slice(F.sort_array(F.flatten(F.collect_list("tops"))), 1, k)
        tops = tops.groupBy(*keys, F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(joined.alias("tops"))
        if shards <= 1:
            break
    ranked = tops.select(*keys, F.posexplode("tops").alias("place", "top"))
    return ranked.select(*keys, (F.col("place") + 1).alias("rank"), (-F.col("top.minus")).alias("score"), F.col("top.vec_id").alias("vec_id"))
