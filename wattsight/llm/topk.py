"""Exact search for the vectors with the highest inner products.

Queries are dealt to tiles and vectors to shards. Each tile meets each shard in
one task, which multiplies them as matrices and selects the best of the shard.
The lists of all shards are then merged in a tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import corpus_table
from wattsight.llm.scores import exact_scores, merged_tops, shard_of, usable, whole_numbers

#: Queries of a tile, those multiplied at once, and vectors of a shard.
TILE, AT_ONCE, SHARD = 4096, 256, 8192


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and values of the ``k`` highest scores of each row, equal ones in column order. Overwrites ``scores``."""
    rows, columns, values = np.arange(len(scores)), [], []
    for _ in range(min(k, scores.shape[1])):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.stack(columns, axis=1), np.stack(values, axis=1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query among all vectors but its own.

    Both tables have the columns ``vec_id`` and ``embedding``; others are
    ignored. A score is the inner product of the vectors, each component x
    counting as floor(256 * x). Equal scores are ranked by ``vec_id``. Vectors
    that are null or hold a null or non-finite component, and rows without a
    ``vec_id``, take no part. Rows that share a ``vec_id`` count once.
    """
    tiles, shards = max(1, math.ceil(queries.count() / TILE)), max(1, math.ceil(vectors.count() / SHARD))

    def search(key: tuple, tile: pa.Table, shard: pa.Table) -> pa.Table:
        (query_ids, q, _), (ids, x, _) = whole_numbers(tile), whole_numbers(shard)
        found = {"query_id": [], "vec_id": [], "score": []}
        for at in range(0, len(q) if len(x) else 0, AT_ONCE):
            own, scores = query_ids[at : at + AT_ONCE], exact_scores(q[at : at + AT_ONCE], x)
            place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            itself = np.flatnonzero(ids[place] == own)
            scores[itself, place[itself]] = -np.inf
            columns, values = best_columns(scores, k)
            row, column = np.nonzero(values > -np.inf)
            found["query_id"].append(own[row])
            found["vec_id"].append(ids[columns[row, column]])
            found["score"].append(values[row, column].astype(np.int64))
        whole = {name: pa.array(np.concatenate([np.empty(0, np.int64), *parts])) for name, parts in found.items()}
        return pa.table({**whole, "shard": pa.array(np.full(len(whole["score"]), key[1].as_py(), np.int32))})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Named anew, since grouped tables that share columns can't meet.
    dealt_queries = usable(queries).select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"), shard_of("vec_id", tiles).alias("tile"), every(shards).alias("shard"))
    dealt_vectors = usable(vectors).select("vec_id", "embedding", every(tiles).alias("tile"), shard_of("vec_id", shards).alias("shard"))
    found = dealt_queries.groupBy("tile", "shard").cogroup(dealt_vectors.groupBy("tile", "shard")).applyInArrow(
        search, "query_id long, vec_id long, score long, shard int"
    )
    return merged_tops(found, ["query_id"], k, shards).select("query_id", "rank", "vec_id", "score")


def nearest_of_every_fiftieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest scores in ``embeddings`` of each row whose ``vec_id`` is divisible by 50."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
