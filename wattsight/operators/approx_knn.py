"""Approximate k-nearest-neighbour regression by grid cells, for tables too large for the exact join.

The feature space is cut into cells: the one-hot category (rows of two
categories are at least sqrt(2) apart) and a grid of width ``w`` over the
leading continuous features. A query meets only the training rows of its own
and the adjacent cells, so every training row within ``w`` of the query on
each grid axis is seen, and results are exact whenever the k-th neighbour is
that close. Work per query no longer grows with the table.

Skew is handled per cell: a cell's training rows are split into blocks of at
most ``train_block_rows`` and its queries into blocks of at most
``query_block_rows`` (both counted first), and each (cell, query block,
training block) group meets in one ``cogroup(...).applyInArrow`` task, so a
cell holding a third of the table is spread over many tasks. Queries that see
fewer than ``k`` training rows fall back to the exact blocked join.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsight.operators.knn import CANDIDATE_SCHEMA, CANDIDATES, block_top_k, nearest_neighbours
from wattsight.operators.sparse import with_sparse
from wattsight.session import checkpoint_root


def _grouped_top_k(k: int):
    """The nearest rows inside each of the ``group`` values that share a task."""
    top_k = block_top_k(k)

    def grouped(_key, asked: pa.Table, dealt: pa.Table) -> pa.Table:
        asked, dealt = asked.sort_by("group"), dealt.sort_by("group")
        groups, starts, counts = np.unique(asked["group"].to_numpy(), return_index=True, return_counts=True)
        first, last = (np.searchsorted(dealt["group"].to_numpy(), groups, side) for side in ("left", "right"))
        found = [top_k(None, asked.slice(s, n), dealt.slice(i, j - i)) for s, n, i, j in zip(starts, counts, first, last)]
        return pa.concat_tables([CANDIDATES.empty_table(), *found])

    return grouped


def default_cell_width(n_train: int, k: int = 5) -> float:
    """Grid width that keeps a few times k training rows per cell as the table grows."""
    return min(1.0, 4.0 * (k / max(n_train, 1)) ** (1.0 / 3.0))


def _cell(grid_dims: int, width: float) -> list:
    """The category of a row and its place in the grid."""
    ones = F.zip_with("indices", "values", lambda i, x: F.when((i >= grid_dims) & (x == 1.0), i - grid_dims + 1))
    value = lambda i: F.coalesce(F.get("values", (F.array_position("indices", F.lit(i)) - 1).cast("int")), F.lit(0.0))
    coords = [F.floor(value(i) / F.lit(width)).cast("long") for i in range(grid_dims)]
    return [F.coalesce(F.array_min(ones), F.lit(0)).alias("c0"), *[c.alias(f"c{i + 1}") for i, c in enumerate(coords)]]


def approx_knn_regress(
    train: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "row_id",
    features: str = "features",
    label: str = "label",
    grid_dims: int = 3,
    cell_width: float | None = None,
    n_train: int | None = None,
    train_block_rows: int = 20000,
    query_block_rows: int = 2000,
    task_groups: int | None = None,
) -> DataFrame:
    """``key, predicted, mean_d2`` for every query, from approximately nearest training rows.

    Many small cells share one Python call: groups are spread over
    ``task_groups`` keys and split back into (cell, block) pairs inside the task.
    By default their number grows with the training rows.
    """
    checkpoint_root(train.sparkSession)
    n_train = train.count() if n_train is None else n_train
    width = cell_width or default_cell_width(n_train, k)
    cell_cols = [f"c{i}" for i in range(grid_dims + 1)]
    task_groups = task_groups or max(64, math.ceil(n_train / train_block_rows))
    t_side = train.select(F.col(key).alias("cand_id"), F.col(features).alias("features"), F.col(label).cast("double").alias("label"))
    t_cells = with_sparse(t_side).select("*", *_cell(grid_dims, width))
    q_base = queries.select(F.col(key).alias("query_id"), F.col(features).alias("features"))
    offsets = list(itertools.product((-1, 0, 1), repeat=grid_dims))
    shift = F.explode(F.array(*[F.array(*[F.lit(o) for o in off]) for off in offsets])).alias("_off")
    q_cells = with_sparse(q_base).select("*", *_cell(grid_dims, width)).select("*", shift)
    q_cells = q_cells.withColumns({f"c{i + 1}": F.col(f"c{i + 1}") + F.col("_off")[i] for i in range(grid_dims)}).drop("_off")
    t_counts = t_cells.groupBy(*cell_cols).agg(F.count(F.lit(1)).alias("_nt"))
    q_counts = q_cells.groupBy(*cell_cols).agg(F.count(F.lit(1)).alias("_nq"))
    blocks = t_counts.join(q_counts, cell_cols, "inner").select(
        *cell_cols,
        F.ceil(F.col("_nt") / F.lit(train_block_rows)).cast("int").alias("_b"),
        F.ceil(F.col("_nq") / F.lit(query_block_rows)).cast("int").alias("_q"),
    )
    t_side = (
        t_cells.join(blocks, cell_cols, "inner")
        .withColumn("tb", F.pmod(F.xxhash64("cand_id"), F.col("_b")).cast("int"))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("_q") - 1)))
    )
    q_side = (
        q_cells.join(blocks, cell_cols, "inner")
        .withColumn("qb", F.pmod(F.xxhash64("query_id"), F.col("_q")).cast("int"))
        .withColumn("tb", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
    )
    # Should two cells share a hash, their queries only meet more rows than they must.
    group = F.xxhash64(*cell_cols, "qb", "tb")
    spread = F.pmod(group, F.lit(task_groups)).alias("_g")
    candidates = (
        q_side.select(spread, group.alias("group"), "query_id", "indices", "values")
        .groupBy("_g")
        .cogroup(t_side.select(spread, group.alias("group"), "cand_id", "indices", "values", "label").groupBy("_g"))
        .applyInArrow(_grouped_top_k(k), CANDIDATE_SCHEMA)
    )
    best = Window.partitionBy("query_id").orderBy("d2", "cand_id")
    top = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(k))
    found = top.groupBy("query_id").agg(
        F.avg("label").alias("predicted"), F.avg("d2").alias("mean_d2"), F.count(F.lit(1)).alias("_found")
    )
    found = found.checkpoint(eager=True)
    complete = found.where(F.col("_found") >= F.lit(min(k, n_train))).drop("_found")
    short = q_base.join(complete.select("query_id"), "query_id", "left_anti").checkpoint(eager=True)
    if short.isEmpty():
        return complete.withColumnRenamed("query_id", key)
    exact = nearest_neighbours(
        train, short.withColumnRenamed("query_id", key), k, key, features, label, n_train=n_train
    ).groupBy("query_id").agg(F.avg("label").alias("predicted"), F.avg("d2").alias("mean_d2"))
    return complete.unionByName(exact).withColumnRenamed("query_id", key)
