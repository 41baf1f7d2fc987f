"""Near-duplicate embeddings by search in a flat neighbour graph.

The vectors of a label are dealt to shards around cluster centres, each vector
to the two nearest ones, of which the nearest is its home. In every shard each
vector gets a short list of robustly pruned neighbours. The lists of a vector
from both shards are united, and vectors that turn out to be near one of
another shard visit it too. Then every shard searches the united graph for the
links of its home vectors: greedily from the medoid, then outwards from vector
to vector as long as they are linked. Links are verified by their cosine. Each
shard audits some of its searches against all its vectors, and where one lacks a
link, it compares all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wattsight.llm.components import components
from wattsight.llm.corpus import corpus_table, written

#: Vectors of a home shard, about, parts that a larger one is split into at once, and rows drawn for each part's centre.
SHARD, FAN_OUT, DRAWN = 1_500, 16, 64
#: Neighbours kept by each vector, those they are chosen from, and how much nearer a kept one must be to stand for another.
DEGREE, CANDIDATES, ALPHA = 12, 32, 1.2
#: Vectors searched for at once, pairs of them followed or verified at once, and searches audited in each shard.
AT_ONCE, PAIRS, AUDITED = 256, 1 << 15, 32


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit``: rows that can be linked, scaled to length 1 in double precision."""
    numbers = F.col("embedding").cast(ArrayType(DoubleType()))
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", "label", numbers.alias("numbers"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("numbers").isNotNull() & finite)
        .withColumn("length", length).where("length > 0")
        .select("vec_id", "label", F.transform("numbers", lambda x: x / F.col("length")).alias("unit"))
    )


def cluster_centres(units: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters of the rows, by Lloyd's rounds from rows spread over the sample."""
    centres = units[np.linspace(0, len(units) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        counts = np.bincount(nearest, minlength=k)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def dealt(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """``classes`` with the ``cells`` of each vector: its home and the next nearest one of the same split.

    Every label is split by its size, in as many steps as it takes.
    """
    label = dict(classes.dtypes)["label"]
    placed = classes.withColumns({"cell": F.lit("0"), "cells": F.array(F.lit("0"))})

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class_id")
        found = cluster_centres(np.stack(rows["unit"].to_list()), min(int(rows["parts"].iloc[0]), len(rows)))
        return pd.DataFrame({"label": [rows["label"].iloc[0]], "cell": [rows["cell"].iloc[0]], "centres": [found.tolist()]})

    while True:
        parts = F.least(F.lit(FAN_OUT), F.ceil(F.col("n_cell") / SHARD)).cast("int")
        large = placed.groupBy("label", "cell").agg(F.count("*").alias("n_cell")).where(F.col("n_cell") > 2 * SHARD).withColumn("parts", parts)
        large = written(spark, large, "vector-cells")
        if large.isEmpty():
            return placed
        share = F.pmod(F.xxhash64("class_id", "cell"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        drawn = placed.join(large, ["label", "cell"]).where(share * F.col("n_cell") <= DRAWN * F.col("parts"))
        fitted = drawn.select("label", "cell", "class_id", "unit", "parts").groupBy("label", "cell").applyInPandas(
            centres, f"label {label}, cell string, centres array<array<double>>"
        )
        fitted = written(spark, fitted, "vector-centres")
        dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        far = F.array_sort(F.transform("centres", lambda c, i: F.struct((dot(c, c) / 2 - dot(c, F.col("unit"))).alias("far"), i.alias("i"))))
        near = F.transform(F.slice(far, 1, 2), lambda s: F.concat(F.col("cell"), F.lit("."), s["i"].cast("string")))
        moved = placed.join(fitted, ["label", "cell"], "left").withColumn("cells", F.when(F.col("centres").isNull(), F.col("cells")).otherwise(near))
        placed = written(spark, moved.withColumn("cell", F.col("cells")[0]).select(placed.columns), "vector-shards")


def pruned_neighbours(x: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each row, filled up with -1: the nearest, without those that a kept one is much nearer to."""
    width, out = min(CANDIDATES, len(x) - 1), np.full((len(x), DEGREE), -1)
    for at in range(0, len(x) if width else 0, AT_ONCE):
        near = x[at : at + AT_ONCE] @ x.T
        rows = np.arange(len(near))
        near[rows, at + rows] = -np.inf
        candidates = np.argpartition(-near, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(near, candidates, axis=1), axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        apart = 1 - np.take_along_axis(near, candidates, axis=1)
        between = 1 - x[candidates] @ x[candidates].transpose(0, 2, 1)
        left = np.ones_like(candidates, bool)
        for k in range(DEGREE):
            some, first = left.any(axis=1), left.argmax(axis=1)
            out[at + rows[some], k] = candidates[rows, first][some]
            left &= ALPHA * between[rows, first] > apart
            left[rows, first] = False
    return out


def greedy_ends(x: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, start: int) -> np.ndarray:
    """Where a walk to ever nearer neighbours ends for each query."""
    at, going = np.full(len(queries), start), np.arange(len(queries))
    best = queries @ x[start]
    while len(going):
        around = neighbours[at[going]]
        cosines = np.where(around < 0, -np.inf, np.einsum("ijk,ik->ij", x[around], queries[going]))
        top = cosines.argmax(axis=1)
        nearer = cosines[np.arange(len(going)), top] > best[going]
        going, next_at, next_best = going[nearer], around[nearer, top[nearer]], cosines[nearer, top[nearer]]
        at[going], best[going] = next_at, next_best
    return at


def range_search(x: np.ndarray, neighbours: np.ndarray, edges: tuple[np.ndarray, np.ndarray], rows: np.ndarray, start: int, least: float) -> np.ndarray:
    """For each of ``rows``, which vectors have a cosine of at least ``least`` with it, as far as the graph leads to them.

    A walk that ends outside the range begins again at the vector itself, which
    is in the graph. From there the search widens, a ring of linked vectors at a
    time, along ``edges``: all neighbours' rows, and where each row's own begin.
    """
    targets, begins = edges
    queries, order = x[rows], np.arange(len(rows))
    found, seen, fresh = np.zeros((3, len(rows), len(x)), bool)
    fresh[order, greedy_ends(x, neighbours, queries, start)] = fresh[order, rows] = True
    while fresh.any():
        seen |= fresh
        all_queries, all_nodes = np.nonzero(fresh)
        fresh[:] = False
        for at in range(0, len(all_nodes), PAIRS):
            query, node = all_queries[at : at + PAIRS], all_nodes[at : at + PAIRS]
            linked = np.einsum("ij,ij->i", x[node], queries[query]) >= least
            query, node = query[linked], node[linked]
            found[query, node] = True
            counts = begins[node + 1] - begins[node]
            place = np.arange(counts.sum()) + np.repeat(begins[node] - np.cumsum(counts) + counts, counts)
            fresh[np.repeat(query, counts), targets[place]] = True
        fresh &= ~seen
    found[order, rows] = True
    return found


def edges_both_ways(neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of all rows one after the other, each row also among those of its neighbours, and where each row's begin."""
    node, place = np.nonzero(neighbours >= 0)
    other = neighbours[node, place]
    pairs = np.unique(np.concatenate([node * len(neighbours) + other, other * len(neighbours) + node]))
    return pairs % len(neighbours), np.searchsorted(pairs, np.arange(len(neighbours) + 1) * len(neighbours))


def shard_links(x: np.ndarray, neighbours: np.ndarray, home: np.ndarray, least: float) -> list[np.ndarray]:
    """For each home row, the rows of the shard that are linked to it, itself included."""
    medoid, rows = int(np.argmax(x @ x.mean(axis=0))), np.flatnonzero(home)
    edges, found = edges_both_ways(neighbours), []
    for at in range(0, len(rows), AT_ONCE):
        found += [np.flatnonzero(f) for f in range_search(x, neighbours, edges, rows[at : at + AT_ONCE], medoid, least)]
    exact = lambda some: [np.union1d(np.flatnonzero(near >= least), [i]) for i, near in zip(some, x[some] @ x.T)]
    audited = np.unique(np.linspace(0, len(rows) - 1, AUDITED).astype(int)) if len(rows) else np.empty(0, int)
    if any(len(links) > len(found[i]) for i, links in zip(audited, exact(rows[audited]))):
        found = [links for at in range(0, len(rows), AT_ONCE) for links in exact(rows[at : at + AT_ONCE])]
    return found


def linked_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per row of ``vec_id, embedding, label``.

    Vectors are linked when their labels are equal and their cosine is at least
    ``least``. Vectors that are null, zero or not finite, and rows without a
    label, are linked with nothing. Vectors of different lengths are not linked.
    Equal vectors are searched for once. Rows without a ``vec_id`` are reported
    without a component. Links are found in shared shards and through the graph;
    a few between vectors at the edges of shards can be missed.
    """
    units = unit_vectors(vectors)
    classes = units.groupBy("label", "unit").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    # Vectors of another length are of another kind, like those of another label.
    classes = written(spark, classes.withColumn("label", F.concat_ws("/", F.col("label").cast("string"), F.size("unit").cast("string"))), "vector-classes")
    shards = dealt(spark, classes)
    reach = 1 - 4 * (1 - least)  # the cosine at twice the distance of linked vectors

    def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x = rows["class_id"].to_numpy(), np.stack(rows["unit"].to_list())
        lists = pruned_neighbours(x)
        near = (np.einsum("ijk,ik->ij", x[lists], x) >= reach) & (lists >= 0)
        take = lambda chosen: [ids[row[keep]] for row, keep in zip(lists, chosen)]
        return pd.DataFrame({"class_id": ids, "neighbours": take(lists >= 0), "near": take(near)})

    in_cells = shards.select("label", "class_id", "unit", F.explode("cells").alias("cell"))
    lists = written(
        spark, in_cells.groupBy("label", "cell").applyInPandas(neighbours, "class_id long, neighbours array<long>, near array<long>"), "vector-neighbours"
    )
    united = lists.groupBy("class_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    # A vector visits the homes of those that it is near to.
    near = lists.select("class_id", F.explode("near").alias("other"))
    homes = shards.select(F.col("class_id").alias("other"), F.col("cell").alias("visited"))
    visits = near.unionAll(near.select("other", "class_id")).join(homes, "other").groupBy("class_id").agg(F.collect_set("visited").alias("visited"))
    everywhere = F.array_distinct(F.concat("cells", F.coalesce("visited", F.array().cast("array<string>"))))
    placed = shards.join(united, "class_id").join(visits, "class_id", "left").select(
        "label", "class_id", "unit", "n", "neighbours", F.col("cell").alias("home_cell"), F.explode(everywhere).alias("cell")
    ).withColumn("home", F.expr("cell = home_cell")).drop("home_cell")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class_id")
        ids, n, home = rows["class_id"].to_numpy(), rows["n"].to_numpy(), rows["home"].to_numpy()
        counts = rows["neighbours"].map(len).to_numpy()
        other = np.concatenate([*rows["neighbours"], np.empty(0, np.int64)]).astype(np.int64)
        place = np.minimum(np.searchsorted(ids, other), len(ids) - 1)
        graph = np.full((len(ids), max(1, counts.max())), -1)
        graph[np.repeat(np.arange(len(ids)), counts), np.arange(len(other)) - np.repeat(np.cumsum(counts) - counts, counts)] = np.where(ids[place] == other, place, -1)
        found = shard_links(np.stack(rows["unit"].to_list()), graph, home, least)
        # A vector's smallest link need not lead to all others, so links within the shard are followed first.
        root = np.arange(len(ids))
        for near in found:
            roots = np.unique(root[near])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        members = np.unique(np.concatenate([*found, np.flatnonzero(home)]))
        links = pd.Series(0, index=np.arange(len(ids)))
        links[np.flatnonzero(home)] = [int(n[f].sum()) - 1 for f in found]
        return pd.DataFrame({"class_id": ids[members], "root_id": ids[root[members]], "n_links": links[members].to_numpy(), "home": home[members]})

    found = written(spark, placed.groupBy("label", "cell").applyInPandas(search, "class_id long, root_id long, n_links long, home boolean"), "vector-links")
    linked = components(spark, found.select(F.col("class_id").alias("a"), F.col("root_id").alias("b"))).withColumnRenamed("id", "class_id")
    results = found.where("home").select("class_id", "n_links").join(linked, "class_id", "left")
    same = F.concat_ws("/", F.col("label").cast("string"), F.size("unit").cast("string"))
    members = units.withColumn("label", same).join(classes.drop("n"), ["label", "unit"]).select(F.col("vec_id").alias("member_id"), "class_id").distinct()
    return vectors.select("vec_id").join(members.join(results, "class_id"), F.col("vec_id") == F.col("member_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "class_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "class_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return linked_vectors(spark, corpus_table(spark, tables_dir, "embeddings"))
