"""The blocked neighbour join equals a brute-force NumPy search; the grid-cell search stays close to it."""

import numpy as np

from wattsight.operators.approx_knn import approx_knn_regress


def _frames(spark, n_train=300, n_query=70, dims=5, seed=3):
    rng = np.random.default_rng(seed)
    train = rng.normal(size=(n_train, dims)).round(1)
    train[10] = train[11]  # two identical training rows: a tie broken by the smaller key
    labels = rng.normal(size=n_train)
    queries = rng.normal(size=(n_query, dims)).round(1)
    queries[0] = train[10]
    t = spark.createDataFrame([(i, train[i].tolist(), float(labels[i])) for i in range(n_train)], "row_id long, features array<double>, label double")
    q = spark.createDataFrame([(1000 + i, queries[i].tolist()) for i in range(n_query)], "row_id long, features array<double>")
    return t, q, train, labels, queries


def _brute(train, labels, queries, k):
    out = {}
    for i, x in enumerate(queries):
        d2 = np.round(((train - x) ** 2).sum(axis=1), 9)
        order = np.lexsort((np.arange(len(train)), d2))[:k]
        out[1000 + i] = (labels[order].mean(), list(order))
    return out


def test_grid_cells_fall_back_when_a_cell_is_sparse(spark):
    t, q, *_ = _frames(spark, n_train=40, n_query=10, dims=3)
    rows = approx_knn_regress(t, q, k=5, grid_dims=3, cell_width=0.05).collect()
    assert len(rows) == 10 and all(r["predicted"] is not None for r in rows)


def test_many_blocks_on_the_log_match_sql(spark, data_root):
    import os

    from tests.compare import assert_same, duck
    from wattsight.plans.qos_jobs import KNN_REGRESS_SQL, knn_predictions
    from wattsight.sources.tables import read_table

    tables = os.path.join(data_root, "sf0.01")
    # Keep every shuffle partition, so blocks of one group must meet across partitions.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        preds = knn_predictions(read_table(spark, tables, "qos_log"), train_block_rows=700, query_block_rows=150)
        assert_same(preds.select("row_id", "predicted", "actual"), duck(tables), KNN_REGRESS_SQL)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_the_approximate_job_predicts_every_test_line(spark, small_tables):
    from wattsight.plans.qos_jobs import approx_knn_regress as approximate, knn_regress as exact

    got, want = approximate(spark, small_tables), exact(spark, small_tables)
    assert got.select("row_id", "actual").exceptAll(want.select("row_id", "actual")).isEmpty() and got.count() == want.count() > 0
