"""Learners keep and read only the features other than 0, however many categories a table has."""

import numpy as np
from pyspark.sql import functions as F
from wattsight.operators.approx_knn import approx_knn_regress
from wattsight.plans.qos_features import clean_qos, fit_qos_features, qos_model_table
from wattsight.sources.tables import QOS_LOG

VECTOR = "struct<size: int, indices: array<int>, `values`: array<double>>"


def wide_log(spark, n=600):
    """Made up for the test: every other line has an application of its own."""
    rng = np.random.default_rng(4)
    rows = [
        (i, "10:00:00", "u", f"app {i}" if i % 2 else "common", float(rng.normal(-80, 9)), float(rng.gamma(3, 9)), f"{1 + i % 30} Mbps", float(i % 30))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, QOS_LOG)


def both_forms(spark, n=400, size=5):
    """The same made-up rows with all their values, and sparse among 3,000 features."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, size)).round(1)
    y = x @ np.arange(1.0, size + 1)
    dense = spark.createDataFrame([(i, v.tolist(), float(t)) for i, (v, t) in enumerate(zip(x, y))], "row_id long, features array<double>, label double")
    wide = [(i, (3000, [int(p) * 700 for p in np.flatnonzero(v)], v[v != 0].tolist()), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return dense, spark.createDataFrame(wide, f"row_id long, features {VECTOR}, label double")


def test_model_rows_stay_short_and_hold_the_same_features(spark):
    log = wide_log(spark)
    prepared = qos_model_table(log)
    assert prepared.table.agg(F.max(F.size("features.values"))).first()[0] <= 4
    cleaned = clean_qos(log)
    whole = {r[0]: r[1] for r in fit_qos_features(cleaned).transform(cleaned).select("row_id", "features").collect()}
    for row_id, vector in prepared.table.select("row_id", "features").collect():
        filled = np.zeros(vector["size"])
        filled[vector["indices"]] = vector["values"]
        assert filled.tolist() == whole[row_id]


def test_rows_are_split_without_a_shuffle_and_prepared_with_sparse_features(spark, tmp_path, capsys):
    from wattsight.operators.splits import test_flags as flagged
    from wattsight.plans.qos_jobs import prepare_features

    # Made up for the test: every line has an application of its own.
    rows = [(i, "1:02:03", "u", f"app {i:03}", float(i % 7), None if i == 3 else float(i % 5), "2 Mbps" if i else "500 Kbps", 1.0) for i in range(60)]
    names = "Signal_Strength double, Latency double, Required_Bandwidth string, Allocated_Bandwidth double"
    log = spark.createDataFrame(rows, f"row_id long, Timestamp string, User_ID string, Application_Type string, {names}")
    flagged(log)[0].explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Join" not in plan
    prepared = prepare_features(spark, log, f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out/prepared")
    assert written.selectExpr("max(size(features.values))").first()[0] <= 4
    found = prepared.orderBy("row_id").collect()
    assert len(found) == 60 and sum(r["is_test"] for r in found) == 12
    for i, r in enumerate(found):
        assert len(r["features"]) == 63 and r["features"][3:] == [float(j == i) for j in range(60)]
    assert found[3]["features"][1] == 0.0 and found[0]["features"][2] < 0 < found[1]["features"][2]
