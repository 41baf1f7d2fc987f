"""Edge cases of the column functions and small operators, on hand-built rows."""

import warnings

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wattsight.functions.faults import argmax_class, computed_neutral, fault_message, rule_fault_label
from wattsight.functions.text import (
    bandwidth_mbps,
    bandwidth_status,
    format_time_of_day,
    lenient_number,
    strict_bandwidth_mbps,
    strict_time_of_day_seconds,
    time_of_day_seconds,
)
from wattsight.operators.encoding import fit_one_hot
from wattsight.operators.scaling import fit_minmax, fit_zscore
from wattsight.operators.splits import kfold_assign, train_test_split
from wattsight.plans.forecast_reports import best_of
from wattsight.plans.point_jobs import latest_point
from wattsight.plans.qos_jobs import guarded_steps


def _values(spark, rows, expr, schema="v string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_bandwidth_units(spark):
    got = _values(spark, ["500 Kbps", "2.5 Mbps", None, "  12 Mbps ", "1e3 Kbps"], bandwidth_mbps("v"))
    assert got == [0.5, 2.5, None, 12.0, 1.0]


def test_bandwidth_malformed_is_null_and_strict_fails(spark):
    bad = ["1 Gbps", "500Kbps", "5 mbps", "3.0", ""]
    assert _values(spark, bad, bandwidth_mbps("v")) == [None] * 5
    assert _values(spark, bad + [None, "1 Mbps"], bandwidth_status("v")) == ["malformed"] * 5 + ["missing", "ok"]
    with pytest.raises(PySparkException, match="malformed bandwidth"):
        _values(spark, ["1 Mbps", "5 mbps"], strict_bandwidth_mbps("v"))


def test_lenient_numbers(spark):
    assert _values(spark, ["12", " 12 ", "1e3", "-0.5"], lenient_number("v")) == [12.0, 12.0, 1000.0, -0.5]
    assert _values(spark, ["1d", "10 Mbps", "10:00:00", "1,000", "NaN", "", None], lenient_number("v")) == [None] * 7


def test_time_of_day(spark):
    assert _values(spark, ["9:5:3", "23:59:59", "25:00:00", "07:15", "", None], format_time_of_day("v")) == [
        "09:05:03", "23:59:59", None, None, None, None,
    ]
    assert _values(spark, ["9:5:3", "00:00:00"], time_of_day_seconds("v")) == [9 * 3600 + 5 * 60 + 3, 0]
    formatted = _values(spark, ["9:5:3"], format_time_of_day("v"))
    assert _values(spark, formatted, format_time_of_day("v")) == formatted
    with pytest.raises(PySparkException, match="invalid time of day"):
        _values(spark, ["10:00:00", "25:00:00"], strict_time_of_day_seconds("v"))


def test_zscore_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, float("nan"))], "a double, b double")
    m = fit_zscore(df, ["a", "b"])
    out = df.select(m.scaled("a").alias("a"), m.scaled("b").alias("b")).collect()
    assert [round(r["a"], 6) if r["a"] is not None else None for r in out] == [-1.224745, 0.0, 1.224745, None]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, None]


def test_minmax_fit_then_apply(spark):
    fit = spark.createDataFrame([(10.0, 7.0), (20.0, 7.0)], "x double, c double")
    m = fit_minmax(fit, ["x", "c"])
    later = spark.createDataFrame([(25.0, 7.0)], "x double, c double")
    row = later.select(m.scaled("x").alias("x"), m.scaled("c").alias("c")).first()
    assert row["x"] == 1.5 and row["c"] == 0.0


def test_one_hot_vocabulary_and_unseen_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "Application_Type string")
    m = fit_one_hot(df, "Application_Type")
    assert m.feature_names() == ["Application_Type_a", "Application_Type_b", "Application_Type_nan"]
    vectors = {r[0]: r[1] for r in m.indexed(df, "i").select("Application_Type", m.vector("i")).collect()}
    assert vectors == {"a": [1.0, 0.0, 0.0], "b": [0.0, 1.0, 0.0], None: [0.0, 0.0, 1.0]}
    with pytest.raises(PySparkException, match="unknown Application_Type"):
        m.indexed(spark.createDataFrame([("c",)], "Application_Type string"), "i").collect()


def test_guard_skips_absent_column(spark):
    df = spark.createDataFrame([(1, "2 Mbps")], "row_id long, Required_Bandwidth string")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = guarded_steps(df)
    assert out.columns == ["row_id", "required_mbps"]
    assert any("Application_Type is absent" in str(w.message) for w in caught)


def test_split_sizes_and_folds(spark):
    df = spark.range(1, 12).withColumnRenamed("id", "row_id")
    split, sizes = train_test_split(df)
    assert (sizes.n, sizes.n_test) == (11, 3)
    assert split.where("is_test").count() == 3
    folds = kfold_assign(df)
    sizes_by_fold = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert sizes_by_fold == [2, 3, 3]
    ranks = sorted(r[0] for r in split.select("split_rank").collect())
    assert ranks == list(range(11))
    again, _ = train_test_split(df.repartition(5))
    assert sorted(split.select("row_id", "is_test").collect()) == sorted(again.select("row_id", "is_test").collect())


def test_rule_label_cases(spark):
    rows = [(10.0, 230.0, 230.0), (10.0, 10.0, 230.0), (10.0, 10.0, 10.0),
            (50.0, 230.0, 230.0), (10.0, 210.0, 230.0), (230.0, 10.0, 230.0), (10.0, float("nan"), 230.0),
            (float("nan"), 230.0, 230.0), (None, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "voltage_R double, voltage_Y double, voltage_B double")
    assert [r[0] for r in df.select(rule_fault_label()).collect()] == [1, 2, 3, 0, 0, 0, 0, 0, 0]


def test_neutral_argmax_and_messages(spark):
    df = spark.createDataFrame([(10.0, 40.0, 6.0)], "current_R double, current_Y double, current_B double")
    assert df.select(computed_neutral()).first()[0] == 8.0
    p = spark.createDataFrame([([0.4, 0.4, 0.1, 0.1],), ([0.1, 0.2, 0.3, 0.4],)], "p array<double>")
    assert [r[0] for r in p.select(argmax_class("p")).collect()] == [0, 3]
    m = spark.createDataFrame([(0,), (3,)], "f int").select(fault_message("f")).collect()
    assert m[0][0] == "✅ Normal Condition" and m[1][0] == "⚠️ Three-Phase (LLLG) Fault Detected!"


def test_best_model_tie_goes_to_first_listed(spark):
    scores = spark.createDataFrame(
        [("KNN", 1.0, 0.5, 0.9), ("GBT", 1.0, 0.6, 0.9), ("Zeta", 0.5, 0.1, 0.95), ("Alpha", 0.5, 0.1, 0.95)],
        "model string, mse double, mae double, r2 double",
    )
    assert best_of(scores).first()["model"] == "Alpha"
    assert best_of(scores.where("mse = 1.0")).first()["model"] == "GBT"


def test_latest_point_of_empty_store_is_no_row(spark):
    schema = ("point_id long, time timestamp, fault_type int, voltage_R double, voltage_Y double, voltage_B double, "
              "current_R double, current_Y double, current_B double, neutral_current double, frequency double")
    assert latest_point(spark.createDataFrame([], schema)).count() == 0


def test_error_quantiles_hit_allowed_ranks(spark, small_tables):
    from wattsight.plans.forecast_reports import forecast_error_quantiles, forecast_pairs
    from wattsight.sources.tables import read_table

    got = {r["model"]: r for r in forecast_error_quantiles(spark, small_tables).collect()}
    pairs = forecast_pairs(read_table(spark, small_tables, "qos_log"), read_table(spark, small_tables, "bandwidth_forecasts"))
    errors = {}
    for r in pairs.select("model", F.abs(F.col("actual") - F.col("predicted")).alias("e")).collect():
        errors.setdefault(r["model"], []).append(r["e"])
    assert set(got) == set(errors)
    for model, errs in errors.items():
        errs.sort()
        n = len(errs)
        assert got[model]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[model][col]
            ranks = [i + 1 for i, e in enumerate(errs) if e == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (model, col)


def test_utc_parts_ignore_session_time_zone(spark):
    import datetime

    from wattsight.functions.instants import utc_date, utc_hour_start

    df = spark.createDataFrame([(1772409000000000,)], "us long").select(F.timestamp_micros("us").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(utc_date("t").alias("d"), F.unix_micros(utc_hour_start("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == datetime.date(2026, 3, 1)
    assert row["h"] == 1772409000000000 // 3_600_000_000 * 3_600_000_000


def test_strict_modes_fail_on_the_log(spark, small_tables):
    from wattsight.plans.qos_jobs import bandwidth_to_mbps, time_of_day
    from wattsight.sources.tables import read_table

    qos = read_table(spark, small_tables, "qos_log")
    with pytest.raises(PySparkException, match="malformed bandwidth: '"):
        bandwidth_to_mbps(qos, strict=True).collect()
    with pytest.raises(PySparkException, match="invalid time of day: '"):
        time_of_day(qos, strict=True).collect()
    lenient = bandwidth_to_mbps(qos).where("status = 'malformed'").count()
    assert lenient > 0


def test_validation_passes_good_readings_unchanged(spark, small_tables):
    from wattsight.plans.grid_jobs import READING_COLUMNS, distinct_readings, split_valid_readings
    from wattsight.sources.tables import read_table

    readings = read_table(spark, small_tables, "grid_readings")
    passed, failed = split_valid_readings(readings)
    distinct = distinct_readings(readings)
    assert passed.count() + failed.count() == distinct.count()
    assert passed.columns == READING_COLUMNS
    delivered = {tuple(r) for r in distinct.select(*READING_COLUMNS).collect()}
    assert all(tuple(r) in delivered for r in passed.collect())


def test_point_bodies_with_trailing_text_are_unreadable(spark):
    from wattsight.sources.points import kept_points, unreadable_points

    good = '{"measurement":"grid_data","tags":{"fault_type":"2"},"fields":{"voltage_R":10,"frequency":50}}'
    rows = [(1, "2026-03-01 00:00:00", good), (2, "2026-03-01 00:00:01", good + " trailing"),
            (3, "2026-03-01 00:00:02", good[:40]), (4, "2026-03-01 00:00:00", good)]
    df = spark.createDataFrame(rows, "point_id long, t string, body string").selectExpr("point_id", "timestamp(t) AS time", "body")
    assert [r["point_id"] for r in kept_points(df).collect()] == [1]
    assert sorted(r["point_id"] for r in unreadable_points(df).collect()) == [2, 3]
    kept = kept_points(df).first()
    assert kept["fault_type"] == 2 and kept["voltage_R"] == 10.0 and kept["frequency"] == 50.0 and kept["voltage_Y"] is None


def test_only_bodies_of_one_valid_json_object_are_read(spark):
    from wattsight.sources.points import kept_points, unreadable_points

    good = '{"measurement":"grid_data","tags":{"fault_type":"2"},"fields":{"voltage_R":10,"frequency":50}}'
    # Deliberately corrupted bodies, made up for this test.
    bad = [good.replace('"', "'"), good.replace("10", "NaN"), good.replace('"2"', "tru"), good + good, good + "," + good,
           good + "] [" + good, good + ', "k":' + good, "[" + good + "]", "", None]
    wrong_type = good.replace("10", '"NaN"')
    bodies = bad + [wrong_type, " " + good + "\n", good.replace("10", "true")]
    df = spark.createDataFrame(list(enumerate(bodies)), "point_id long, body string").selectExpr("point_id", "timestamp'2026-03-01' AS time", "body")
    assert sorted(r["point_id"] for r in unreadable_points(df).collect()) == list(range(len(bad)))
    kept = {r["point_id"]: (r["fault_type"], r["voltage_R"], r["frequency"]) for r in kept_points(df).collect()}
    assert kept == {len(bad): (2, None, 50.0), len(bad) + 1: (2, 10.0, 50.0), len(bad) + 2: (2, None, 50.0)}


def test_guard_on_the_log_and_without_bandwidth(spark, small_tables):
    from wattsight.plans.qos_jobs import optional_column_guard
    from wattsight.sources.tables import read_table

    out = optional_column_guard(spark, small_tables)
    assert out.columns == ["row_id", "required_mbps", "app_index"]
    assert out.count() == read_table(spark, small_tables, "qos_log").count()
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        bare = guarded_steps(read_table(spark, small_tables, "qos_log").drop("Required_Bandwidth"))
    assert bare.columns == ["row_id", "app_index"]
    assert any("Required_Bandwidth is absent" in str(w.message) for w in caught)


def test_feature_state_round_trip(spark, small_tables, scratch):
    from wattsight.plans.qos_features import QosFeatureModel, clean_qos, fit_qos_features
    from wattsight.sources.tables import read_table

    cleaned = clean_qos(read_table(spark, small_tables, "qos_log"))
    model = fit_qos_features(cleaned)
    model.save(spark, f"{scratch}/state")
    again = QosFeatureModel.load(spark, f"{scratch}/state")
    assert again.feature_names() == model.feature_names()
    a = sorted(model.transform(cleaned).select("row_id", "features").collect())
    b = sorted(again.transform(cleaned).select("row_id", "features").collect())
    assert a == b


def test_scaler_states_round_trip(spark, scratch):
    from wattsight.operators.scaling import MinMaxModel, ZScoreModel

    df = spark.createDataFrame([(1.0, 10.0), (3.0, 10.0), (None, float("nan"))], "a double, b double")
    mm = fit_minmax(df, ["a", "b"])
    zs = fit_zscore(df, ["a", "b"])
    mm.save(spark, f"{scratch}/mm")
    zs.save(spark, f"{scratch}/zs")
    mm2, zs2 = MinMaxModel.load(spark, f"{scratch}/mm"), ZScoreModel.load(spark, f"{scratch}/zs")
    assert (mm2.columns, mm2.mins, mm2.maxs) == (mm.columns, mm.mins, mm.maxs)
    got = df.select(zs2.scaled("a"), zs2.scaled("b"), mm2.vector()).collect()
    want = df.select(zs.scaled("a"), zs.scaled("b"), mm.vector()).collect()
    assert got == want


def test_validation_tail_sizes(spark):
    from wattsight.operators.splits import validation_roles

    roles = validation_roles(spark.range(1, 12).withColumnRenamed("id", "row_id"))
    counts = {r["role"]: r["count"] for r in roles.groupBy("role").count().collect()}
    assert counts == {"test": 3, "train": 6, "validation": 2}
    ordered = [r["role"] for r in roles.orderBy("split_rank").collect()]
    assert ordered == ["test"] * 3 + ["train"] * 6 + ["validation"] * 2


def test_one_hot_takes_a_hundred_thousand_categories(spark):
    df = spark.range(100_000).selectExpr("IF(id = 7, NULL, concat(char(id % 90 + 33), id)) AS c")
    model = fit_one_hot(df, "c")
    rows = model.indexed(df, "i").select("c", model.sparse_vector("i").alias("v")).collect()
    values = sorted({r["c"] for r in rows if r["c"] is not None}) + [None]
    assert len(values) == model.size == 100_000
    assert all(r["v"]["size"] == 100_000 and values[r["v"]["indices"][0]] == r["c"] and r["v"]["values"] == [1.0] for r in rows)
