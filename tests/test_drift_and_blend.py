"""Drift of the models' inputs and the blend of their forecasts, against plain computations."""

import math

import numpy as np
import pytest

from wattsight.plans.blending import complete_lines, forecast_blend, least_squares
from wattsight.plans.drift import bandwidth_input_drift, feature_drift
from wattsight.plans.forecast_reports import TIMELINE_COLUMNS
from wattsight.plans.qos_jobs import csv_scan, qos_scan
from wattsight.sources.tables import read_table

FEATURES = ["signal", "latency", "required_mbps", "application", "allocated"]
LINES = "signal double, latency double, required_mbps double, application string, allocated double"


def _distance(feature, old, new):
    old, new = [[v for v in side if v is not None] for side in (old, new)]
    if not old or not new:
        return None
    values = sorted(set(old) | set(new))
    if feature == "application":
        return sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
    shares = [np.searchsorted(np.sort(side), values, side="right") / len(side) for side in (old, new)]
    return float(np.max(np.abs(shares[0] - shares[1])))


def _plain_drift(old, new):
    missing = lambda rows, f: sum(r[f] is None for r in rows) / len(rows) if rows else None
    return {f: (missing(old, f), missing(new, f), _distance(f, [r[f] for r in old], [r[f] for r in new])) for f in FEATURES}


def _assert_drift(frame, expected):
    found = {r[0]: tuple(r)[1:] for r in frame.collect()}
    assert found.keys() == expected.keys()
    for feature, row in expected.items():
        assert all(a == b or math.isclose(a, b, abs_tol=1e-12) for a, b in zip(found[feature], row)), (feature, found[feature], row)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_drift_of_the_export(spark, request, folder):
    tables = request.getfixturevalue(folder)
    old, new = qos_scan(spark, tables).collect(), csv_scan(spark, tables).where("NOT malformed").collect()
    _assert_drift(bandwidth_input_drift(spark, tables), _plain_drift(old, new))


def test_drift_with_missing_sides(spark):
    rows = [(1.0, None, -0.0, "a", 5.0), (1.0, None, 0.0, "A", 5.0), (3.0, None, 2.0, None, 7.0)]
    others = [(2.0, 1.0, 0.0, "a ", 5.0), (None, 1.0, 0.0, "a", 9.0)]
    old, new, none = spark.createDataFrame(rows, LINES), spark.createDataFrame(others, LINES), spark.createDataFrame([], LINES)
    for a, b in [(old, new), (new, old), (old, none), (none, new), (none, none), (old, old)]:
        _assert_drift(feature_drift(a, b), _plain_drift(a.collect(), b.collect()))


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_blend_equals_least_squares(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = complete_lines(read_table(spark, tables, "qos_log"), read_table(spark, tables, "bandwidth_forecasts")).toPandas()
    scores = {r["model"]: r for r in forecast_blend(spark, tables).collect()}
    train, test = lines[~lines.is_test], lines[lines.is_test]
    inputs = list(TIMELINE_COLUMNS.values())
    design = np.column_stack([np.ones(len(train)), train[inputs]])
    expected = np.linalg.lstsq(design, train.actual, rcond=None)[0]
    np.testing.assert_allclose([scores["Blend"]["weight"], *[scores[m]["weight"] for m in TIMELINE_COLUMNS]], expected, rtol=1e-6, atol=1e-8)
    blended = expected[0] + test[inputs].to_numpy() @ expected[1:]
    assert all(row["n_test"] == len(test) for row in scores.values()) and len(scores) == 6
    assert math.isclose(scores["Blend"]["mse"], np.mean((blended - test.actual) ** 2), rel_tol=1e-9)
    assert math.isclose(scores["KNN"]["mae"], np.mean(np.abs(test.pred_knn - test.actual)), rel_tol=1e-9)


def test_equal_forecasts_share_their_weight(spark):
    rows = [(float(x), float(x), 4.0, 2.0 * x + 1) for x in range(20)]
    frame = spark.createDataFrame(rows, "a double, b double, constant double, y double")
    intercept, weights = least_squares(frame, ["a", "b", "constant"], "y")
    np.testing.assert_allclose([intercept, *weights], [1, 1, 1, 0], atol=1e-9)
    assert least_squares(frame.limit(0), ["a"], "y") is None
