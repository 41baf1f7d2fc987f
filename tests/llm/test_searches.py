"""Exact top lists and hard negatives against brute force, on small vectors made up for the tests."""

import numpy as np
import pytest

from wattsight.llm import negatives, topk

SCHEMA = "vec_id long, embedding array<double>, label int, score long, shard string"


@pytest.fixture(scope="module")
def rows():
    """Vectors with ties, copies, one of another length, odd components, and rows without an id or label."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((160, 6)).round(1)
    x[60:90] = x[:30]
    x[100:110] = 0.0
    rows = [(i * 5 - 100, v.tolist(), int(i % 3), 1, "s") for i, v in enumerate(x)]
    rows += [(7, None, 1, 1, "s"), (8, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, 1, "s"), (9, [float("nan")] * 6, 1, 1, "s")]
    rows += [(10_000, [float("inf")] * 6, 1, 1, "s"), (None, [1.0] * 6, 1, 1, "s"), (12, [2.0, 1.0], 1, 1, "s"), (13, [], 2, 1, "s")]
    return rows + [(14, [0.5] * 6, None, 1, "s"), rows[3], rows[3]]


def usable(rows):
    """``id: whole-number vector, label`` of the rows that take part in searches."""
    whole = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and all(c is not None and np.isfinite(c) for c in v):
            whole[i] = np.pad(np.floor(256 * np.array(v)), (0, 6 - len(v))), label
    return whole


def ranked(whole, i):
    """``-score, id`` of all rows but the query's own, best first."""
    return sorted((-int(whole[i][0] @ v), j) for j, (v, _) in whole.items() if j != i)


@pytest.fixture
def small_tiles(monkeypatch):
    for module in (topk, negatives):
        monkeypatch.setattr(module, "TILE", 20)
        monkeypatch.setattr(module, "SHARD", 9)
        monkeypatch.setattr(module, "AT_ONCE", 7)


def test_top_lists_match_brute_force(spark, rows, small_tiles):
    vectors = spark.createDataFrame(rows, SCHEMA)
    whole = usable(rows)
    got = topk.nearest_vectors(vectors, vectors.where("vec_id % 2 = 0"), k=4).collect()
    want = {(i, r, j, -s) for i in whole if i % 2 == 0 for r, (s, j) in enumerate(ranked(whole, i)[:4], 1)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_scores_beyond_doubles_are_exact(spark):
    rows = [(1, [float(2**25), 1 / 256]), (2, [float(2**20), 1 / 256]), (3, [float(2**20), 2 / 256])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.nearest_vectors(vectors, vectors.where("vec_id = 1")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 3, 2**61 + 2), (1, 2, 2, 2**61 + 1)]


def test_hard_negatives_match_brute_force(spark, rows, small_tiles):
    vectors = spark.createDataFrame(rows, SCHEMA)
    whole = {i: r for i, r in usable(rows).items() if r[1] is not None}
    want = set()
    for i in (i for i in whole if i % 2 == 0):
        best = ranked(whole, i)
        for p, positive in [(p, j) for p, j in best if whole[j][1] == whole[i][1]][:3]:
            near = [(s, j) for s, j in best if whole[j][1] != whole[i][1] and 80 * -p <= 100 * -s <= 100 * -p]
            want |= {(i, positive, r, j, -p, -s) for r, (s, j) in enumerate(near[:4], 1)}
    got = negatives.hard_negatives(vectors, vectors.where("vec_id % 2 = 0"), positives=3, negatives=4).collect()
    assert len(got) == len(want) > 50 and set(map(tuple, got)) == want


def test_cells_come_in_falling_order_of_their_bounds():
    first, second = np.array([3.0, -1.0, 7.0]), np.array([0.5, 4.0, -9.0, 4.0])
    cells = list(negatives.cells_by_bound(first, second))
    assert [b for b, *_ in cells] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in cells}) == 12 and all(b == first[i] + second[j] for b, i, j in cells)


def test_empty_tables_have_no_neighbours(spark, rows):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(rows[:3], SCHEMA)
    assert topk.nearest_vectors(nothing, nothing).count() == topk.nearest_vectors(some, nothing).count() == 0
    assert negatives.hard_negatives(nothing, nothing).count() == negatives.hard_negatives(some, nothing).count() == 0
