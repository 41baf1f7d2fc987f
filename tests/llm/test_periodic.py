"""Runs of repeated words against brute force, on word lists made up for the tests."""

import random

import numpy as np
import pytest

from wattsight.llm import periodic


def all_runs(words):
    """Every run, by trying every period at every place."""
    n, runs = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(periodic.SHORTEST, 2 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def planted(rng):
    """Random words with stretches that repeat."""
    n, kinds = rng.randint(0, 150), rng.choice([1, 2, 3, 40])
    words = [rng.randint(1, kinds) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 4 else 0):
        start = rng.randrange(n - 2)
        period = rng.randint(1, (n - start) // 2)
        for i in range(start, rng.randint(start, n)):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    for words in (planted(rng) for _ in range(80)):
        assert periodic.word_runs(np.array(words, np.int64)) == all_runs(words)


def test_transform_is_restored():
    rows = np.random.default_rng(2).integers(0, periodic.PRIME, (3, 64))
    assert (periodic.restored(periodic.transformed(rows)) == rows).all()


def test_long_runs_take_little_time():
    assert periodic.word_runs(np.ones(300_000, np.int64)) == [(0, 300_000, 1)]


def test_repetitions_leave_the_text(spark):
    texts = [None, "", " \n", "la " * 12, "la " * 11, "one\x1ctwo é\n" * 8 + "end", "so it goes and so it goes"]
    rows = [(i, t, None, 1) for i, t in enumerate(texts)] + [(3, texts[3], None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = periodic.without_runs(frame).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["", "", "", "la", "la", " ".join(["la"] * 11), "one\x1ctwo é end", texts[6]]
    assert [[tuple(run) for run in r["runs"]] for r in got] == [[], [], [], [(0, 12, 1)], [(0, 12, 1)], [], [(0, 16, 2)], []]
    assert periodic.without_runs(frame.limit(0)).count() == 0
