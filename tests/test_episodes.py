"""Fault episodes that cross hours, fill hours or end inside them equal those of a plain loop."""

import datetime
import random
from itertools import groupby

from wattsight.plans.episodes import episodes


def test_episodes_match_a_plain_loop(spark):
    rng = random.Random(3)
    start = datetime.datetime(2026, 3, 1)
    rows, fault = [], 0
    for i in range(1500):
        fault = rng.choice([0, 1, 2, 3]) if rng.random() < 0.3 else fault
        rows.append((i % 3, i, start + datetime.timedelta(minutes=rng.choice([7, 7, 150]) * (i // 6)), fault))
    schema = "meter_id long, reading_id long, time timestamp, fault_type int"
    expected = set()
    for meter, own in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        for kind, run in groupby(own, key=lambda r: r[3]):
            run = list(run)
            if kind:
                expected.add((meter, run[0][1], kind, run[0][2], run[-1][2], len(run)))
    rng.shuffle(rows)
    found = [tuple(r) for r in episodes(spark.createDataFrame(rows, schema)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert episodes(spark.createDataFrame([], schema)).count() == 0
