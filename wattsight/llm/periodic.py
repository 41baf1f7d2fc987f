"""Runs of words that repeat with a period, as generated and badly extracted text has them.

A run is a longest stretch of words in which every word equals the one a period
later. Whatever its period, it holds an aligned block of words that occurs again
one period on, so blocks of doubling length are looked for in the words that
follow them. A convolution gives the sum of squared differences between a block
and every place of its window; where that is zero, the block occurs again, and
the distance is followed to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words of a run, at least. It also spans its period twice.
SHORTEST = 12
#: A prime of the form 15 * 2**27 + 1 and a generator of its residues, for exact convolutions of up to 2**27 numbers.
PRIME, GENERATOR = 2013265921, 31
#: Numbers transformed at once.
AT_ONCE = 1 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def transformed(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order. Row lengths are powers of 2."""
    n, half = rows.shape[1], rows.shape[1] // 2
    while half:
        a, b = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME * _powers(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(-1, n)


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transformed`` made these of."""
    n, half = rows.shape[1], 1
    while half < n:
        a, b = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        b = b * _powers(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME], axis=2)
        half *= 2
    return rows.reshape(-1, n) * pow(n, -1, PRIME) % PRIME


def occurrences(words: np.ndarray, blocks: np.ndarray, size: int, nearest: int, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``start, distance`` where the block of ``size`` words at each start occurs again ``nearest`` to ``farthest`` words later.

    Numbers too large for the prime can add a false one, but none is missed.
    """
    padded = np.concatenate([words, np.zeros(farthest + size, np.int64)])
    span = farthest - nearest + size
    for at in range(0, len(blocks), max(1, AT_ONCE // (4 * size))):
        starts = blocks[at : at + max(1, AT_ONCE // (4 * size)), None]
        block, window = padded[starts + np.arange(size)], padded[starts + nearest + np.arange(span)]
        rows = np.zeros((2, len(starts), 4 * size), np.int64)
        rows[0, :, :size], rows[1, :, :span] = block[:, ::-1], window
        products = restored(transformed(rows[0]) * transformed(rows[1]) % PRIME)[:, size - 1 : span]
        squares = np.cumsum(np.pad(window * window % PRIME, [(0, 0), (1, 0)]), axis=1)
        differences = (block * block % PRIME).sum(axis=1, keepdims=True) + squares[:, size:] - squares[:, :-size] - 2 * products
        row, distance = np.nonzero(differences % PRIME == 0)
        yield starts[row, 0], distance + nearest


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a text whose words are given as numbers from 1, by start and period."""
    n, runs = len(words), {}
    if n < SHORTEST:
        return []
    pairs = words[:-1] * (words.max() + 1) + words[1:]
    order = np.argsort(pairs, kind="stable")
    again = np.full(n, n)  # how far on each pair of words occurs again
    same = pairs[order[1:]] == pairs[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    size, nearest = 2, 1
    while 2 * nearest <= n:
        farthest = max(8, 4 * size) - 1
        blocks = np.arange(n // size)
        # A block inside a run of half its length in period recurs there at multiples of that period, which tell nothing new.
        ends, periods = np.zeros(len(blocks), np.int64), np.ones(len(blocks), np.int64)
        for (start, length), period in runs.items():
            if 2 * period <= size <= length:
                inside = slice(-(-start // size), (start + length) // size)
                ends[inside], periods[inside] = start + length, period
        recurring = again[: len(blocks) * size].reshape(-1, size)[:, :-1].max(axis=1) <= farthest
        recurring &= np.minimum(blocks * size + farthest + size, n) > ends
        for starts, distances in occurrences(words, blocks[recurring] * size, size, nearest, farthest):
            block = starts // size
            copied = starts + distances + size
            new = (copied <= n) & ((copied > ends[block]) | (distances % periods[block] != 0))
            for distance in np.unique(distances[new]).tolist():
                breaks = np.concatenate([[-1], np.flatnonzero(words[:-distance] != words[distance:]), [n - distance]])
                seeds = starts[new & (distances == distance)]
                for i in np.unique(np.searchsorted(breaks, seeds)).tolist():
                    start, length = int(breaks[i - 1]) + 1, int(breaks[i] - breaks[i - 1]) - 1 + distance
                    if length >= max(SHORTEST, 2 * distance):
                        runs[start, length] = min(distance, runs.get((start, length), distance))
        nearest, size = farthest + 1, 2 * size
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: the runs of each whole text, and its words without their repetitions, joined by spaces.

    ``runs`` holds ``start, length, period`` in words, by start and then period;
    a run has its smallest period, spans it at least twice and has at least
    ``SHORTEST`` words. Of each run only the first period stays, unless another
    run repeats it. Words stand between ASCII white space. Null and empty texts
    have no words. Repeated rows stay, and other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words, numbers = (text.as_py() or "").encode().split(), {}
                found = word_runs(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64))
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(words[i] for i in np.flatnonzero(kept)) if found else b" ".join(words))
            collapsed = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, RUNS), collapsed], names=["doc_id", "runs", "text"])

    ids = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {ids}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return documents.select("doc_id", "text").mapInArrow(collapse, schema)
