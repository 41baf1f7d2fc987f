"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that share a band of minimum hashes may be similar; following those
hints gives loose groups, in which any two similar documents meet. Each loose
group is then joined with itself by a signature tree: its nodes hold the OR of
their documents' token bitmaps and the range of their sizes, and a traversal of
pairs of nodes leaves out those whose largest possible overlap is too small.
What remains is compared shingle by shingle, unless the two documents are
connected already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.components import components
from wattsight.llm.corpus import corpus_table, written

#: Bands and minimum hashes in each. Two documents at a similarity of 0.8 miss all bands with a chance of 2e-6, at 0.85 of 4e-10.
BANDS, ROWS = 56, 7
#: Bits of a token bitmap, documents in a leaf, and children of an inner node.
BITS, LEAF, FANOUT = 1024, 32, 16
#: Larger loose groups are dealt to several tasks, of which each compares two parts.
BLOCK = 6_000
LOT_BYTES = 1 << 20
#: Longer words are hashed by themselves, shorter ones all together.
LONG_WORD = 64

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SEEDS = (np.random.default_rng(5).integers(0, 1 << 31, BANDS * ROWS) * 2 + 1).astype(np.uint32)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``size`` words.

    Words are runs of bytes other than ASCII white space, with A to Z in lower
    case. A text with fewer words has them all as its one shingle; a text
    without words has none.
    """
    buffer = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    blank = _BLANK[buffer]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    for i in np.flatnonzero(lengths > LONG_WORD):
        words[i] = int.from_bytes(hashlib.blake2b(buffer[starts[i] : ends[i]], digest_size=8).digest(), "little")
    at = np.flatnonzero(lengths <= LONG_WORD)
    for k in range(int(lengths[at].max(initial=0))):  # one letter of every word at a time
        at = at[lengths[at] > k]
        words[at] = words[at] * np.uint64(_MULTIPLIER) + _BYTE_CODES[buffer[starts[at] + k]]
    words = _mixed(words)
    borders = np.cumsum([len(t) + 1 for t in texts]) + 1
    counts = np.diff(np.concatenate([[0], np.searchsorted(starts, borders)]))
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_MULTIPLIER) + words[k : k + len(rolled)]
    rolled, out, first = _mixed(rolled), [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(rolled[first : first + n - size + 1]))
        else:
            whole = np.uint64(n)
            for word in words[first : first + n]:
                whole = _mixed(np.array([whole ^ word]))[0]
            out.append(np.array([whole] if n else [], np.uint64))
        first += n
    return out


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set and band of its minimum hashes; sets must not be empty."""
    tokens = np.concatenate(sets)
    tokens = (tokens ^ (tokens >> np.uint64(32))).astype(np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    keys = np.zeros((BANDS, len(sets)), np.uint64)
    for j, seed in enumerate(_SEEDS):
        hashed = tokens * seed
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        keys[j // ROWS] = _mixed(keys[j // ROWS] + np.minimum.reduceat(hashed, begins) + np.uint64(j + 1))
    return keys.T


def _lots(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Columns of a batch in lots of about ``LOT_BYTES`` of text, which comes last, as bytes."""
    start, size = 0, 0
    lengths = [len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]]
    for end, n in enumerate(lengths, 1):
        size += n
        if size >= LOT_BYTES or end == len(lengths):
            part = batch.slice(start, end - start)
            yield *(part[name] for name in names), [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]
            start, size = end, 0


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands`` of every document; ``digest`` tells different sets apart."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _lots(batch, "doc_id"):
                sets = shingle_sets(texts, size)
                counts = np.array([len(s) for s in sets])
                digests = [np.array([s.sum(), np.bitwise_xor.reduce(_mixed(s + np.uint64(1)))], np.uint64).tobytes() for s in sets]
                bands: list = [None] * len(sets)
                filled = np.flatnonzero(counts)
                if len(filled):
                    for i, keys in zip(filled, _bands([sets[i] for i in filled]).view(np.int64)):
                        bands[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


class SignatureTree:
    """Sets of one block, similar ones side by side in its leaves."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.bitmaps = np.zeros((len(sets), BITS // 64), np.uint64)
        for i, s in enumerate(sets):
            np.bitwise_or.at(self.bitmaps[i], (s % np.uint64(BITS) >> np.uint64(6)).astype(int), np.uint64(1) << (s & np.uint64(63)))
        self.filled = np.bitwise_count(self.bitmaps).sum(axis=1, dtype=int)
        self.levels = [self._nodes(np.arange(0, len(sets), LEAF), self.bitmaps, self.sizes, self.sizes, self.filled)]
        while len(self.levels[-1][0]) > 1:
            below = self.levels[-1]
            self.levels.append(self._nodes(np.arange(0, len(below[0]), FANOUT), *below))

    @staticmethod
    def _nodes(at, bitmaps, smallest, largest, filled):
        return np.bitwise_or.reduceat(bitmaps, at), np.minimum.reduceat(smallest, at), np.maximum.reduceat(largest, at), np.minimum.reduceat(filled, at)

    def connected(self, percent: int) -> np.ndarray:
        """For each set, the first set of its component when sets at least ``percent`` similar are linked."""
        root, top = np.arange(len(self.sets)), len(self.levels) - 1
        todo = [(top, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            width = LEAF if level == 0 else FANOUT
            below = (self.bitmaps, self.sizes, self.sizes, self.filled) if level == 0 else self.levels[level - 1]
            left = np.arange(a * width, min((a + 1) * width, len(below[0])))
            right = np.arange(b * width, min((b + 1) * width, len(below[0])))
            i, j = np.nonzero(self._may_link(below, left, right, percent))
            i, j = left[i], right[j]
            if level:
                order = np.argsort(-np.abs(i - j), kind="stable")  # the nearest pairs are taken first from the end
                todo += [(level - 1, x, y) for x, y in zip(i[order].tolist(), j[order].tolist()) if x <= y]
                continue
            open_pairs = (i < j) & (root[i] != root[j])
            for x, y in zip(i[open_pairs].tolist(), j[open_pairs].tolist()):
                if root[x] != root[y] and self._similar(x, y, percent):
                    low, high = sorted((root[x], root[y]))
                    root[root == high] = low
        return root

    @staticmethod
    def _may_link(below, left, right, percent) -> np.ndarray:
        """Pairs whose largest possible overlap is enough for their smallest sizes."""
        bitmaps, smallest, largest, filled = below
        common = np.bitwise_count(bitmaps[left][:, None] & bitmaps[right][None]).sum(axis=2, dtype=int)
        overlap = np.minimum(
            largest[left][:, None] - np.maximum(0, filled[left][:, None] - common), largest[right][None] - np.maximum(0, filled[right][None] - common)
        )
        return (100 + percent) * overlap >= percent * (smallest[left][:, None] + smallest[right][None])

    def _similar(self, x: int, y: int, percent: int) -> bool:
        a, b = self.sets[x], self.sets[y]
        if len(a) > len(b):
            a, b = b, a
        at = np.searchsorted(b, a)
        at[at == len(b)] = 0
        shared = int((b[at] == a).sum())
        return 100 * shared >= percent * (len(a) + len(b) - shared)


def similar_groups(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document: the smallest ``doc_id`` that links lead to.

    Two documents are linked when their sets of shingles of ``size`` words are
    at least ``percent`` similar. Documents without words are linked with
    nothing. Rows without a ``doc_id`` are reported without a component. Rows
    that repeat a ``doc_id`` are reported once each. Null texts count as empty.
    """
    known = written(spark, sketches(documents, size), "shingle-sketches")
    classes = known.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    distinct = known.join(classes, "digest").where("doc_id = class_id").select("doc_id", F.explode("bands").alias("band"))
    shared = distinct.groupBy("band").agg(F.min("doc_id").alias("least_id"), F.max("doc_id").alias("largest_id")).where("least_id < largest_id")
    # Shared bands and loose groups grow with the corpus, so neither is ever broadcast.
    loose = written(spark, components(spark, distinct.join(shared.hint("merge"), "band").select(F.col("doc_id").alias("a"), F.col("least_id").alias("b"))), "loose-groups")
    parts = loose.groupBy("component").agg(F.when(F.count(F.lit(1)) > BLOCK, F.ceil(2 * F.count(F.lit(1)) / BLOCK)).otherwise(1).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))))
    blocks = (
        loose.join(parts, "component").withColumn("part", part).withColumn("other", other)
        .groupBy("id", "component").agg(F.collect_list(F.struct(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))).alias("blocks"))
    )

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, component, blocks, texts in _lots(batch, "doc_id", "component", "blocks"):
                sets = [s.tobytes() for s in shingle_sets(texts, size)]
                yield pa.RecordBatch.from_arrays([ids, component, blocks, pa.array(sets, pa.binary())], ["doc_id", "component", "blocks", "shingles"])

    def link(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
        order = np.lexsort((ids, [s[0] for s in sets]))
        root = SignatureTree([sets[i] for i in order]).connected(percent)
        return pa.table({"a": ids[order], "b": ids[order][root]})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(blocks.hint("merge"), F.col("doc_id") == F.col("id"))
    pair = "array<struct<low:int,high:int>>"
    links = (
        texts.select("doc_id", "component", "blocks", "text")
        .mapInArrow(shingle, f"doc_id long, component long, blocks {pair}, shingles binary")
        .where(F.length("shingles") > 0)
        .select("doc_id", "component", "shingles", F.inline("blocks"))
        .groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    )
    linked = components(spark, links).withColumnRenamed("id", "class_id")
    return (
        known.drop("bands").join(classes, "digest", "left").join(linked, "class_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")).alias("component_id"))
    )


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, similar from 85 percent on."""
    return similar_groups(spark, corpus_table(spark, tables_dir, "documents"), size=4, percent=85)
