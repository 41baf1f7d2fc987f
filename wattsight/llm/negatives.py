"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

An inverted multi-index finds them. Each half of the vectors has a codebook,
and a pair of codewords is a cell. No row scores higher than its codewords'
scores plus what the codewords' radii allow, so cells are visited in falling
order of that bound, from a heap, until no unvisited row can enter a window.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.llm.scores import exact_scores, merged_tops, shard_of, usable, whole_numbers
from wattsight.llm.vectors import cluster_centres

#: Vectors that the codebooks are fitted on, at most, and codewords of each half.
SAMPLE, CODEWORDS = 20_000, 16
#: Anchors of a tile, vectors of a shard, and rows scored at once.
TILE, SHARD, AT_ONCE = 2048, 8192, 1024


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """``bound, i, j`` of every cell in falling order of ``first[i] + second[j]``."""
    a, b = np.argsort(-first), np.argsort(-second)
    high, low = first[a].tolist(), second[b].tolist()
    heap = [(-high[0] - low[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if i + 1 < len(high):
            heapq.heappush(heap, (-high[i + 1] - low[j], i + 1, j))
        if i == 0 and j + 1 < len(low):
            heapq.heappush(heap, (-high[0] - low[j + 1], 0, j + 1))


class MultiIndex:
    """The rows of a shard in cells of two codebooks, each for one half of the vectors."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, labels: np.ndarray, codebooks: list[np.ndarray]):
        self.half, self.codebooks, self.radii = codebooks[0].shape[1], codebooks, []
        codes = []
        for part, words in zip(self.halves(x), codebooks):
            code = np.argmin((words**2).sum(axis=1) - 2 * part @ words.T, axis=1)
            radii = np.full(len(words), -np.inf)  # codewords without rows are never visited
            np.maximum.at(radii, code, np.linalg.norm(part - words[code], axis=1))
            self.radii.append(radii)
            codes.append(code)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.x, self.labels = ids[order], x[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[..., : self.half], x[..., self.half :]

    def search(self, anchor: np.ndarray, wanted, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``low, high``, the ids and scores of the first ``k`` wanted rows that score within it."""
        bounds = []
        for part, words, radii in zip(self.halves(anchor), self.codebooks, self.radii):
            rounding = 1e-9 * (np.abs(radii) + np.linalg.norm(words, axis=1))
            bounds.append(words @ part + np.where(radii < 0, -np.inf, (radii + rounding) * np.linalg.norm(part)))
        ids, scores = np.empty(0, np.int64), np.empty(0)
        least, waiting, n = windows[:, 0].min(), [], 0
        for bound, i, j in cells_by_bound(*bounds):
            done = bound < least
            if not done:
                cell = i * len(self.codebooks[1]) + j
                waiting.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                n += len(waiting[-1])
            if waiting and (done or n >= AT_ONCE):
                ids, scores = self._with_rows(anchor, np.concatenate(waiting), wanted, windows, ids, scores)
                least, waiting, n = self._certified(scores, windows, k), [], 0
            if done and bound < least:
                break
        if waiting:
            ids, scores = self._with_rows(anchor, np.concatenate(waiting), wanted, windows, ids, scores)
        tops = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
            tops.append((ids[inside], scores[inside]))
        return tops

    def _with_rows(self, anchor, rows, wanted, windows, ids, scores):
        """The rows found so far and new ones that are wanted and within any window, best first."""
        rows = rows[wanted(self.ids[rows], self.labels[rows])]
        new = exact_scores(anchor[None], self.x[rows])[0]
        inside = (new >= windows[:, 0].min()) & (new <= windows[:, 1].max())
        ids, scores = np.concatenate([ids, self.ids[rows[inside]]]), np.concatenate([scores, new[inside]])
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]

    @staticmethod
    def _certified(scores: np.ndarray, windows: np.ndarray, k: int) -> float:
        """The score below which no row can enter any window's first ``k``."""
        least = []
        for low, high in windows:
            inside = scores[(scores >= low) & (scores <= high)]
            least.append(inside[k - 1] if len(inside) >= k else low)
        return min(least)


def fitted_codebooks(vectors: DataFrame, n: int, width: int) -> list[np.ndarray]:
    """Codebooks of the first and second half, fitted on at most ``SAMPLE`` rows drawn by the hash of their ids."""
    share = min(1.0, SAMPLE / max(1, n))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) <= F.lit(int((1 << 40) * share))).orderBy("vec_id").limit(SAMPLE)
    _, x, _ = whole_numbers(drawn.select("vec_id", "embedding").toArrow(), width)
    return [cluster_centres(part, min(CODEWORDS, len(part))) if len(part) else np.zeros((1, part.shape[1])) for part in np.split(x, [width // 2], axis=1)]


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``, and ``anchors`` those rows of
    it to find negatives for. An anchor's positives are the ``positives`` other
    rows of its label that score highest with it. The negatives of each are the
    ``negatives`` highest-scoring rows of other labels with a score from
    ``least_percent`` percent of the positive's up to the positive's own. Equal scores
    are ranked by ``vec_id``, and there may be fewer rows than asked for.

    A score is the inner product, each component x counting as floor(256 * x).
    Rows without a ``vec_id`` or label, and vectors that are null or hold null
    or non-finite components, take no part. Rows that share a ``vec_id`` count
    once. Other columns are ignored.
    """
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(2, width)
    tiles, shards = max(1, math.ceil(anchors.count() / TILE)), max(1, math.ceil(n / SHARD))
    labelled = lambda rows: usable(rows).where("label IS NOT NULL").select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    codebooks = fitted_codebooks(labelled(vectors), n, width)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt_vectors = labelled(vectors).withColumns({"tile": every(tiles), "shard": shard_of("vec_id", shards)}).groupBy("tile", "shard")

    def searched(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best of each shard for ``queries``, which hold the ``positives`` found, or an empty list of them."""

        def search(key: tuple, tile: pa.Table, shard: pa.Table) -> pa.Table:
            found = []
            if tile.num_rows and shard.num_rows:
                ids, x, rows = whole_numbers(shard, width)
                anchor_ids, a, anchor_rows = whole_numbers(tile, width)
                index = MultiIndex(ids, x, shard["label"].to_numpy()[rows], codebooks)
                labels, known = tile["label"].to_numpy()[anchor_rows], tile["positives"].take(anchor_rows).to_pylist()
                for own, anchor, label, tops in zip(anchor_ids.tolist(), a, labels, known):
                    if same_label:
                        tops, windows = [{"vec_id": own, "score": 0}], np.array([[-np.inf, np.inf]])
                        wanted = lambda other, theirs: (theirs == label) & (other != own)
                    else:
                        tops = [t for t in tops if t["score"] >= 0]  # below 0 the window is empty
                        windows = np.array([[-(-least_percent * t["score"] // 100), t["score"]] for t in tops], object).reshape(-1, 2)
                        wanted = lambda _, theirs: theirs != label
                    if len(windows):
                        for top, (near, scores) in zip(tops, index.search(anchor, wanted, windows, k)):
                            found += [(own, top["vec_id"], top["score"], i, int(s)) for i, s in zip(near.tolist(), scores.tolist())]
            names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
            columns = dict(zip(names, np.array(found, np.int64).reshape(-1, 5).T))
            return pa.table({**columns, "shard": np.full(len(found), key[1].as_py(), np.int32)})

        queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # grouped tables that share columns can't meet
        dealt = queries.withColumns({"tile": shard_of("vec_id", tiles), "shard": every(shards)}).groupBy("tile", "shard")
        schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long, shard int"
        return dealt.cogroup(dealt_vectors).applyInArrow(search, schema)

    none = F.array().cast("array<struct<vec_id:bigint,score:bigint>>")
    wanted = labelled(anchors)
    near = merged_tops(searched(wanted.withColumn("positives", none), True, positives), ["anchor_id"], positives, shards)
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    queries = wanted.join(lists, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "embedding", "label", "positives")
    hard = merged_tops(searched(queries, False, negatives), ["anchor_id", "positive_id", "positive_score"], negatives, shards)
    return hard.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
