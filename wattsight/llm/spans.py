"""Passages that repeat across documents, found by column-wise construction of sorted suffixes.

Two equal passages of ``LENGTH`` bytes have the same anchor, the position in
them whose next bytes hash lowest, at the same offset. So each text is cut into
windows around its anchors, and windows are dealt out by their anchor's hash:
equal passages always meet in one bucket, aligned at the anchor.

In a bucket, the windows are the documents of a collection whose suffixes are
sorted one column at a time, from the last to the first. Each round inserts one
byte per window in front of the suffixes known so far: the bytes, in the order
of those suffixes, are that column of the collection's Burrows-Wheeler
transform, and a stable sort by them gives the next order. The lengths of the
common prefixes of neighbours are carried along. Wherever ``LENGTH`` bytes
agree, all but the smallest document repeat a passage. Every round passes over
its arrays in order, and windows reach a bucket as compressed files, so a task
holds one bucket and nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import corpus_table, whole_text

#: Bytes that must agree.
LENGTH = 50
#: Bytes that an anchor's hash covers.
ANCHOR = 10
#: A window reaches so far before its anchor's position and behind it.
REACH = LENGTH - ANCHOR
WIDTH = 2 * REACH + ANCHOR
#: Text bytes that one map step handles at a time, and that one bucket and one group of documents stand for.
CHUNK_BYTES, BUCKET_BYTES, GROUP_BYTES = 2 << 20, 16 << 20, 16 << 20

WINDOW = np.dtype([("doc", "<i8"), ("start", "<i8"), ("first", "u1"), ("last", "u1"), ("text", "u1", WIDTH)])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])


def _anchor_keys(buffer: np.ndarray) -> np.ndarray:
    """Per position, the hash of its next ``ANCHOR`` bytes above the position itself, so that the first of equals is lowest."""
    h = buffer.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    h ^= h >> np.uint32(15)
    two = h[:-1] * np.uint32(0x85EBCA6B) + h[1:]
    four = two[:-2] * np.uint32(0xC2B2AE35) + (two[2:] ^ (two[2:] >> np.uint32(13)))
    eight = four[:-4] * np.uint32(0x27D4EB2F) + (four[4:] ^ (four[4:] >> np.uint32(16)))
    ten = eight[:-2] * np.uint32(0x165667B1) + two[8:]
    ten ^= ten >> np.uint32(16)
    ten *= np.uint32(0x7FEB352D)
    ten ^= ten >> np.uint32(15)
    return ten.astype(np.uint64) << np.uint64(32) | np.arange(len(ten), dtype=np.uint64)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    covered = 1
    while 2 * covered <= width:
        keys = np.minimum(keys[:-covered], keys[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of the pieces of text, and each one's anchor hash.

    ``starts`` is where each piece begins in its document. ``first`` to
    ``last`` are the offsets in the window at which its passages start; bytes
    that none of them covers are zero.
    """
    pad = b"\0" * WIDTH
    buffer = np.frombuffer(pad + b"".join(texts) + pad, np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths) + len(pad)
    begins = ends - lengths
    lowest = _lowest(_anchor_keys(buffer), REACH + 1)
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(buffer) + 1, np.int32)  # passages that lie within one piece
    long = lengths >= LENGTH
    np.add.at(whole, begins[long], 1)
    np.add.at(whole, ends[long] - LENGTH + 1, -1)
    at = np.flatnonzero(np.cumsum(whole[: len(anchors)]))
    if not len(at):
        return np.empty(0, WINDOW), np.empty(0, np.uint32)
    anchors = anchors[at]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)]))
    first, last, anchor = at[new], at[np.append(new[1:], len(at)) - 1], anchors[new]
    left = anchor - REACH
    out = np.empty(len(new), WINDOW)
    text = np.lib.stride_tricks.sliding_window_view(buffer, WIDTH)[left]
    piece = np.searchsorted(ends, first, "right")
    out["doc"], out["start"] = docs[piece], left - begins[piece] + starts[piece]
    out["first"], out["last"] = first - left, last - left
    out["text"] = text * _covered(out)
    return out, (lowest[first] >> np.uint64(32)).astype(np.uint32)


def _may_repeat(found: np.ndarray) -> np.ndarray:
    """Windows that share half a passage's reach, before or behind the anchor, with another one.

    A shared passage spans the anchor and at least half of ``REACH`` on one side.
    """
    half = REACH // 2
    keep = np.zeros(len(found), bool)
    for a in (REACH - half, REACH):
        side = np.ascontiguousarray(found["text"][:, a : a + half + ANCHOR])
        words = np.zeros((len(side), -(-side.shape[1] // 8) * 8), np.uint8)
        words[:, : side.shape[1]] = side
        mixed = np.zeros(len(side), np.uint64)
        for word in words.view(np.uint64).T:
            mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        order = np.argsort(mixed)
        same = mixed[order[1:]] == mixed[order[:-1]]
        keep[order[1:][same]] = True
        keep[order[:-1][same]] = True
    return keep


def repeats(found: np.ndarray) -> np.ndarray:
    """For each window and each offset up to ``REACH``: whether the passage there also starts in a smaller document."""
    out = np.zeros((len(found), REACH + 1), bool)
    candidates = np.flatnonzero(_may_repeat(found))
    if not len(candidates):
        return out
    columns = np.ascontiguousarray(found["text"][candidates].T)
    docs, first, last = found["doc"][candidates], found["first"][candidates], found["last"][candidates]
    order = np.arange(len(candidates))
    common = np.zeros(len(candidates) + 1, np.uint8)  # of each suffix with the one before it; the last entry ends the final run
    flags = np.zeros((REACH + 1, len(candidates)), bool)
    for column in range(WIDTH - 1, -1, -1):
        inserted = columns[column][order]  # this column of the transform
        moved = np.argsort(inserted, kind="stable")
        shared = np.minimum.reduceat(common, moved + 1)[:-1]
        sorted_bytes = inserted[moved]
        common[1:-1] = np.where(sorted_bytes[1:] == sorted_bytes[:-1], shared + 1, 0)
        common[0] = 0
        order = order[moved]
        if column <= REACH:
            own = docs[order]
            starts_here = (first[order] <= column) & (column <= last[order])
            groups = np.flatnonzero(common[:-1] < LENGTH)
            smallest = np.minimum.reduceat(np.where(starts_here, own, np.iinfo(np.int64).max), groups)
            flags[column, order] = starts_here & (own > np.repeat(smallest, np.diff(np.append(groups, len(order)))))
    out[candidates] = flags.T
    return out


def _spans(found: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """The bytes that flagged passages cover, one span per run of neighbouring offsets."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (window, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    out = np.empty(len(window), SPAN)
    out["doc"] = found["doc"][window]
    out["start"] = found["start"][window] + begin
    out["end"] = found["start"][window] + end - 1 + LENGTH
    return out


def _united(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans of a document made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    new_doc = np.concatenate([[True], spans["doc"][1:] != spans["doc"][:-1]])
    number = np.cumsum(new_doc)
    width = int(spans["end"].max()) + 1
    reached = np.maximum.accumulate(spans["end"] + number * width)
    new = new_doc | np.concatenate([[True], spans["start"][1:] + number[1:] * width > reached[:-1]])
    at = np.flatnonzero(new)
    out = spans[at].copy()
    out["end"] = reached[np.append(at[1:], len(spans)) - 1] - number[at] * width
    return out


def _packed(records: np.ndarray) -> bytes:
    """Records as a compressed file, field by field; of a window's text, only the covered bytes."""
    fields = [records[f][_covered(records)] if f == "text" else np.ascontiguousarray(records[f]) for f in records.dtype.names]
    return zstandard.ZstdCompressor(level=9).compress(np.int64(len(records)).tobytes() + b"".join(f.tobytes() for f in fields))


def _unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(data)
    out, at = np.zeros(int(np.frombuffer(raw, np.int64, 1)[0]), kind), 8
    for name in kind.names:
        if name == "text":
            text = np.zeros((len(out), WIDTH), np.uint8)
            text[_covered(out)] = np.frombuffer(raw, np.uint8, -1, at)
            out[name] = text
        else:
            out[name] = np.frombuffer(raw, kind[name], len(out), at)
            at += kind[name].itemsize * len(out)
    return out


def _joined(files: list[bytes]) -> np.ndarray:
    """The windows of all files, unpacked one after the other into one array."""
    counts = [int(np.frombuffer(zstandard.ZstdDecompressor().stream_reader(f).read(8), np.int64)[0]) for f in files]
    out, at = np.empty(sum(counts), WINDOW), 0
    for file, n in zip(files, counts):
        out[at : at + n] = _unpacked(file, WINDOW)
        at += n
    return out


def _covered(found: np.ndarray) -> np.ndarray:
    """Which bytes of each window belong to its passages."""
    column = np.arange(WIDTH)
    return (column >= found["first"][:, None]) & (column < found["last"].astype(np.int16)[:, None] + LENGTH)


def _dealt(records: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each key with its records as one file."""
    order = np.argsort(keys, kind="stable")
    keys, records = keys[order], records[order]
    for part in np.split(np.arange(len(keys)), np.flatnonzero(keys[1:] != keys[:-1]) + 1):
        if len(part):
            yield int(keys[part[0]]), _packed(records[part])


def _pieces(ids, texts) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Arrow strings in lots of about ``CHUNK_BYTES``; longer ones are cut with an overlap that holds every passage once."""
    lot, docs, starts, size = [], [], [], 0
    for doc, text in zip(ids, texts):
        text = text.as_buffer().to_pybytes()
        for start in range(0, max(1, len(text) - LENGTH + 1), CHUNK_BYTES):
            piece = text[start : start + CHUNK_BYTES + LENGTH - 1]
            lot.append(piece)
            docs.append(doc)
            starts.append(start)
            size += len(piece)
            if size >= CHUNK_BYTES:
                yield lot, np.array(docs), np.array(starts)
                lot, docs, starts, size = [], [], [], 0
    if lot:
        yield lot, np.array(docs), np.array(starts)


def with_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` with, packed, the bytes of each document that repeat passages of smaller documents.

    Null texts count as empty. Rows without a ``doc_id`` are left out. Rows that
    repeat a ``doc_id`` count as one document, which repeats nothing of itself.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).where("doc_id IS NOT NULL")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, groups = size // BUCKET_BYTES + 1, size // GROUP_BYTES + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows by bucket. What a lot of documents settles by itself travels as spans, so a frequent passage leaves each lot once."""
        for batch in batches:
            for lot, docs, starts in _pieces(batch["doc_id"].to_pylist(), batch["text"]):
                found, hashes = windows(lot, docs, starts)
                flags = repeats(found)
                settled = flags.sum(axis=1) == found["last"].astype(int) - found["first"] + 1
                known = _united(_spans(found[settled], flags[settled]))
                # Anchors have low hashes; mixing them evens the buckets out.
                mixed = hashes[~settled] * np.uint32(0x9E3779B1)
                rows = [(b, False, data) for b, data in _dealt(found[~settled], (mixed.astype(np.uint64) * np.uint64(buckets)) >> np.uint64(32))]
                rows += [(g % buckets, True, data) for g, data in _dealt(known, _group_of(known["doc"], groups))]
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([r[0] for r in rows], pa.int64()), "known": pa.array([r[1] for r in rows], pa.bool_()), "data": pa.array([r[2] for r in rows], pa.binary())})

    def settle(bucket: pa.Table) -> pa.Table:
        data, known = bucket["data"].to_pylist(), bucket["known"].to_pylist()
        spans = [_unpacked(d, SPAN) for d, k in zip(data, known) if k]
        files = [d for d, k in zip(data, known) if not k]
        if files:
            found = _joined(files)
            spans.append(_spans(found, repeats(found)))
        spans = _united(np.concatenate(spans))
        rows = list(_dealt(spans, _group_of(spans["doc"], groups)))
        return pa.table({"group": pa.array([r[0] for r in rows], pa.int64()), "data": pa.array([r[1] for r in rows], pa.binary())})

    def attach(texts: pa.Table, files: pa.Table) -> pa.Table:
        ids = texts["doc_id"].to_numpy()
        spans = [_unpacked(d, SPAN) for d in files["data"].to_pylist()]
        spans = _united(np.concatenate(spans)) if spans else np.empty(0, SPAN)
        a, b = np.searchsorted(spans["doc"], ids), np.searchsorted(spans["doc"], ids, "right")
        bounds = np.stack([spans["start"], spans["end"]], axis=1)
        packed = [bounds[i:j].tobytes() for i, j in zip(a, b)]
        return pa.table({"doc_id": texts["doc_id"], "text": texts["text"], "spans": pa.array(packed, pa.binary())})

    files = (
        documents.mapInArrow(cut, "bucket long, known boolean, data binary")
        .groupBy("bucket").applyInArrow(settle, "`group` long, data binary")
    )
    grouped = documents.withColumn("group", F.pmod(F.col("doc_id"), F.lit(groups)))
    return grouped.groupBy("group").cogroup(files.groupBy("group")).applyInArrow(attach, "doc_id long, text string, spans binary")


def _group_of(docs: np.ndarray, groups: int) -> np.ndarray:
    return docs % groups


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of ``documents``: its bytes, those that repeat earlier documents, and a digest of the rest."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, rest, at, removed = text.encode(), hashlib.sha256(), 0, 0
                bounds = np.frombuffer(spans, np.int64).reshape(-1, 2).tolist()
                for start, end in bounds:
                    rest.update(data[at:start])
                    removed += end - start
                    at = end
                rest.update(data[at:])
                rows.append((len(data), removed, len(bounds), rest.hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    found = with_spans(corpus_table(spark, tables_dir, "documents"))
    return found.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
