"""Byte-pair tokens of whole texts, encoded and decoded as a stream.

A merge can only build strings that are in the vocabulary. So a boundary
between two characters that no vocabulary string can span, which looking ahead
by the longest string's length settles, separates the text for good: tokens
before it are stable and are emitted. Decoding keeps no more than the bytes of
an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wattsight.llm.corpus import corpus_table

#: Words kept with their tokens by each Python worker, of this many letters at most; the table starts anew when full.
REMEMBERED_WORDS, REMEMBERED_LETTERS = 600_000, 64
#: Symbols from which on the next merge is taken from a heap rather than searched for.
LONG_SEGMENT = 100
WORD_END = "</w>"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself where printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
#: Words of ASCII characters and Latin-1 letters, which need no Unicode tables, and their runs in lower case.
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_RUN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class Transducer:
    """Encodes and decodes by the vocabulary and merge list of a tokenizer file with word ends."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.ids: dict[str, int] = described["model"]["vocab"]
        merges = described["model"]["merges"]
        self.ranks = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.results = [self.ids[left + right] for left, right in merges]
        added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.added = {word: np.uint32(i).tobytes() for word, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.pieces = {i: s for s, i in (self.ids | added).items()}
        self.spanned = {s[:n] for s in self.ids for n in range(2, len(s) + 1)}
        self.lookahead = max(map(len, self.ids), default=1) - 1
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def segments(self, word: str) -> Iterator[str]:
        """Cut a word where no vocabulary string spans the boundary; needs ``lookahead`` characters beyond it."""
        start = reach = 0
        for i in range(len(word)):
            if i == reach and i > start:
                yield word[start:i]
                start = i
            end = i + 1
            while end < len(word) and word[i : end + 1] in self.spanned:
                end += 1
            reach = max(reach, end)
        yield word[start:]

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one segment, best rank first and leftmost among equals."""
        if len(symbols) > LONG_SEGMENT:
            return self._merged_from_heap(symbols)
        rank_of, none = self.ranks.get, len(self.results)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i : i + 2] = [self.results[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((symbols[i], symbols[i + 1]), none)
        return symbols

    def _merged_from_heap(self, symbols: list[int]) -> list[int]:
        """The same merges in a time nearly proportional to the segment's length."""
        n, after, before = len(symbols), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        pairs = enumerate(zip(symbols, symbols[1:]))
        heap = [(rank, i, *pair) for i, pair in pairs if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j == n or symbols[j] != right:
                continue  # a merge beside it came first
            symbols[i], symbols[j], after[i] = self.results[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (rank := self.ranks.get(pair := (symbols[k], symbols[after[k]]))) is not None:
                    heapq.heappush(heap, (rank, k, *pair))
        return [s for s in symbols if s >= 0]

    def encode_run(self, run: str) -> bytes:
        """Identifiers of one run of letters, digits or marks, given in byte letters."""
        ids = []
        *parts, last = self.segments(run) if len(run) > self.lookahead else (run,)
        for part in parts:
            ids += self.merged([self.ids[c] for c in part if c in self.ids])
        ids += self.merged([i for c in (*last[:-1], last[-1] + WORD_END) if (i := self.ids.get(c)) is not None])
        return np.array(ids, "<u4").tobytes()

    def split_word(self, word: str) -> list[str]:
        """The word's runs in byte letters, as the tokenizer file's normalizer and splitter give them."""
        if LATIN_WORD.fullmatch(word):
            return [run.encode().decode("latin-1").translate(BYTE_LETTERS) for run in LATIN_RUN.findall(word.lower())]
        return [run for run, _ in self.split(self.normalize(word))]

    def encode_word(self, word: bytes) -> bytes:
        """Identifiers of what stands between white space, as little-endian 32-bit integers."""
        text, runs, out = word.decode(), self.runs, []
        if self.added_pattern and len(parts := self.added_pattern.split(text)) > 1:
            return b"".join(self.added.get(p) or self.encode_word(p.encode()) for p in parts if p)
        for run in self.split_word(text):
            ids = runs.get(run)
            if ids is None:
                if len(runs) >= REMEMBERED_WORDS:
                    runs.clear()
                ids = self.encode_run(run)
                if len(run) <= REMEMBERED_LETTERS:
                    runs[run] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Identifiers of a whole text."""
        words, out = self.words, []
        for word in text.encode().split():
            ids = words.get(word)
            if ids is None:
                if len(words) >= REMEMBERED_WORDS:
                    words.clear()
                ids = self.encode_word(word)
                if len(word) <= REMEMBERED_LETTERS:
                    words[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    @cached_property
    def readable(self) -> dict[int, bytes]:
        """The bytes that each identifier stands for, with a space at word ends."""
        bytes_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        return {i: bytes(bytes_of.get(c, 63) for c in s.removesuffix(WORD_END)) + b" " * s.endswith(WORD_END) for i, s in self.pieces.items()}

    @cached_property
    def printed(self) -> dict[int, bytes]:
        """Each identifier's vocabulary string in UTF-8 behind a space, which is how files without a decoder rule print it."""
        return {i: b" " + s.encode() for i, s in self.pieces.items()}

    def decode(self, ids: Iterable[int], output: dict[int, bytes] | None = None) -> Iterator[str]:
        """The text that the identifiers stand for, piece by piece, as soon as whole characters are known.

        ``output`` gives the bytes to put out for each identifier, ``readable`` by default.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for text in map(state.decode, map((output or self.readable).__getitem__, ids)):
            if text:
                yield text
        if rest := state.decode(b"", True):
            yield rest


@lru_cache(maxsize=1)
def transducer(definition: str) -> Transducer:
    """One transducer for each Python worker."""
    return Transducer(definition)


def _definition(spark: SparkSession, tokenizer_file: str | None):
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(spark: SparkSession, documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``documents`` with ``token_ids array<int>`` in place of a column of that name; null texts have no tokens.

    The file is read on the driver; by default it is ``word_bpe_49k.json`` in
    the folder that ``TOKENIZER_DIR`` names.
    """
    definition = _definition(spark, tokenizer_file)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = transducer(definition.value)
        for texts in batches:
            yield pd.Series([coder.encode(t or "").astype("int32") for t in texts])

    from pyspark.sql.functions import pandas_udf

    return documents.withColumn("token_ids", pandas_udf(encode, "array<int>")("text"))


def token_digests(spark: SparkSession, documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each whole text.

    The digests are those of the identifiers as little-endian 32-bit integers
    and of the vocabulary strings that they decode to, joined by spaces. Null
    and empty texts have no tokens. Repeated rows are encoded alike.
    """
    definition = _definition(spark, tokenizer_file)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = transducer(definition.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = coder.encode(text or "")
                decoded = "".join(coder.decode(ids.tolist(), coder.printed))[1:].encode()
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=batch.index)
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    ids = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(digest, f"doc_id {ids}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of every row of ``documents``."""
    return token_digests(spark, corpus_table(spark, tables_dir, "documents"))
