"""Toxicity of documents from a learnt lexicon, matched with spelling mistakes and judged in context.

The lexicon holds the words and word beginnings that labelled toxic documents
use and clean ones do not. One automaton recognises them all: the product of
the lexicon's trie with Levenshtein automata, so that a word one edit, or two
swapped letters, away from a term also matches. It runs over all words of a batch in lockstep. Each kind of
match, exact or misspelled, meant or quoted, weighs as much as it told toxic
from clean documents in training.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.corpus import corpus_table, whole_text, written

#: Labelled documents to learn from, at most, by class. Drawn by a hash of the identifier.
MOST_TOXIC, MOST_CLEAN = 6_000, 12_000
#: Toxic documents that must hold a term, and how much rarer it must be in clean ones.
MIN_DOCUMENTS, MIN_RATIO = 4, 20.0
#: Beginnings of words can be terms from this length on; whole words of at least MIN_EDITED letters match with one edit.
MIN_STEM, MIN_EDITED = 4, 5
#: Scores from here on count as toxic.
THRESHOLD = 0.3
#: A match counts as quoted inside quotation marks or up to so many characters behind a reporting word.
WINDOW = 40
REPORTING = re.compile(r"\b(?:called|said|says|wrote|quote[ds]?|word|term|insult|slur|reported|phrase)\b[^.!?\n]*$")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
WHOLE = "$"
SWAPPING = 2
#: Texts that the automaton runs over at a time.
LOT = 500


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


class Lexicon:
    """Terms compiled to one automaton. A term that ends in ``$`` is a whole word, others are beginnings of words."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t if c != WHOLE})
        self.letter_class = np.zeros(0x110000, np.uint16)
        for i, c in enumerate(letters):
            self.letter_class[ord(c)] = i + 1
        self.steps, self.found = self._compile(letters)
        self.longest = max(map(len, terms), default=0) + 1

    def _compile(self, letters: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Transitions by state and letter class, and per state the best match of a word that ends there.

        A position is (term, letters matched, edits), with 2 for the edits
        between two swapped letters. The first letter must be right, which keeps
        the number of states near that of the trie.
        """
        terms = self.terms
        length = [len(t) - t.endswith(WHOLE) for t in terms]
        edited = [t.endswith(WHOLE) and n >= MIN_EDITED for t, n in zip(terms, length)]

        def closed(positions: set[tuple[int, int, int]]) -> frozenset:
            """With letters of the term left out; an exact position makes its edited twin needless."""
            more = {(t, i + 1, 1) for t, i, e in positions if e == 0 and edited[t] and 0 < i < length[t]}
            return frozenset(p for p in positions | more if not (p[2] and (p[0], p[1], 0) in positions))

        def step(state: frozenset, letter: str | None) -> frozenset:
            out = set()
            for t, i, e in state:
                if i == length[t] and not terms[t].endswith(WHOLE):
                    out.add((t, i, e))
                    continue
                if e == SWAPPING:
                    if terms[t][i] == letter:
                        out.add((t, i + 2, 1))
                    continue
                if i < length[t] and terms[t][i] == letter:
                    out.add((t, i + 1, e))
                if e == 0 and edited[t] and i > 0:
                    out.add((t, i, 1))
                    if i < length[t]:
                        out.add((t, i + 1, 1))
                    if i + 1 < length[t] and terms[t][i + 1] == letter:
                        out.add((t, i, SWAPPING))
            return closed(out)

        start = frozenset((t, 0, 0) for t in range(len(terms)))
        numbers, todo, rows, found = {frozenset(): 0, start: 1}, [frozenset(), start], [], []
        for state in todo:
            row = []
            for letter in [None, *letters]:
                following = step(state, letter)
                if following not in numbers:
                    numbers[following] = len(todo)
                    todo.append(following)
                row.append(numbers[following])
            rows.append(row)
            found.append(min((2 * t + e for t, i, e in state if i == length[t]), key=lambda x: (x % 2, x), default=-1))
        return np.array(rows, np.int32), np.array(found, np.int32)

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, bool]]:
        """For each matching word: text number, match (twice the term's number, plus 1 if misspelled), whether it is quoted."""
        for start in range(0, len(texts), LOT):
            for text, match, quoted in self._lot_matches(texts[start : start + LOT]):
                yield start + text, match, quoted

    def _lot_matches(self, texts: list[str]) -> Iterator[tuple[int, int, bool]]:
        joined = "\n".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        inside = np.concatenate([[False], _ALPHANUMERIC[points], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        classes, states = self.letter_class[points], np.ones(len(starts), np.int32)
        alive = np.arange(len(starts))
        for k in range(int((ends - starts).max(initial=0))):
            alive = alive[(states[alive] > 0) & (starts[alive] + k < ends[alive])]
            if not len(alive):
                break
            states[alive] = self.steps[states[alive], classes[starts[alive] + k]]
        found = self.found[states]
        borders = np.cumsum([len(t) + 1 for t in texts])
        for word in np.flatnonzero(found >= 0):
            a, b = int(starts[word]), int(ends[word])
            yield int(np.searchsorted(borders, a, "right")), int(found[word]), _is_quoted(joined[max(0, a - WINDOW) : a], joined[b : b + WINDOW])


def _is_quoted(before: str, after: str) -> bool:
    """Whether quotation marks enclose the place, or a reporting word stands before it in its sentence."""
    before, after = re.split(r"[\n]", before)[-1], re.split(r"[\n]", after)[0]
    opened = any(before.count(a) > (before.count(b) if a != b else before.count(a) // 2 * 2) for a, b in zip(OPENING, CLOSING))
    return opened and any(c in after for c in CLOSING) or bool(REPORTING.search(before))


_ALPHANUMERIC = np.zeros(0x110000, bool)
_ALPHANUMERIC[[i for i in range(0x323B0) if chr(i).isalnum()]] = True


def learnt_terms(labelled: DataFrame) -> list[str]:
    """Words and beginnings of words that tell the toxic rows of ``text, toxic`` from the others."""
    words = (
        labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower(whole_text()), r"[^\p{L}\p{N}]+"))).alias("word"))
        .where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    odds = (sizes[1] or 1) / (sizes[0] or 1)
    stems = words.select("toxic", "clean", F.explode(F.concat(
        F.array(F.concat("word", F.lit(WHOLE))),
        F.transform(F.sequence(F.lit(MIN_STEM), F.greatest(F.lit(MIN_STEM), F.least(F.char_length("word"), F.lit(12)))), lambda n: F.substring("word", F.lit(1), n)),
    )).alias("term")).where(F.char_length("term") >= MIN_STEM)
    telling = (
        stems.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") * odds >= MIN_RATIO * (F.col("clean") + 0.5)))
        .collect()
    )
    counts = {r["term"]: r["toxic"] for r in telling}
    # Of a chain of beginnings that the same documents hold, the longest says most.
    longer = defaultdict(int)
    for term, n in counts.items():
        longer[term[:-1]] = max(longer[term[:-1]], n)
    specific = {t: n for t, n in counts.items() if longer[t] < 0.9 * n}
    # What a kept beginning covers needs no entry of its own, but for words that also match when misspelled.
    kept = [t for t in specific if t.endswith(WHOLE) and len(t) > MIN_EDITED or not any(t[:n] in specific for n in range(MIN_STEM, len(t)))]
    return sorted(kept, key=lambda t: (-counts[t], t))


@dataclass
class Model:
    """The lexicon, the log odds that each kind of match adds, and how a text's sums of them make its score."""

    terms: list[str]
    weights: dict[tuple[int, bool], float]
    coefficients: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: 1, the strongest match, the sum over kinds of match, the sum over matches for its length, its length."""
        kinds, out = defaultdict(int), np.zeros((len(texts), 5))
        for found in compiled(self.terms).matches([t.lower() for t in texts]):
            kinds[found] += 1
        for (text, match, quoted), n in kinds.items():
            weight = self.weights.get((match, quoted), 0.0)
            out[text, 1] = max(out[text, 1], weight)
            out[text, 2] += weight
            out[text, 3] += n * weight
        length = np.array([len(t) for t in texts])
        out[:, 3] /= np.sqrt(length + 100.0)
        out[:, 0], out[:, 4] = 1.0, np.log1p(length)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """Score of each text from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.coefficients, -30, 30)))


_COMPILED: Lexicon | None = None


def compiled(terms: list[str]) -> Lexicon:
    """The lexicon of the terms, compiled once in each Python worker."""
    global _COMPILED
    if _COMPILED is None or _COMPILED.terms != terms:
        _COMPILED = Lexicon(terms)
    return _COMPILED


def fitted(features: np.ndarray, toxic: np.ndarray, rounds: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(coefficients))
        coefficients = coefficients + np.linalg.solve(curvature, features.T @ (toxic - p) - ridge * coefficients)
    return coefficients


def trained(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled documents that are not held out, at most ``MOST_TOXIC`` and ``MOST_CLEAN`` of them.

    Only their texts and ``toxic`` labels are used. Rows without a label or an
    identifier are left out; without any labelled row all scores are 0.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("long").alias("toxic")
    )
    by_hash = [F.xxhash64("labelled_id"), F.col("labelled_id")]
    sample = usable.where("toxic = 1").orderBy(*by_hash).limit(MOST_TOXIC).unionAll(usable.where("toxic = 0").orderBy(*by_hash).limit(MOST_CLEAN))
    labelled = written(
        spark,
        documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled_id"))
        .select("text", "toxic", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)).cast("int").alias("half")),
        "toxicity-training",
    )
    # A term proves itself on the half that it was not chosen from; one that both halves choose, on all.
    chosen = [learnt_terms(labelled.where(F.col("half") == half)) for half in (0, 1)]
    terms = list(dict.fromkeys(chosen[0] + chosen[1]))
    proven_on = [{1 - half for half in (0, 1) if term in chosen[half]} for term in terms]

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = compiled(terms)
        for batch in batches:
            toxic, halves = batch["toxic"].to_numpy(), batch["half"].to_numpy()
            found = set(lexicon.matches([(t or "").lower() for t in batch["text"]]))
            yield pd.DataFrame([(m, q, toxic[i]) for i, m, q in found if halves[i] in proven_on[m // 2]], columns=["match", "quoted", "toxic"])

    counts = labelled.mapInPandas(kinds, "match int, quoted boolean, toxic long").groupBy("match", "quoted").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    n_toxic, n = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    weights = {}
    for r in counts:
        share = len(proven_on[r["match"] // 2]) / 2
        odds = (r["toxic"] + 0.5) / (share * n_toxic + 1) / ((r["n"] - r["toxic"] + 0.5) / (share * (n - n_toxic) + 1))
        if odds > 1:
            weights[r["match"], r["quoted"]] = float(np.log(odds))
    used = sorted({match // 2 for match, _ in weights})
    numbers = {old: new for new, old in enumerate(used)}
    model = Model([terms[t] for t in used], {(2 * numbers[m // 2] + m % 2, q): w for (m, q), w in weights.items()}, np.array([-30.0, 0, 0, 0, 0]))
    if not n_toxic:
        return model

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(np.column_stack([batch["toxic"], model.features([t or "" for t in batch["text"]])]), columns=list("yabcde"))

    rows = labelled.mapInPandas(features, ", ".join(f"{c} double" for c in "yabcde")).toPandas().to_numpy()
    return Model(model.terms, model.weights, fitted(rows[:, 1:], rows[:, 0]))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1, in place of a column of that name.

    Null and empty texts get the score of a text without matches.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([t or "" for t in texts]), dtype="float64")

    return documents.withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of ``documents`` with a model learnt from ``labels``."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = trained(spark, documents, corpus_table(spark, tables_dir, "labels"))
    return scored(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
