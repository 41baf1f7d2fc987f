"""The corpus pipeline on a small corpus, stage by stage against plain Python."""

import json
import os
import random
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

SCHEMA = "doc_id long, source string, lang string, text string"


def _kept(name, spark, docs, folder):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Documents made up for this test, with the identifiers that each stage should drop."""
    rng = random.Random(5)
    rows, toxic, copies, similar = [], set(), set(), set()
    for i in range(400):
        insult = i % 4 == 1
        rows.append((i, f"s{i % 3}", "en", _words(rng, 40) + (" you blithering zorkhead get lost" if insult else "")))
        toxic |= {i} if insult else set()
    for i in range(0, 80, 4):
        text = rows[i][3]
        rows.append((1000 + i, "s0", None, text.replace(" ", "\n")))
        copies.add(1000 + i)
        rows.append((2000 + i, None, "en", text + " end"))
        similar.add(2000 + i)
    rows += [(3000, "s1", "en", None), (3001, "s1", "en", ""), (3002, "s1", "en", " \n")]
    copies |= {3000, 3001}
    return rows, toxic, copies, similar


def test_stages_drop_what_they_should(spark, scratch, corpus):
    rows, toxic, copies, similar = corpus
    spark.createDataFrame([(i, int(i in toxic)) for i, *_ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = {row[0] for row in rows}
    for name, dropped in [("toxicity", toxic), ("exact dedup", copies), ("near dedup", similar)]:
        docs = corpus_pipeline.written(spark, _kept(name, spark, docs, scratch), "stage")
        ids -= dropped
        assert docs.columns == ["doc_id", "source", "lang", "text"]
        assert Counter(r[0] for r in docs.select("doc_id").collect()) == Counter(ids), name
    mixed = _kept("mixing", spark, docs, scratch)
    assert 0 < mixed.count() < docs.count() and mixed.exceptAll(docs).isEmpty()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        library = Tokenizer.from_str(json.dumps(json.load(file) | {"truncation": None, "padding": None}))
    for row in _kept("tokens", spark, mixed, scratch).join(mixed.select("doc_id", "text"), "doc_id").collect():
        assert row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids


def test_repeated_rows_and_identifiers_with_two_texts(spark, scratch):
    rows = [(1, "s", "en", "one text"), (1, "s", "en", "one text"), (2, "s", "en", "onetext"), (2, "s", "en", "another"), (None, "s", "en", "another"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = _kept("exact dedup", spark, docs, scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], rows[4], rows[5]])
    assert _kept("exact dedup", spark, docs.limit(0), scratch).count() == 0


def test_a_run_chains_all_stages(spark, scratch, corpus):
    rows, toxic, copies, similar = corpus
    spark.createDataFrame([(i, int(i in toxic)) for i, *_ in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch)
    ids = [r[0] for r in result.select("doc_id").collect()]
    assert result.columns == ["doc_id", "source", "lang", "token_ids"]
    assert ids and len(ids) == len(set(ids)) and not set(ids) & (toxic | copies | similar)
