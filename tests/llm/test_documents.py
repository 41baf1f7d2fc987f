"""Document operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_same, duck
from wattsight.llm import bpe, copies, licences, lines, mixing, shingles, spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, `group` int"


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, shared passages and lines, odd characters, nulls and one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(30), prose(8)
    texts = [None, "", "  \n\t", "one", "one", "two words", "a\x00b" * 30, "x" * 400]
    for i in range(60):
        text = prose(rng.randint(1, 120))
        texts += [text, text.replace(" ", "  ", 1)] if i % 7 == 0 else [text]
        if i % 5 == 0:
            texts.append(text[:40] + passage + text[40:] + "\n" + line + " \n" + line.upper())
        if i % 9 == 0:
            changed = text.split(" ")
            changed[len(changed) // 2] = "changed"
            texts.append(" ".join(changed))
    texts.append(prose(20_000))
    return [(i * 3, t, ["en", None][i % 2], f"s{i % 4 if i % 3 else 0}", 0, True, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def views(rows):
    con = duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    return con


def test_copies_match_sql(spark, documents, rows):
    assert assert_same(copies.copy_groups(spark, documents), views(rows), copies.DOCUMENT_COPIES_SQL) == len(rows)


def test_line_repeats_match_sql(documents, rows):
    kept = lines.without_repeated_lines(documents, lines.repeated_line_bitmaps(documents))
    result = kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
    assert result.agg(F.sum("n_dropped")).first()[0] > 0
    assert assert_same(result, views(rows), lines.LINE_REPEATS_SQL) == len(rows)


def test_repeated_spans_match_a_search_of_all_passages(documents, rows):
    first = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for k in range(len(data) - spans.LENGTH + 1):
            first.setdefault(data[k : k + spans.LENGTH], i)
    import numpy as np

    found = 0
    for row in spans.with_spans(documents).collect():
        data = row["text"].encode()
        marks, want = bytearray(len(data)), bytearray(len(data))
        for start, end in np.frombuffer(row["spans"], np.int64).reshape(-1, 2).tolist():
            marks[start:end] = b"\1" * (end - start)
        for k in range(len(data) - spans.LENGTH + 1):
            if first[data[k : k + spans.LENGTH]] < row["doc_id"]:
                want[k : k + spans.LENGTH] = b"\1" * spans.LENGTH
        assert marks == want, row["doc_id"]
        found += sum(marks)
    assert found > 0


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(spark, documents, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r[0]: (r[1], r[2]) for r in shingles.similar_groups(spark, documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert any(i != r for i, r in root.items())


def test_tokens_equal_the_library_and_decode_back(spark, documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["İΣσς 're it's\x1c१२ 漢字🙂", "x<|endoftext|>y", "a" * 900, "é café"]
    with open(path, encoding="utf-8") as f:
        coder = bpe.Transducer(f.read())
    for text in odd:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
    assert "".join(coder.decode(coder.encode("Über 🙂 naïve words"))) == "über 🙂 naïve words "
    for row in bpe.token_digests(spark, documents, path).join(documents.select("doc_id", "text"), "doc_id").collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_long_runs_of_letters_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        coder = bpe.Transducer(f.read())
    rng = random.Random(8)
    for letters, n in (("acgt", 1_000_000), ("aaab", 50_000), ("etaoinshr", 300)):
        text = "".join(rng.choices(letters, k=n))
        assert coder.encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert not coder.words and not coder.runs


def test_digests_come_from_the_incremental_decoder(monkeypatch):
    import pandas as pd

    class Documents:
        """Runs the digest function in this process."""

        dtypes = [("doc_id", "bigint")]
        select = lambda self, *_: self
        mapInPandas = lambda self, digest, _: next(digest(iter([pd.DataFrame({"doc_id": [1], "text": ["two words"]})])))

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    monkeypatch.setattr(bpe, "_definition", lambda *_: type("Shared", (), {"value": definition}))
    monkeypatch.setattr(bpe.Transducer, "decode", lambda *_: iter([" decoded"]))
    assert bpe.token_digests(None, Documents()).loc[0, "decoded_sha256"] == hashlib.sha256(b"decoded").hexdigest()


def test_mixing_reaches_its_targets(spark, documents):
    targets = {
        "source": spark.createDataFrame([("s0", 0.25), ("s1", 0.25), ("s2", 0.25), ("s3", 0.25)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.5), (None, 0.5)], "lang string, share double"),
    }
    even = documents.withColumn("text", F.lit("four words of text")).withColumn("lang", F.expr("CASE WHEN doc_id DIV 3 % 8 < 4 THEN 'en' END"))
    drawn = mixing.mixed_documents(spark, even, targets, token_share=0.2)
    expected = drawn.groupBy("source").agg(F.sum(F.col("probability") * F.col("n_tokens")).alias("t")).collect()
    assert len(expected) == 4 and max(r["t"] for r in expected) < 1.01 * min(r["t"] for r in expected)
    assert drawn.count() == documents.count()


def test_licences_are_found_across_wrapped_lines(spark):
    mit = "\n".join(licences.SENTENCES[i][0].replace("and", "and\n") + "." for i in ("mit-grant", "mit-notice", "as-is-software"))
    texts = [None, "", "no licence here", "prose without a stop\nReleased under the MIT License.", "Intro. " + mit, "Licensed under CC BY-NC 4.0."]
    got = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licences"] for r in got] == [[], [], [], ["MIT"], ["MIT"], ["CC-BY-NC-4.0"]]
    assert [r["quoted"] for r in got] == [[], [], [], [], ["MIT"], []]


def test_every_known_sentence_is_found(spark):
    custom = {"house": ["Nur für den Dienstgebrauch", "社外秘"], "none": ["..."]}
    for sentences in (licences.SENTENCES, custom):
        forms = [(form + ".", name) for name, forms in sentences.items() for form in forms]
        frame = spark.createDataFrame(forms, "text string, name string")
        got = frame.select("name", licences.sentence_identifiers(F.col("text"), sentences).alias("found")).collect()
        assert [r["found"] for r in got] == [[r["name"]] if r["name"] != "none" else [] for r in got]


def test_reserved_rights_are_named_unless_a_licence_follows(spark):
    bsd = " ".join(licences.SENTENCES[i][0] + "." for i in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = ["Some prose.\nAll rights reserved.", "(c) 2020 A. Writer. ALL RIGHTS RESERVED", "Copyright 2020 A. Writer\nAll rights reserved.\n\n" + bsd]
    got = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licences"] for r in got] == [["All-Rights-Reserved"], ["All-Rights-Reserved"], ["BSD-2-Clause"]]


def test_empty_tables_give_empty_results(spark, nothing):
    results = [
        copies.copy_groups(spark, nothing), lines.repeated_line_bitmaps(nothing), spans.with_spans(nothing), shingles.similar_groups(spark, nothing),
        bpe.token_digests(spark, nothing), mixing.mixed_documents(spark, nothing), licences.licence_scan(nothing),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_common_notices_are_recognised(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0-or-later",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This code is released under the MIT License, see LICENSE.": "MIT",
        "MIT License\n\nCopyright (c) 2020": "MIT",
        "\"license\": \"MIT\",": "MIT",
        "License: ISC": "ISC",
        "The ISC License": "ISC",
        "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This project is available under the terms of the Apache 2.0 license.": "Apache-2.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "This software is distributed under the 3-clause BSD license.": "BSD-3-Clause",
        "Released under the new BSD License": "BSD-3-Clause",
        "Licensed under the Simplified BSD License.": "BSD-2-Clause",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "MPL-2.0",
        "Mozilla Public License Version 2.0": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Released under the Unlicense.": "Unlicense",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0-only",
        "This plugin is licensed under the GPLv3.": "GPL-3.0-only",
        "Licensed under the GPLv2 or later": "GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-3.0+": "GPL-3.0-or-later",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL-2.1-only",
        "The library is covered by the GNU Lesser General Public License v3.0": "LGPL-3.0-only",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "AGPL-3.0-only",
        "Eclipse Public License - v 2.0": "EPL-2.0",
        "Published under CC0.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License; other terms may apply.": "CC-BY-SA-3.0",
        "Photos are shared under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    others = ["He got his driving license: my friend was proud.", "It is not licensed under the MIT License.", "She was released under police guard.", "MIT is in Cambridge. License plates differ."]
    texts = [*notices, *others]
    got = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert {text: row["licences"] for text, row in zip(texts, got)} == {t: [n] for t, n in notices.items()} | {t: [] for t in others}
