"""Page text, vector groups and toxicity scores, on small rows made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattsight.llm import pages, toxicity, vectors

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>Short.</p>
<p>This is the first paragraph of the article, and it is long enough to be told by its words.<br>Next&nbsp;line</p></article>
<div id="comments"><p>This is a comment by a reader of the page that is as long as the paragraph of the article.</p></div>
<form><p>Name</p></form><footer>&copy; 2020</footer></body></html>"""


def test_main_text_leaves_the_page_around_it_out():
    want = "A & B Short. This is the first paragraph of the article, and it is long enough to be told by its words. Next line"
    assert pages.main_text(PAGE) == want
    assert pages.main_text(PAGE.replace("article>", "div>")).startswith("A & B Short. This is the first")


@pytest.mark.parametrize("kind", ["article>", "div>"])
def test_open_heads_and_forms_around_the_page_keep_its_text(kind):
    page = PAGE.replace("article>", kind)
    want = pages.main_text(page)
    assert "first paragraph" in want
    assert pages.main_text(page.replace("</head>", "")) == want
    assert pages.main_text(page.replace("</head><body>", "")) == want
    field = '<input type="hidden" name="state"><p><label>Search</label> <input name="q"></p>'
    wrapped = page.replace("<form><p>Name</p></form>", "").replace("<body>", f'<body><form id="form1">{field}').replace("</body>", "</form></body>")
    assert pages.main_text(wrapped) == want


def test_text_ends_an_open_head_and_terms_in_a_form_stay_out():
    assert pages.main_text("<head><title>T</title><meta name=a>Plain <b>text</b>") == "Plain text"
    terms = "<form><p>Name</p><p>With this form you agree to the terms of the site and that we may write to you.</p></form>"
    page = PAGE.replace("article>", "div>")
    assert pages.main_text(page.replace("<form>", terms + "<form>")) == pages.main_text(page)


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("<p>", ""), ("<!-- open", ""), ("<p>one<p>two", "one two"), ("a < b", "a < b")])
def test_odd_pages(page, text):
    assert pages.main_text(page) == text


LONG = "This is a paragraph of the story that the page is about, and it is long enough to be told by its words. "


@pytest.mark.parametrize("around", ["<div>{}</div>", "<main>{}</main>"])
def test_a_story_beside_teaser_articles_is_kept(around):
    story = f"<div><h1>Title</h1><p>{LONG}</p><p>{2 * LONG}</p></div>"
    teasers = "<article><h3>Another</h3><p>Read on.</p></article>" + f"<article><p>Here is what the other page is about, in a sentence that is as long as the story has them.</p></article>"
    want = " ".join(["Title", LONG.strip(), (2 * LONG).strip()])
    assert pages.main_text("<body>" + around.format(story + teasers) + "</body>") == want
    assert pages.main_text(f"<body><h1>Site</h1><article>{story}</article></body>") == want


@pytest.mark.parametrize("piece", ["<a ", "<a <p>\"", "<a '\"", "<", "<a<", "<!-- ", "<div>", "<div></p>", "<title>", "</", "<p title=\"'>", "&amp", "<a \">'"])
def test_broken_pages_take_little_time(piece):
    start = time.process_time()
    pages.main_text(piece * (1_000_000 // len(piece)))
    pages.main_text(piece * (500_000 // len(piece)) + "</p>" * 100_000 + ">")
    assert time.process_time() - start < 20


def test_pages_keep_all_rows(spark):
    frame = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in pages.extracted(frame).collect())[0] == 0
    assert pages.extracted(frame).count() == 3 and pages.extracted(frame.limit(0)).count() == 0


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 16))
    x[100:200] = x[:100] + 0.04 * rng.standard_normal((100, 16))
    x[200:220] = x[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None)]
    got = {r[0]: r[1:] for r in vectors.linked_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    root = np.arange(300)
    for i, j in zip(*np.nonzero(linked)):
        root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert all(got[i] == (linked[i].sum() - 1, root[i], root[i] == i) for i in range(300))
    assert all(got[i] == (0, i, True) for i in range(900, 904))


@pytest.mark.parametrize("shard", [60, 1500])
def test_most_links_are_found_across_shards(spark, monkeypatch, shard):
    # Made up for the test: one label three times as frequent, groups of close vectors, and rows that can't be linked.
    monkeypatch.setattr(vectors, "SHARD", shard)
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 24))
    x[300:600] = x[rng.integers(0, 60, 300)] + 0.05 * rng.standard_normal((300, 24))
    labels = rng.choice(["a", "a", "a", "b"], 900)
    rows = [(i, v.tolist(), str(label), 0) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(None, x[0].tolist(), "a", 0), (950, [1.0], "a", 0), (951, [2.0], "a", 0), (952, [], "a", 0), (953, [float("inf")] * 24, "a", 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string, component_id int")
    got = vectors.linked_vectors(spark, frame).collect()
    assert len(got) == 905
    links = {r["vec_id"]: r["n_links"] for r in got}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.98) & (labels[:, None] == labels)).sum(axis=1) - 1
    found = np.array([links[i] for i in range(900)])
    assert want.sum() > 1000 and (found <= want).all() and found.sum() >= 0.97 * want.sum()
    assert [links[i] for i in (950, 951, 952, 953)] == [1, 1, 0, 0]
    assert vectors.linked_vectors(spark, frame.limit(0)).count() == 0


def test_automaton_finds_terms_one_edit_away():
    lexicon = toxicity.Lexicon(["dullard$", "grump"])
    found = list(lexicon.matches(["a dullard, dulard dullarrd dxllard dulla", "grumpiest grmp", 'they said "dullard" once']))
    assert [(t, m) for t, m, _ in found] == [(0, 0), (0, 1), (0, 1), (0, 1), (1, 2), (2, 0)]
    assert [q for *_, q in found] == [False] * 5 + [True]


def test_swapped_letters_match():
    found = list(toxicity.Lexicon(["dullard$"]).matches(["dlulard dlullard dulladr dluladr udllard"]))
    assert [m for _, m, _ in found] == [1, 1, 1]


def test_misspelled_and_inflected_terms_are_learnt(spark):
    # Made up for the test: mild insults, a third inflected and a third misspelled, each misspelling in few rows.
    forms = lambda i: ["dullard", "dullards", f"d{'abcefghijkmnopqrst'[i // 9 % 18]}llard"][i // 3 % 3]
    rows = [(i, f"the garden is green and you {forms(i) if i % 3 == 0 else 'friend'} sit there", int(i % 3 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.trained(spark, frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scores = model.scores([f"the garden is green and you {word} sit there" for word in ("dullard", "dullards", "dlulard", "dulllard", "friend")])
    assert (scores[:4] >= toxicity.THRESHOLD).all() and scores[4] < toxicity.THRESHOLD


def test_every_telling_term_is_kept(spark):
    # Made up for the test: 600 terms, each in four toxic rows.
    terms = ["".join("bcdfghklmn"[int(d)] + "aeiouaeiou"[int(d)] for d in f"{i:03}") + "x" for i in range(600)]
    rows = [(term, 1) for term in terms for _ in range(4)] + [("friend", 0)] * 9600
    learnt = toxicity.learnt_terms(spark.createDataFrame(rows, "text string, toxic int"))
    found = {text for text, *_ in toxicity.Lexicon(learnt).matches(terms)}
    assert len(found) == len(terms) and {t + "$" for t in terms} <= set(learnt)


def test_held_out_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    judged = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right, caught, toxic, n = judged.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic"), F.count("*")).first()
    assert n > 500 and right > 0.98 and caught > 0.9 * toxic
