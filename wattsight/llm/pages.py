"""Main text of web pages, told from menus, notices and adverts by two passes over their blocks.

The first pass labels each block by its length, the share of its text that
stands in links and its density of stop words. Short blocks say too little for
that; the second pass gives them the label of the nearest decided blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wattsight.llm.corpus import corpus_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that for it as was with be by on not he his but at are this have from or an they which "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont ou avec son "
    "el y los del las por con una su para al lo como más o pero sus le ha me si sin sobre este ya entre".split()
)
#: Elements that never hold main text.
SKIPPED = frozenset("head nav footer aside button select textarea noscript template iframe svg dialog menu object canvas audio video".split())
#: Elements that may stand in a page's head. Any other, and text, ends it, as its end tag is optional.
HEAD_PARTS = frozenset("head title base link meta style script noscript template".split())
#: Form elements that the text beside them names.
FIELDS = frozenset("input label select textarea".split())
#: Words in a class or id that mark a part of the page beside the main text.
SIDE_PARTS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert newsletter subscribe "
    "subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs share sharing social related recommended comment comments "
    "disqus reply replies respond footer header masthead topbar popup modal overlay widget pager pagination tags toolbar".split()
)
#: Words in a class or id of elements that wrap the main text whatever else they say.
MAIN_PARTS = frozenset("main content article post entry story body text page wrapper layout container with has".split())
BREAKING = frozenset(
    "address article blockquote body br center dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav "
    "ol p pre section table tbody td tfoot th thead tr ul aside caption details summary option title".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start tag closes an open one of the same kind.
SELF_CLOSING = frozenset("p li dd dt td th tr option".split())

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
MARKUP_START = re.compile(r"<(?=[a-zA-Z/!?])")
TAG_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
TAG_MARK = re.compile(r"[>\"']")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[^\W\d_]+")

LONG = 70
MAX_LINK_SHARE = 0.4
MIN_STOP_SHARE = 0.12


@dataclass
class Tag:
    """A piece of markup. Comments and declarations have no name; raw elements span their content."""

    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: str = ""


def tags(page: str) -> Iterator[Tag]:
    """The markup of a page, in a time proportional to its length however broken it is.

    A tag ends at the first > outside quotes. A quote that is never closed counts
    as any other character, and so does < where no > follows.
    """
    last, at, unclosed = page.rfind(">"), 0, set()
    while found := MARKUP_START.search(page, at):
        start = found.start()
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield Tag(start, at)
            continue
        if start > last:
            at = start + 1
            continue
        closes = page[start + 1] == "/"
        name = TAG_NAME.match(page, start + 1 + closes)
        if not name:
            at = page.index(">", start) + 1
            yield Tag(start, at)
            continue
        at = name.end()
        while (mark := TAG_MARK.search(page, at, last + 1))[0] != ">":
            at = mark.end()
            if mark[0] not in unclosed:
                close = page.find(mark[0], at, last)
                if close < 0:
                    unclosed.add(mark[0])
                else:
                    at = close + 1
        at, tag = mark.end(), Tag(start, mark.end(), name[0].lower(), closes, page[name.end() : mark.start()])
        if tag.name in RAW and not closes:
            content = re.compile(rf"</{tag.name}\s*>", re.I).search(page, at)
            at = tag.end = content.end() if content else len(page)
        yield tag


@dataclass
class Block:
    text: str
    linked: int
    in_article: bool
    article: int = 0  # number of the article around it; 0 outside articles
    form: int = 0  # number of the form around it; 0 outside forms and in an article that a form wraps
    is_field: bool = False

    def label(self) -> bool | None:
        """Main text or not; None where the block is too short to tell."""
        if self.linked > MAX_LINK_SHARE * len(self.text):
            return False
        if len(self.text) < LONG:
            return None
        words = WORD.findall(self.text.lower())
        dense = sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * max(1, len(words))
        return True if dense or self.in_article else None


def _is_side_part(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SKIPPED or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article", "p") or "=" not in attributes:
        return False
    words = {w for found in NAMES.findall(attributes) for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(found)).lower())}
    side = words & SIDE_PARTS
    if in_article:
        side -= {"header", "tags"}
    return bool(side) and not words & (MAIN_PARTS - {"text", "body", "content", "post"} if words & {"comment", "comments", "ad", "ads", "sidebar"} else MAIN_PARTS)


@dataclass
class Element:
    """An open element and what holds for the text in it."""

    name: str = ""
    skipped: bool = False
    in_article: bool = False
    article: int = 0
    form: int = 0


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks in order, without those in parts that never hold main text."""
    opened, names = [Element()], Counter([""])
    pieces: list[str] = []
    linked, in_link, at, forms, articles, is_field = 0, 0, 0, 0, 0, False

    def finished() -> Iterator[Block]:
        text = " ".join("".join(pieces).split())
        if text:
            around = opened[-1]
            yield Block(text, linked, around.in_article, around.article, around.form, is_field)

    def close() -> str:
        name = opened.pop().name
        names[name] -= 1
        return name

    def add(raw: str) -> None:
        nonlocal linked
        if opened[-1].name == "head" and raw.strip():
            close()
        if raw and not opened[-1].skipped:
            text = html.unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if in_link:
                linked += len(text.strip())

    for tag in tags(page):
        add(page[at : tag.start])
        at, name = tag.end, tag.name
        if name in FIELDS and "hidden" not in tag.attributes.lower():
            is_field = True
        if name in RAW and not tag.closes:
            continue
        if name == "a":
            in_link = 0 if tag.closes else 1
        if name and not tag.closes and name not in HEAD_PARTS and opened[-1].name == "head":
            close()
        if name not in BREAKING and name not in SKIPPED:
            continue
        yield from finished()
        pieces.clear()
        linked, is_field = 0, False
        if tag.closes:
            if names[name]:
                while close() != name:
                    pass
                in_link = 0
        elif name not in VOID:
            if name in SELF_CLOSING and opened[-1].name == name:
                close()
            around = opened[-1]
            inner = Element(name, around.skipped, around.in_article, around.article, around.form)
            if name in ("article", "main"):
                inner.in_article, inner.form = True, 0
                if name == "article" and not around.article:
                    articles += 1
                    inner.article = articles
            elif name == "form":
                forms += 1
                inner.form = forms
            inner.skipped |= _is_side_part(name, tag.attributes, inner.in_article)
            opened.append(inner)
            names[name] += 1
    add(page[at:])
    yield from finished()


def _without_forms(found: list[Block]) -> list[Block]:
    """The blocks without forms, but with the text of those that wrap the page or several long texts of it.

    One long text in a form beside the main text is most often its terms.
    """
    if not any(b.form for b in found):
        return found
    long = Counter(b.form for b in found if b.label())
    whole_page = all(b.form for b in found)
    wrapping = {b.form for b in found if whole_page and not long or long[b.form] > (1 if long[0] else 0)}
    return [b for b in found if not b.form or b.form in wrapping and not (b.is_field and len(b.text) < LONG)]


def _main_part(found: list[Block]) -> list[Block]:
    """The blocks of the part that holds most of the long text: the articles, or what stands beside them.

    Articles beside a longer story are teasers for other pages.
    """
    sizes = Counter()
    for b in found:
        sizes[b.article or (-1 if b.in_article else 0)] += len(b.text) if b.label() else 0
    if not any(b.in_article for b in found):
        return found
    largest = max(sizes, key=lambda part: (sizes[part], part))
    if largest > 0 or not sizes[largest]:
        return [b for b in found if b.in_article]
    return [b for b in found if not b.article and b.in_article == (largest < 0)]


def main_text(page: str | None) -> str:
    """The main text of one page; empty for null, empty and text-free pages."""
    found = _main_part(_without_forms(list(blocks(page or ""))))
    labels = [b.label() for b in found]
    before, last = [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    kept, after = [], None
    for i in range(len(found) - 1, -1, -1):
        if labels[i] is not None:
            after = (i, labels[i])
            main = labels[i]
        else:
            near = [(abs(i - x[0]), not x[1]) for x in (before[i], after) if x]
            main = not min(near)[1] if near else True
        if main:
            kept.append(found[i].text)
    return " ".join(reversed(kept))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; other columns are ignored, repeated rows stay."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(main_text, na_action=None).astype(object)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text, "n_chars": text.map(len).astype("int64")})

    ids = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {ids}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extracted(corpus_table(spark, tables_dir, "pages"))
