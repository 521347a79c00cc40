"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of words and tags.  Words score positive and tags
negative: little for tags that are common inside articles, much for those that
stand around them.  One linear scan finds the contiguous stretch with the
largest sum, which is the article.  Elements that hold no article text, such as menus and
adverts, are left out wherever they stand.

The weights come from labelled pages, those that mark their article with an
``article`` or ``main`` element; known names of page furniture are given.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.shingles import pieces
from spillway.session import read_table

SAMPLE_PAGES = 5_000
LEAST_PAGES = 5  # a tag seen on fewer labelled pages has the usual weight
USUAL_TAG, BOUNDARY_TAG = -0.3, -60.0
INNER_TAG = -0.05  # the most that a tag inside a marked article costs, so that its last items and rows stay
FURNITURE_SHARE = 0.02

#: Elements that never hold article text.
FURNITURE_ELEMENTS = frozenset("""head title nav footer aside form button select textarea template iframe object svg
    canvas dialog menu noscript audio video map""".split())
#: Words in the class, id or role of elements that hold none.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice
    popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead toolbar comment comments
    disqus reply replies related recommended share sharing social newsletter subscribe signup login search pagination
    pager widget complementary contentinfo hidden""".split())
#: Words that make a compound with those names, as in "site-footer" or "cookie-bar"; "has-sidebar" says something else.
_COMPOUNDS = frozenset("""area bar block body bottom box btn button container footer form global header inner item items left
    link links list main module page post primary right secondary section site slot text title top unit widgets wrap
    wrapper""".split())
#: Elements that some sites put around the whole page.
_WRAPPERS = frozenset(("form", "div", "section", "article", "main", "span", "table", "tbody", "tr", "td", "center"))
_WRAPPED_WORDS, _WRAPPED_TIMES = 10, 10  # a dropped wrapper holds the page if it has so many words, and so many times those outside

#: Elements that run on within a line of text; all others separate blocks.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = ("article", "main")

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"""
                     r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?/][^>]*>""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true""", re.I)

Token = tuple[str, str, str]  # text; or "<" or "</", the element and its label


def tokens(page: str) -> Iterator[Token]:
    """The texts and tags of a page; comments, scripts and styles are left out.

    A tag's label is its element, with the class, id and role it has.
    """
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield page[at:m.start()], "", ""
        at = m.end()
        if m[3]:
            name, rest = m[3].lower(), m[4]
            named = " ".join(x.strip("\"'") for x in _NAMED.findall(rest)) if "=" in rest else ""
            if rest and _HIDDEN.search(rest):
                named += " hidden"
            yield "</" if m[2] else "<", name, f"{name} {named.lower()}".strip()
    if at < len(page):
        yield page[at:], "", ""


def _names_furniture(name: str) -> bool:
    """Whether a class, id or role is a furniture name or a known compound of one."""
    if name in FURNITURE_NAMES:
        return True
    parts = [p for p in re.split("[-_]+", name) if p and not p.isdigit()]
    return not FURNITURE_NAMES.isdisjoint(parts) and all(p in FURNITURE_NAMES or p in _COMPOUNDS for p in parts)


@dataclass
class PageModel:
    """Weights of tags by label, and the labels of elements that hold no article text."""

    tags: dict[str, float] = field(default_factory=dict)
    furniture: frozenset[str] = frozenset()

    def holds_no_article(self, name: str, label: str, inside: bool) -> bool:
        if name in FURNITURE_ELEMENTS or label in self.furniture or name == "header" and not inside:
            return True
        return " " in label and name not in ("html", "body") and any(map(_names_furniture, label.split()[1:]))


def extract(page: str, model: PageModel) -> str:
    """The main text of a page: blocks in order, with single spaces within and between them.

    An element that looks like furniture but holds nearly all words of the page is read as a part of it.
    """
    kept: set[int] = set()
    while True:
        text, outside, dropped = _scan(page, model, kept)
        words, place = max(dropped, default=(0, 0))
        if words < max(_WRAPPED_WORDS, _WRAPPED_TIMES * outside):
            return text
        kept.add(place)


def _scan(page: str, model: PageModel, kept: set[int]) -> tuple[str, int, list[tuple[int, int]]]:
    """The best stretch, the number of words outside of dropped elements, and the dropped elements that may be wrappers.

    The latter are given by their words and the number of their tag; those in ``kept`` are not dropped.
    """
    outside, dropped = 0, []
    best, best_from, best_to = 0.0, 0, 0
    total, start = 0.0, 0
    parts: list[str] = []
    skipped, depth, inside = "", 0, 0
    for place, (kind, name, label) in enumerate(tokens(page)):
        if not name:
            if skipped and skipped in _WRAPPERS:
                dropped[-1] = (dropped[-1][0] + len(kind.split()), dropped[-1][1])
            elif not skipped and not kind.isspace():
                parts.append(entities.unescape(kind))
                words = len(kind.split())
                total += words
                outside += words
                if total > best:
                    best, best_from, best_to = total, start, len(parts)
            elif not skipped:
                parts.append(" ")
            continue
        article = name in _ARTICLE
        if skipped and not (article or name == "body"):  # an element left open ends where the article starts or ends
            if name == skipped:
                depth += 1 if kind == "<" else -1
                if not depth:
                    skipped = ""
            continue
        opens = kind == "<"
        if article:
            inside = max(0, inside + (1 if opens else -1))
        nested = inside > (article and opens)  # an article within another one, or in a main element, is a part of it
        skipped = ""
        if opens and name not in _VOID and place not in kept and model.holds_no_article(name, label, bool(inside)):
            skipped, depth = name, 1
            if name in _WRAPPERS:
                dropped.append((0, place))
        if name not in INLINE or skipped:
            parts.append(" ")
        if skipped and inside and not article:  # what is left out of an article doesn't part it
            continue
        if article and not nested:
            total += BOUNDARY_TAG
        else:
            cost = model.tags.get(kind + label, USUAL_TAG if name not in INLINE else 0.0)
            total += max(cost, INNER_TAG) if nested else cost
        if total <= 0:
            total, start = 0.0, len(parts)
    return " ".join("".join(parts[best_from:best_to]).split()), outside, dropped


def train_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> PageModel:
    """Learn from those of about ``sample_pages`` of ``pages(page_id, html)``, chosen by a hash of their id, that mark their article.

    A tag weighs the more, the more often it stands outside of articles.  Tags within elements that hold no
    article text anyway, such as the links of a menu, don't count.
    """
    plain = PageModel()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags, words = Counter(), Counter()
        for batch in pieces(batches):
            for page in batch.column(0).to_pylist():
                if not re.search(r"<(article|main)\b", page, re.I):
                    continue
                inside, opened, skipped, depth = 0, [], "", 0
                for kind, name, label in tokens(page):
                    if name in _ARTICLE:
                        inside = max(0, inside + (1 if kind == "<" else -1))
                        skipped = ""
                    elif name:
                        if not skipped:
                            tags[kind + label, inside > 0] += 1
                            if kind == "<" and name not in _VOID and plain.holds_no_article(name, label, inside > 0):
                                skipped, depth = name, 1
                        elif name == skipped:
                            depth += 1 if kind == "<" else -1
                            skipped = skipped if depth else ""
                        if kind == "<" and name not in _VOID and " " in label:
                            opened.append((name, label))
                        elif kind == "</" and opened and opened[-1][0] == name:
                            opened.pop()
                    else:
                        for _, own in opened:
                            words[own, inside > 0] += len(kind.split())
        rows = [(1, *k, n) for k, n in tags.items()] + [(0, *k, n) for k, n in words.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), pa.string(), pa.bool_(), pa.int64()))],
            names=["tag", "label", "inside", "n"])

    share = min(1.0, sample_pages / max(1, pages.count()))
    chosen = (F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < int(share * (1 << 20))) & F.col("html").isNotNull()
    found = (pages.filter(chosen).select("html").mapInArrow(count, "tag int, label string, inside boolean, n long")
             .groupBy("tag", "label").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"), F.sum("n").alias("n"))
             .filter(F.col("n") >= LEAST_PAGES).orderBy(F.desc("n"), "label").limit(10_000).collect())
    weights = {r.label: USUAL_TAG * (1 - r.within / r.n) * (20 if r.within < FURNITURE_SHARE * r.n else 1) for r in found if r.tag}
    furniture = frozenset(r.label for r in found if not r.tag and r.within < FURNITURE_SHARE * r.n)
    return PageModel(weights, furniture)


def extract_main_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    A null or empty page, or one without words outside its furniture, has an
    empty text.  Equal pages give equal texts.  Further columns are ignored.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [extract(page or "", model) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(apply, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main texts of all pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_texts(pages, train_model(pages))
