"""Main text of web pages by shallow text features.

A page becomes a flat list of text blocks.  Each block is described by its word
count and link density, those of its neighbours, and the kind of container that
its markup names.  A decision tree trained on a small labelled table tells the
article from menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import share_library

#: Comments, elements whose content is no text, declarations and tags.  Only scripts, styles and the like run to the
#: end of the page when they are not closed; of the others then only the tag is left out.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(script|style|textarea|title)\b[^>]*+>(?:.*?</\1\s*>|.*)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(noscript|template|svg|iframe|select|button)\b[^>]*+>(?:[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>)?"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that stay within a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words in class, id or role that name what is not the article.
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer"
    " login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted recommended related reply"
    " replies respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget complementary contentinfo".split()
)
_MAIN_TAGS = frozenset(("article", "main"))
_MAIN_WORDS = frozenset("article content entry main post story".split())


@dataclass
class Block:
    """Text between two block tags.  ``kind``: 1 inside an article, -1 inside something named otherwise, else 0."""

    text: str
    words: int
    linked: int
    kind: int
    label: str = ""


def _kind(tag: str, attributes: str, outer: int, wrapper: bool, seen: bool) -> int:
    """2 inside an article tag, 1 inside something else named as main, -1 inside something merely named aside, -2 surely aside.

    ``wrapper``: the element holds the article, so words that name it aside do
    not count.  ``seen``: there was an article outside all that is named aside.
    """
    if outer == -2 or tag in _ASIDE_TAGS or (tag == "header" and outer < 1):
        return -2
    if tag in ("html", "body"):
        return outer
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    words = set(re.split(r"[^a-z]+", names)) if names else frozenset()
    aside, main = bool(words & _ASIDE_WORDS) and not wrapper, bool(words & _MAIN_WORDS)
    if tag == "main":
        return max(outer, 1)
    if tag == "article" and outer < 2:
        # Comments and teasers can be articles too.
        return -1 if (aside and (outer == -1 or not main)) or (outer == -1 and seen) else 2
    if aside:
        return -2 if outer == 2 else -1
    return 1 if main and outer == 0 else outer


def text_blocks(page: str | None) -> list[Block]:
    """Text blocks in page order, without empty ones.  Unclosed and stray tags are tolerated."""
    blocks, wrappers = _parsed(page or "", frozenset())
    return _parsed(page or "", wrappers)[0] if wrappers else blocks


def _parsed(page: str, wrappers: Set[int]) -> tuple[list[Block], set[int]]:
    """Text blocks, and where elements start that are named aside but hold the article; ``wrappers`` are known ones."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    holders: set[int] = set()
    seen = False
    parts: list[str] = []
    links, in_link, label = 0, False, ""

    def close() -> None:
        nonlocal links, label
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, len(text.split()), links, max(-1, min(1, stack[-1][1])), label))
        parts.clear()
        links, label = 0, ""

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        if in_link:
            links += len(text.split())

    end = 0
    for m in _MARKUP.finditer(page):
        if m.start() > end:
            add(page[end : m.start()])
        end = m.end()
        tag = (m[4] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[3]
        elif tag in ("br", "img"):
            parts.append(" ")
        elif tag not in _INLINE:
            close()
            in_link = False
            if m[3]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if at:
                    del stack[at:]
            elif tag not in _EMPTY and not m[5].endswith("/") and tag not in ("p", "li"):
                outer = stack[-1][1]
                kind = _kind(tag, m[5], outer, m.start() in wrappers, seen)
                if tag in _MAIN_TAGS and kind > 0:
                    if outer == -1:
                        holders.update(start for _, k, start in stack if k == -1)
                    seen |= tag == "article" and outer != -1
                stack.append((tag, kind, m.start()))
            if " data-label=" in m[5]:
                label = "main"
    if end < len(page):
        add(page[end:])
    close()
    return blocks, holders


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: its kind, words and link density, and words and link density of the blocks beside it."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    return np.column_stack([[b.kind for b in blocks], own, before[: len(own)], after[: len(own)]])


_WORDS = "the river carried small boats past the old mill and the people on the bank waved to them until dusk fell over the quiet town "
#: Invented pages for training; elements with data-label hold the main text.  {n} stands for n words.
LABELLED_PAGES = (
    '<nav><a>{1}</a><a>{1}</a></nav><article><h1 data-label>{5}</h1><p data-label>{40}</p><p data-label>{2}</p><p data-label>{90}</p></article><footer>{9}</footer>',
    '<ul><li><a>{1}</a></li><li><a>{2}</a></li><li><a>{1}</a></li></ul><h1 data-label>{6}</h1><p data-label>{60}</p><p data-label>{25}</p><p data-label>{45}</p><p>{3} <a>{6}</a></p><p><a>{4}</a></p>',
    '<div class="menu"><p>{20}</p></div><main><p data-label>{12}</p><p data-label>{1}</p><ul><li data-label>{4}</li><li data-label>{5}</li></ul></main><div class="comments"><p>{35}</p><p>{12}</p></div>',
    '<header><p>{6}</p></header><div class="cookie-notice"><p>{30}</p></div><div class="post"><h2 data-label>{4}</h2><p data-label>{30} <a>{3}</a></p><div class="ad">{8}</div><p data-label>{55}</p></div>',
    '<aside><h3>{2}</h3><p>{50}</p></aside><article><p data-label>{7}</p></article><form><p>{15}</p></form><footer><p>{25}</p></footer>',
    '<p><a>{1}</a> <a>{1}</a> <a>{1}</a></p><h1 data-label>{7}</h1><p data-label>{80}</p><blockquote data-label>{18}</blockquote><p data-label>{33}</p><p><a>{7}</a></p><p><a>{5}</a></p><p>{4}</p>',
    '<article><h1 data-label>{3}</h1><p data-label>{3}</p><div class="share"><a>{1}</a><a>{1}</a></div><p data-label><a>{5}</a></p><p data-label>{14}</p><section class="related"><a>{6}</a><p>{22}</p></section></article>',
    # Plain containers: bars of several links in one block, and paragraphs of a few words between others.
    '<div><a>{3}</a> <a>{3}</a> <a>{3}</a> <a>{3}</a> <a>{3}</a></div><h1 data-label>{6}</h1><p data-label>{45}</p><p data-label>{3}</p><p data-label>{60}</p><div><a>{2}</a> <a>{4}</a> <a>{3}</a> <a>{9}</a></div>',
    '<div><a>{1}</a> | <a>{2}</a> | <a>{2}</a> | <a>{1}</a></div><div><a>{9}</a> <a>{8}</a> <a>{12}</a></div><h2 data-label>{4}</h2><p data-label>{20} <a>{4}</a></p><p data-label>{2}</p><p data-label>{35}</p><p data-label>{4}</p><p data-label>{50} <a>{9}</a></p><div><a>{20}</a> <a>{14}</a></div>',
    '<div><a>{3}</a> <a>{3}</a> <a>{3}</a> <a>{2}</a></div><h1 data-label>{8}</h1><p data-label>{30}</p><p data-label>{1}</p><p data-label>{5}</p><p data-label>{33}</p><p data-label>{3}</p><p data-label>{28}</p><div>{2} <a>{6}</a> <a>{5}</a> <a>{7}</a></div>',
    '<article><h1 data-label>{4}</h1><div class="share"><a>{1}</a></div><p data-label>{13}</p><div class="tags"><a>{2}</a></div><p data-label>{30}</p><p data-label><a>{4}</a></p><div class="promo"><a>{5}</a></div><p data-label>{20}</p></article>',
    '<div><p><a>{2}</a></p><p><a>{3}</a></p></div><div><p data-label>{28}</p><p data-label>{70}</p><p data-label>{16}</p></div><div><p>{5}</p><p><a>{2}</a></p></div>',
)


@dataclass
class Node:
    """A leaf with ``main``, or a split of feature ``feature`` at ``threshold``."""

    main: bool
    feature: int = -1
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def classify(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.main)
        return np.where(rows[:, self.feature] <= self.threshold, self.low.classify(rows), self.high.classify(rows))


def train_tree(rows: np.ndarray, main: np.ndarray, depth: int = 5, least: int = 2) -> Node:
    """Split by the threshold that lowers Gini impurity most; ties go to the earlier feature."""
    node = Node(bool(main.mean() >= 0.5))
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean())
    if not depth or main.all() or not main.any():
        return node
    best = impurity(main) - 1e-9
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            if min(low.sum(), (~low).sum()) >= least and (now := impurity(main[low]) + impurity(main[~low])) < best:
                best, node.feature, node.threshold = now, feature, float(threshold)
    if node.feature >= 0:
        low = rows[:, node.feature] <= node.threshold
        node.low = train_tree(rows[low], main[low], depth - 1, least)
        node.high = train_tree(rows[~low], main[~low], depth - 1, least)
    return node


@lru_cache(maxsize=1)
def main_text_tree() -> Node:
    """The tree trained on the blocks of the labelled pages."""
    words = _WORDS.split() * 10
    pages = [re.sub(r"\{(\d+)\}", lambda m: " ".join(words[: int(m[1])]), p).replace("data-label", "data-label=1") for p in LABELLED_PAGES]
    blocks = [text_blocks(p) for p in pages]
    return train_tree(np.vstack([block_features(b) for b in blocks]), np.array([b.label == "main" for page in blocks for b in page]))


def main_text(page: str | None) -> str:
    """The article's blocks joined by blank lines; empty if there are none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    chosen = main_text_tree().classify(block_features(blocks))
    return "\n\n".join(b.text for b, main in zip(blocks, chosen, strict=True) if main)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each whole page's main text and its length: page_id, url, text, n_chars.

    A null page counts as empty and gives an empty text.  Null and repeated ids
    are kept as they are; other columns are ignored.
    """

    share_library(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    rows = pages.select("page_id", "url", extracted(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
