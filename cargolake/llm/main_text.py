"""Main text of web pages from flat text blocks.

A page is cut into text blocks at its block-level tags.  Each block is described
by its number of words and share of linked words, the same two figures of its
neighbours, and where it stands: in a heading, in a part of the page that its
tag, class or id calls an aside (menus, headers, footers, sidebars, notices,
adverts, forms, comments), or in the marked article.  Class names also describe the
layout of a page and the topics of an article.  So they never make an aside of an
``article`` or ``main`` element itself, and an article in a part that only sounds like an
aside counts as long as no article, ``main`` or main heading stands elsewhere on the page.
A decision tree tells main text from the rest.  It is grown from the labelled rows of
``block_labels.csv``, which were written by hand for this purpose.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cargolake.llm.tables import as_batch, read_table, text_slices, texts_of

LABELS = Path(__file__).with_name("block_labels.csv")

# Tags that stand inside a line of text; all others end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Tags without an end tag, and tags whose content is never shown as text.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style noscript template svg math iframe object canvas audio video title".split())
ASIDE_TAGS = set("nav header footer aside form button select textarea fieldset dialog menu".split())
MAIN_TAGS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tags that a following tag of the same kind closes.
SELF_CLOSING = set("p li dt dd tr td th option".split())

ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup|promo|related|replies|"
    r"respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|taboola|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that tell what a part of the page has or lacks, and those of an article's own header.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:\S*[_-])?(?:has|with|without|no)[_-]\S+|(?<!\S)(?:article|entry|page|post|story)[_-]header(?!\S)", re.IGNORECASE
)
# Asides whose articles are other people's texts.
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu toolbar".split())


# How surely a part of the page is an aside: an article in a part named like one, a part
# named like one, and a part that its tag or role makes one.
WRAPPED, NAMED, CERTAIN = 1, 2, 3


def _named_aside(names: str) -> int:
    """What a class or id says about its element: ``NAMED``, ``CERTAIN`` for comments, or 0."""
    if not ASIDE_WORDS.search(names) or not ASIDE_WORDS.search(names := LAYOUT_NAMES.sub(" ", names)):
        return 0
    return CERTAIN if COMMENT_WORDS.search(names) else NAMED


@dataclass
class Block:
    heading: bool
    aside: int
    main: bool
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)


class Element(NamedTuple):
    """An open element, with what it takes over from those around it."""

    tag: str = ""
    hidden: bool = False
    aside: int = 0
    main: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False
    container: int = -1  # place of the innermost open element that is not inline


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in page order, in time that grows with its length only."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.main_elsewhere = False  # an article, main or h1 element outside all asides
        self._open: list[Element] = []
        self._count: Counter[str] = Counter()
        self._block: Block | None = None

    def _inner(self) -> Element:
        return self._open[-1] if self._open else Element()

    def _cut(self, size: int) -> None:
        while len(self._open) > size:
            self._count[self._open.pop().tag] -= 1

    def _aside(self, tag: str, role: str, names: list[str], around: Element) -> int:
        """How surely an element is an aside."""
        is_main = tag == "main" or role == "main"
        own_header = tag == "header" and around.main  # holds the article's own title
        if role in ASIDE_ROLES or (tag in ASIDE_TAGS and not own_header):
            return CERTAIN
        if is_main:
            return 0
        if tag == "article" and around.aside == NAMED and not around.article:
            return WRAPPED
        if tag in ("html", "body", "article") or own_header:
            return around.aside
        return max(around.aside, *map(_named_aside, names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._block = None
        if tag in EMPTY:
            return
        container = self._inner().container
        if tag in SELF_CLOSING and container >= 0 and self._open[container].tag == tag:
            self._cut(container)
        if tag == "body":
            self._cut(int(bool(self._open) and self._open[0].tag == "html"))
        around = self._inner()
        given = {name: value or "" for name, value in attrs}
        role = given.get("role", "").lower()
        main = tag in MAIN_TAGS or role == "main"
        element = Element(
            tag,
            around.hidden or tag in HIDDEN or "hidden" in given,
            self._aside(tag, role, [given.get("class", ""), given.get("id", "")], around),
            around.main or main,
            around.article or tag == "article",
            around.heading or tag in HEADINGS,
            around.link or tag == "a",
            around.container if tag in INLINE else len(self._open),
        )
        self.main_elsewhere |= (main or tag == "h1") and not element.aside and not element.hidden
        self._open.append(element)
        self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._block = None

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._block = None
        if self._count[tag]:
            while self._inner().tag != tag:
                self._cut(len(self._open) - 1)
            self._cut(len(self._open) - 1)

    def handle_data(self, data: str) -> None:
        around = self._inner()
        if around.hidden:
            return
        if self._block is None:
            if not data.strip():
                return
            self._block = Block(around.heading, around.aside, around.main)
            self.blocks.append(self._block)
        self._block.parts.append(data)
        if around.link:
            self._block.linked.append(data)


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        if block.aside == WRAPPED and not parser.main_elsewhere:
            block.aside = 0
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row for each block, in the column order of the labelled table."""
    words = np.array([0, *(len("".join(b.parts).split()) for b in blocks), 0], np.float64)
    linked = np.array([0, *(sum(len(x.split()) for x in b.linked) for b in blocks), 0], np.float64)
    share = np.minimum(linked / np.maximum(words, 1), 1)
    place = np.array([(b.heading, b.aside > 0, b.main) for b in blocks], np.float64).reshape(-1, 3)
    near = [column[at : at + len(blocks)] for at in (1, 0, 2) for column in (words, share)]
    return np.column_stack([*near, place])


def grow(x: np.ndarray, labels: np.ndarray, depth: int = 5) -> tuple | float:
    """A decision tree by Gini impurity: (column, threshold, at most, above), or a share of label 1."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean())
    best = (impurity(labels) - 1e-9, None, None)
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = x[:, column] <= threshold
            cost = impurity(labels[left]) + impurity(labels[~left])
            if cost < best[0]:
                best = (cost, column, threshold)
    _, column, threshold = best
    if column is None:
        return share
    left = x[:, column] <= threshold
    return column, threshold, grow(x[left], labels[left], depth - 1), grow(x[~left], labels[~left], depth - 1)


@cache
def block_tree() -> tuple | float:
    with LABELS.open() as file:
        rows = np.array([[float(v) for v in row.values()] for row in csv.DictReader(file)])
    return grow(rows[:, :-1], rows[:, -1])


def classify(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """Share of main text in each row's leaf."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    column, threshold, low, high = tree
    return np.where(x[:, column] <= threshold, classify(low, x), classify(high, x))


def main_text(html: str) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    kept = classify(block_tree(), block_features(blocks)) >= 0.5
    return "\n".join(" ".join("".join(b.parts).split()) for b, keep in zip(blocks, kept, strict=True) if keep)


_OUT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, "html"):
        texts = [main_text(html) for html in texts_of(rows, "html")]
        yield as_batch(
            _OUT, page_id=rows.column("page_id").cast(pa.int64()), url=rows.column("url"), text=texts, n_chars=list(map(len, texts))
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; null pages have an empty text.

    Rows are independent of each other; extra columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, folder, "pages"))
