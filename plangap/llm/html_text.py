"""Main text of web pages, by classifying flat text blocks.

A page is cut at its block-level tags into text blocks in page order.  A decision
tree keeps or drops each block from its word count and link density, those of
its neighbours, and whether it lies in page furniture or in the article.  The tree
is trained on the small labelled table below and becomes a column expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UNSEEN = frozenset("title script style noscript template textarea select button iframe object svg math canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article main nav aside header footer form div section ul ol dl table details dialog figure menu".split())
# Tags that end an unseen element which is never closed.
BREAKS = CONTAINERS | frozenset("body p pre blockquote address center hr h1 h2 h3 h4 h5 h6 li dt dd caption tr td th".split())
FURNITURE_TAGS = frozenset("nav aside footer dialog menu".split())
# Words in class, id or role that name page furniture.
FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation
    breadcrumb breadcrumbs sidebar widget header footer masthead cookie cookies consent
    notice notices alert gdpr popup modal newsletter subscribe share sharing social related recommended login signup search
    toolbar copyright disclaimer pagination pager contentinfo complementary dialog form""".split()
)
# Words that name comment sections, whose articles are never those of the page.
COMMENT_NAMES = frozenset("comment comments reply replies respond disqus".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")
# Blocks labelled by hand: the features above in order, then 1 for main text.
LABELLED = [
    # Menus, adverts, notices, comments, forms and footers.
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 8, 0.0, 1, 0, 0), (8, 0.0, 1, 1.0, 6, 0.0, 1, 0, 0),
    (30, 0.0, 40, 0.0, 12, 0.0, 1, 0, 0), (60, 0.1, 3, 0.0, 45, 0.0, 1, 0, 0), (12, 0.1, 50, 0.0, 0, 0.0, 1, 0, 0),
    (25, 0.0, 30, 0.0, 30, 0.0, 1, 1, 0), (4, 0.5, 60, 0.0, 35, 0.0, 1, 1, 0), (2, 1.0, 20, 0.0, 2, 1.0, 1, 1, 0),
    (90, 0.0, 5, 0.0, 80, 0.0, 1, 1, 0), (15, 0.0, 0, 0.0, 70, 0.0, 1, 0, 0), (3, 0.0, 2, 0.0, 1, 0.0, 1, 1, 0),
    # Headings and paragraphs of an article, the shortest included.
    (7, 0.0, 8, 0.0, 45, 0.0, 0, 1, 1), (45, 0.0, 7, 0.0, 60, 0.0, 0, 1, 1), (1, 0.0, 60, 0.0, 40, 0.0, 0, 1, 1),
    (2, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1), (120, 0.05, 2, 0.0, 12, 0.1, 0, 1, 1), (1, 0.0, 8, 0.0, 12, 0.1, 0, 1, 1),
    (1, 1.0, 40, 0.0, 30, 0.0, 0, 1, 1), (9, 0.9, 25, 0.0, 11, 0.8, 0, 1, 1), (300, 0.0, 1, 1.0, 0, 0.0, 0, 1, 1),
    (3, 0.0, 1, 1.0, 2, 1.0, 0, 1, 1), (14, 0.0, 5, 0.0, 1, 0.0, 0, 1, 1), (5, 0.4, 4, 1.0, 6, 1.0, 0, 1, 1),
    # Pages that mark no article: long text with few links, and short text beside it.
    (40, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1), (55, 0.1, 40, 0.0, 35, 0.0, 0, 0, 1), (25, 0.05, 2, 0.0, 3, 1.0, 0, 0, 1),
    (18, 0.0, 60, 0.0, 20, 0.0, 0, 0, 1), (150, 0.2, 1, 1.0, 1, 1.0, 0, 0, 1), (35, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (5, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1), (4, 0.0, 45, 0.0, 40, 0.0, 0, 0, 1), (6, 0.0, 1, 0.0, 35, 0.1, 0, 0, 1),
    # Their link lists and loose scraps.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (20, 0.9, 4, 1.0, 15, 0.8, 0, 0, 0),
    (40, 0.8, 30, 0.9, 2, 0.0, 0, 0, 0), (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (5, 0.0, 2, 0.0, 0, 0.0, 0, 0, 0),
    (3, 0.0, 1, 1.0, 4, 0.0, 0, 0, 0), (2, 0.0, 6, 0.0, 3, 1.0, 0, 0, 0), (6, 0.7, 50, 0.0, 45, 0.0, 0, 0, 0),
]


class _Part(NamedTuple):
    """What a container says of the text in it."""

    tag: str = ""
    furniture: bool = False
    named: frozenset[int] = frozenset()  # the elements around it that are named like furniture
    article: int | None = None  # 0 in <main>, else the number of the outermost article


class _Events(HTMLParser):
    """Collects the tags and texts of a page in order, and where unseen elements end.

    A head needs no end: what is unseen in it is so by itself, and anything else
    belongs to the body.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.events: list[tuple[str, str, list | None]] = []
        self.open: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()
        # The event after an unseen element, by its first one: at its end tag, or where an element around it ends.
        self.closed: dict[int, int] = {}
        self.unclosed: dict[int, int] = {}

    def leave(self, ends: dict[int, int], end: int):
        tag, begin = self.open.pop()
        self.count[tag] -= 1
        if tag in UNSEEN:
            ends[begin] = end

    def handle_starttag(self, tag, attrs):
        if tag not in VOID:
            self.open.append((tag, len(self.events)))
            self.count[tag] += 1
        self.events.append(("start", tag, attrs))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag not in UNSEEN:
            self.handle_starttag(tag, attrs)
            if tag not in VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self.leave(self.unclosed, len(self.events))
            self.leave(self.closed, len(self.events) + 1)
        self.events.append(("end", tag, None))

    def handle_data(self, data):
        self.events.append(("text", data, None))

    def close(self):
        super().close()
        while self.open:
            self.leave(self.unclosed, len(self.events))

    def seen(self) -> Iterator[tuple[str, str, list | None]]:
        """All events outside unseen elements; one that is never closed ends at the next block."""
        at = until = 0
        while at < len(self.events):
            kind, value, _ = self.events[at]
            if at in self.closed:
                at = self.closed[at]
                continue
            if kind == "start" and value in BREAKS:
                until = at
            until = max(until, self.unclosed.get(at, 0))
            if at >= until:
                yield self.events[at]
            at += 1


class _Blocks:
    """Collects ``(text, words, linked words, part)`` per block."""

    def __init__(self):
        self.blocks: list[tuple[str, int, int, _Part]] = []
        self.open: list[_Part] = [_Part()]
        self.named = 0
        self.articles: list[frozenset[int]] = [frozenset()]
        self.wrappers: frozenset[int] = frozenset()
        self.text: list[str] = []
        self.linked = 0
        self.link = False

    def end_block(self):
        words = "".join(self.text).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), self.open[-1]))
        self.text, self.linked = [], 0

    def begin_part(self, tag, attrs):
        _, furniture, named, article = self.open[-1]
        if tag == "main":
            # No furniture holds the main part of a page, whatever the elements around it are called.
            self.wrappers |= named
            self.open.append(_Part(tag, article=article or 0))
            return
        names = {n for k, v in attrs if k in ("class", "id", "role") for n in re.split(r"[^a-z]+", (v or "").lower())}
        if article is not None:
            # The header of an article holds its title; any other is page furniture.
            names.discard("header")
        furniture = furniture or tag in FURNITURE_TAGS or (tag == "header" and article is None) or bool(names & COMMENT_NAMES)
        # A form may hold a whole page, too.
        if tag == "form" or names & FURNITURE_NAMES:
            self.named += 1
            named |= {self.named}
        if tag == "article" and not article:
            article = len(self.articles)
            self.articles.append(named)
        self.open.append(_Part(tag, furniture, named, article))

    def in_furniture(self, part: _Part) -> bool:
        return part.furniture or not part.named <= self.wrappers

    def find_wrappers(self):
        """Names do not make furniture of the elements around the page's main article:
        the longest one, if it is longer than all text outside furniture."""
        plain, lengths = 0, Counter()
        for _, n, linked, part in self.blocks:
            if not self.in_furniture(part):
                plain += n - linked
            elif part.article and not part.furniture and part.named == self.articles[part.article]:
                lengths[part.article] += n - linked
        for article, length in lengths.most_common(1):
            if length > plain:
                self.wrappers |= self.articles[article]

    def read(self, html: str):
        page = _Events()
        page.feed(html)
        page.close()
        for kind, value, attrs in page.seen():
            if kind == "start":
                self.start(value, attrs)
            elif kind == "end":
                self.end(value)
            else:
                self.text.append(value)
                if self.link:
                    self.linked += len(value.split())
        self.end_block()
        self.find_wrappers()

    def start(self, tag, attrs):
        if tag == "a":
            self.link = True
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        self.link = False
        if tag in CONTAINERS:
            self.begin_part(tag, attrs)

    def end(self, tag):
        if tag == "a":
            self.link = False
        if tag in INLINE or tag in UNSEEN:
            return
        self.end_block()
        if any(tag == part.tag for part in self.open):
            while self.open.pop().tag != tag:
                pass


def blocks_of(html: str) -> list[dict]:
    """The text blocks of a page in order, each with its ``text`` and ``FEATURES``."""
    page = _Blocks()
    page.read(html)
    own = [(n, linked / n) for _, n, linked, _ in page.blocks]
    around = [(0, 0.0), *own, (0, 0.0)]
    return [
        {"text": b[0], **dict(zip(FEATURES, (*around[i + 1], *around[i], *around[i + 2], float(page.in_furniture(b[3])), float(b[3].article is not None))))}
        for i, b in enumerate(page.blocks)
    ]


def train_tree(spark: SparkSession):
    """A decision tree for main text, fitted to the labelled blocks."""
    rows = [(Vectors.dense(r[:-1]), float(r[-1])) for r in LABELLED]
    table = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    return DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(table)


def as_condition(node, value) -> Column:
    """A fitted tree (its root node in the JVM) as a condition on ``value(feature)``."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction() == 1.0)
    low = value(FEATURES[node.split().featureIndex()]) <= F.lit(float(node.split().threshold()))
    return F.when(low, as_condition(node.leftChild(), value)).otherwise(as_condition(node.rightChild(), value))


def main_text(spark: SparkSession, html: Column) -> Column:
    """The main text of a page column: kept blocks in page order, one per line.

    A null or empty page, and one without main text, gives an empty text.
    """
    fields = ", ".join(f"{f}: double" for f in FEATURES)
    block_type = pa.struct([("text", pa.string()), *[(f, pa.float64()) for f in FEATURES]])

    @F.arrow_udf(f"array<struct<text: string, {fields}>>")
    def blocks(pages: pa.Array) -> pa.Array:
        return pa.array([blocks_of(p or "") for p in pages.to_pylist()], pa.list_(block_type))

    root = train_tree(spark)._java_obj.rootNode()
    kept = F.filter(blocks(html), lambda b: as_condition(root, lambda f: b[f]))
    return F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
