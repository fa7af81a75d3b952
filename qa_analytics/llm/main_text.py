"""Main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Each element is described by its tag, the words in its class and id, its depth,
the text and links below it, and how it compares with its siblings. Boosted trees
turn that into the odds that the element belongs to the article. The page is then
decoded from the root down as a whole: an element is kept only if its parent is,
and only if it and the best choice below it are worth keeping together, so an
ancestor and a descendant never contradict each other.

The trees are trained on page layouts put together for the purpose, whose main
text is known by construction: articles in many kinds of markup among menus,
sidebars, notices, adverts, forms and reader comments.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from qa_analytics.sources.tables import load

TRAINING_PAGES = 600
TREES = 40
DEPTH = 4
RATE = 0.3
BINS = 24

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split())
#: Parts of formulas, which stand within a line of text.
INLINE |= set("math semantics mrow mi mo mn ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mfenced mstyle mpadded".split())
#: Elements whose content is never shown as text.
HIDDEN = set("head script style noscript template iframe object svg annotation select datalist option textarea canvas".split())
#: All that a head can hold; anything else ends it, with or without an end tag.
IN_HEAD = set("base basefont bgsound link meta title style script noscript template".split())
#: Elements that end an open paragraph.
CLOSES_ITSELF = set("p li dt dd tr td th".split())

# Words in class and id attributes, and tags, that speak for or against an article.
GOOD_WORDS = set("article content main post entry body story text prose".split())
BAD_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie consent footer form header login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
GOOD_TAGS = {"article", "main"}
BAD_TAGS = {"nav", "aside", "footer", "header", "form", "button", "menu", "dialog", "fieldset"}


@dataclass
class Node:
    tag: str
    words: set[str]
    parent: int
    depth: int
    blocks: list[int] = field(default_factory=list)
    linked: int = 0


class PageTree(HTMLParser):
    """Block elements of a page in document order, and its blocks of text with their owners."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", set(), -1, 0)]
        self.blocks: list[str] = []
        self._open = [("html", 0)]
        self._parts: list[str] = []
        self._hidden: list[str] = []
        self._links = 0
        # Marked sections that are no part of HTML are read as comments, as browsers do.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts = []
        if text:
            self.nodes[self._open[-1][1]].blocks.append(len(self.blocks))
            self.blocks.append(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._hidden == ["head"] and tag not in IN_HEAD:
            self._hidden = []
        if self._hidden or tag in HIDDEN:
            if tag == "body":
                self._hidden = []
            elif tag not in VOID:
                self._hidden.append(tag)
                return
            else:
                return
        if tag == "a":
            self._links = 1
        if tag in INLINE:
            if tag == "br":
                self._parts.append(" ")
            return
        self._flush()
        self._links = 0
        if tag in VOID or tag in ("html", "body"):
            return
        if self._open[-1][0] == "p" or (tag in CLOSES_ITSELF and self._open[-1][0] == tag):
            self._open.pop()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        self.nodes.append(Node(tag, words, self._open[-1][1], len(self._open)))
        self._open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[self._hidden.index(tag) :]
                return
            # An option needs no end tag: the element around it ends it too.
            if set(self._hidden) != {"option"} or tag not in (name for name, _ in self._open):
                return
            self._hidden = []
        if tag == "a":
            self._links = 0
        if tag in INLINE:
            return
        self._flush()
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                del self._open[at:]
                return

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden = []
        if not self._hidden:
            self._parts.append(data)
            if self._links:
                self.nodes[self._open[-1][1]].linked += len(data)


def node_features(page: PageTree) -> np.ndarray:
    """One row per element; a parent always stands before its children."""
    nodes = page.nodes
    n = len(nodes)
    parent = np.array([x.parent for x in nodes])
    own = np.array([sum(len(page.blocks[b]) for b in x.blocks) for x in nodes], dtype=float)
    text, linked, inside = own.copy(), np.array([float(x.linked) for x in nodes]), np.ones(n)
    marks = np.array([sum(page.blocks[b].count(c) for b in x.blocks for c in ".,;") for x in nodes], dtype=float)
    for i in range(n - 1, 0, -1):
        for total in (text, linked, inside, marks):
            total[parent[i]] += total[i]
    good = np.array([float(x.tag in GOOD_TAGS) + len(x.words & GOOD_WORDS) for x in nodes])
    bad = np.array([float(x.tag in BAD_TAGS) + len(x.words & BAD_WORDS) for x in nodes])
    above_good, above_bad = np.zeros(n), np.zeros(n)
    place, siblings = np.zeros(n), np.zeros(n)
    for i in range(1, n):
        p = parent[i]
        above_good[i] = min(above_good[p] + good[p], 3)
        above_bad[i] = min(above_bad[p] + bad[p], 3)
        place[i] = siblings[p]
        siblings[p] += 1
    of = np.maximum(parent, 0)
    return np.column_stack([
        good, bad, above_good, above_bad,
        [x.depth for x in nodes], np.log1p(text), np.log1p(own), text / max(text[0], 1), text / np.maximum(text[of], 1),
        np.minimum(linked / np.maximum(text, 1), 1), np.log1p(text / inside), marks / np.maximum(text, 1), np.log1p(inside),
        siblings[of], place / np.maximum(siblings[of], 1),
        [x.tag in ("p", "blockquote", "pre", "figcaption") for x in nodes], [x.tag in ("h1", "h2", "h3", "h4") for x in nodes],
        [x.tag in ("ul", "ol", "li", "dl", "table") for x in nodes],
    ])


class BoostedTrees:
    """Binary boosted regression trees of fixed depth, split at quantiles."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> None:
        self.depth = depth
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = self._binned(x)
        self.start = float(np.log(y.mean() / (1 - y.mean())))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        odds = np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.trees.append(tree)
            odds += self._leaf(tree, binned)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(self.cuts, x.T)])

    def _grow(self, binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
        size = 2**self.depth
        feature, cut, at = np.zeros(size, int), np.full(size, BINS), np.ones(len(binned), int)
        for node in range(1, size):
            rows = np.nonzero(at == node)[0]
            best = 1e-6
            for f in range(binned.shape[1] if len(rows) else 0):
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], BINS))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain.max() > best:
                    best, feature[node], cut[node] = gain.max(), f, gain.argmax()
            at[rows] = 2 * node + (binned[rows, feature[node]] > cut[node])
        g, h = np.bincount(at, gradient, 2 * size), np.bincount(at, weight, 2 * size)
        return feature, cut, RATE * g / (h + 1)

    def _leaf(self, tree: tuple[np.ndarray, ...], binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        at, rows = np.ones(len(binned), int), np.arange(len(binned))
        for _ in range(self.depth):
            at = 2 * at + (binned[rows, feature[at]] > cut[at])
        return value[at]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.start + sum(self._leaf(t, binned) for t in self.trees)


def training_page(rng: random.Random) -> str:
    """A made-up page; text of its article carries the word "keep", all other text "drop"."""

    def words(mark: str, low: int, high: int) -> str:
        end = rng.choice([".", ".", ".", "!", ""])
        count = int(low * (high / low) ** rng.random())
        return " ".join([mark, *("w" * rng.randint(1, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(count))]) + end

    def paragraphs(mark: str, count: int, high: int) -> str:
        return "".join(f"<p>{words(mark, 1, high)}{rng.choice(['</p>', '</p>', '<br>'])}" for _ in range(count))

    def wrap(inner: str, tags: list[str], names: list[str]) -> str:
        tag = rng.choice([*tags, "div", "div"])
        name = f' class="{rng.choice(names)}"' if tag == "div" or rng.random() < 0.5 else ""
        return f"<{tag}{name}>{inner}</{tag}>"

    def links(count: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words("drop", 1, 5)}</a></li>' for _ in range(count)) + "</ul>"

    article = rng.choice(["", f"<h1>{words('keep', 2, 15)}</h1>"]) + paragraphs("keep", rng.randint(1, 12), 200)
    if rng.random() < 0.3:
        article += f"<h2>{words('keep', 1, 8)}</h2><ul>" + "".join(f"<li>{words('keep', 2, 25)}</li>" for _ in range(4)) + "</ul>"
    if rng.random() < 0.3:
        article += f"<blockquote>{words('keep', 5, 40)}</blockquote>" + paragraphs("keep", 2, 90)
    if rng.random() < 0.3:
        article += wrap(words("drop", 3, 30), ["aside"], ["ad", "promo", "newsletter", "share-bar", "related"])
    article = wrap(article, ["article", "article", "main"], ["post-content", "article-body", "entry", "story", "main-text", "x1", "wrap"])
    around = [
        wrap(links(rng.randint(3, 12)), ["nav"], ["menu", "navbar", "top-navigation", "breadcrumbs"]),
        wrap(words("drop", 2, 30), ["header"], ["header", "site-header", "banner"]),
        wrap(words("drop", 3, 40), ["aside"], ["ad", "advert", "sponsored", "promo-box"]),
        wrap(words("drop", 5, 40), ["div"], ["cookie-notice", "notice", "consent-banner", "popup"]),
    ]
    below = [
        wrap(paragraphs("drop", rng.randint(1, 8), 80), ["section"], ["comments", "comment-list", "user-replies"]),
        wrap(links(5) + paragraphs("drop", 1, 40), ["aside"], ["sidebar", "widget", "related-posts"]),
        f"<form>{paragraphs('drop', 1, 12)}<label>{words('drop', 1, 4)}</label><button>{words('drop', 1, 2)}</button></form>",
        wrap(words("drop", 3, 40), ["footer"], ["footer", "site-footer"]),
    ]
    first = [x for x in around if rng.random() < 0.6]
    last = [x for x in below if rng.random() < 0.6]
    rng.shuffle(first)
    body = "".join([*first, article, *last])
    return f"<html><body>{f'<div id=page>{body}</div>' if rng.random() < 0.4 else body}</body></html>"


def train(pages: int = TRAINING_PAGES, seed: int = 5) -> BoostedTrees:
    """Trees fitted on made-up pages; an element belongs to the article if any of its text does."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = PageTree(training_page(rng))
        keep = np.array([any(page.blocks[b].startswith("keep") for b in x.blocks) for x in page.nodes])
        for i in range(len(keep) - 1, 0, -1):
            keep[page.nodes[i].parent] |= keep[i]
        rows.append(node_features(page))
        labels.append(keep)
    return BoostedTrees(np.vstack(rows), np.concatenate(labels).astype(float))


def decode(page: PageTree, odds: np.ndarray) -> str:
    """Text of the elements in the best choice that keeps no element without its parent."""
    worth = odds.copy()
    for i in range(len(worth) - 1, 0, -1):
        worth[page.nodes[i].parent] += max(worth[i], 0)
    kept = np.ones(len(worth), dtype=bool)
    for i in range(1, len(worth)):
        kept[i] = kept[page.nodes[i].parent] and worth[i] > 0
    chosen = sorted(b for x, k in zip(page.nodes, kept) if k for b in x.blocks if x.parent >= 0 or odds[0] > 0)
    return "\n".join(page.blocks[b] for b in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` -> ``(page_id, url, text, n_chars)``, one row per input row.

    Blocks of text are joined by line breaks, white space inside a block is one
    space. Null and empty pages, and pages without an article, give an empty text.
    """
    trees = train()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 200):
                part = b.iloc[at : at + 200]
                parsed = [PageTree(h or "") for h in part["html"]]
                odds = trees.log_odds(np.vstack([node_features(p) for p in parsed]))
                ends = np.cumsum([len(p.nodes) for p in parsed])
                texts = [decode(p, o) for p, o in zip(parsed, np.split(odds, ends[:-1]))]
                yield pd.DataFrame({
                    "page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(),
                    "text": texts, "n_chars": [len(t) for t in texts],
                }).astype({"page_id": "Int64"})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(load(spark, sf_dir, "pages"))
