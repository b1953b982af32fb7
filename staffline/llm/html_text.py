"""Main text of web pages, by a graphical model over the page's tree.

Every block element and every block of text is a node that is either content or not. A node's own
evidence comes from its tag, its class and id, and its text; potentials between parent and child
let the parts of a region agree. Sum-product message passing, once up and once down the tree,
gives each block's exact probability of being content. The weights are trained on labelled pages
by the same message passing.

Character references are decoded, white space in a block becomes one blank, and blocks are joined
by a line break. Null or empty pages and pages without content have an empty text; an unfinished
tag at the end of a page is no text. An empty table gives an empty table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffline.llm.batches import map_batches, slices
from staffline.llm.labelled_pages import labelled_pages

# Start tags that end an open svg or select element, as browsers have it.
OUTSIDE = ("b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|i|img|li|listing|menu|"
           "meta|nobr|ol|p|pre|ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var")


def up_to_page_text(element: str) -> str:
    """An element without page text that may lack its end tag."""
    end = rf"/{element}(?=[\s/>])"
    return (rf"|<{element}(?=[\s/>])[^>]*+>(?:[^<]++|<(?!{end}|(?:{OUTSIDE})(?=[\s/>])))*+"
            rf"(?:<{end}[^>]*+>)?")


# A self-closed svg is empty; other elements without page text are skipped up to their end tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)(?<=/>)"
    + up_to_page_text("svg") + up_to_page_text("select") +
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*>"
    r".*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>|<[/a-z!?][^>]*+\Z", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
LABEL = re.compile(r'data-main="(yes|no)"')

# Elements that begin a line of their own. Text runs on through all others, unknown ones included.
BLOCKS = frozenset("html head body article main section div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd "
                   "table caption thead tbody tfoot tr td th blockquote pre hr figure figcaption nav header "
                   "footer aside form fieldset legend address details summary dialog menu search center "
                   "option optgroup".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TAGS = ("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody tr td th "
        "blockquote pre figure figcaption nav header footer aside form label button fieldset ins "
        "address details summary center").split()
TAG_NUMBER = {t: n for n, t in enumerate(TAGS)}
# Elements that can begin a region of their own; all others mostly go with what holds them.
REGIONS = frozenset("html body article main section div ul ol table nav header footer aside form ins "
                    "figure details".split())
# An element of the left kind ends when one of the right kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# What class names and ids say about a region.
HINTS = [re.compile(p) for p in (
    r"nav|menu|breadcrumb|toolbar|pager|pagination", r"header|masthead|banner|\blogo\b|topbar",
    r"foot|contentinfo|copyright|legal|colophon", r"side|widget|related|recommend|rail|aside|complementary",
    r"comment|disqus|discuss|respon[ds]|repl(?:y|ies)|reader", r"\bads?\b|\bad[-_s]|advert|sponsor|promo",
    r"cookie|consent|notice|alert|popup|modal|gdpr|newsletter|subscri", r"form|login|search|signup",
    r"share|social|follow", r"content(?!info)|article|post|entry|story|main|text|prose")]
N_FEATURES = len(TAGS) + 1 + len(HINTS) + 7


@lru_cache(maxsize=20_000)
def element_features(tag: str, attributes: str) -> np.ndarray:
    row = np.zeros(N_FEATURES, np.float32)
    row[TAG_NUMBER.get(tag, len(TAGS))] = 1
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower()
    if names:
        row[len(TAGS) + 1:-7] = [bool(h.search(names)) for h in HINTS]
    return row


def text_features(text: str, linked: int, heading: bool) -> np.ndarray:
    row = np.zeros(N_FEATURES, np.float32)
    n = text.count(" ") + 1
    row[-7:] = (1, min(np.log(n), 5) / 2, linked / len(text), n < 4, text[-1] in ".!?\"'", heading,
                "|" in text or "©" in text)
    return row


@dataclass
class Forest:
    """The nodes of some pages in page order; a root is its own parent."""

    parent: list[int]
    depth: list[int]
    features: list[np.ndarray]
    part: list[int]                          # 1 for nodes that begin no region
    label: list[int]
    blocks: list[tuple[int, int, str]]       # page, node, text

    def add(self, page: int, html: str) -> None:
        """Parse one page."""
        root = self.node(None, element_features("html", ""), 0, 0)
        stack = [("html", root, 0)]
        words: list[str] = []
        linked = link = at = 0

        def flush() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(words)).split())
            words.clear()
            if text:
                tag, parent, label = stack[-1]
                node = self.node(parent, text_features(text, min(linked, len(text)),
                                                       tag[0] == "h" and tag[1:].isdigit()), 1, label)
                self.blocks.append((page, node, text))
            linked = 0

        for m in TOKEN.finditer(html):
            if m.start() > at:
                words.append(html[at:m.start()])
                linked += link * (m.start() - at)
            at = m.end()
            tag = m[3]
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                words.append(" ")
                continue
            # An inserted passage runs on too, but one with a class is a region, mostly an advert.
            region = tag == "ins" and ("class" in m[4] or m[2] and any(t == "ins" for t, _, _ in stack))
            if tag not in BLOCKS and not region:
                if tag == "a":
                    link = not m[2]
                continue
            flush()
            if m[2]:
                link = 0
                for n in range(len(stack) - 1, 0, -1):
                    if stack[n][0] == tag:
                        del stack[n:]
                        break
                continue
            if tag in VOID or tag in ("html", "head"):
                continue
            if stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") \
                    or tag in ENDED_BY.get(stack[-1][0], ()):
                stack.pop()
                if tag == "tr" and stack[-1][0] == "tr":
                    stack.pop()
            given = LABEL.search(m[4])
            label = given[1] == "yes" if given else stack[-1][2]
            stack.append((tag, self.node(stack[-1][1], element_features(tag, m[4]),
                                         int(tag not in REGIONS), label), label))
        if at < len(html):
            words.append(html[at:])
        flush()

    def node(self, parent: int | None, features: np.ndarray, part: int, label: int) -> int:
        n = len(self.parent)
        self.parent.append(n if parent is None else parent)
        self.depth.append(0 if parent is None else self.depth[parent] + 1)
        self.features.append(features)
        self.part.append(part)
        self.label.append(int(label))
        return n


def parse(pages: list[str]) -> Forest:
    forest = Forest([], [], [], [], [], [])
    for n, html in enumerate(pages):
        forest.add(n, html)
    return forest


def log_sum(a: np.ndarray) -> np.ndarray:
    """Log of the summed exponentials over the last axis, of length two."""
    return np.logaddexp(a[..., 0], a[..., 1])


@dataclass
class ContentModel:
    """Evidence weights of a node, and potentials of (parent, child) states by kind of child."""

    weights: np.ndarray
    potential: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each node's two states, and of each node's states with its parent's."""
        parent, depth = np.array(forest.parent), np.array(forest.depth)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        potential = self.potential[forest.part]
        belief = np.zeros((len(parent), 2))
        belief[:, 1] = np.stack(forest.features) @ self.weights
        up = np.zeros((len(parent), 2))
        for at in levels[:0:-1]:             # leaves first: what children tell their parents
            up[at] = log_sum(belief[at, None, :] + potential[at])
            np.add.at(belief, parent[at], up[at])
        pairs = np.zeros((len(parent), 2, 2))
        for at in levels[1:]:                # then parents tell their children
            above = belief[parent[at]] - up[at]
            joint = above[:, :, None] + potential[at] + belief[at, None, :]
            pairs[at] = np.exp(joint - log_sum(log_sum(joint))[:, None, None])
            belief[at] += log_sum((above[:, :, None] + potential[at]).swapaxes(1, 2))
        return np.exp(belief - log_sum(belief)[:, None]), pairs


@lru_cache(maxsize=4)
def trained_model(steps: int = 220, rate: float = 0.15, n_pages: int = 400) -> ContentModel:
    """Maximise the likelihood of the labelled pages; exact, as the messages give all marginals."""
    return train(labelled_pages(n_pages), steps, rate)


def train(pages: list[str], steps: int = 220, rate: float = 0.15) -> ContentModel:
    forest = parse(pages)
    features, label = np.stack(forest.features), np.array(forest.label)
    parent = np.array(forest.parent)
    child = np.flatnonzero(parent != np.arange(len(parent)))
    part = np.array(forest.part)[child]
    seen = np.bincount(part * 4 + label[parent[child]] * 2 + label[child], minlength=8).reshape(2, 2, 2)
    model = ContentModel(np.zeros(features.shape[1]), np.zeros((2, 2, 2)))
    moments = [np.zeros((2, features.shape[1])), np.zeros((2, 2, 2, 2))]
    for step in range(1, steps + 1):
        own, pairs = model.marginals(forest)
        expected = np.stack([pairs[child[part == k]].sum(0) for k in (0, 1)])
        for value, gradient, m in (
                (model.weights, (label - own[:, 1]) @ features, moments[0]),
                (model.potential, seen - expected, moments[1])):
            gradient = gradient / len(pages) - 0.0002 * value
            m[0] += 0.1 * (gradient - m[0])
            m[1] += 0.01 * (gradient ** 2 - m[1])
            value += rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """The main text of every page."""
    forest = parse(pages)
    content = model.marginals(forest)[0][:, 1] > 0.5
    found: list[list[str]] = [[] for _ in pages]
    for page, node, text in forest.blocks:
        if content[node]:
            found[page].append(text)
    return ["\n".join(blocks) for blocks in found]


def extract(pages: DataFrame, model: ContentModel | None = None, id_col: str = "page_id",
            html_col: str = "html") -> DataFrame:
    """``id_col``, ``url`` and ``text``, the page's main text."""
    model = model or trained_model()

    def rows(batches):
        for whole in batches:
            for batch in slices(whole, "html", 2 << 20):
                yield [batch.column(0), batch.column(1),
                       pa.array(main_texts(batch.column(2).to_pylist(), model), pa.string())]

    schema = StructType([StructField(id_col, pages.schema[id_col].dataType),
                         StructField("url", StringType()), StructField("text", StringType())])
    return map_batches(pages.select(F.col(id_col).alias("id"), "url",
                                    F.coalesce(html_col, F.lit("")).alias("html")), schema, rows)
