"""The main text of web pages, found by a linear-chain conditional random field.

A page is read as its sequence of leaf blocks: runs of text without a block-level tag in
between. Each block is described by its ancestors (tags, words of their class, id and
role) and its text. The field scores how well a label fits a block and how well labels follow
each other; it is trained on labelled pages, and the Viterbi algorithm finds the best labels
for all blocks of a page together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.labelled_pages import training_pages
from logwarden.session import ship_package

PAGES = 300
DEEPEST = 512  # elements nested deeper count as part of the one around them
# Where markup begins, and what a tag may hold up to its end. A quote only counts after "=".
_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_TAG_END = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup; none of it is page text.
RAW = frozenset("script style template noscript iframe svg".split())
# Elements inside a line of text. All others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A new one of these ends an open one of the same group.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}


@dataclass
class Block:
    names: frozenset[str]  # features of its ancestors
    text: list[str] = field(default_factory=list)
    linked: int = 0
    label: int = 0


def leaf_blocks(html: str, labels: list[tuple[int, bool]] | None = None) -> list[Block]:
    """The blocks of a page that hold text, in page order. ``labels``: (end offset, label) of its parts."""
    blocks: list[Block] = []
    path: list[tuple[str, frozenset[str], bool]] = []  # open elements: tag, features, whether in a link
    current: Block | None = None
    at, parts = 0, iter(labels or ())
    part = next(parts, None)

    def close(names: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in names:
                del path[i:]
                return
            if path[i][0] in until:
                return

    def take(text: str, offset: int) -> None:
        nonlocal current, part
        if not text or text.isspace():
            if text and current:
                current.text.append(" ")
            return
        if current is None:
            current = Block(path[-1][1] if path else frozenset())
            blocks.append(current)
            while part and offset >= part[0]:
                part = next(parts, None)
            current.label = int(bool(part and part[1]))
        plain = unescape(text)
        current.text.append(plain)
        if path and path[-1][2]:
            current.linked += len(plain)

    while found := _MARKUP.search(html, at):
        take(html[at : found.start()], at)
        at = found.end()
        if found[1] or found[2]:
            end = html.find("-->" if found[1] else ">", at)
            at = end + (3 if found[1] else 1) if end >= 0 else len(html)
            continue
        rest = _TAG_END.match(html, at)
        if not rest:  # the page ends inside a tag
            at = len(html)
            break
        at, attributes = rest.end(), rest[1]
        tag = found[4].lower()
        if tag not in INLINE:
            current = None
        elif tag == "br" and current:
            current.text.append(" ")
        if found[3]:
            close({tag})
            continue
        if tag == "svg" and attributes.endswith("/"):
            continue  # the only one of these that may close itself
        if tag in RAW or tag == "title":
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, frozenset({"article", "aside", "div", "section", "td", "main", "body"}))
        if tag in SIBLINGS:
            close(SIBLINGS[tag], frozenset({"ul", "ol", "table", "select", "dl"}))
        if tag not in VOID and not attributes.endswith("/") and len(path) < DEEPEST:
            _, above, linked = path[-1] if path else ("", frozenset(), False)
            path.append((tag, above | _named(tag, attributes), linked or tag == "a"))
    take(html[at:], at)
    return [b for b in blocks if "".join(b.text).strip()]


@lru_cache(maxsize=4096)
def _named(tag: str, attributes: str) -> frozenset[str]:
    naming = " ".join("".join(m) for m in _NAMING.findall(attributes)).lower()
    return frozenset({f"<{tag}>", *_WORD.findall(naming)})


def block_features(block: Block) -> list[str]:
    text = "".join(block.text).strip()
    linked = block.linked / max(len(text), 1)
    return [
        *sorted(block.names),
        "long" if len(text) > 60 else "short",
        "links" if linked > 0.5 else "no links",
        "sentence" if text[-1:] in ".!?" else "no sentence",
        *(["copyright"] if "©" in text or "copyright" in text.lower() else []),
    ]


@dataclass
class ChainField:
    """Two labels (1: main text); weights per feature and label, and per pair of neighbours."""

    places: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.places[f] for f in row if f in self.places]].sum(axis=0) for row in features])

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most probable labels together (Viterbi)."""
        if not features:
            return []
        (a, b), *rest = self.scores(features).tolist()
        (aa, ab), (ba, bb) = self.steps.tolist()
        back = []
        for x, y in rest:
            back.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = max(a + aa, b + ba) + x, max(a + ab, b + bb) + y
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 120, rate: float = 0.5, penalty: float = 0.02) -> ChainField:
    """The field that maximises the penalised likelihood of the pages' labels (AdaGrad, forward-backward)."""
    names = sorted({f for features, _ in pages for row in features for f in row})
    model = ChainField({f: i for i, f in enumerate(names)}, np.zeros((len(names), 2)), np.zeros((2, 2)))
    seen = [np.full_like(model.weights, 1e-6), np.full_like(model.steps, 1e-6)]
    rows = []
    for features, labels in pages:
        on = np.zeros((len(features), len(names)))
        for i, row in enumerate(features):
            on[i, [model.places[f] for f in row]] = 1
        rows.append((on, np.array(labels)))
    for _ in range(rounds):
        slopes = [-penalty * model.weights, -penalty * model.steps]
        for on, labels in rows:
            score, n = on @ model.weights, len(labels)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = score[0]
            for i in range(1, n):
                ahead[i] = score[i] + np.logaddexp(*(ahead[i - 1][:, None] + model.steps))
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp(*(model.steps + score[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            slopes[0] += on.T @ (np.eye(2)[labels] - np.exp(ahead + behind - total))
            pair = ahead[:-1, :, None] + model.steps + (score + behind)[1:, None, :] - total
            np.add.at(slopes[1], (labels[:-1], labels[1:]), 1)
            slopes[1] -= np.exp(pair).sum(axis=0)
        for value, slope, past in zip((model.weights, model.steps), slopes, seen):
            past += slope**2
            value += rate * slope / np.sqrt(past)
    return model


def labelled_features(count: int, seed: int) -> list[tuple[list[list[str]], list[int]]]:
    """Features and labels of the blocks of ``count`` labelled pages."""
    out = []
    for parts in training_pages(count, seed):
        ends = np.cumsum([len(html) for html, _ in parts]).tolist()
        blocks = leaf_blocks("".join(html for html, _ in parts), [(end, label) for end, (_, label) in zip(ends, parts)])
        out.append(([block_features(b) for b in blocks], [b.label for b in blocks]))
    return out


def main_text(html: str | None, model: ChainField) -> str:
    """The blocks labelled as main text, white space inside each turned into single spaces, one per line."""
    blocks = leaf_blocks(html or "")
    labels = model.decode([block_features(b) for b in blocks])
    return "\n".join(" ".join("".join(b.text).split()) for b, label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: ChainField | None = None) -> DataFrame:
    """``pages`` with the main text of every row; empty if there is none or the page is NULL.

    Rows are independent of each other. Without ``model`` one is trained on the labelled pages.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model or train(labelled_features(PAGES, seed=1)))  # a few hundred weights

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, shared.value))

    return pages.withColumn(text_col, text(F.col(html_col).cast("string")))
