"""Main text of web pages by a conditional random field over their blocks.

A page is cut into leaf blocks, the runs of text between block-level tags.  Each
block is described by the tags, classes and ids above it and by its wording.  A
linear-chain conditional random field, trained on the labelled pages beside this
module, weighs these together with the label of the block before, and the
Viterbi path tells main text from menus, adverts, notices and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that do not break a run of text.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i iframe img input ins kbd label "
    "map mark math meter nobr noscript object option output picture progress q rp rt ruby s samp script select small span "
    "strike strong style sub sup svg template textarea time tt u var video wbr".split()
)
#: Tags that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never shown as text.
HIDDEN = frozenset("head title script style template noscript textarea svg iframe object button select datalist".split())
#: Tags that can stand in a head; any other ends it, as does text.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Tags that a following tag of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block: its text, the names above it, its share of linked text and its training label."""

    text: str
    above: tuple[str, ...]
    linked: float
    main: bool


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []  # tag, names, labelled main
        self.hidden = 0
        self.links = 0
        self.text: list[str] = []
        self.link_size = 0

    def finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = tuple(dict.fromkeys(n for _, own, _ in self.open for n in own))
            main = any(flag for *_, flag in self.open)
            self.blocks.append(Block(text, names, min(self.link_size / len(text), 1.0), main))
        self.text, self.link_size = [], 0

    def end_head(self) -> None:
        """End a head whose end tag was left out."""
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        if tag == "body" and any(t == "head" for t, *_ in self.open):
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE and not self.hidden:
            self.finish()
        if tag in VOID:
            return
        if tag in SELF_CLOSING and any(t == tag for t, *_ in self.open[-3:]):
            self.handle_endtag(tag)
        values = dict(attrs)
        marks = _TOKEN.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
        self.open.append((tag, (tag, *("." + m for m in marks)), values.get("data-main") == "1"))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE and not self.hidden:
            self.finish()
        if not any(t == tag for t, *_ in self.open):
            return
        while self.open:
            last = self.open.pop()[0]
            self.hidden -= last in HIDDEN
            self.links -= last == "a"
            if last == tag:
                break
        if tag not in INLINE and not self.hidden:
            self.finish()

    def handle_data(self, data):
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.link_size += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """Blocks of a whole page in order; character references are decoded, white space is collapsed."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks


def block_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    last = block.text[-1]
    return [
        "any",
        *block.above,
        f"words {min(words.bit_length(), 6)}",
        f"linked {round(block.linked * 2)}",
        f"ends {'sentence' if last in '.!?:' else 'word' if last.isalnum() else 'mark'}",
        f"copyright {'©' in block.text}",
    ]


@dataclass
class BlockLabeller:
    """Weights of a two-label chain (0 other, 1 main): of each feature for main, and between labels."""

    index: dict[str, int]
    weights: np.ndarray
    between: np.ndarray

    def evidence(self, blocks: list[Block]) -> np.ndarray:
        ids = ([self.index[f] for f in block_features(b) if f in self.index] for b in blocks)
        return np.array([self.weights[i].sum() for i in ids])

    def label(self, blocks: list[Block]) -> list[bool]:
        """Most likely label sequence (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.between.tolist()
        other, main, back = 0.0, 0.0, []
        for i, e in enumerate(self.evidence(blocks).tolist()):
            if i:
                back.append((main + c > other + a, main + d > other + b))
                other, main = max(other + a, main + c), max(other + b, main + d)
            main += e
        at = main > other
        path = [at]
        for step in reversed(back):
            at = step[at]
            path.append(at)
        return path[::-1]


def train(pages: list[list[Block]], steps: int = 300, rate: float = 0.1, decay: float = 0.01) -> BlockLabeller:
    """Fit the chain to labelled pages by gradient steps on its log-likelihood."""
    features = [[block_features(b) for b in page] for page in pages]
    index = {f: i for i, f in enumerate(dict.fromkeys(f for page in features for fs in page for f in fs))}
    rows = [np.zeros((len(page), len(index))) for page in pages]
    for page, own in zip(features, rows):
        for i, fs in enumerate(page):
            own[i, [index[f] for f in fs]] = 1
    truth = [np.array([int(b.main) for b in page]) for page in pages]
    theta = np.zeros(len(index) + 4)
    moments = np.zeros((2, len(theta)))
    for step in range(1, steps + 1):
        gradient = -decay * theta
        between = theta[-4:].reshape(2, 2)
        for x, y in zip(rows, truth):
            unary = np.stack([np.zeros(len(x)), x @ theta[:-4]], axis=1)
            forward, backward = unary.copy(), np.zeros_like(unary)
            for i in range(1, len(x)):
                forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + between, axis=0)
                backward[-1 - i] = np.logaddexp.reduce(between + (unary + backward)[-i], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            main = np.exp(forward[:, 1] + backward[:, 1] - total)
            gradient[:-4] += x.T @ (y - main)
            pairs = np.exp(
                forward[:-1, :, None] + between + (unary + backward)[1:, None, :] - total
            ).sum(axis=0)
            seen = np.bincount(y[:-1] * 2 + y[1:], minlength=4)
            gradient[-4:] += seen - pairs.ravel()
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        theta += rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller(index, theta[:-4], theta[-4:].reshape(2, 2))


def labelled_pages() -> list[list[Block]]:
    """The training pages that come with the library."""
    source = resources.files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return [leaf_blocks(page) for page in re.findall(r"<page>(.*?)</page>", source, re.S)]


def main_text(html: str | None, labeller: BlockLabeller) -> str:
    """Main blocks of a page joined by line breaks; empty if there are none."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, labeller.label(blocks)) if keep)


def extracted(pages: DataFrame, labeller: BlockLabeller | None = None, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page (empty for a null or empty page)."""
    labeller = labeller or train(labelled_pages())

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, labeller) for h in batch], dtype=object)

    return pages.withColumn("text", texts(F.col(html)))
