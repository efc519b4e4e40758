"""Main text of web pages, by boosted trees over the blocks of each page.

Every block is described by numbers: how much text its subtree holds and how densely, how
much of it is links, where it stands among its siblings, how deep it lies, its tag and the
words of its class and id, and those of its ancestors. Gradient-boosted trees turn them
into odds that the block belongs to the article. The blocks are then decided together:
on each path from the page down, the article may begin once and end once, so that no block
is taken out of a rejected one or rejected twice, and the likeliest such choice wins.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ratecast.llm.dom import Block, describe, parse
from ratecast.llm.page_layouts import MAIN, OTHER, page

#: Pages that are made up for training, attribute words that are told apart, and the trees' shape.
PAGES, NAMES = 600, 90
TREES, DEPTH, RATE, BINS = 40, 4, 0.5, 24
#: What it takes, in log-odds, to let the article begin at a block, and end inside one that belongs to it.
ENTER, EXIT = 1.0, 3.0


class BoostedTrees:
    """Trees of fixed depth on binned columns, fitted to the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        self.edges = [np.unique(c if len(np.unique(v)) > 2 else [0.5]).astype(np.float32) for c, v in zip(cuts, x.T, strict=True)]
        bins = self._bins(x)
        size, width = bins.shape
        flat = bins + np.arange(width) * BINS
        score = np.zeros(size)
        self.trees = []
        for _ in range(TREES):
            odds = 1 / (1 + np.exp(-score))
            slope, weight = y - odds, odds * (1 - odds)
            node = np.zeros(size, np.intp)
            column, cut = [], []
            for level in range(DEPTH):
                nodes = 1 << level
                cell = (node[:, None] * (width * BINS) + flat).ravel()
                g, h = (np.bincount(cell, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2) for v in (slope, weight))
                whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1)
                best = gain.reshape(nodes, -1).argmax(axis=1)
                column.append(best // BINS)
                cut.append(best % BINS)
                node = 2 * node + (bins[np.arange(size), column[-1][node]] > cut[-1][node])
            leaf = RATE * np.bincount(node, slope, 1 << DEPTH) / (np.bincount(node, weight, 1 << DEPTH) + 1)
            self.trees.append((column, cut, leaf))
            score += leaf[node]

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v) for e, v in zip(self.edges, x.T, strict=True)], axis=1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins, rows, total = self._bins(x), np.arange(len(x)), np.zeros(len(x))
        for column, cut, leaf in self.trees:
            node = np.zeros(len(x), np.intp)
            for c, t in zip(column, cut, strict=True):
                node = 2 * node + (bins[rows, c[node]] > t[node])
            total += leaf[node]
        return total


def _marked(blocks: list[Block]) -> np.ndarray:
    """Whether each block is marked as main text, by itself or from above; takes the marks away."""
    found = np.zeros(len(blocks))
    for i, block in enumerate(blocks):
        found[i] = 1 if MAIN in block.names else 0 if OTHER in block.names or not i else found[block.parent]
        block.names -= {MAIN, OTHER}
    return found


class Extractor:
    """Boosted trees trained on made-up pages, and the attribute words they know."""

    def __init__(self, pages: int = PAGES, seed: int = 3) -> None:
        rng = random.Random(seed)
        trees = [parse(page(rng)) for _ in range(pages)]
        main = np.concatenate([_marked(blocks) for blocks in trees])
        common = Counter(name for blocks in trees for block in blocks for name in block.names).most_common(NAMES)
        self.names = {name: i for i, (name, _) in enumerate(sorted(common))}
        self.model = BoostedTrees(np.concatenate([describe(blocks, self.names) for blocks in trees]), main)

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page."""
        trees = [parse(html) for html in pages]
        odds = self.model.log_odds(np.concatenate([describe(blocks, self.names) for blocks in trees]))
        ends = np.cumsum([len(blocks) for blocks in trees])
        return [joined(blocks, decide(blocks, odds[end - len(blocks) : end])) for blocks, end in zip(trees, ends.tolist(), strict=True)]


def decide(blocks: list[Block], odds: np.ndarray) -> np.ndarray:
    """Which blocks are main text: the likeliest choice with one way in and one way out on each path.

    A block stands outside the article, in it, or in a part that is cut out of it; the
    blocks inside it stand at the same or a later of these points.
    """
    value = np.clip(odds, -6, 6).tolist()
    inside = [[0.0, v, 0.0] for v in value]  # best sum for the block and all below it, by its own state
    choice = [[0, 1, 2]] * len(blocks)
    for i in range(len(blocks) - 1, -1, -1):
        outside, within, cut = inside[i]
        choice[i] = [int(within - ENTER > outside), 1 if within >= cut - EXIT else 2, 2]
        if i:
            above = inside[blocks[i].parent]
            above[0] += max(outside, within - ENTER)
            above[1] += max(within, cut - EXIT)
    state = [0] * len(blocks)
    for i, block in enumerate(blocks):
        state[i] = choice[i][state[block.parent] if i else 0]
    return np.array(state) == 1


def joined(blocks: list[Block], main: np.ndarray) -> str:
    """Text of the chosen blocks in page order, each run of white space as one space."""
    pieces = sorted(piece for block, taken in zip(blocks, main, strict=True) if taken for piece in block.pieces)
    return " ".join(" ".join(text for _, text in pieces).split())


@lru_cache(maxsize=1)
def extractor() -> Extractor:
    """The trained extractor, fitted once per process."""
    return Extractor()


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages``: the main text of the whole ``html``.

    Character references are decoded. The text is empty, never null, where ``html`` is null
    or holds no article. Other columns are ignored.
    """
    trained = pages.sparkSession.sparkContext.broadcast(extractor())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                yield pd.DataFrame({"page_id": part.page_id, "url": part.url, "text": trained.value.texts(part.html.tolist())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {kind}, url string, text string")
