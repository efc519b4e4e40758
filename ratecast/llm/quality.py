"""Text quality as a generalised additive model with pairwise interactions.

Each text becomes a dozen numbers: its length, the shares of kinds of characters, the
lengths and variety of its words and lines. The model keeps one lookup table per number,
and a two-way table for each of the pairs that matter most. The tables are learned by
boosting: shallow trees on one number at a time, in turn, each of which lifts or lowers
whole stretches of a table; then trees on one pair at a time. A score is a sum of table
entries, so scoring adds up columns, and each table can be read as a curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_length", "upper", "digit", "symbol", "punctuation", "space", "newline", "beyond_ascii",
    "word_length", "word_variety", "repeated_next", "line_variety", "most_common_byte", "end_marks",
)
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAVES = 120, 0.15, 3
#: Labelled documents that the tables are fitted on, at most.
SAMPLE = 12_000

_KIND = np.zeros(256, np.intp)  # lower case and the rest: 0
_KIND[65:91], _KIND[48:58] = 1, 2
_KIND[[ord(c) for c in "#$%&*+/<=>@\\^_`{|}~[]"]] = 3
_KIND[[ord(c) for c in "!\"'(),-.:;?"]] = 4
_KIND[[9, 13, 32]], _KIND[10], _KIND[128:] = 5, 6, 7


def features(text: str | None) -> np.ndarray:
    """The numbers of one text; all zero for a null or empty one."""
    data = (text or "").encode("utf-8", "replace")
    found = np.zeros(len(FEATURES))
    if not data:
        return found
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    found[0] = np.log1p(len(data))
    found[1:8] = np.bincount(_KIND, counts, 8)[1:] / len(data)
    words = data.split()
    if words:
        found[8] = (len(data) - found[5] * len(data)) / len(words)
        found[9] = len(set(words)) / len(words)
        found[10] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    lines = data.split(b"\n")
    found[11] = len(set(lines)) / len(lines)
    found[12] = counts[97:123].max() / len(data)
    found[13] = (counts[33] + counts[46] + counts[63]) / max(1, len(words))
    return found


def _stretches(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The steps of a tree with few leaves over one table: its best cuts, one after another."""
    cuts, step = [0, len(slope)], np.zeros(len(slope))
    g, h = np.r_[0, np.cumsum(slope)], np.r_[0, np.cumsum(weight)]
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    for _ in range(LEAVES - 1):
        options = [
            (gain(a, inner) + gain(inner, b) - gain(a, b), inner)
            for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1
            for inner in [np.arange(a + 1, b)]
        ]
        best, cut = max((float(v.max()), int(c[v.argmax()])) for v, c in options)
        if best <= 1e-9:
            break
        cuts = sorted([*cuts, cut])
    for a, b in zip(cuts, cuts[1:], strict=False):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return step


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts a two-way table once in each direction."""
    g = np.pad(slope.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    parts = lambda t: np.stack([t, t[:, -1:] - t, t[-1:, :] - t, t[-1, -1] - t[:, -1:] - t[-1:, :] + t])[:, 1:-1, 1:-1]
    values = parts(g) / (parts(h) + 1)
    gain = (values * parts(g)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = values[:, i, j]
    step = np.where(np.arange(len(slope))[:, None] <= i, np.where(np.arange(slope.shape[1]) <= j, a, b), np.where(np.arange(slope.shape[1]) <= j, c, d))
    return float(gain.max()), step


class AdditiveModel:
    """Lookup tables by number and by pair of numbers, and the bins that index them."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        bins = self._bins(x)
        size = x.shape[1]
        self.tables = np.zeros((size, BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, PAIR_BINS, PAIR_BINS))
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)

        def left() -> tuple[np.ndarray, np.ndarray]:
            odds = 1 / (1 + np.exp(-score))
            return y - odds, odds * (1 - odds)

        for _ in range(ROUNDS):
            for i in range(size):
                slope, weight = left()
                step = RATE * _stretches(np.bincount(bins[:, i], slope, BINS), np.bincount(bins[:, i], weight, BINS))
                self.tables[i] += step
                score += step[bins[:, i]]

        coarse = bins * PAIR_BINS // BINS
        cell = lambda i, j: coarse[:, i] * PAIR_BINS + coarse[:, j]
        grid = lambda i, j, v: np.bincount(cell(i, j), v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
        slope, weight = left()
        gains = sorted(((_quadrants(grid(i, j, slope), grid(i, j, weight))[0], i, j) for i in range(size) for j in range(i)), reverse=True)
        self.pairs = [(i, j) for _, i, j in gains[:PAIRS]]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS, PAIR_BINS))
        for _ in range(ROUNDS // 2):
            for k, (i, j) in enumerate(self.pairs):
                slope, weight = left()
                step = RATE * _quadrants(grid(i, j, slope), grid(i, j, weight))[1]
                self.pair_tables[k] += step
                score += step.ravel()[cell(i, j)]

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T, strict=True)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Odds of good quality for each row of features."""
        bins = self._bins(x)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for table, (i, j) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch.doc_id, "quality": batch.quality, "x": [features(t) for t in batch.text]})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel | None:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``sample`` labelled documents are used, chosen by a hash of their id; only their
    numbers are fetched. Null labels don't count. Without any label there is no model.
    """
    chosen = (
        labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInPandas(_featured, f"doc_id {kind}, quality double, x array<double>")
        .toPandas().sort_values("doc_id", kind="stable")
    )
    return AdditiveModel(np.stack(rows.x.to_list()), rows.quality.to_numpy(float)) if len(rows) else None


def score(docs: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs``: how likely the whole text is of good quality.

    Null and empty texts get the score of a text without content; without a model every
    score is one half. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                odds = model.score(np.stack([features(t) for t in batch.text])) if model else 0.5
                yield pd.DataFrame({"doc_id": batch.doc_id, "score": odds})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double")
