"""Language identification with a byte convolutional network.

Texts are lower-cased, written as UTF-8 and cut into windows of fixed length that
cover them whole. Filters two, three and four bytes wide slide over each window, their
maxima are pooled, and a softmax layer gives the odds of each language; a document gets
the average of its windows, weighted by length. The network is trained with numpy on a
bounded sample of labelled texts.

As the input of a filter is one byte out of a small alphabet, its weights are kept as a
table with one row per pair of neighbouring bytes, and sliding it is a table lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
FILTERS = 16
WIDTHS = (2, 3, 4)
#: Labelled documents that the network is fitted on. Their whole texts are cut into pieces of
#: so many characters, of which at most so many are fetched.
SAMPLE, PIECE, PIECES = 6000, 1200, 15_000
STEPS, BATCH = 500, 64
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


def has_letter(text: str | None) -> bool:
    """True for a text with a letter; signs for numbers, such as ½ or ², are none."""
    return any(c.isalpha() for word in _WORD.finditer(text or "") for c in word[0])


def _alphabet() -> np.ndarray:
    """Symbol of each byte: 0 for padding and white space, 1 for other ASCII, then letters and UTF-8 bytes."""
    symbol = np.ones(256, np.int32)
    symbol[[0, 9, 10, 11, 12, 13, 32]] = 0
    symbol[97:123] = np.arange(2, 28)
    symbol[128:192] = np.arange(28, 92)
    symbol[192:256] = 95
    symbol[194:197] = (92, 93, 94)  # leading bytes of most Latin letters with accents
    return symbol


SYMBOL = _alphabet()
SYMBOLS = 96


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols by window, the text each window is of, and how much of it is filled."""
    data = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    count = np.array([-(-len(d) // WINDOW) for d in data])
    block = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, count, strict=True))
    length = np.array([len(d) for d in data])
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    filled = np.minimum(WINDOW, length[owner] - place * WINDOW)
    return SYMBOL[np.frombuffer(block, np.uint8)].reshape(-1, WINDOW), owner, filled


class ByteNetwork:
    """Filters of several widths, max pooling, and a softmax layer over languages."""

    def __init__(self, languages: list[str], seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.out_bias = np.zeros(len(languages), np.float32)

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What a pair of symbols adds to every filter that starts at it, and two places before it."""
        two, three, four = self.filters
        pair = lambda f, i: (f[i][:, None] + f[i + 1][None, :]).reshape(-1, FILTERS)
        third = np.repeat(three[2], SYMBOLS, axis=0)
        return np.hstack([pair(two, 0), pair(three, 0), pair(four, 0)]), np.hstack([third, pair(four, 2)])

    def _slide(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        pairs = x[:, :-1] * SYMBOLS + x[:, 1:]
        value = tables[0][pairs[:, :-2]]
        value[:, :, FILTERS:] += tables[1][pairs[:, 2:]]
        return value

    def _odds(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Odds of each language by window."""
        tables = self._tables()
        found = [self._odds(self._slide(x[i : i + 64], tables).max(axis=1)) for i in range(0, len(x), 64)]
        return np.concatenate(found) if found else np.empty((0, len(self.languages)), np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 5) -> None:
        """Adam on the cross-entropy; through the pooling only each filter's best place learns."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.bias, self.out, self.out_bias]
        mean = [np.zeros_like(w) for w in weights]
        square = [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(x), BATCH)
            batch = x[chosen]
            value = self._slide(batch, self._tables())
            best = value.argmax(axis=1)
            pooled = np.take_along_axis(value, best[:, None, :], axis=1)[:, 0]
            hidden = np.maximum(pooled + self.bias, 0)
            error = self._odds(pooled)
            error[np.arange(BATCH), y[chosen]] -= 1
            error /= BATCH
            back = (error @ self.out.T) * (hidden > 0)
            slopes = [np.zeros_like(f) for f in self.filters]
            rows = np.arange(BATCH)[:, None]
            for k, slope in enumerate(slopes):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(WIDTHS[k]):
                    np.add.at(slope[i], (batch[rows, best[:, part] + i], np.arange(FILTERS)[None, :]), back[:, part])
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            rate = 0.02 * (1 - 0.9 * step / STEPS)
            for w, m, s, g in zip(weights, mean, square, slopes, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)


def train(labelled: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Fit a network on ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``sample`` rows, chosen by a hash of their id, take part with their whole texts. If
    these have more than PIECES pieces, a hash of id and place decides which are used. Rows
    without text or language don't count; without any other row there is no network.
    """
    known = labelled.where("lang is not null")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        known.where("text <> ''")
        .join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
        .select("doc_id", "lang", "text", F.explode(F.expr(f"sequence(1, length(text), {PIECE})")).alias("at"))
        .select("doc_id", "lang", F.substring("text", F.col("at"), F.lit(PIECE)).alias("text"), F.xxhash64("doc_id", "at").alias("order"))
        .orderBy("order", "doc_id", "text")
        .limit(PIECES)
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    rows = rows[[has_letter(text) for text in rows.text]]
    if rows.empty:
        return None
    languages = sorted(rows.lang.unique())
    network = ByteNetwork(languages)
    x, owner, _ = windows(rows.text.tolist())
    network.fit(x, np.searchsorted(languages, rows.lang.to_numpy(str))[owner])
    return network


def classify(texts: list[str | None], network: ByteNetwork | None) -> tuple[list[str], np.ndarray]:
    """Language and its odds for each text."""
    if network is None:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    x, owner, filled = windows(texts)
    odds = network.odds(x) * filled[:, None]
    total = np.stack([np.bincount(owner, odds[:, i], len(texts)) for i in range(len(network.languages))], axis=1)
    share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    found = [
        network.languages[i] if has_letter(text) else UNDETERMINED
        for text, i in zip(texts, share.argmax(axis=1), strict=True)
    ]
    return found, np.where(np.array(found) == UNDETERMINED, 0.0, share.max(axis=1))


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1), from the whole text.

    ``lang_pred`` is a language the network was trained on, or ``und`` with score 0 for a
    text that is null or has no letter, and for all texts without a network. Of ``docs``
    only ``doc_id`` and ``text`` are read; one row is returned per row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                found, score = classify(part.text.tolist(), network)
                yield pd.DataFrame({"doc_id": part.doc_id, "lang_pred": found, "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least: float = 0.0) -> DataFrame:
    """The rows of ``docs``, with all columns, whose language is found with a score of ``least`` or more.

    Without a network nothing speaks against a text that has a letter, so all of those stay.
    """
    if network is None:
        return docs.where(F.pandas_udf(lambda text: text.map(has_letter).astype(bool), "boolean")("text"))

    @F.pandas_udf("boolean")
    def accepted(text: pd.Series) -> pd.Series:
        parts = [classify(text.iloc[i : i + 200].tolist(), network) for i in range(0, len(text), 200)]
        return pd.Series([f != UNDETERMINED and s >= least for found, score in parts for f, s in zip(found, score, strict=True)], dtype=bool)

    return docs.where(accepted("text"))
