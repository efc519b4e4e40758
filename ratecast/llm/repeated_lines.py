"""Removes passages that repeat across a corpus, by windows of lines and sentences.

Lines are cut into sentences. From each sentence on, and back from the end of each, the
shortest run of more than fifty words is a window; so are three consecutive lines of fewer
words, and a whole text that has neither. Of a window that occurs more than once, the first
occurrence stays (smallest ``doc_id``, then place); later ones are removed. Windows overlap,
so a longer passage goes as a whole: a sentence goes if any removed window covers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES, WORDS = 3, 50
#: Texts whose windows are built at once.
CHUNK = 500

_SENTENCE_END = re.compile(r"[.!?。！？][\"'”’)]*(?: +|(?<=[。！？]))(?=[^\n])")
#: Odd numbers, so that they have inverses modulo 2^64: one for each hash of a window.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _sentences(line: str) -> list[str]:
    """The sentences of ``line`` with the spaces after them; a line without text is one."""
    ends = [m.end() for m in _SENTENCE_END.finditer(line)]
    return [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)], strict=True) if b > a] if ends else [line]


def _places(count: np.ndarray, line_at: np.ndarray, first_line: np.ndarray) -> np.ndarray:
    """First sentence and end of each window, by the words of each sentence and where lines and texts begin."""
    total = np.concatenate([[0], np.cumsum(count)])
    text_at = line_at[first_line]
    text_of = np.repeat(np.arange(len(text_at) - 1), np.diff(text_at))
    filled = np.flatnonzero(count)
    ends = np.searchsorted(total, total[filled] + WORDS, side="right")
    starts = np.searchsorted(total, total[filled + 1] - WORDS) - 1
    runs = np.concatenate([np.stack([filled, ends], axis=1)[ends <= len(count)], np.stack([starts, filled + 1], axis=1)[starts >= 0]])
    runs = runs[text_of[runs[:, 0]] == text_of[runs[:, 1] - 1]]

    lines = np.stack([line_at[:-LINES], line_at[LINES:]], axis=1)
    lines = lines[text_of[lines[:, 0]] == text_of[lines[:, 1] - 1]]
    lines = lines[total[lines[:, 1]] - total[lines[:, 0]] <= WORDS]
    whole = np.stack([text_at[:-1], text_at[1:]], axis=1)
    words = total[whole[:, 1]] - total[whole[:, 0]]
    whole = whole[(np.diff(first_line) < LINES) & (words > 0) & (words <= WORDS)]
    found = np.concatenate([runs, lines, whole])
    found = np.unique((found[:, 0] << 32) | found[:, 1])
    return np.stack([found >> 32, found & 0xFFFFFFFF], axis=1)


def _windows_of(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The text of each window, its first sentence and end there, and two hashes of its words."""
    count, digests, line_at, first_line = [], [], [], []
    for text in texts:
        first_line.append(len(line_at))
        for line in text.split("\n"):
            line_at.append(len(count))
            for sentence in _sentences(line):
                words = sentence.split()
                count.append(len(words))
                digests.append(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")))
    first_line.append(len(line_at))
    line_at.append(len(count))
    count, line_at, first_line = (np.array(x, np.int64) for x in (count, line_at, first_line))
    places = _places(count, line_at, first_line)
    at, end = places.T

    # A window's hash is a polynomial of those of its sentences, from sums over all before.
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) * (count > 0).astype(np.uint64)[:, None]
    power = np.concatenate([[0], np.cumsum(count > 0)])
    hashes = []
    for half, base in zip(halves.T, _BASES, strict=True):
        up, down = (np.cumprod(np.array([1] + [b] * int(power[-1]), np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(half * up[power[:-1]])])
        hashes.append((sums[end] - sums[at]) * down[power[at]])
    text_at = line_at[first_line]
    owner = np.searchsorted(text_at, at, side="right") - 1
    return owner, at - text_at[owner], end - text_at[owner], hashes[0].view(np.int64), (hashes[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, span, a, b)``: the place of each window and two hashes of its text.

    ``span`` holds the window's first sentence in its upper half and its end in the lower one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                owner, at, end, a, b = _windows_of(part.column(1).to_pylist())
                columns = [pa.array((at << 32) | end), pa.array(a), pa.array(b)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), *columns], ["doc_id", "span", "a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("text <> ''").mapInArrow(run, f"doc_id {kind}, span bigint, a bigint, b int")


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the sentences from ``starts`` to ``ends``, and without lines that this empties."""

    def cut(text: str, starts, ends) -> str:
        covered = {i for a, b in zip(starts, ends, strict=True) for i in range(a, b)}
        kept, at = [], 0
        for line in text.split("\n"):
            sentences = _sentences(line)
            rest = [s for i, s in enumerate(sentences, at) if i not in covered]
            at += len(sentences)
            if len(rest) == len(sentences):
                kept.append(line)
            elif rest:
                kept.append("".join(rest).rstrip(" "))
        return "\n".join(kept)

    return pd.Series([t if a is None else cut(t, a, b) for t, a, b in zip(text, starts, ends, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_windows_removed)`` for each row of ``docs``.

    White space doesn't matter when windows are compared. Empty and null texts stay as they
    are, and so does a repeated passage of up to fifty words that is neither three lines
    nor a whole text. ``doc_id`` must be unique: rows that repeat an id count as one
    document. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    windows = _windows(docs)
    place = F.struct("doc_id", "span")
    start = lambda span: F.shiftright(span, 32).cast("int")
    end = lambda span: F.col(span).bitwiseAND((1 << 32) - 1).cast("int")
    repeated = (
        windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    )
    later = (
        windows.join(repeated, ["a", "b"])
        .where(place > F.col("first"))
        # What the first occurrence covers stays, also where a later one overlaps it.
        .withColumn("kept", F.when(F.col("doc_id") == F.col("first.doc_id"), end("first.span")).otherwise(0))
        .select("doc_id", F.greatest(start("span"), "kept").alias("at"), end("span").alias("end"))
        .where("at < end")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "end")).alias("removed"))
    )
    found = docs.join(later, "doc_id", "left")
    return found.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(_without("text", "removed.at", "removed.end")).alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_windows_removed"),
    )
