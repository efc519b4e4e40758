"""Stretches of a text that repeat with a period, such as a phrase said over and over.

A run of period q is a longest stretch in which words q apart are equal. A suffix
automaton of the words holds, on the path from a prefix's state to the root, all suffixes
of that prefix. Appending a word colours its path with the word's position, by the access
operation of a link-cut tree. The path's former colours tell where its suffixes ended
last: a suffix of length m that ended q words before, with q <= m, is a square, and the
run that it belongs to starts where the earlier suffix does. So each word costs a
logarithmic number of steps on average, however often the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least words of a run, and least number of periods in it.
LENGTH, PERIODS = 24, 3
#: Any so many words within a run stand in it a second time (true for runs of LENGTH words and PERIODS periods).
WINDOW = 8
#: Documents whose words are compared at once.
DOCS = 500

_ODD = np.random.default_rng(12).integers(1 << 62, 1 << 63, WINDOW + 1, dtype=np.uint64) | np.uint64(1)


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if length[to] > length[at] + 1:
                copy = len(link)
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
        prefixes.append(new)
    return link, length, prefixes


class LastEnds:
    """The suffix tree as a link-cut tree whose preferred paths share the position where they ended last.

    Each preferred path is a splay tree ordered by depth; its root carries the position.
    """

    def __init__(self, link: list[int]):
        self.up = list(link)
        self.left = [-1] * len(link)
        self.right = [-1] * len(link)
        self.end = [-1] * len(link)

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            self.end[x] = self.end[g if inner else p]
            for y in ((p, x) if (left[p] == x) == (left[g] == p) else (x, x)) if inner else (x,):
                z = up[y]
                above = up[z]
                if left[z] == y:
                    child = left[z] = right[y]
                    right[y] = z
                else:
                    child = right[z] = left[y]
                    left[y] = z
                if child >= 0:
                    up[child] = z
                up[z], up[y] = y, above
                if above >= 0:
                    if left[above] == z:
                        left[above] = y
                    elif right[above] == z:
                        right[above] = y

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Give the path from ``state`` to the root the position ``end``.

        Returns the former position of each of its segments with the segment's deepest state.
        """
        found, below, at = [], -1, state
        while at >= 0:
            self._splay(at)
            if self.end[at] >= 0:
                found.append((self.end[at], at))
            if self.right[at] >= 0:
                self.end[self.right[at]] = self.end[at]
            self.right[at] = below
            below, at = at, self.up[at]
        self._splay(state)
        self.end[state] = end
        return found


def runs(words: list[int], least: int = LENGTH, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs with at least ``least`` words and ``periods`` periods, sorted."""
    link, length, prefixes = suffix_automaton(words)
    tree, ends = LastEnds(link), {}
    for i, state in enumerate(prefixes):
        for end, deepest in tree.access(state, i):
            period, alike = i - end, length[deepest]
            if period + alike >= least and period + alike >= periods * period:
                ends[end - alike + 1, period] = i
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _repeating(numbers: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches in which every word lies in a window that its document holds twice; runs lie inside them."""
    n = len(numbers) - WINDOW + 1
    if n < 2:
        return
    key = (owner[:n].astype(np.uint64) + np.uint64(1)) * _ODD[WINDOW]
    for i in range(WINDOW):
        word = numbers[i : i + n].astype(np.uint64) + np.uint64(1)
        key += (word ^ (word * _ODD[i] >> np.uint64(29))) * _ODD[i]
    inside = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    edges = np.zeros(len(numbers) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    stretch = np.where(np.cumsum(edges[:-1]) > 0, owner, -1)
    turns = np.r_[0, np.flatnonzero(np.diff(stretch)) + 1, len(stretch)]
    for start, end in zip(turns[:-1], turns[1:], strict=True):
        if stretch[start] >= 0 and end - start >= LENGTH:
            yield int(start), int(end)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for first in range(0, batch.num_rows, DOCS):
            part = batch.slice(first, DOCS)
            texts = [(text.as_py() or "").encode().split() for text in part.column(1)]
            known: dict[bytes, int] = {}
            numbers = np.array([known.setdefault(word, len(known)) for words in texts for word in words], np.int64)
            sizes = [len(words) for words in texts]
            begins = np.cumsum([0, *sizes])
            owner = np.repeat(np.arange(len(texts)), sizes)
            found: list[list[dict]] = [[] for _ in texts]
            for start, end in _repeating(numbers, owner):
                doc = int(owner[start])
                offset = start - int(begins[doc])
                for at, length, period in runs(numbers[start:end].tolist()):
                    found[doc].append({"start": offset + at, "length": length, "period": period})
            for doc, repeated in enumerate(found):
                if repeated:
                    kept = np.ones(sizes[doc], bool)
                    for run in repeated:
                        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    texts[doc] = [texts[doc][i] for i in np.flatnonzero(kept)]
            collapsed = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, run_type), collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its periodic runs and its text without them.

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists the stretches of
    at least LENGTH words and PERIODS smallest periods that no neighbouring word extends, by
    start, then period. ``collapsed`` keeps the first period of each run and all other words,
    joined by one space. A null or empty text has no runs and an empty ``collapsed``. Texts are
    read whole; repeated rows are all returned; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _described, f"doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )
