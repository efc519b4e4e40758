"""Benchmark decontamination: test items found inside documents of any length.

An item counts as leaked into a document when at least ``percent`` of its distinct word
shingles occur in it. A long document hides a short item from a MinHash of the whole
text, so items are partitioned by size, and for each size class a document is read
through a sliding window that is no longer than the items. The smallest hash of an item
copied word for word is then the smallest of some window for every hash function; for an
item of which only four fifths are left it is so for most functions, and all ten miss it
in about one case in 100,000. Every candidate is verified on all shingles of the document.

Window lengths are powers of two, each got from the one before, so their cost does not
grow with the window. The items travel to the tasks in parts of bounded size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WORDS, PERCENT = 5, 80
FUNCTIONS = 10
#: Shingles of documents searched at once.
CHUNK = 60_000
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 200_000

_APART = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_ODD = np.random.default_rng(77).integers(1 << 62, 1 << 63, 32, dtype=np.uint64) | np.uint64(1)


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_APART).split()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the word shingles of ``text`` in their order.

    Case and ASCII punctuation don't matter. A text with fewer words than a shingle has
    one, the whole sequence; a text without words has none.
    """
    found = _words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(words, len(found))
    total = np.full(len(found) - span + 1, span, np.uint64)
    for i in range(span):
        total += hashes[i : i + len(total)] * _ODD[i]
    return (total ^ (total >> np.uint64(29))) * _ODD[16]


def _hashed(x: np.ndarray, function: int) -> np.ndarray:
    """One of the independent hash functions, 32 bits wide."""
    return ((x * _ODD[function]) >> np.uint64(32)).astype(np.uint32)


class Items:
    """Test items by size class, with the MinHash values that their windows must show."""

    def __init__(self, ids: list, texts: list[str | None], words: int) -> None:
        # An item with fewer words than a shingle is one of its own length, among items like it.
        length = [len(_words(text)) for text in texts]
        self.shorter = []
        for n in sorted({n for n in length if 0 < n < words}):
            same = [i for i, own in enumerate(length) if own == n]
            self.shorter.append(Items([ids[i] for i in same], [texts[i] for i in same], n))
        ids, texts = ([x for x, n in zip(values, length, strict=True) if n >= words] for values in (ids, texts))
        kept = [(i, np.unique(shingles(t, words))) for i, t in zip(ids, texts, strict=True)]
        kept = sorted((x for x in kept if len(x[1])), key=lambda x: len(x[1]))
        self.words = words
        self.ids = [i for i, _ in kept]
        self.sets = [s for _, s in kept]
        power = np.array([len(s).bit_length() - 1 for s in self.sets], int)
        #: For each class, the power of two of its window, and per function the items by least hash.
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for k in np.unique(power).tolist():
            items = np.flatnonzero(power == k)
            self.classes[k] = []
            for function in range(FUNCTIONS):
                least = np.array([_hashed(self.sets[i], function).min() for i in items], np.uint32)
                order = np.argsort(least, kind="stable")
                self.classes[k].append((least[order], items[order]))

    def _candidates(self, documents: list[np.ndarray]) -> np.ndarray:
        """Distinct rows ``(document, item)`` that share a window's least hash."""
        reach = max(1, (1 << max(self.classes)) - 1)  # apart by so much, no window sees two documents
        gap = np.zeros(reach, np.uint64)
        line = np.concatenate([x for d in documents for x in (gap, d)] + [gap])
        length = np.array([len(d) + reach for d in documents])
        ends = np.cumsum(length)
        empty = np.ones(len(line), bool)
        for end, d in zip(ends.tolist(), documents, strict=True):
            empty[end - len(d) : end] = False
        found = []
        for function in range(FUNCTIONS):
            least = _hashed(line, function)
            least[empty] = np.iinfo(np.uint32).max
            for k in range(max(self.classes) + 1):
                if k:
                    half = 1 << (k - 1)
                    least = np.minimum(least[:-half], least[half:])
                if k not in self.classes:
                    continue
                values, items = self.classes[k][function]
                new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                value = least[new]
                first = np.searchsorted(values, value)
                hit = values[np.minimum(first, len(values) - 1)] == value
                first, value, new = first[hit], value[hit], new[hit]
                same = np.searchsorted(values, value, side="right") - first
                item = items[np.repeat(first - (np.cumsum(same) - same), same) + np.arange(same.sum())]
                found.append(np.stack([np.repeat(np.searchsorted(ends, new, side="right"), same), item], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[pairs[:, 0] < len(documents)]

    def inside(self, texts: list[str | None], percent: int) -> Iterator[tuple[int, object, float]]:
        """Text, id of the leaked item and the share of the item's shingles found in that text."""
        for items in self.shorter:
            yield from items.inside(texts, percent)
        if not self.classes:
            return
        held: list[np.ndarray] = []
        first = size = 0
        for at, text in enumerate(texts):
            held.append(shingles(text, self.words))
            size += len(held[-1])
            if size > CHUNK or len(held) == 100 or at + 1 == len(texts):
                yield from ((first + d, self.ids[i], share) for d, i, share in self._leaked(held, percent))
                first, held, size = at + 1, [], 0

    def _leaked(self, documents: list[np.ndarray], percent: int) -> Iterator[tuple[int, int, float]]:
        known, document = -1, np.empty(0, np.uint64)
        for d, i in self._candidates(documents).tolist():
            if d != known:
                known, document = d, np.unique(documents[d])
            item = self.sets[i]
            at = np.minimum(np.searchsorted(document, item), len(document) - 1)
            shared = int((document[at] == item).sum()) if len(document) else 0
            if 100 * shared >= percent * len(item):
                yield d, i, shared / len(item)


def _passes(benchmark: DataFrame) -> Iterator[list]:
    """The distinct items with text, in parts that fit into a task."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = -(-items.count() // ITEMS_PER_PASS)
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()


def leaks(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Pairs ``(doc_id, item_id, containment)`` of documents and the items leaked into them.

    Null and empty texts on either side match nothing. Rows of ``docs`` that repeat give
    their pairs again; repeated items count once. An item with fewer words than a shingle is
    found wherever all its words follow each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = spark.createDataFrame([], schema)
    for rows in _passes(benchmark):
        items = spark.sparkContext.broadcast(Items([r.item_id for r in rows], [r.text for r in rows], words))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = list(items.value.inside(batch.column(1).to_pylist(), percent))
                at, item, share = zip(*pairs, strict=True) if pairs else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at, pa.int64())),
                        pa.array(item, item_type),
                        pa.array(share, pa.float64()),
                    ],
                    ["doc_id", "item_id", "containment"],
                )

        found = found.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, with all columns, into which no item leaked."""
    leaked = leaks(docs, benchmark, words, percent).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
