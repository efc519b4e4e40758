"""Exact Jaccard similarity join of documents on word n-grams.

Two documents link when ``100 * shared >= percent * all`` holds for their sets of
word shingles. Sets whose sizes allow a link differ in at most ``d`` shingles, a
number that follows from the sizes alone. For each band of sizes the universe of
shingles is hashed into segments:

* small sets: ``(d + 2) // 2`` segments. Some segment then differs in one shingle at
  most, so each segment is indexed whole and with each one of its shingles left out;
* larger sets: a few more than ``d + 1`` segments, so some are equal, and those with
  shingles are indexed whole. Segments that are empty in both sets say nothing. Only a
  set with more empty segments than there are spare ones can lack another equal one;
  it leaves out single shingles as well, in as many segments as make up for that.

Every two linked sets therefore share an index entry. Documents that share one form
clusters. Unlike texts with a common passage meet there too, the more the larger the
corpus, so short sketches part a cluster first: two sketches never differ in more bits
than their sets do in shingles. Every pair inside what is left of a cluster is then
verified on the full sets, block against block, so no result depends on the index or
the sketches having been selective. Equal sets are treated as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.components import components
from ratecast.llm.content_sort import one_per_text, one_spaced
from ratecast.llm.tables import materialise

#: Words of a shingle and least similarity in percent.
WORDS, PERCENT = 5, 80
#: Sets with at most this many segments are indexed with one-shingle deletions.
DELETION_SEGMENTS = 12
#: Documents verified against each other at once; larger clusters are cut into blocks.
BLOCK = 1024
#: Bits of a sketch, and sketches compared with each other at once.
BITS, SKETCHES = 2048, 2048
#: Shingles of a block pair that are counted at once, and rows of its matrix that are compared at once.
SHINGLES, COLUMNS, ROWS = 1 << 19, 1024, 128

_ODD = np.random.default_rng(2020).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[salt % 32]
    return (x ^ (x >> np.uint64(29))) * _ODD[32 + salt % 32]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    Only A-Z are lower-cased and only ASCII white space parts words. A text with fewer
    words than a shingle has one shingle, the whole sequence; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(words, len(found))
    rows = len(found) - span + 1
    total = np.full(rows, span, np.uint64)
    for i in range(span):
        total += hashes[i : i + rows] * _ODD[i]
    return np.unique(_mixed(total))


@lru_cache(maxsize=None)
def _bands(percent: int, upto: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last size of each band; the last is the largest that can link with the first."""
    first, last = [1], [100 // percent]
    while last[-1] < upto:
        first.append(last[-1] + 1)
        last.append(first[-1] * 100 // percent)
    return np.array(first), np.array(last)


def _spare(segments: int, smallest: int) -> int:
    """Twice the segments that stay empty on average in the smallest sets of a band."""
    return int(2 * segments * math.exp(-smallest / segments))


def _entries(hashes: np.ndarray, band: int, differences: int, smallest: int) -> np.ndarray:
    """Index entries of one set under the segments of ``band``, whose sets have ``smallest`` shingles or more."""
    value = _mixed(hashes, 1)
    if differences + 1 <= DELETION_SEGMENTS:
        segments = (differences + 2) // 2
        at = (hashes >> np.uint64(17)) % np.uint64(segments)
        whole = np.array([value[at == i].sum() for i in range(segments)], np.uint64)
        where = np.concatenate([np.arange(segments, dtype=np.uint64), at])
        content = np.concatenate([whole, whole[at.astype(np.intp)] - value])
    else:
        spare = _spare(differences + 1, smallest)
        segments = differences + 1 + spare
        at = (hashes >> np.uint64(17)) % np.uint64(segments)
        order = np.argsort(at, kind="stable")
        at, value = at[order], value[order]
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        held = np.diff(np.r_[starts, len(at)])
        where, content = at[starts], np.add.reduceat(value, starts)
        empty = segments - len(starts)
        if empty > spare:
            # Let u segments hold one shingle or none in both sets together. If no other one is
            # equal, at most u - 1 - spare differ in two shingles or more, so one of the first
            # 2u - spare differs in a single shingle. u is at most the count of slim segments.
            upto = 2 * (empty + int((held == 1).sum())) - spare
            left_out = (np.repeat(held, held) > 1) & (at < upto)
            where = np.concatenate([where, at[left_out]])
            content = np.concatenate([content, (np.repeat(content, held) - value)[left_out]])
            if upto > segments:  # too slim for any segment to decide: such sets all meet
                where, content = np.append(where, np.uint64(segments)), np.append(content, np.uint64(0))
    return _mixed(_mixed(content, 4) + where * _ODD[40] + _ODD[41 : 42] * np.uint64(band + 1), 2)


def index_entries(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Entries of a set in its own band of sizes and in the next smaller one it can link with."""
    size = len(hashes)
    first, last = _bands(percent, 1 << max(12, size.bit_length()))
    own = int(np.searchsorted(last, size))
    found = []
    for band in (own, own - 1):
        if band < 0 or last[band] * 100 < percent * size:
            continue
        differences = int(last[band]) * (100 - percent) // percent
        if differences:
            found.append(_entries(hashes, band, differences, int(first[band])))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _set_key(hashes: np.ndarray) -> int:
    return int((_mixed(hashes, 3).sum() + np.uint64(len(hashes))).astype(np.int64))


def sketch(hashes: np.ndarray) -> bytes:
    """For each of ``BITS`` groups of hashes, whether the set holds an odd number of them."""
    held = np.bincount(((hashes >> np.uint64(7)) % np.uint64(BITS)).astype(np.intp), minlength=BITS)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def _described(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sizes, keys, sketches, entries, ends = [], [], [], [np.empty(0, np.uint64)], [0]
            for text in part.column(1):
                hashes = shingles(text.as_py(), words)
                sizes.append(len(hashes))
                keys.append(_set_key(hashes) if len(hashes) else None)
                sketches.append(sketch(hashes) if len(hashes) else None)
                entries.append(index_entries(hashes, percent) if len(hashes) else entries[0])
                ends.append(ends[-1] + len(entries[-1]))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(entries).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "sketch", "entries"],
            )


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect all sets with a common entry; rows come sorted by entry.

    Each set is tied to the first one of its entry. An entry may go on in the next
    partition, so the first and the last row are tied to the entry's own number too.
    """
    entry = head = key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries, keys = (batch.column(i).to_numpy() for i in range(2))
        if entry is None:
            yield pa.RecordBatch.from_arrays([pa.array(keys[:1]), pa.array(entries[:1])], ["a", "b"])
            entry, head = entries[0], keys[0]
        start = np.r_[entries[0] != entry, entries[1:] != entries[:-1]]
        heads = np.r_[head, keys[start]][np.cumsum(start)]
        entry, head, key = entries[-1], heads[-1], keys[-1]
        other = keys != heads
        yield pa.RecordBatch.from_arrays([pa.array(keys[other]), pa.array(heads[other])], ["a", "b"])
    if entry is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([entry], pa.int64())], ["a", "b"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes, one range of hashes after another."""
    parts = sum(map(len, sets)) // SHINGLES + 1
    cuts = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)
    pieces = [np.split(s, np.searchsorted(s, cuts)) for s in sets]
    total = np.zeros((len(sets), len(sets)), np.int32)
    for i in range(parts):
        _add_shared([p[i] for p in pieces], total)
    return total


def _add_shared(sets: list[np.ndarray], total: np.ndarray) -> None:
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = held[column] > 1
    row, column = row[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held_by = np.zeros((len(sets), COLUMNS), np.float32)
        held_by[row[a:b], column[a:b] - start] = 1
        np.add(total, held_by @ held_by.T, out=total, casting="unsafe")


def _joined(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs ``(first, other)`` that join the same positions as the true cells of ``near`` do."""
    free, found = np.ones(len(near), bool), []
    for first in range(len(near)):
        if not free[first]:
            continue
        free[first] = False
        reached = [first]
        while reached:
            new = np.flatnonzero(near[reached].any(axis=0) & free)
            free[new] = False
            found += [(first, int(x)) for x in new]
            reached = new.tolist()
    return found


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links among ``sets`` do: ``(first, other)`` positions."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (sizes.sum() - both) else []
    near = np.empty((len(sets), len(sets)), bool)
    shared = _shared(sets)
    for start in range(0, len(sets), ROWS):
        rows = slice(start, start + ROWS)
        both = shared[rows].astype(np.int64)
        near[rows] = 100 * both >= percent * (sizes[rows, None] + sizes - both)
    return _joined(near)


def maybe_linked(sketched: list[tuple[int, bytes]], percent: int) -> list[tuple[int, int]]:
    """Pairs that join at least the sets that links join, from their sizes and sketches alone."""
    sizes = np.array([size for size, _ in sketched], np.float32)
    bits = np.unpackbits(np.frombuffer(b"".join(s for _, s in sketched), np.uint8)).reshape(len(sketched), -1).astype(np.float32)
    ones = bits.sum(axis=1)
    near = np.empty((len(sketched), len(sketched)), bool)
    for start in range(0, len(sketched), ROWS):
        rows = slice(start, start + ROWS)
        # Sets differ in as many shingles as their sizes do, which alone keeps very long texts from meeting all others.
        differ = np.maximum(ones[rows, None] + ones - 2 * (bits[rows] @ bits.T), np.abs(sizes[rows, None] - sizes))
        near[rows] = (100 + percent) * differ <= (100 - percent) * (sizes[rows, None] + sizes)
    return _joined(near)


def _pairs_in_groups(batches: Iterator[pa.RecordBatch], read: Callable, compare: Callable) -> Iterator[pa.RecordBatch]:
    """Ids of the pairs that ``compare`` finds in each run of rows of the same group; rows come sorted by group.

    ``read`` makes what is compared from the columns after the group and the id; None leaves a row out.
    """
    group, ids, items, out = None, [], [], []

    def close() -> None:
        if len(items) > 1:
            out.extend((ids[a], ids[b]) for a, b in compare(items))

    for batch in batches:
        for key, row_id, *values in zip(*batch.columns, strict=True):
            if (key := key.as_py()) != group:
                close()
                group, ids, items = key, [], []
            if (item := read(*(v.as_py() for v in values))) is not None:
                ids.append(row_id.as_py())
                items.append(item)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["a", "b"])
            out = []
    close()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["a", "b"])


def _in_blocks(clusters: DataFrame, size: int) -> DataFrame:
    """``clusters`` (``member``, ``root``) with a ``group`` for each pair of blocks of about ``size`` members."""
    blocks = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    return (
        clusters.join(blocks, "root")
        .withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own <> other")
        .select("member", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    )


def _compared(rows: DataFrame, read: Callable, compare: Callable) -> DataFrame:
    """Pairs ``a``, ``b`` that ``compare`` finds in the groups of ``rows``: ``group``, an id and what ``read`` takes."""
    return rows.repartition("group").sortWithinPartitions(*rows.columns[:2]).mapInArrow(
        lambda batches: _pairs_in_groups(batches, read, compare), "a bigint, b bigint"
    )


def candidate_clusters(described: DataFrame, percent: int) -> DataFrame:
    """``(member, root)`` for every set that may link with another one; linked sets share a root."""
    entries = described.select(F.explode("entries").alias("entry"), "set_key")
    # By ranges, as an entry that very many sets hold is then cut between tasks.
    sorted_entries = entries.repartitionByRange("entry", "set_key").sortWithinPartitions("entry", "set_key")
    clusters = components(sorted_entries.mapInArrow(_meetings, "a bigint, b bigint"), "a", "b")
    sketches = described.select(F.col("set_key").alias("member"), "n_shingles", "sketch").dropDuplicates(["member"])
    rows = _in_blocks(clusters, SKETCHES).join(sketches, "member").select("group", "member", "n_shingles", "sketch")
    return components(_compared(rows, lambda *sketched: sketched, lambda found: maybe_linked(found, percent)), "a", "b")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (integer ``doc_id``, ``text``) with its class of linked texts.

    ``n_shingles`` is the size of its set; ``component_id`` is the smallest ``doc_id``
    that links reach, its own included. A null text is empty, and a document without
    words links with nothing. Repeated rows share a class. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = materialise(
        docs.mapInArrow(
            lambda batches: _described(batches, words, percent),
            "doc_id bigint, n_shingles bigint, set_key bigint, sketch binary, entries array<bigint>",
        ),
        "shingle-index",
    )
    sets = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    members = _in_blocks(candidate_clusters(described, percent), BLOCK).join(sets, F.col("member") == F.col("set_key"))

    def read(set_key: int, text: str | None) -> np.ndarray | None:
        hashes = shingles(text, words)
        return hashes if len(hashes) and _set_key(hashes) == set_key else None

    texts = docs.join(members, "doc_id").select("group", "doc_id", "set_key", "text")
    links = _compared(texts, read, lambda found: linked(found, percent))
    classes = components(links, "a", "b")
    firsts = sets.join(classes, F.col("doc_id") == F.col("member"), "left").select(
        "set_key", F.coalesce("root", "doc_id").alias("component_id")
    )
    return described.join(firsts, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that come first in their class of linked texts, with all columns.

    Rows without an id come after all others, in an order that their texts decide.
    """
    late = F.xxhash64(one_spaced(F.col("text"))).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    number = F.coalesce(F.col("doc_id"), late)
    classes = near_duplicates(docs.select(number.alias("doc_id"), "text"), words, percent)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return one_per_text(docs).join(kept, number == kept["kept_id"], "left_semi").select(docs.columns)
