"""Duplicate operators against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import components, content_sort, ngram_join

SCHEMA = "doc_id bigint, text string, norm string, digest string, entries int"  # the last three clash with inner names


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Near copies with a few words changed, exact copies, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(2, 4)))
    found = [None, "", " \n", "one", "One", "one two", "one  two", "ONE\ttwo", "é É", "É É"]
    for size in (4, 9, 12, 30, 60, 150, 400, 1500):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, size // 60, size // 40, size // 20, size // 10):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            found.append(" ".join(copy))
    found += [found[30]] * 300
    return list(enumerate(found, 100))


def test_classes_of_equal_texts(spark, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    got = content_sort.text_classes(frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(texts)
    kept = content_sort.drop_copies(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert kept.columns == ["doc_id", "text", "norm", "digest", "entries"]


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "b")]
    got = content_sort.text_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.keep_id, r.group_size) for r in got.where("kept").collect()) == [(1, 3), (2, 2)]
    assert content_sort.text_classes(got.selectExpr("doc_id", "'' text").limit(0)).count() == 0


@pytest.mark.parametrize("drop", [content_sort.drop_copies, ngram_join.drop_near_copies])
def test_texts_without_an_id_stay_once(spark, drop):
    rows = [(1, "one two"), (None, "one two"), (None, "only here"), (None, "only  here"), (None, "and this"), (2, "last")]
    got = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in drop(frame(spark, rows)).collect())
    assert got == [(0, "and this"), (0, "only here"), (1, "one two"), (2, "last")]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_links_equal_those_of_all_pairs(spark, texts, words, percent):
    sets = {i: set(ngram_join.shingles(text, words).tolist()) for i, text in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = ngram_join.near_duplicates(frame(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), find(i)) for i in ids}


def test_large_clusters_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    monkeypatch.setattr(ngram_join, "SKETCHES", 7)
    base = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(30)]
    got = ngram_join.near_duplicates(frame(spark, texts), 3, 90)
    assert {r.component_id for r in got.collect()} == {0}


def test_unlike_texts_with_a_common_passage_are_not_verified(spark):
    rng = random.Random(8)
    passage = [f"same{i}" for i in range(60)]
    own = [[f"w{rng.randrange(10**6)}" for _ in range(150)] for _ in range(60)]
    texts = [(i, " ".join(passage + words)) for i, words in enumerate(own)]
    texts += [(100 + i, " ".join([*passage, *own[i][1:], "new"])) for i in range(5)]
    described = frame(spark, texts).select("doc_id", "text").mapInArrow(
        lambda batches: ngram_join._described(batches, 5, 80),
        "doc_id bigint, n_shingles bigint, set_key bigint, sketch binary, entries array<bigint>",
    )
    found = ngram_join.candidate_clusters(described, 80).join(described, F.col("member") == F.col("set_key"))
    assert sorted(r.doc_id for r in found.collect()) == [*range(5), *range(100, 105)]


def test_sketches_part_no_linked_sets():
    rng = np.random.default_rng(5)
    for size in (1, 5, 40, 700, 6000):
        for percent in (80, 90):
            base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            for changed in range(0, size // 4 + 1, max(1, size // 40)):
                other = np.unique(np.r_[base[changed:], rng.integers(0, 1 << 63, changed // 2, dtype=np.uint64)])
                if ngram_join.linked([base, other], percent):
                    assert ngram_join.maybe_linked([(len(s), ngram_join.sketch(s)) for s in (base, other)], percent)


def test_sketches_part_long_texts_from_short_ones():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for size in (700, 30_000, 690, 4000, 20)]
    assert ngram_join.maybe_linked([(len(s), ngram_join.sketch(s)) for s in sets], 80) == []


def test_a_large_block_is_compared_in_little_memory():
    rng = np.random.default_rng(7)
    common = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(np.r_[rng.choice(common, 400, replace=False), rng.integers(0, 1 << 63, 100, dtype=np.uint64)]) for _ in range(1500)]
    sets[-1] = sets[3][5:]
    tracemalloc.start()
    try:
        assert ngram_join.linked(sets, 80) == [(3, 1499)]
        assert tracemalloc.get_traced_memory()[1] < 64e6
    finally:
        tracemalloc.stop()


def test_empty_table(spark):
    assert ngram_join.near_duplicates(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, None), (200, 200)]
    got = components.components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    assert dict(map(tuple, got)) == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}
    assert len(got) == 44


def test_rows_keep_their_columns(spark, texts):
    kept = ngram_join.drop_near_copies(frame(spark, texts), 3, 90)
    assert kept.columns == ["doc_id", "text", "norm", "digest", "entries"]
    assert kept.where(F.col("text").isNull()).count() == 1


def placed(rng, segments, at, count):
    """``count`` made-up shingle hashes that fall into segment ``at``."""
    return {((rng.getrandbits(36) * segments + at) << 17) | rng.getrandbits(17) for _ in range(count)}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_an_entry_wherever_they_differ(percent):
    """Differences are spread so that as few segments as possible stay equal."""
    rng = random.Random(percent)
    for size in [*range(100, 700, 23), 973, 2500]:
        first, last = ngram_join._bands(percent, 1 << 12)
        band = int(np.searchsorted(last, size))
        most = int(last[band]) * (100 - percent) // percent
        segments = most + 1
        if segments > ngram_join.DELETION_SEGMENTS:
            segments += ngram_join._spare(segments, int(first[band]))
        for empty in (0, 1, 3, segments // 10, segments // 3):
            filled = list(range(empty, segments)) if size % 2 else list(range(segments - empty))
            common = set()
            while len(common) < size * 0.94:
                common |= placed(rng, segments, filled[len(common) % len(filled)], 1)
            sides = common, set(common)
            for n in range(most):
                new = placed(rng, segments, filled[n % len(filled)], 1)
                wider = [side | new if n % 2 == i else side for i, side in enumerate(sides)]
                if 100 * len(wider[0] & wider[1]) < percent * len(wider[0] | wider[1]):
                    break
                sides = wider
            a, b = (np.array(sorted(side), np.uint64) for side in sides)
            assert ngram_join.linked([a, b], percent)
            assert len(np.intersect1d(ngram_join.index_entries(a, percent), ngram_join.index_entries(b, percent)))
