"""Periodic runs against a plain search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from ratecast.llm import queries, word_runs


def plain_runs(words, least=24, periods=3):
    found = []
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            size = end + q - start
            smaller = any(words[start : start + size - g] == words[start + g : start + size] for g in range(1, q))
            if size >= max(least, periods * q) and not smaller:
                found.append((start, size, q))
            start = max(end, start + 1)
    return sorted(found)


def phrases(rng, size, kinds):
    words = []
    while len(words) < size:
        words += [rng.randrange(kinds) for _ in range(rng.randint(1, 12))] * rng.randint(1, 7)
    return words


def test_runs_match_plain_search():
    rng = random.Random(5)
    for _ in range(800):
        words = phrases(rng, rng.choice([0, 5, 30, 90]), rng.randint(1, 4))
        for least, periods in ((2, 2), (7, 2), (24, 3)):
            assert word_runs.runs(words, least, periods) == plain_runs(words, least, periods)


def test_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a " * 24, "A a " * 20 + "end"]
    texts += [" ".join(f"w{x}" for x in phrases(rng, size, kinds)) for size in (60, 400) for kinds in (2, 5, 40) for _ in range(5)]
    texts.append(" ".join(["x y", "z\x1cz", " "] * 4000))  # only ASCII white space parts words
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, collapsed int")
    got = {r.doc_id: r for r in word_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words) if len(words) < 5000 else [(0, 12000, 3)]
        dropped = {at for start, size, q in want for at in range(start + q, start + size)}
        assert [tuple(run) for run in got[i].runs] == want
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_digests_and_strongest_run(spark):
    first = " ".join(["a b"] * 13 + ["-"] + ["c"] * 30 + ["+"] + ["d"] * 30)
    docs = spark.createDataFrame([(1, first), (2, None)], "doc_id bigint, text string")
    one, none = queries.repeated_phrases(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 3, 27, 30, 1, 30000)
    assert one.runs_sha256 == hashlib.sha256(b"0,26,2\n27,30,1\n58,30,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b - c + d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)
    assert queries.repeated_phrases(docs.limit(0)).count() == 0
