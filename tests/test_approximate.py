"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ratecast.operators import approximate as A
from ratecast.sources import ingest as I
from ratecast.sources.tables import read_table


@pytest.fixture(scope="module")
def reviews(spark, medium_dir):
    return read_table(spark, medium_dir, "reviews")


def test_distinct_reviewers_within_bounds(reviews):
    est = {r.business_id: r.estimated_reviewers for r in A.approx_distinct_reviewers(reviews).collect()}
    exact = {
        r.business_id: r.n
        for r in reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[b] - n) / n for b, n in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert all(est[b] == n for b, n in exact.items() if n <= 100)


def test_distinct_reviewers_large_group_uses_sketch(spark):
    # Made-up ids: one business with 5000 reviewers, above the exact recount limit.
    rows = [("big", f"user{i}") for i in range(5000)] + [("small", "a"), ("small", "a"), ("small", "b")]
    df = spark.createDataFrame(rows, "business_id string, user_id string")
    got = {r.business_id: r.estimated_reviewers for r in A.approx_distinct_reviewers(df).collect()}
    assert got["small"] == 2
    assert abs(got["big"] - 5000) / 5000 <= 0.05


def test_rating_quantiles_within_rank_error(reviews):
    unique = I.unique_reviews(reviews)
    got = {r.business_id: r for r in A.approx_rating_quantiles(unique).collect()}
    values = {}
    for r in unique.select("business_id", "stars").collect():
        values.setdefault(r.business_id, []).append(r.stars)
    for b, stars in values.items():
        stars.sort()
        n = len(stars)
        assert got[b].n_reviews == n
        for q, v in ((0.5, got[b].median_stars), (0.9, got[b].p90_stars)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(stars) if s == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _brute_force_pairs(rows, threshold=0.5, min_reviewers=5):
    sets = {}
    for b, u in rows:
        sets.setdefault(b, set()).add(u)
    sets = {b: s for b, s in sets.items() if len(s) >= min_reviewers}
    names = sorted(sets)
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= threshold:
                out[(a, b)] = j
    return out


def test_similar_businesses_recall_and_exactness(spark):
    # Made-up reviewer sets: groups of businesses sharing most reviewers, plus noise.
    rows = []
    for g in range(12):
        core = [f"g{g}u{i}" for i in range(12)]
        for k in range(4):
            rows += [(f"g{g}b{k}", u) for u in core[k: k + 9]]
            rows += [(f"g{g}b{k}", f"g{g}b{k}x{i}") for i in range(k)]
    rows += [(f"lone{i}", f"lone{i}u{j}") for i in range(20) for j in range(6)]
    rows += [("tiny", "g0u0"), ("tiny", "g0u1")]
    df = spark.createDataFrame(rows, "business_id string, user_id string")
    truth = _brute_force_pairs(rows)
    assert truth, "the made-up data must contain similar pairs"
    got = {(r.business_a, r.business_b): r.jaccard for r in A.similar_businesses(df).collect()}
    assert len(got) == len(set(got))
    for pair, j in got.items():
        assert pair in truth and j == pytest.approx(truth[pair])
    assert len(got) >= 0.9 * len(truth)


def test_similar_businesses_on_tables(spark, medium_dir, reviews):
    rows = [(r.business_id, r.user_id) for r in reviews.select("business_id", "user_id").collect()]
    truth = _brute_force_pairs(rows)
    got = {(r.business_a, r.business_b) for r in A.similar_businesses(reviews).collect()}
    assert got <= set(truth)
    assert len(got) >= 0.9 * len(truth)
    assert os.path.isdir(medium_dir)
