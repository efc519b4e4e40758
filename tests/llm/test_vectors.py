"""Whitening and exact search against plain numpy. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import inner_products, queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank string, n string"  # the last three clash with inner names
ODD = [None, [], [1.0, None, 0.0, 0.5], [math.nan] * 4, [0.0, math.inf, 0.0, 0.0], [1.0, 2.0]]


def frame(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, "x", None, "y") for i, v in enumerate(vectors, first)], SCHEMA)


def whole(vectors):
    return np.floor(np.array(vectors, np.float32).astype(np.float64) * 1024).astype(np.int64)


def test_bit_planes_give_exact_cross_products():
    rng = np.random.default_rng(1)
    for top in (1, 600, 1 << 50):
        x = rng.integers(-top, top + 1, (131, 5))
        exact = x.astype(object)
        assert (whitening.cross_products(x) == np.triu(exact.T @ exact)).all()


def test_whitened_values(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 4)) * [3, 1, 0.5, 0.1]).round(3).tolist()
    vectors += [vectors[7]] * 50
    x = whole(vectors) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1] / np.sqrt(variance[::-1])
    got = whitening.whiten(frame(spark, vectors + ODD)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(n) for c in range(1, 5)]
    values = np.array([r.whitened for r in got]).reshape(n, 4)
    assert np.allclose(values * np.sign(values[0] * want[0]), want, atol=1e-8)
    assert np.allclose([r.explained for r in got[:4]], variance[::-1] / variance.sum())
    assert [int(r.deviation) for r in got[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in got} == {n} and 0 <= got[0].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    assert whitening.whiten(frame(spark, ODD[:5])).count() == 0
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).count() == 0  # no variance
    flat = whitening.whiten(frame(spark, [[1.0, 2.0], [1.0, 3.0]])).collect()
    assert sorted((r.component, r.whitened) for r in flat) == [(1, -1.0), (1, 1.0)]
    huge = whitening.whiten(frame(spark, [[2.0**30, 0.0], [0.0, 1.0]])).first()
    assert int(huge.deviation) == 2 * (2**40) ** 2 // 2 + 1024**2


def nearest(vectors, asked, k):
    x = [None if v is None or any(c is None or not math.isfinite(c) for c in v) else whole([v])[0].tolist() for v in vectors]
    found = []
    for q in (i for i in range(len(x)) if x[i] is not None and i % asked == 0):
        scores = [(-sum(a * b for a, b in zip(x[q], v)), i) for i, v in enumerate(x) if v is not None and i != q and len(v) == len(x[q])]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_largest_products(spark, monkeypatch, spread):
    """Tight clusters are pruned by coordinates, scattered vectors by length; ties go to the smaller id."""
    monkeypatch.setattr(inner_products, "BLOCK", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    vectors = [(centres[i % 8] * 3 ** rng.normal() + spread * rng.normal(size=6)).tolist() for i in range(900)]
    vectors += [vectors[5]] * 40 + [[0.0] * 6, [-v for v in vectors[5]]] + ODD + [[1.0, -2.0], []]
    got = inner_products.top_products(frame(spark, vectors), F.col("vec_id") % 7 == 0, 10)
    assert sorted(map(tuple, got.collect())) == nearest(vectors, 7, 10)


def test_pruning_skips_work(monkeypatch):
    """Buckets far too short for a query are never multiplied, and near ones only in part."""
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(4000, 8)) * 1000).astype(np.int64)
    x[2000:] //= 50
    x[:50] = x[0] + rng.integers(-3, 4, (50, 8))
    cells = []
    plain = inner_products.exact_products
    monkeypatch.setattr(inner_products, "exact_products", lambda a, b: cells.append(len(a) * len(b)) or plain(a, b))
    search = inner_products.Search(np.array([0]), x[:1], 10)
    for bucket in inner_products._buckets(np.arange(4000), x):
        search.look(bucket)
    order = np.lexsort((np.arange(1, 4000), -(x[1:] @ x[0])))[:10] + 1
    assert search.found[0].tolist() == order.tolist() and sum(cells) < 2500


def test_repeated_missing_and_few_vectors(spark):
    rows = [(0, [1.0]), (0, [1.0]), (None, [9.0]), (1, [2.0]), (1, [2.0])]
    got = inner_products.top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2048 * 1024), (0, 2, 1, 2048 * 1024)]
    assert inner_products.top_products(frame(spark, []), F.lit(True)).count() == 0
    assert inner_products.exact_products(np.array([[1 << 40]]), np.array([[1 << 40], [-(1 << 40)]])).tolist() == [[2**63 - 1, 1 - 2**63]]


def test_jobs_over_tables(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    n = vectors.count()
    white = queries.whitened_embeddings(spark, small_dir)
    assert dict(white.dtypes)["deviation"] == "bigint" and white.where("deviation is not null").count() == 8 * n
    rows = {r.vec_id: r.embedding for r in vectors.collect()}
    want = nearest([rows.get(i) for i in range(max(rows) + 1)], 100, 10)
    assert sorted(map(tuple, queries.strongest_products(spark, small_dir).collect())) == want
