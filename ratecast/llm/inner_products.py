"""Exact search for the vectors with the largest inner products.

Vectors are looked at from the longest to the shortest, in buckets of similar length
(Teflioudi et al., 2015). A bucket's greatest length turns the score that a query still
has to beat into the least cosine that it needs there:

* more than 1: the query skips the bucket;
* high: few directions are near enough, so only vectors whose value in one of the
  query's strongest coordinates lies in the feasible range are looked at;
* low: only vectors that are long enough are.

What remains is multiplied exactly. A task holds a bounded block of queries with the best
scores so far and streams a share of all vectors past it, so its memory doesn't grow with
the data, and its results are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.vectors import by_length, is_whole, whole_numbers

#: Queries held by one task.
BLOCK = 1 << 14
#: A bucket has at most so many vectors, none shorter than this share of its longest.
BUCKET, SHORTEST = 2048, 0.9
#: From this local cosine on, coordinates prune more than lengths.
NARROW = 0.8
#: Scores of one multiplication.
CELLS = 1 << 22
#: Lengths and cosines are rounded; nothing within this share of a bound is pruned.
SLACK = 1e-9

NONE = np.iinfo(np.int64).min


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers; a score beyond 64 bits becomes the nearest that fits."""
    largest = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if largest < 1 << 63:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), NONE + 1, -NONE - 1).astype(np.int64)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))


class Bucket:
    """Vectors of similar length, the longest first."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, lengths: np.ndarray):
        self.ids, self.x, self.lengths = ids, x, lengths
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def within(self, coordinate: int, low: float, high: float) -> np.ndarray:
        """Positions of vectors whose direction has a value from ``low`` to ``high`` in ``coordinate``."""
        if coordinate not in self._sorted:
            values = self.x[:, coordinate] / np.maximum(self.lengths, 1.0)
            order = np.argsort(values)
            self._sorted[coordinate] = order, values[order]
        order, values = self._sorted[coordinate]
        first, last = np.searchsorted(values, [low - SLACK, high + SLACK])
        return order[first:last]


class Search:
    """A block of queries with the best vectors found for each so far."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        order = np.argsort(ids)
        self.ids, self.x, self.k = ids[order], x[order], k
        self.lengths = _lengths(self.x)
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), NONE)
        # The strongest coordinates of each query's direction.
        self.strong = np.argsort(-np.abs(self.x), axis=1)[:, :2]

    def look(self, bucket: Bucket) -> None:
        goal = self.scores[:, -1].astype(np.float64)
        reach = self.lengths * bucket.lengths[0] * (1 + SLACK)
        active = np.flatnonzero((goal <= reach) | (goal <= 0))
        cosine = np.clip(goal[active] / np.maximum(reach[active], 1e-300), -1, 1)
        narrow = (cosine >= NARROW) & (goal[active] > 0)
        self._by_coordinate(bucket, active[narrow], cosine[narrow])
        self._by_length(bucket, active[~narrow], goal)

    def _by_length(self, bucket: Bucket, queries: np.ndarray, goal: np.ndarray) -> None:
        rows = max(1, CELLS // len(bucket.ids))
        needed = np.where(goal > 0, goal, 0) / np.maximum(self.lengths * (1 + SLACK), 1e-300)
        for start in range(0, len(queries), rows):
            some = queries[start : start + rows]
            long_enough = int(np.searchsorted(-bucket.lengths, -needed[some].min(), side="right"))
            scores = exact_products(self.x[some], bucket.x[:long_enough])
            own = np.searchsorted(self.ids[some], bucket.ids[:long_enough])
            own = np.minimum(own, len(some) - 1)
            same = np.flatnonzero(self.ids[some][own] == bucket.ids[:long_enough])
            scores[own[same], same] = NONE
            least = self.scores[some, -1]
            if long_enough > self.k:
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
            q, v = np.nonzero((scores >= least[:, None]) & (scores > NONE))
            self._keep(some[q], scores[q, v], bucket.ids[v])

    def _by_coordinate(self, bucket: Bucket, queries: np.ndarray, cosine: np.ndarray) -> None:
        kept = []
        for q, c in zip(queries, cosine, strict=True):
            angle, near = np.arccos(c), None
            for coordinate in self.strong[q]:
                own = np.arccos(np.clip(self.x[q, coordinate] / self.lengths[q], -1, 1))
                found = bucket.within(int(coordinate), np.cos(min(np.pi, own + angle)), np.cos(max(0.0, own - angle)))
                near = found if near is None or len(found) < len(near) else near
            near = near[bucket.ids[near] != self.ids[q]]
            scores = exact_products(self.x[q : q + 1], bucket.x[near])[0]
            good = scores >= self.scores[q, -1]
            kept.append((np.full(good.sum(), q), scores[good], bucket.ids[near][good]))
        if kept:
            self._keep(*map(np.concatenate, zip(*kept, strict=True)))

    def _keep(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new scores into the best ones; of equal scores the smallest ids stay."""
        if not len(queries):
            return
        touched = np.unique(queries)
        held = self.scores[touched] > NONE
        queries = np.concatenate([queries, np.repeat(touched, held.sum(axis=1))])
        scores = np.concatenate([scores, self.scores[touched][held]])
        ids = np.concatenate([ids, self.found[touched][held]])
        order = np.lexsort((ids, ~scores, queries))
        queries, scores, ids = queries[order], scores[order], ids[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        best = rank < self.k
        self.scores[touched], self.found[touched] = NONE, NONE
        self.scores[queries[best], rank[best]] = scores[best]
        self.found[queries[best], rank[best]] = ids[best]

    def results(self) -> pa.RecordBatch:
        q, rank = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[q]), pa.array(self.found[q, rank]), pa.array(self.scores[q, rank])], ["query_id", "vec_id", "score"]
        )


def _buckets(ids: np.ndarray, x: np.ndarray) -> Iterator[Bucket]:
    lengths = _lengths(x)
    order = np.argsort(-lengths, kind="stable")
    ids, x, lengths = ids[order], x[order], lengths[order]
    start = 0
    while start < len(ids):
        alike = int(np.searchsorted(-lengths, -SHORTEST * lengths[start], side="right"))
        end = min(max(alike, start + 1), start + BUCKET)
        yield Bucket(ids[start:end], x[start:end], lengths[start:end])
        start = end


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come by cell and length of the list, the queries of each first, then vectors by falling length."""
    at, queries, search = None, [], None
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        for cell, rows in groupby(range(batch.num_rows), key=cells.__getitem__):
            rows = list(rows)
            for size, part in by_length(batch.slice(rows[0], len(rows)), "vector"):
                if (cell, size) != at:
                    if search:
                        yield search.results()
                    at, queries, search = (cell, size), [], None
                is_query = part.column("is_query").to_numpy(zero_copy_only=False)
                ids, x = part.column("vec_id").to_numpy(), whole_numbers(part.column("vector"))
                if is_query.any():
                    queries.append((ids[is_query], x[is_query]))
                if is_query.all() or not queries and not search:
                    continue
                if not search:
                    search = Search(*map(np.concatenate, zip(*queries, strict=True)), k)
                    queries = []
                for bucket in _buckets(ids[~is_query], x[~is_query]):
                    search.look(bucket)
    if search:
        yield search.results()


def top_products(vectors: DataFrame, asked: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """For each vector where ``asked`` is true, the ``k`` others with the largest inner products.

    ``vectors`` has an integer ``vec_id`` and a list of numbers, which become whole numbers
    first. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores
    the smaller ``vec_id`` comes first. All other vectors are candidates; a query gets fewer
    than ``k`` rows only if fewer exist.

    Vectors that are null or have a null or non-finite entry, and rows without an id, take no
    part. Only vectors with equally many entries meet. A repeated row is found each time, but
    asked for once (with the least vector of its id). Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_whole(vector) & F.col("vec_id").isNotNull())
    queries = rows.where(asked).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(vector).alias("vector"))
    blocks = max(1, -(-queries.count() // BLOCK))
    # Every block of queries meets every share of the vectors once.
    shares = max(1, -(-spark.sparkContext.defaultParallelism // blocks))

    def spread(ids: str, n: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(n)).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    asking = queries.select("vec_id", "vector", F.lit(True).alias("is_query"), spread("vec_id", blocks).alias("block"), every(shares).alias("share"))
    others = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col(vector).alias("vector")).select(
        "vec_id", "vector", F.lit(False).alias("is_query"), every(blocks).alias("block"), spread("vec_id", shares).alias("share")
    )
    found = (
        asking.union(others)
        .select("vec_id", "vector", "is_query", (F.col("block") * shares + F.col("share")).alias("cell"))
        .repartitionById(blocks * shares, "cell")
        .sortWithinPartitions("cell", F.size("vector"), F.desc("is_query"), F.desc(length))
        .mapInArrow(lambda batches: _searched(batches, k), "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
