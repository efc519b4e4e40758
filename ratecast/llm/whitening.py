"""Whitening of embedding vectors from exact integer cross-products.

Entries become whole numbers. Within a block of rows each dimension is shifted by its
least value and cut into bit planes, and the bits of 64 rows are packed into one word.
The cross-product of two dimensions is then the sum, over all pairs of their planes, of
the bits set in both, weighted by the planes' places. Blocks add up exactly in any order.
The sums are centred as whole numbers, so that only the finished covariance is rounded
before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.tables import materialise
from ratecast.llm.vectors import by_length, is_whole, whole_numbers

COMPONENTS = 8
#: Added to every whole number.
OFFSET = 100_000
#: Rows packed into bit planes at once.
BLOCK = 1 << 15
#: Components with less than this share of the largest variance have none but rounding errors.
FLAT = 1e-12


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact ``x.T @ x`` of a whole-number matrix, as Python integers (upper triangle)."""
    rows, width = x.shape
    least = x.min(axis=0)
    shifted = np.zeros((width, -(-rows // 64) * 64), np.uint64)
    shifted[:, :rows] = (x - least).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.empty((width, bits, shifted.shape[1] // 64), np.uint64)
    for bit in range(bits):
        planes[:, bit] = np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=1).view(np.uint64)
    weight = np.array([1 << bit for bit in range(bits)], object)
    total = np.zeros((width, width), object)
    for i in range(width):
        rest = planes[i:].reshape(-1, planes.shape[2])
        for bit in range(bits):
            both = np.bitwise_count(planes[i, bit] & rest).sum(axis=1, dtype=np.int64)
            total[i, i:] += (both.reshape(-1, bits) @ weight) * weight[bit]
    low, sums = least.astype(object), (x - least).sum(axis=0).astype(object)
    return np.triu(total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low))


def _scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products of a task's rows; a last dimension of ones yields the sums and the row count."""
    waiting: dict[int, list[np.ndarray]] = {}
    totals: dict[int, np.ndarray] = {}

    def add(length: int) -> None:
        rows = np.concatenate(waiting.pop(length))
        found = cross_products(np.c_[rows + OFFSET, np.ones(len(rows), np.int64)])
        totals[length] = totals.get(length, 0) + found

    for batch in batches:
        for length, part in by_length(batch, "vector"):
            if length:
                waiting.setdefault(length, []).append(whole_numbers(part.column("vector")))
                if sum(map(len, waiting[length])) >= BLOCK:
                    add(length)
    for length in list(waiting):
        add(length)
    for length, total in totals.items():
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), length)), pa.array(i), pa.array(j), pa.array([str(t) for t in total[i, j]])],
            ["length", "i", "j", "total"],
        )


@dataclass
class Whitening:
    """Exact size and sums of the fitted vectors, with their leading components."""

    n: int
    sums: list[int]
    #: One row per component, by falling variance; unit length, the largest entry positive.
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Components of all vectors of ``vectors`` whose entries are finite; None without any.

    Of vectors of several lengths, the most common length counts (of equally common ones
    the largest). Components without variance are left out.
    """
    found = (
        vectors.where(is_whole(vector))
        .select(F.col(vector).alias("vector"))
        .mapInArrow(_scattered, "length bigint, i bigint, j bigint, total string")
        .groupBy("length", "i", "j")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    if not found:
        return None
    n, length = max((int(r.total), r.length) for r in found if r.i == r.length)
    cross = {(r.i, r.j): int(r.total) for r in found if r.length == length}
    sums = [cross[i, length] for i in range(length)]
    covariance = np.empty((length, length))
    for i in range(length):
        for j in range(i, length):
            covariance[i, j] = covariance[j, i] = float(Fraction(n * cross[i, j] - sums[i] * sums[j], n * n))
    variances, axes = np.linalg.eigh(covariance)
    kept = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > FLAT * variances[-1]]
    axes = axes.T[kept]
    signs = np.sign(np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], 1)) if kept else 1.0
    return Whitening(n, sums, axes * signs, variances[kept], variances[kept] / (np.trace(covariance) or 1.0))


def _projected(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    # Distances are taken from the mean's whole part, so that 64 bits mostly hold them.
    middle = np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([s % model.n for s in model.sums], np.int64)
    scale = model.axes.T / np.sqrt(model.variances)
    for batch in batches:
        for length, part in by_length(batch, "vector"):
            if length != len(middle):
                continue
            x = whole_numbers(part.column("vector")) + OFFSET - middle
            largest = model.n * (int(np.abs(x).max()) + 1)
            exact = np.int64 if length * largest * largest < 1 << 63 else object
            away = model.n * x.astype(exact) - rest.astype(exact)
            projected = (away / model.n).astype(np.float64) @ scale
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scale.shape[1], projected.ravel())
            deviation = pa.array([str(d) for d in (away * away).sum(axis=1)])
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), deviation, lists], ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``vectors`` (``vec_id`` and a list of numbers) on its table's leading components.

    One row per vector and component, numbered from 1: ``n`` (vectors fitted), ``deviation``
    (squared distance from the mean times n squared, exact), ``whitened`` (position on the
    component in standard deviations), ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the values returned is from the identity).

    Vectors that are null, or have a null or non-finite entry or another length than most,
    are left out. Repeated rows count each time and stay. Without vectors, or without any
    variance, the result is empty. Other columns are ignored.
    """
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    model = fit(vectors, vector, components)
    if model is None or not len(model.axes):
        return spark.createDataFrame(
            [], f"vec_id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        )
    rows = materialise(
        vectors.where(is_whole(vector))
        .select("vec_id", F.col(vector).alias("vector"))
        .mapInArrow(lambda batches: _projected(batches, model), f"vec_id {id_type}, deviation string, whitened array<double>"),
        "whitened",
    )
    width = len(model.axes)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    measured = rows.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for (i, j), value in zip(pairs, measured, strict=True))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return rows.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
