"""Embedding vectors as whole numbers: the rows that take part, and their matrices in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: An entry becomes the whole part of this many times its value.
SCALE = 1024
#: Entries beyond this size count as not finite; their whole numbers would leave 64 bits.
LARGEST = float(1 << 40)


def is_whole(vector: str) -> Column:
    """True for a vector that is not null and holds finite entries only; an empty one does."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))), F.lit(False))


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """``floor(SCALE * entry)`` as int64; one row per vector, all of the same length."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * SCALE).astype(np.int64).reshape(len(vectors), -1 if len(entries) else 0)


def by_length(batch: pa.RecordBatch, vector: str):
    """The batch's rows by length of their vectors: ``(length, rows)``, rows in their order."""
    lengths = batch.column(vector).value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        same = lengths == length
        yield int(length), batch if same.all() else batch.filter(pa.array(same))
