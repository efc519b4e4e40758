"""Record-level operators: keep the latest record of a key, collapse copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """One row per key: the row with the highest ``order`` value, all columns kept.

    Written as ``max_by`` inside a grouped aggregate, so Spark combines map-side
    before the shuffle and a key's records never have to meet in one sorted window.
    Rows that tie on ``order`` must be identical copies; any of them is returned.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("__latest"))
    return latest.select(*[F.col(k) for k in keys], *[F.col("__latest")[c].alias(c) for c in rest]).select(
        *df.columns
    )


def superseded_count(records: DataFrame, keys: str | Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Number of distinct records that a newer record of the same key replaced."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return records.agg(
        (F.count_distinct(*keys, F.col(order)) - F.count_distinct(*keys)).alias("superseded")
    )
