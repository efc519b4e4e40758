"""Plain Parquet tables that micro-batches append to, read as the newest row per key.

Each appended row carries the number of its batch. A batch replayed after a failure
appends the same rows with the same number again, which changes neither the newest row of
a key nor a set of ids, so nothing has to be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.session import path_exists

BATCH_COLUMN = "__batch"


def append_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_dir)


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Every appended row with its batch number; empty before the first batch."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_dir)


def newest_rows(rows: DataFrame, keys: list[str], order: str = BATCH_COLUMN) -> DataFrame:
    """The row with the highest ``order`` per key, without the batch number."""
    rest = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("__r"))
    return newest.select(*[c if c in keys else F.col("__r")[c].alias(c) for c in rows.columns if c != BATCH_COLUMN])


def read_newest(spark: SparkSession, table_dir: str, schema: str, keys: list[str], order: str = BATCH_COLUMN) -> DataFrame:
    return newest_rows(read_appended(spark, table_dir, schema), keys, order)
