"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.session import run_folder


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The written copy cuts the lineage, so a lost executor never repeats the work
    that led to it.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(column: str, folds: int):
    """Which of ``folds`` parts an id falls into: CRC-32 of its decimal text, modulo."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
