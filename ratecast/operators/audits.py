"""Data-quality audits of the source tables: orphan references, copies and repeated
keys, and late-arriving reviews."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


ONE_DAY_MICROS = 86_400 * 1_000_000
# Reviews per arrival-order bucket of the late-review scan.
ROWS_PER_BUCKET = 1_000_000


def orphan_counts(refs: DataFrame, column: str, known: DataFrame, known_column: str,
                  table: str) -> DataFrame:
    """For one referencing column: rows, rows whose id is unknown, distinct unknown ids."""
    # References are counted per id first, so a popular business joins as one row.
    ids = known.select(F.col(known_column).alias("__id")).distinct().withColumn("__known", F.lit(True))
    per_id = refs.groupBy(F.col(column).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    joined = per_id.join(ids, F.col("__ref") == F.col("__id"), "left")
    orphan = F.col("__known").isNull()
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.coalesce(F.sum("__n"), zero).alias("n_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), zero).alias("n_orphan_rows"),
        F.count(F.when(orphan, F.col("__ref"))).alias("n_orphan_ids"),
    ).select(F.lit(table).alias("source_table"), F.lit(column).alias("source_column"), "*")


def comparable(df: DataFrame) -> DataFrame:
    """Replace map columns by their sorted entries so rows can be grouped and compared."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def duplicate_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows, distinct first-column values and first-column values that
    occur in two or more distinct rows, in one grouped pass."""
    rows = comparable(df)
    key = rows.columns[0]
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__mult"))
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("__c"), F.sum("__mult").alias("__m")
    )
    return per_key.agg(
        F.coalesce(F.sum("__m"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_keys"),
        F.count(F.when(F.col("__c") >= 2, F.lit(1))).cast("bigint").alias("n_repeated_keys"),
    ).select(F.lit(table).alias("table_name"), "*")


def late_reviews(unique_reviews: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Reviews whose date is more than a day before the newest date of earlier arrivals.

    The running maximum over arrival order is computed in two levels so no task sees
    the whole table: reviews are cut into ranges of ingest_seq with about equally many
    rows, each range takes a running maximum of its own, and a prefix maximum over the
    (few) range maxima supplies what earlier ranges had seen.
    """
    r = unique_reviews.select("review_id", "business_id", "date", "ingest_seq").where("ingest_seq is not null")
    n_buckets = max(1, math.ceil(r.count() / rows_per_bucket))
    shares = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(r.approxQuantile("ingest_seq", shares, 0.25 / n_buckets))) if shares else []
    splits = [-math.inf, *cuts, math.inf]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="ingest_seq", outputCol="__bucket").transform(r)
    else:
        bucketed = r.withColumn("__bucket", F.lit(0.0))
    range_max = bucketed.groupBy("__bucket").agg(F.max("date").alias("__bmax"))
    before = range_max.select(
        "__bucket",
        F.max("__bmax").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("__prev"),
    )
    inside = Window.partitionBy("__bucket").orderBy("ingest_seq").rangeBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("__local", F.max("date").over(inside))
    watermark = F.greatest(F.col("__local"), F.col("__prev"))
    lag_micros = F.unix_micros(F.col("watermark")) - F.unix_micros(F.col("date"))
    return (
        running.join(F.broadcast(before), "__bucket")
        .withColumn("watermark", watermark)
        .where(lag_micros > F.lit(ONE_DAY_MICROS))
        .select(
            "review_id", "business_id", "date", "watermark", "ingest_seq",
            F.floor(lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        )
    )
