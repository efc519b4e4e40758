"""Keyed counts and frequency encodings.

Every count is a grouped aggregate, which Spark splits into a map-side partial
count and a final merge, so a very popular key (one business with a tenth of all
reviews) reaches the shuffle as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import map_value_sum


def keyed_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; null is a key of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """Distinct ``counted`` values per ``key``.

    Spark plans this as a hash aggregate keyed by (key, counted), shuffled on both,
    and then a partial count per key, so copies collapse without sorting and a hot
    key is spread over many tasks before its partial counts meet.
    """
    return df.groupBy(key).agg(F.count_distinct(counted).alias(name))


def photo_count(photos: DataFrame) -> DataFrame:
    """Photos per business, for every business_id in photos (known or not); a copied
    photo (same photo_id) counts once."""
    return distinct_count(photos, "business_id", "photo_id", "photo_count")


def checkin_total(latest_checkins: DataFrame) -> DataFrame:
    """Sum of the latest check-in histogram per business; 0 for a null or empty map."""
    return latest_checkins.select("business_id", map_value_sum("time").alias("checkin_total"))


def checkin_total_all_records(checkins: DataFrame) -> DataFrame:
    """Check-ins summed over every distinct record of a business, beside the latest one."""
    records = checkins.dropDuplicates(["ingest_seq"]).select(
        "business_id", "ingest_seq", map_value_sum("time").alias("total")
    )
    return records.groupBy("business_id").agg(
        F.sum("total").alias("total_all"),
        F.count(F.lit(1)).alias("n_records"),
        F.max_by("total", "ingest_seq").alias("total_latest"),
    )


def user_review_count(reviews: DataFrame) -> DataFrame:
    """Distinct reviews written per user, counted from the review table."""
    return distinct_count(reviews, "user_id", "review_id", "user_review_count")


def business_review_count(reviews: DataFrame) -> DataFrame:
    """Distinct reviews received per business, counted from the review table."""
    return distinct_count(reviews, "business_id", "review_id", "business_review_count")


def city_counts(businesses: DataFrame) -> DataFrame:
    """Business records per exact city string; every delivered record counts."""
    return keyed_count(businesses, "city", "n")


def state_counts(businesses: DataFrame) -> DataFrame:
    """Business records per exact state string; every delivered record counts."""
    return keyed_count(businesses, "state", "n")


def frequency_encode(latest: DataFrame, all_records: DataFrame, column: str, name: str) -> DataFrame:
    """Give each latest record the number of all records sharing its ``column`` value.

    Null equals null. The counts table has one row per distinct value, far smaller
    than the businesses; adaptive execution broadcasts it from its measured size, so
    a city holding a third of all businesses is not joined in one task.
    """
    return encode_with_counts(latest, keyed_count(all_records, column, "n"), column, name)


def encode_with_counts(latest: DataFrame, counts: DataFrame, column: str, name: str) -> DataFrame:
    """Attach the ``n`` of ``counts`` (one row per ``column`` value) to each business; null equals null."""
    joined = latest.select("business_id", column).join(
        counts.select(F.col(column).alias("__v"), F.col("n").alias("__n")),
        F.col(column).eqNullSafe(F.col("__v")),
        "left",
    )
    return joined.select("business_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias(name))


def city_frequency_encode(latest_businesses: DataFrame, businesses: DataFrame) -> DataFrame:
    return frequency_encode(latest_businesses, businesses, "city", "city_count")


def state_frequency_encode(latest_businesses: DataFrame, businesses: DataFrame) -> DataFrame:
    return frequency_encode(latest_businesses, businesses, "state", "state_count")
