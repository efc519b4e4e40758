"""Ingest: turn raw source deliveries into clean tables.

Profile tables (users, businesses, check-ins) keep the latest record of each key by
arrival order (``ingest_seq``). Activity tables (reviews, tips, photos) collapse
re-delivered copies. Rating files drop CSV header rows that were read as data and
set invalid labels aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import not_header_row, valid_stars
from ratecast.operators.records import latest_by_key


@dataclass
class Split:
    """Rows that passed a check and rows set aside, with a ``reason`` column."""

    valid: DataFrame
    quarantine: DataFrame


def latest_users(users: DataFrame) -> DataFrame:
    return latest_by_key(users, "user_id")


def latest_businesses(businesses: DataFrame) -> DataFrame:
    return latest_by_key(businesses, "business_id")


def latest_checkins(checkins: DataFrame) -> DataFrame:
    return latest_by_key(checkins, "business_id")


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; re-delivered copies are identical, so any one serves."""
    return reviews.dropDuplicates(["review_id"])


def split_reviews(reviews: DataFrame) -> Split:
    """Unique reviews, with null or out-of-range stars set aside."""
    ok = valid_stars("stars")  # copies are equal, so each part can drop its own
    bad = unique_reviews(reviews.where(~ok)).withColumn(
        "reason", F.when(F.col("stars").isNull(), F.lit("null stars")).otherwise(F.lit("stars outside [1, 5]"))
    )
    return Split(unique_reviews(reviews.where(ok)), bad)


def unique_tips(tips: DataFrame) -> DataFrame:
    """One row per tip (ingest_seq); repeated tips of one user to one business stay."""
    return tips.dropDuplicates(["ingest_seq"])


def unique_photos(photos: DataFrame) -> DataFrame:
    return photos.dropDuplicates(["photo_id"])


def photos_of_unknown_businesses(photos: DataFrame, businesses: DataFrame) -> DataFrame:
    return photos.join(businesses.select("business_id"), "business_id", "left_anti")


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows without the header lines a CSV reader may leave in the data."""
    return ratings.where(not_header_row())


def split_ratings(ratings: DataFrame) -> Split:
    """Training ratings: valid stars pass, the rest are set aside with a reason."""
    rows = rating_rows(ratings)
    ok = valid_stars("stars")
    bad = rows.where(~ok).withColumn(
        "reason", F.when(F.col("stars").isNull(), F.lit("null stars")).otherwise(F.lit("stars outside [1, 5]"))
    )
    return Split(rows.where(ok), bad)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return split_ratings(ratings).valid


def holdout_rows(holdout: DataFrame) -> DataFrame:
    """Pairs to score: header rows dropped, repeats and (possibly null) labels kept."""
    return rating_rows(holdout)


def is_unlabelled(pairs: DataFrame) -> bool:
    """True when no row carries a label, so evaluation must be skipped."""
    return pairs.where(F.col("stars").isNotNull()).limit(1).count() == 0
