"""Per-entity profile features taken from the latest user and business records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import FLAG_ATTRIBUTES, as_double, attribute_flag, price_range
from ratecast.sources.tables import COMPLIMENTS

USER_PROFILE_COLUMNS = ["user_profile_reviews", "useful", "fans", "funny", "cool", "average_stars"]
BUSINESS_PROFILE_COLUMNS = ["business_stars", "business_profile_reviews", "price_range"]
# Absent compliments and attribute flags are encoded as this middle value.
ABSENT = 0.5


def user_profile_columns() -> list[F.Column]:
    return [
        as_double("review_count").alias("user_profile_reviews"),
        as_double("useful").alias("useful"),
        as_double("fans").alias("fans"),
        as_double("funny").alias("funny"),
        as_double("cool").alias("cool"),
        as_double("average_stars").alias("average_stars"),
    ]


def user_compliment_columns() -> list[F.Column]:
    return [as_double(c, ABSENT).alias(c) for c in COMPLIMENTS]


def business_profile_columns() -> list[F.Column]:
    return [
        as_double("stars").alias("business_stars"),
        as_double("review_count").alias("business_profile_reviews"),
        price_range("attributes").alias("price_range"),
    ]


def attribute_flag_columns() -> list[F.Column]:
    return [attribute_flag(name, "attributes").alias(name) for name in FLAG_ATTRIBUTES]


def user_profile(latest_users: DataFrame) -> DataFrame:
    """Six profile values per user as doubles; nulls stay null (the user is then cold)."""
    return latest_users.select("user_id", *user_profile_columns())


def user_compliments(latest_users: DataFrame) -> DataFrame:
    """The eleven compliment counts as doubles, an absent (null) count as 0.5."""
    return latest_users.select("user_id", *user_compliment_columns())


def business_profile(latest_businesses: DataFrame) -> DataFrame:
    """Stars, review count and price tier per business."""
    return latest_businesses.select("business_id", *business_profile_columns())


def attribute_flags(latest_businesses: DataFrame) -> DataFrame:
    """Eleven yes/no attributes encoded 1.0 ('True'), 0.0 (other value) or 0.5 (absent)."""
    return latest_businesses.select("business_id", *attribute_flag_columns())


def user_profile_is_complete(prefix: str = "") -> F.Column:
    cols = [F.col(prefix + c).isNotNull() for c in USER_PROFILE_COLUMNS]
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def business_profile_is_complete(prefix: str = "") -> F.Column:
    cols = [F.col(prefix + c).isNotNull() for c in BUSINESS_PROFILE_COLUMNS]
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out
