"""Wide feature tables per user and per business, and the 41-slot feature matrix.

Features are combined per entity first (one wide row per user, one per business),
then attached to the rating pairs with one join per side plus one for the pair's
tip sentiment. Outer joins are not reordered by the optimizer, so joining many
small lookups onto the large rating table one after another would shuffle it once
per lookup; this layout shuffles it once per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import FLAG_ATTRIBUTES
from ratecast.operators import categories, counts, profiles, social
from ratecast.operators.profiles import BUSINESS_PROFILE_COLUMNS, USER_PROFILE_COLUMNS
from ratecast.sources.tables import COMPLIMENTS

# The model's 41 inputs in slot order. BikeParking fills two slots.
FLAG_SLOTS = FLAG_ATTRIBUTES[:6] + ["BikeParking_2"] + FLAG_ATTRIBUTES[6:]
FEATURE_COLUMNS = (
    USER_PROFILE_COLUMNS
    + BUSINESS_PROFILE_COLUMNS
    + ["photo_count"]
    + FLAG_SLOTS
    + ["checkin_total", "tip_sentiment"]
    + COMPLIMENTS
    + ["city_count", "state_count", "user_review_count", "business_review_count", "category_score",
       "friend_tip_overlap"]
)
assert len(FEATURE_COLUMNS) == 41


def _zero_if_missing(name: str) -> F.Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)


def user_feature_table(latest_users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """One row per user: profile, compliments, review count and friend tip overlap."""
    prof = latest_users.select(
        "user_id", *profiles.user_profile_columns(), *profiles.user_compliment_columns()
    )
    review_counts = counts.user_review_count(reviews)
    overlap = social.friend_tip_overlap(latest_users, tips)
    return (
        prof.join(review_counts, "user_id", "left")
        .join(overlap, "user_id", "left")
        .select(
            "user_id",
            *USER_PROFILE_COLUMNS,
            *COMPLIMENTS,
            _zero_if_missing("user_review_count"),
            _zero_if_missing("friend_tip_overlap"),
        )
    )


def business_feature_table(
    latest_businesses: DataFrame,
    all_businesses: DataFrame,
    photos: DataFrame,
    latest_checkins: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per business: profile, photos, attribute flags, check-ins, location
    counts, review count and category score. Photos and reviews may hold copies."""
    return business_features_from_parts(
        latest_businesses,
        city_counts=counts.city_counts(all_businesses),
        state_counts=counts.state_counts(all_businesses),
        photo_counts=counts.photo_count(photos),
        checkin_totals=counts.checkin_total(latest_checkins),
        review_counts=counts.business_review_count(reviews),
    )


def business_features_from_parts(
    latest_businesses: DataFrame,
    city_counts: DataFrame,
    state_counts: DataFrame,
    photo_counts: DataFrame,
    checkin_totals: DataFrame,
    review_counts: DataFrame,
) -> DataFrame:
    """The business feature table from its per-key parts: ``city_counts`` (city, n),
    ``state_counts`` (state, n), ``photo_counts`` (business_id, photo_count),
    ``checkin_totals`` (business_id, checkin_total) and ``review_counts``
    (business_id, business_review_count)."""
    prof = latest_businesses.select(
        "business_id", *profiles.business_profile_columns(), *profiles.attribute_flag_columns()
    )
    joined = (
        prof.join(photo_counts.select("business_id", "photo_count"), "business_id", "left")
        .join(checkin_totals.select("business_id", "checkin_total"), "business_id", "left")
        .join(counts.encode_with_counts(latest_businesses, city_counts, "city", "city_count"), "business_id", "left")
        .join(counts.encode_with_counts(latest_businesses, state_counts, "state", "state_count"), "business_id", "left")
        .join(review_counts.select("business_id", "business_review_count"), "business_id", "left")
        .join(categories.category_score(latest_businesses).drop("top_category"), "business_id", "left")
    )
    return joined.select(
        "business_id",
        "business_stars",
        "business_profile_reviews",
        F.col("price_range").cast("double").alias("price_range"),
        _zero_if_missing("photo_count"),
        *FLAG_ATTRIBUTES,
        _zero_if_missing("checkin_total"),
        _zero_if_missing("city_count"),
        _zero_if_missing("state_count"),
        _zero_if_missing("business_review_count"),
        _zero_if_missing("category_score"),
    )


def _attach(pairs: DataFrame, user_features: DataFrame, business_features: DataFrame,
            tip_sentiment: DataFrame, how: str) -> DataFrame:
    users = user_features.withColumn("__user_known", F.lit(True))
    # Adaptive execution broadcasts the business side if its measured size allows it, and
    # otherwise splits the partition of the most popular business.
    businesses = business_features.withColumn("__business_known", F.lit(True))
    sentiment = tip_sentiment.select("business_id", "user_id", "tip_sentiment")
    return (
        pairs.join(users, "user_id", how)
        .join(businesses, "business_id", how)
        .join(sentiment, ["business_id", "user_id"], "left")
    )


def _matrix_columns() -> list[F.Column]:
    cols = []
    for name in FEATURE_COLUMNS:
        if name == "BikeParking_2":
            cols.append(F.col("BikeParking").alias("BikeParking_2"))
        elif name == "tip_sentiment":
            cols.append(F.coalesce(F.col("tip_sentiment"), F.lit(0.0)).alias("tip_sentiment"))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return cols


def training_matrix(
    valid_ratings: DataFrame, user_features: DataFrame, business_features: DataFrame, tip_sentiment: DataFrame
) -> DataFrame:
    """The 41 features plus ``label`` for every valid rating with a complete, known
    user and business; repeated ratings stay."""
    joined = _attach(valid_ratings, user_features, business_features, tip_sentiment, "inner")
    complete = profiles.user_profile_is_complete() & profiles.business_profile_is_complete()
    return joined.where(complete).select(
        "user_id", "business_id", *_matrix_columns(), F.col("stars").cast("double").alias("label")
    )


def scoring_matrix(
    pairs: DataFrame, user_features: DataFrame, business_features: DataFrame, tip_sentiment: DataFrame
) -> DataFrame:
    """The 41 features for every pair row, with ``is_cold`` instead of failing.

    A row is cold when its user or business is unknown or a required profile value
    is null; the unknown side's features are then null.
    """
    joined = _attach(pairs, user_features, business_features, tip_sentiment, "left")
    known = F.col("__user_known").isNotNull() & F.col("__business_known").isNotNull()
    complete = profiles.user_profile_is_complete() & profiles.business_profile_is_complete()
    is_cold = ~F.coalesce(known & complete, F.lit(False))
    return joined.select(
        "user_id", "business_id", *_matrix_columns(), F.col("stars").cast("double").alias("label"),
        is_cold.alias("is_cold"),
    )
