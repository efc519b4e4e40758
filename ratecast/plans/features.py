"""Feature jobs over a data folder: one function per feature table.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame, except the
wide feature tables and matrices, which are written to a run folder (they are the
inputs of the model jobs) and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import categories, counts, profiles, sentiment, social
from ratecast.plans.build import Build, write_and_read
from ratecast.session import run_folder


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_profile(Build(spark, data_dir).latest_users)


def user_compliments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_compliments(Build(spark, data_dir).latest_users)


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.business_profile(Build(spark, data_dir).latest_businesses)


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.attribute_flags(Build(spark, data_dir).latest_businesses)


def photo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.photo_count(Build(spark, data_dir).src.photos)


def checkin_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.checkin_total(Build(spark, data_dir).latest_checkins)


def checkin_total_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.checkin_total_all_records(Build(spark, data_dir).src.checkins)


def user_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.user_review_count(Build(spark, data_dir).src.reviews)


def business_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.business_review_count(Build(spark, data_dir).src.reviews)


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.city_counts(Build(spark, data_dir).src.businesses)


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.state_counts(Build(spark, data_dir).src.businesses)


def city_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return counts.city_frequency_encode(b.latest_businesses, b.src.businesses)


def state_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return counts.state_frequency_encode(b.latest_businesses, b.src.businesses)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_frequency(Build(spark, data_dir).latest_businesses)


def category_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_score(Build(spark, data_dir).latest_businesses)


def last_tip_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.last_tip_business(Build(spark, data_dir).src.tips)


def friend_tip_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return social.friend_tip_overlap(b.latest_users, b.src.tips)


def users_by_friend_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return social.users_by_friend_overlap(social.friend_tip_overlap(b.latest_users, b.src.tips))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return social.friend_edges(b.latest_users, b.src.users)


def friend_shared_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return social.friend_shared_business_count(b.latest_users, b.src.tips)


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every tip (one row per ingest_seq)."""
    b = Build(spark, data_dir)
    return sentiment.tip_text_sentiment(b.unique_tips, b.src.lexicon)


def latest_tip_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.latest_tip_per_pair(Build(spark, data_dir).unique_tips)


def pair_tip_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return sentiment.pair_tip_sentiment(b.unique_tips, b.src.lexicon)


def tip_sentiment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pre-job of the rating job: score each pair's latest tip and save the pair table."""
    b = Build(spark, data_dir)
    path = out_dir or run_folder(spark, "tip-sentiment")
    return write_and_read(sentiment.pair_tip_sentiment(b.unique_tips, b.src.lexicon), path)


def user_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = Build(spark, data_dir)
    return write_and_read(b.user_features, out_dir or run_folder(spark, "user-features"))


def business_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    b = Build(spark, data_dir)
    return write_and_read(b.business_features, out_dir or run_folder(spark, "business-features"))


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 features and label of every usable training rating, written once."""
    return Build(spark, data_dir, materialize=True, label="training-matrix").training_matrix


def holdout_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 features of every holdout row, cold rows marked, written once."""
    return Build(spark, data_dir, materialize=True, label="holdout-matrix").holdout_matrix
