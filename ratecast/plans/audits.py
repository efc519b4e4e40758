"""Audit and approximate-aggregate jobs over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import approximate as A
from ratecast.operators import audits as Q
from ratecast.plans.build import Build
from ratecast.sources.ingest import rating_rows

SOURCE_TABLES = ("users", "businesses", "reviews", "tips", "photos", "checkins", "ratings", "holdout", "lexicon")


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_reviewers(Build(spark, data_dir).src.reviews)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_rating_quantiles(Build(spark, data_dir).unique_reviews)


def approx_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.similar_businesses(Build(spark, data_dir).src.reviews)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to users or businesses that the profile tables do not hold."""
    src = Build(spark, data_dir).src
    ratings, holdout = rating_rows(src.ratings), rating_rows(src.holdout)
    parts = []
    for name, table in (("ratings", ratings), ("holdout", holdout), ("reviews", src.reviews), ("tips", src.tips)):
        parts.append(Q.orphan_counts(table, "user_id", src.users, "user_id", name))
        parts.append(Q.orphan_counts(table, "business_id", src.businesses, "business_id", name))
    parts.append(Q.orphan_counts(src.photos, "business_id", src.businesses, "business_id", "photos"))
    parts.append(Q.orphan_counts(src.checkins, "business_id", src.businesses, "business_id", "checkins"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and repeated first-column keys in every source table."""
    src = Build(spark, data_dir).src
    return reduce(DataFrame.unionByName, [Q.duplicate_counts(src.table(t), t) for t in SOURCE_TABLES])


def late_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_reviews(Build(spark, data_dir).unique_reviews)
