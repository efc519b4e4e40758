"""Jobs on where businesses are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.geography import near_pairs
from ratecast.operators.graph import connected_groups
from ratecast.plans.build import Build, write_and_read
from ratecast.session import run_folder


def businesses_within_radius(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """All pairs of businesses at most ``radius_km`` apart, with their distance.

    Only businesses whose latest record has a place on earth take part.
    """
    latest = Build(spark, data_dir).latest_businesses
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("business_id").isNotNull()
    pairs = near_pairs(latest.where(valid).select(F.col("business_id").alias("id"), "latitude", "longitude"), radius_km)
    return pairs.select(F.col("a.id").alias("business_a"), F.col("b.id").alias("business_b"), "distance_km")


def duplicate_businesses(spark: SparkSession, data_dir: str, radius_km: float = 0.1, spelling: int = 5) -> DataFrame:
    """Listings of several directories with a common key per business.

    Two listings match when they are at most ``radius_km`` apart and at most one in ``spelling``
    characters of the longer name differs, whatever its case. Matches join listings to one
    business, also through others; its key is the smallest id.
    """
    listings = Build(spark, data_dir).src.table("listings")
    name = F.lower("name")
    places = listings.where("latitude is not null and longitude is not null and name <> ''").select(
        F.col("listing_id").alias("id"), "latitude", "longitude", name.alias("name"), F.length(name).alias("size")
    )
    longer = F.greatest("a.size", "b.size")
    alike = (spelling * F.abs(F.col("a.size") - F.col("b.size")) <= longer) & (spelling * F.levenshtein("a.name", "b.name") <= longer)
    matches = near_pairs(places, radius_km).where(alike).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    groups = connected_groups(write_and_read(matches, run_folder(spark, "matching-listings")), "a", "b")
    keyed = listings.join(groups.withColumnRenamed("id", "listing_id"), "listing_id", "left").select(
        "listing_id", F.coalesce("group_id", "listing_id").alias("business_key")
    )
    sizes = keyed.groupBy("business_key").agg(F.count(F.lit(1)).alias("n_listings"))
    return keyed.join(sizes, "business_key").select("listing_id", "business_key", "n_listings")
