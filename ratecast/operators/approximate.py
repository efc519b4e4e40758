"""Approximate aggregates over reviews: distinct reviewers, star quantiles, and
similar businesses by MinHash locality-sensitive hashing.

Quantile sketches and minimum hashes are mergeable per-group summaries, so Spark
combines them map-side and a business holding a tenth of all reviews costs one
partial summary per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.counts import distinct_count
from ratecast.operators.skew import salted_join
from ratecast.session import run_folder

QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Distinct reviewers per business.

    Every business is counted in the same way, by a distinct count that is spread over
    (business, reviewer) before it is summed up. It reads the reviews once and its error
    is zero, within any bound that a sketch could keep.
    """
    counted = distinct_count(reviews, "business_id", "user_id", "n")
    return counted.select("business_id", F.col("n").cast("double").alias("estimated_reviewers"))


def approx_rating_quantiles(unique_reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per business: review count and approximate median and 90th percentile of stars."""
    q = F.percentile_approx("stars", [0.5, 0.9], accuracy)
    return unique_reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), q.alias("__q")
    ).select(
        "business_id",
        "n_reviews",
        F.col("__q")[0].cast("double").alias("median_stars"),
        F.col("__q")[1].cast("double").alias("p90_stars"),
    )


def minhash_signatures(reviewer_sets: DataFrame, n_hashes: int, seed: int) -> DataFrame:
    """Per business, the size of its set and the minimum of each of ``n_hashes`` seeded hashes over its reviewers."""
    mins = [F.min(F.xxhash64(F.lit(seed + i), F.col("user_id"))).alias(f"__h{i}") for i in range(n_hashes)]
    return reviewer_sets.groupBy("business_id").agg(F.first("size").alias("size"), *mins)


def similar_businesses(
    reviews: DataFrame,
    threshold: float = 0.5,
    min_reviewers: int = 5,
    bands: int = 32,
    rows_per_band: int = 3,
    seed: int = 7,
) -> DataFrame:
    """Business pairs a < b whose reviewer sets have Jaccard >= ``threshold``.

    Candidates are pairs that agree on every hash of at least one band of MinHash
    signatures; a pair with Jaccard s becomes a candidate with probability
    1 - (1 - s^r)^b (0.986 at s = 0.5 with 32 bands of 3, while a pair sharing one of
    nine reviewers collides in a band with probability 1/729). Candidates whose set
    sizes already rule out the threshold (Jaccard <= smaller / larger) are dropped,
    and the rest are checked exactly against the reviewer sets, so every returned
    pair is a true one.
    """
    spark = reviews.sparkSession
    reviewers = reviews.select("business_id", "user_id").distinct()
    sizes = reviewers.groupBy("business_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_reviewers)
    path = run_folder(spark, "reviewer-sets")
    reviewers.join(sizes, "business_id").write.parquet(path)
    members = spark.read.parquet(path)
    n_hashes = bands * rows_per_band
    sig = minhash_signatures(members, n_hashes, seed)
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"__h{b * rows_per_band + j}") for j in range(rows_per_band)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    # Both sides of the join and its counts of frequent buckets read them; written, the hashes are computed once.
    path = run_folder(spark, "signature-buckets")
    sig.select("business_id", "size", F.explode(band_keys).alias("bucket")).write.parquet(path)
    buckets = spark.read.parquet(path)
    left = buckets.select("bucket", F.col("business_id").alias("business_a"), F.col("size").alias("__na"))
    right = buckets.select("bucket", F.col("business_id").alias("business_b"), F.col("size").alias("__nb"))
    candidates = (
        salted_join(left, right, "bucket")
        .where(F.col("business_a") < F.col("business_b"))
        .where(F.least("__na", "__nb") >= F.lit(threshold) * F.greatest("__na", "__nb"))
        .drop("bucket")
        .distinct()
    )
    members_a = members.select(F.col("business_id").alias("business_a"), "user_id")
    members_b = members.select(F.col("business_id").alias("business_b"), "user_id")
    # A business's reviewers times its candidate partners, salted by the reviewers.
    shared = (
        salted_join(members_a, candidates, "business_a")
        .join(members_b, ["business_b", "user_id"])
        .groupBy("business_a", "business_b", "__na", "__nb")
        .agg(F.count(F.lit(1)).alias("__inter"))
    )
    jaccard = F.col("__inter") / (F.col("__na") + F.col("__nb") - F.col("__inter"))
    return shared.select("business_a", "business_b", jaccard.cast("double").alias("jaccard")).where(
        F.col("jaccard") >= threshold
    )
