"""Category tokens: how common each one is, and a per-business score from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import list_tokens


def category_tokens(latest_businesses: DataFrame) -> DataFrame:
    """One row per token occurrence: (business_id, category); repeats within a list stay."""
    return latest_businesses.select(
        "business_id", F.explode(list_tokens("categories")).alias("category")
    )


def category_frequency(latest_businesses: DataFrame) -> DataFrame:
    """Occurrences of each category token over the latest record of every business."""
    return category_tokens(latest_businesses).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def category_score(latest_businesses: DataFrame) -> DataFrame:
    """Highest token frequency among a business's tokens divided by its token count.

    The token list is exploded, joined to the frequency table (one row per distinct
    token, broadcast by adaptive execution from its measured size), and folded back per
    business. ``top_category`` is the most frequent token, ties to the smallest.
    """
    tokens = category_tokens(latest_businesses)
    freq = tokens.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct token: adaptive execution broadcasts it from its measured
    # size, so a token carried by a third of all businesses is not joined in one task.
    scored = tokens.join(freq, "category", "left")
    # Largest frequency first, then the smallest token: min over (-n, token).
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category").alias("token")))
    return scored.groupBy("business_id").agg(
        (F.max("n") / F.count(F.lit(1))).cast("double").alias("category_score"),
        best["token"].alias("top_category"),
    )
