"""Friend-graph features: the friend list as edges, and tip overlap with friends.

The friend list is a comma-joined text column, so the graph is built with
``explode`` into an edge table; everything after that is joins and grouped counts.
Users without tips are dropped before a list is exploded, and a user with thousands
of friends spreads over many tasks because the exploded edges are shuffled by the
friend's id, not the user's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import list_tokens
from ratecast.operators.ranking import global_position
from ratecast.operators.skew import salted_join


def last_tip_business(tips: DataFrame) -> DataFrame:
    """The business of each user's latest tip (highest ingest_seq, not date); copies don't matter."""
    return tips.groupBy("user_id").agg(F.max_by("business_id", "ingest_seq").alias("business_id"))


def friend_entries(latest_users: DataFrame) -> DataFrame:
    """Every entry of every friend list: (user_id, friend_id), repeats and self-links kept.

    A null list yields the single entry 'None', an empty list one empty entry.
    """
    return latest_users.select("user_id", F.explode(list_tokens("friends")).alias("friend_id"))


def friend_edges(latest_users: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user, friend) edges with their multiplicity, self flag and whether the friend is known."""
    entries = friend_entries(latest_users).where(
        (F.col("friend_id") != F.lit("None")) & (F.col("friend_id") != F.lit(""))
    )
    edges = entries.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("n"))
    known = users.select(F.col("user_id").alias("__known")).distinct()
    return edges.join(known, F.col("friend_id") == F.col("__known"), "left").select(
        "user_id",
        "friend_id",
        "n",
        (F.col("friend_id") == F.col("user_id")).alias("is_self"),
        F.col("__known").isNotNull().alias("friend_known"),
    )


def friend_tip_overlap(latest_users: DataFrame, tips: DataFrame) -> DataFrame:
    """Per user, the friend entries whose latest-tipped business equals the user's own.

    Repeats and the user's own id count as entries; users without tips get 0.
    """
    last = last_tip_business(tips)
    tipped = latest_users.select("user_id", "friends").join(
        last.withColumnRenamed("business_id", "__biz"), "user_id"
    )
    entries = tipped.select("user_id", "__biz", F.explode(list_tokens("friends")).alias("friend_id"))
    friend_last = last.select(F.col("user_id").alias("friend_id"), F.col("business_id").alias("__biz"))
    matched = entries.join(friend_last, ["friend_id", "__biz"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return latest_users.select("user_id").join(matched, "user_id", "left").select(
        "user_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("friend_tip_overlap")
    )


def users_by_friend_overlap(overlap: DataFrame) -> DataFrame:
    """Users ranked 1..N by friend_tip_overlap ascending, then user_id."""
    return global_position(overlap, ["friend_tip_overlap", "user_id"], "position").select(
        "user_id", "friend_tip_overlap", "position"
    )


def friend_shared_business_count(latest_users: DataFrame, tips: DataFrame) -> DataFrame:
    """Per user, the friend entries that tipped at least one business the user also tipped.

    The join runs from the friend edges (only users and friends who tipped at all)
    through the user's tipped businesses to a membership test on (friend, business),
    so it never pairs up all tippers of one popular business.
    """
    tipped = tips.select("user_id", "business_id").distinct()
    tippers = tipped.select("user_id").distinct()
    entries = friend_entries(latest_users).join(tippers, "user_id", "left_semi")
    edges = (
        entries.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("mult"))
        .join(tippers.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    )
    # Edges of a user times the user's tipped businesses: salted, since a user with
    # many friends and many tips would otherwise expand inside one task.
    via_business = salted_join(edges, tipped, "user_id")
    friend_tips = tipped.select(F.col("user_id").alias("friend_id"), "business_id")
    shared = (
        via_business.join(friend_tips, ["friend_id", "business_id"], "left_semi")
        .select("user_id", "friend_id", "mult")
        .dropDuplicates(["user_id", "friend_id"])
        .groupBy("user_id")
        .agg(F.sum("mult").alias("__n"))
    )
    return latest_users.select("user_id").join(shared, "user_id", "left").select(
        "user_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n")
    )
