"""Jobs on the friend graph as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import graph
from ratecast.plans.build import write_and_read
from ratecast.plans.features import friend_edges
from ratecast.session import run_folder
from ratecast.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and known friend they list, other than themselves."""
    links = friend_edges(spark, data_dir).where("friend_known and not is_self").select("user_id", "friend_id").distinct()
    return write_and_read(links, run_folder(spark, "friend-links"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users").select(F.col("user_id").alias("id")).distinct()


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of each user's friends are friends too, and which share of all pairs that is.

    Two users are friends when at least one lists the other.
    """
    edges = _links(spark, data_dir).select(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")).distinct()
    found = _users(spark, data_dir).join(graph.triangles(edges), "id", "left").fillna(0, ["n_neighbours", "n_triangles"])
    n = F.col("n_neighbours")
    closeness = F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2))
    return found.select(F.col("id").alias("user_id"), n.alias("n_friends"), "n_triangles", closeness.alias("closeness"))


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each user is: listed by many users who are themselves central. All values sum to 1."""
    links = _links(spark, data_dir).toDF("source", "target")
    return graph.influence(_users(spark, data_dir), links).select(F.col("id").alias("user_id"), "influence")
