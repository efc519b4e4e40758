"""Graph operators over tables of edges: connected groups, triangles, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.skew import salted_join
from ratecast.session import run_folder


def _written(df: DataFrame, label: str) -> DataFrame:
    """Write the result of a round, so that the next one doesn't repeat it."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, group_id)`` for every vertex of ``edges``; the group is its least vertex.

    Each round a vertex takes the least group among its neighbours', then the group of that
    group's own vertex, so distances shrink by half or more.
    """
    both = edges.select(F.col(a).alias("id"), F.col(b).alias("other")).union(edges.select(b, a)).distinct()
    both = _written(both, "edges")
    groups, total = both.groupBy("id").agg(F.least("id", F.min("other")).alias("group_id")), None
    while True:
        groups = _written(groups, "groups")
        changed = groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
        if changed == total:
            return groups
        total = changed
        nearest = both.join(groups.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("group_id").alias("__near"))
        moved = groups.join(nearest, "id").select("id", F.least("group_id", "__near").alias("__to"))
        heads = groups.select(F.col("id").alias("__to"), "group_id")
        groups = moved.join(heads, "__to").select("id", F.least("__to", "group_id").alias("group_id"))


def triangles(edges: DataFrame) -> DataFrame:
    """``(id, n_neighbours, n_triangles)`` for every vertex of an undirected graph.

    ``edges`` has each edge once, in either direction, as ``a`` and ``b``. Edges are pointed
    from the vertex with fewer neighbours to that with more: no vertex then has many outgoing
    ones, and each triangle is found once, at its least connected vertex.
    """
    ends = edges.select(F.col("a").alias("id")).union(edges.select("b"))
    degrees = _written(ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbours")), "degrees")
    ranked = edges.join(degrees.toDF("a", "__na"), "a").join(degrees.toDF("b", "__nb"), "b")
    ends = F.array_sort(F.array(F.struct(F.col("__na").alias("n"), F.col("a").alias("id")), F.struct(F.col("__nb").alias("n"), F.col("b").alias("id"))))
    pointed = _written(ranked.select(ends.alias("e")).select(F.col("e")[0]["id"].alias("low"), F.col("e")[1].alias("high")), "pointed-edges")
    corners = salted_join(pointed, pointed.withColumnRenamed("high", "third"), "low").where("high < third")
    closing = pointed.select(F.col("low").alias("__second"), F.col("high.id").alias("__third"))
    closed = corners.select("low", F.col("high.id").alias("__second"), F.col("third.id").alias("__third")).join(closing, ["__second", "__third"])
    found = closed.select(F.explode(F.array("low", "__second", "__third")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    return degrees.join(found, "id", "left").select("id", "n_neighbours", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))


def influence(vertices: DataFrame, links: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``(id, influence)``: how often a reader who follows links at random is at each vertex.

    With probability ``1 - damping``, or at a vertex without outgoing links, the reader starts
    anew anywhere. ``vertices`` has ``id``, each once; ``links`` has ``source`` and ``target``,
    both among them, each link once. ``error`` is the largest relative error of a value.
    """
    outgoing = links.groupBy("source").agg(F.count(F.lit(1)).alias("__out"))
    weighted = _written(links.join(outgoing, "source"), "links")
    known = vertices.join(outgoing.withColumnRenamed("source", "id"), "id", "left").select("id", F.col("__out").isNull().alias("__ends"))
    n = vertices.count()
    ranks = _written(known.withColumn("influence", F.lit(1.0 / max(n, 1))).withColumn("__change", F.lit(1.0)), "influence")
    while n:
        change, ending = ranks.agg(F.max("__change"), F.sum(F.when(F.col("__ends"), F.col("influence")))).first()
        # What is still to come shrinks by the damping each round.
        if change * damping / (1 - damping) < error / 2:
            break
        passed = weighted.join(ranks.select(F.col("id").alias("source"), "influence"), "source")
        received = passed.groupBy(F.col("target").alias("id")).agg(F.sum(F.col("influence") / F.col("__out")).alias("__in"))
        base = (1 - damping) / n + damping * (ending or 0.0) / n
        updated = ranks.join(received, "id", "left").withColumn("__new", F.lit(base) + damping * F.coalesce("__in", F.lit(0.0)))
        ranks = _written(
            updated.select("id", "__ends", F.col("__new").alias("influence"), (F.abs(F.col("__new") - F.col("influence")) / F.col("__new")).alias("__change")),
            "influence",
        )
    return ranks.select("id", "influence")
