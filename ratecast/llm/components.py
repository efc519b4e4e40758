"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.tables import materialise


def _pairs(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.col(high).alias("high"), F.col(low).alias("low")).where("high <> low").distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(member, root)`` for every vertex of ``edges``; the root is its component's least vertex.

    Alternates the two star steps of Kiveris et al. (2014): each vertex first ties its
    larger neighbours, then its smaller ones, to the least neighbour it knows. Both are
    a grouped minimum joined back, so a vertex with very many neighbours is never held
    in one place. Each round's edges are written once. Rows with a null end are ignored.
    """
    links = materialise(
        _pairs(edges.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).where(F.col(a).isNotNull() & F.col(b).isNotNull()), "x", "y"),
        "links",
    )
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least("at", F.min("other")).alias("least"))
        large = _pairs(both.join(least, "at").where("other > at"), "other", "least")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        links = materialise(
            _pairs(small.select("low", "least").union(small.select("high", "least")), "low", "least"), "links"
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("high").alias("member"), F.col("low").alias("root"))
    return roots.union(links.select("low", "low").distinct())
