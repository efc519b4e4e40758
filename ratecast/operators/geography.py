"""Pairs of places near each other.

Places are points of a sphere, and space is cut into cubes as wide as the distance asked for.
Two places within it lie in the same cube or in neighbouring ones, also across the 180th
meridian and around the poles, so only those meet.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.skew import salted_join

EARTH_KM = 6371.0
#: Cubes are never smaller than this, in km.
SMALLEST = 1e-3


def distance_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    across = F.pow(F.sin(F.radians(latitude_b - latitude_a) / 2), 2)
    along = F.pow(F.sin(F.radians(longitude_b - longitude_a) / 2), 2)
    part = across + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * along
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def near_pairs(places: DataFrame, radius_km: float) -> DataFrame:
    """Every pair ``a.id < b.id`` of ``places`` at most ``radius_km`` apart, as structs ``a`` and ``b``, with ``distance_km``.

    ``places`` has ``id``, ``latitude`` and ``longitude``, none of them null, and any further
    columns. Places of one crowded cube are compared by several tasks.
    """
    if radius_km < 0:
        raise ValueError("the distance must not be negative")
    width = max(radius_km * (1 + 1e-9), SMALLEST)
    up, around = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up))
    cube = [F.floor(p * (EARTH_KM / width)) for p in point]
    placed = places.select(F.struct(*places.columns).alias("place"), *[c.alias(n) for n, c in zip("xyz", cube, strict=True)])
    # Of two neighbouring cubes only one looks into the other.
    steps = [s for s in product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]
    seen = F.explode(F.array(*[F.struct(*[(F.col(n) + d).alias(n) for n, d in zip("xyz", s, strict=True)]) for s in steps]))
    own = placed.select(F.struct("x", "y", "z").alias("cube"), F.col("place").alias("a"))
    looked_at = placed.select(seen.alias("cube"), F.col("place").alias("b"), F.struct("x", "y", "z").alias("home"))
    met = salted_join(own, looked_at, "cube").where((F.col("cube") != F.col("home")) | (F.col("a.id") < F.col("b.id")))
    distance = distance_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    ordered = F.col("a.id") < F.col("b.id")
    return met.withColumn("distance_km", distance).where(F.col("distance_km") <= radius_km).select(
        F.when(ordered, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(ordered, F.col("b")).otherwise(F.col("a")).alias("b"), "distance_km"
    )
