"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0

# The business attributes encoded as yes/no flags, in feature order.
FLAG_ATTRIBUTES = [
    "Caters", "HasTV", "DogsAllowed", "GoodForKids", "RestaurantsDelivery", "BikeParking",
    "OutdoorSeating", "BusinessAcceptsCreditCards", "RestaurantsGoodForGroups",
    "RestaurantsReservations", "RestaurantsTakeOut",
]
PRICE_ATTRIBUTE = "RestaurantsPriceRange2"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header_row(user: str | Column = "user_id", business: str | Column = "business_id") -> Column:
    """A CSV header that was read as data: both id columns hold their own names."""
    return (col_of(user) == F.lit("user_id")) & (col_of(business) == F.lit("business_id"))


def not_header_row(user: str | Column = "user_id", business: str | Column = "business_id") -> Column:
    # Ids are never null in the rating tables; coalesce keeps a null id a data row.
    return ~F.coalesce(is_header_row(user, business), F.lit(False))


def valid_stars(stars: str | Column = "stars") -> Column:
    s = col_of(stars)
    return s.isNotNull() & (s >= F.lit(MIN_STARS)) & (s <= F.lit(MAX_STARS))


def clamp_stars(raw: str | Column) -> Column:
    """Limit a prediction to [1, 5] without rounding; a null stays null.

    ``least``/``greatest`` skip nulls, so a bare clamp would turn null into 5.0.
    """
    r = col_of(raw)
    return (
        F.when(r.isNull(), F.lit(None).cast("double"))
        .when(r < F.lit(MIN_STARS), F.lit(MIN_STARS))
        .when(r > F.lit(MAX_STARS), F.lit(MAX_STARS))
        .otherwise(r.cast("double"))
    )


def list_tokens(text: str | Column) -> Column:
    """Split a comma-joined list: delete every U+0020 space, split on commas.

    A null list reads as the single token 'None' and an empty one as one empty token,
    the way a stringified missing value would.
    """
    t = F.coalesce(col_of(text), F.lit("None"))
    return F.split(F.replace(t, F.lit(" "), F.lit("")), ",", -1)


def price_range(attributes: str | Column = "attributes") -> Column:
    """Price tier as an int: digits only (outer white space allowed), else 0."""
    value = F.try_element_at(col_of(attributes), F.lit(PRICE_ATTRIBUTE))
    digits = F.regexp_extract(value, r"^\s*([0-9]+)\s*$", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0))


def attribute_flag(name: str, attributes: str | Column = "attributes") -> Column:
    """1.0 when the attribute is exactly 'True', 0.0 when present otherwise, 0.5 when absent."""
    a = col_of(attributes)
    present = F.coalesce(F.map_contains_key(a, F.lit(name)), F.lit(False))
    value = F.try_element_at(a, F.lit(name))
    return (
        F.when(~present, F.lit(0.5))
        .when(F.coalesce(value == F.lit("True"), F.lit(False)), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def map_value_sum(m: str | Column) -> Column:
    """Sum of a map's values; 0 for a null or empty map."""
    total = F.aggregate(
        F.map_values(col_of(m)), F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def as_double(c: str | Column, default: float | None = None) -> Column:
    x = col_of(c).cast("double")
    return F.coalesce(x, F.lit(float(default))) if default is not None else x
