"""A small hand-made data set with worked-out expected values.

All rows are invented for the tests. Arrival order (``ingest_seq``) follows the order
of the rows below, so "latest" means "listed last".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.sources.tables import schema_of

USERS = [
    {"user_id": "u1", "review_count": 10, "useful": 4, "fans": 3, "funny": 2, "cool": 1, "average_stars": 4.2,
     "friends": "u2, u3, u9", "compliment_hot": 7, "compliment_more": 0, "compliment_photos": 9},
    {"user_id": "u2", "review_count": 5, "useful": 0, "fans": 0, "funny": 0, "cool": 0, "average_stars": 2.5,
     "friends": "u1, u1"},
    {"user_id": "u3", "review_count": 2, "useful": 1, "fans": 0, "funny": 0, "cool": 0, "average_stars": 3.0,
     "friends": "u1, u3"},
    {"user_id": "u4", "review_count": 1, "useful": 0, "fans": 0, "funny": 0, "cool": 0, "average_stars": 5.0,
     "friends": "None"},
]

BUSINESSES = [
    {"business_id": "b1", "stars": 4.5, "review_count": 120, "city": "Springfield", "state": "IL",
     "categories": "Pizza, Restaurants",
     "attributes": {"RestaurantsPriceRange2": "2", "Caters": "True", "HasTV": "False", "GoodForKids": "True",
                    "DogsAllowed": "False", "BikeParking": "True"}},
    {"business_id": "b2", "stars": 3.0, "review_count": 8, "city": "Springfield", "state": "MO",
     "categories": "Restaurants, Fast Food, Burgers",
     "attributes": {"RestaurantsDelivery": "True", "OutdoorSeating": "None", "BusinessAcceptsCreditCards": "true",
                    "RestaurantsGoodForGroups": None, "RestaurantsReservations": "true",
                    "RestaurantsTakeOut": "True"}},
    {"business_id": "b3", "stars": 2.5, "review_count": 3, "city": None, "state": "IL", "categories": None,
     "attributes": None},
    {"business_id": "b4", "stars": 5.0, "review_count": 4, "city": "springfield", "state": "IL", "categories": None,
     "attributes": {}},
    {"business_id": "b5", "stars": 3.5, "review_count": 40, "city": "", "state": "MO",
     "categories": "FastFood, Pizza, Pizza", "attributes": {"RestaurantsPriceRange2": "4"}},
]

PHOTOS = [
    {"photo_id": "p1", "business_id": "b1"},
    {"photo_id": "p2", "business_id": "b1"},
    {"photo_id": "p3", "business_id": "b2"},
]

CHECKINS = [
    {"business_id": "b1", "time": {"Fri-18": 3, "Sat-12": 4}},
    {"business_id": "b2", "time": {"Mon-9": 10}},
    {"business_id": "b2", "time": {"Tue-9": 1}},
    {"business_id": "b3", "time": {}},
]

TIPS = [
    {"user_id": "u1", "business_id": "b2", "text": "good"},
    {"user_id": "u2", "business_id": "b1", "text": "bad"},
    {"user_id": "u3", "business_id": "b1", "text": "good"},
    {"user_id": "u1", "business_id": "b1", "text": "bad"},
    {"user_id": "u1", "business_id": "b1", "text": "good"},
    {"user_id": "u3", "business_id": "b2", "text": "good"},
    {"user_id": "u3", "business_id": "b2", "text": None},
]

REVIEWS = [
    {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5.0},
    {"review_id": "r2", "user_id": "u1", "business_id": "b1", "stars": 4.0},
    {"review_id": "r3", "user_id": "u1", "business_id": "b2", "stars": 3.0},
    {"review_id": "r4", "user_id": "u2", "business_id": "b2", "stars": 2.0},
]

# Invented valences.
LEXICON = [{"token": "good", "valence": 2.0}, {"token": "bad", "valence": -2.5}]

SEQ_BASE = {"users": 1_000, "businesses": 2_000, "checkins": 3_000, "tips": 4_000, "reviews": 5_000}


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(table)
    names = [f.name for f in schema.fields]
    filled = []
    for i, row in enumerate(rows):
        record = {n: row.get(n) for n in names}
        if "ingest_seq" in names and record["ingest_seq"] is None:
            record["ingest_seq"] = SEQ_BASE[table] + i
        filled.append(tuple(record[n] for n in names))
    return spark.createDataFrame(filled, schema)


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "users": frame(spark, "users", USERS),
        "businesses": frame(spark, "businesses", BUSINESSES),
        "photos": frame(spark, "photos", PHOTOS),
        "checkins": frame(spark, "checkins", CHECKINS),
        "tips": frame(spark, "tips", TIPS),
        "reviews": frame(spark, "reviews", REVIEWS),
        "lexicon": frame(spark, "lexicon", LEXICON),
    }
