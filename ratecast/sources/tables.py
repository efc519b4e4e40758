"""Source tables: their schemas and a reader over a folder of Parquet files.

Each source table is one Parquet file (or folder) named ``<table>.parquet`` inside a
data folder. Reading goes through ``spark.read.parquet`` so that Catalyst prunes
columns and pushes filters into the scan; nothing is read eagerly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLIMENTS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]

USERS_DDL = (
    "user_id string, name string, review_count bigint, member_since timestamp, "
    "useful bigint, funny bigint, cool bigint, fans bigint, average_stars double, "
    "friends string, "
    + ", ".join(f"{c} bigint" for c in COMPLIMENTS)
    + ", ingest_seq bigint"
)

BUSINESSES_DDL = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, "
    "review_count bigint, is_open bigint, attributes map<string,string>, "
    "categories string, hours map<string,string>, ingest_seq bigint"
)

REVIEWS_DDL = (
    "review_id string, user_id string, business_id string, stars double, "
    "useful bigint, funny bigint, cool bigint, text string, date timestamp, ingest_seq bigint"
)

TIPS_DDL = (
    "user_id string, business_id string, text string, date timestamp, "
    "compliment_count bigint, ingest_seq bigint"
)

PHOTOS_DDL = "photo_id string, business_id string, caption string, label string"

CHECKINS_DDL = "business_id string, time map<string,bigint>, ingest_seq bigint"

RATINGS_DDL = "user_id string, business_id string, stars double"

LEXICON_DDL = "token string, valence double"

BUSINESS_HISTORY_DDL = "version_id bigint, business_id string, valid_from timestamp, stars double, review_count bigint, is_open bigint"

LISTINGS_DDL = (
    "listing_id bigint, directory string, name string, address string, city string, latitude double, longitude double"
)

SCHEMAS: dict[str, str] = {
    "users": USERS_DDL,
    "businesses": BUSINESSES_DDL,
    "reviews": REVIEWS_DDL,
    "tips": TIPS_DDL,
    "photos": PHOTOS_DDL,
    "checkins": CHECKINS_DDL,
    "ratings": RATINGS_DDL,
    "holdout": RATINGS_DDL,
    "lexicon": LEXICON_DDL,
    "business_history": BUSINESS_HISTORY_DDL,
    "listings": LISTINGS_DDL,
}


def schema_of(table: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one source table with its declared schema, columns in declared order."""
    df = spark.read.parquet(table_path(data_dir, table))
    schema = schema_of(table)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """Lazy handles on the source tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def tips(self) -> DataFrame:
        return self.table("tips")

    @cached_property
    def photos(self) -> DataFrame:
        return self.table("photos")

    @cached_property
    def checkins(self) -> DataFrame:
        return self.table("checkins")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def holdout(self) -> DataFrame:
        return self.table("holdout")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")
