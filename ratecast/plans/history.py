"""What was known before each review, and how well that foretells its stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp_stars
from ratecast.operators.model import TreeParams, fit_rating_model
from ratecast.operators.timelines import as_of_join, bursts
from ratecast.plans.build import Build, write_and_read
from ratecast.session import run_folder
from ratecast.sources import ingest as I


def earlier_ratings(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``<name>_reviews`` and ``<name>_mean_stars`` over rows of the same ``key`` with an earlier date.

    Totals of whole days are summed up per key, and a window looks only inside one day, so
    the rows of a very popular key are spread over as many tasks as it has days.
    """
    days = reviews.withColumn("__day", F.floor(F.unix_seconds("date") / 86_400))
    totals = days.groupBy(key, "__day").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    past = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "__day", F.sum("n").over(past).alias("__n"), F.sum("s").over(past).alias("__s"))
    same_day = Window.partitionBy(key, "__day").orderBy(F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    inside = days.withColumn("__m", F.count(F.lit(1)).over(same_day)).withColumn("__t", F.sum("stars").over(same_day))
    count = F.coalesce("__n", F.lit(0)) + F.col("__m")
    total = F.coalesce("__s", F.lit(0.0)) + F.coalesce("__t", F.lit(0.0))
    return inside.join(before, [key, "__day"]).select(
        *reviews.columns, count.alias(f"{name}_reviews"), F.try_divide(total, count).alias(f"{name}_mean_stars")
    )


def rating_history_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each valid review with number and mean stars of earlier reviews by its user and of its business."""
    raw = Build(spark, data_dir).src.reviews.select("review_id", "user_id", "business_id", "date", "stars")
    found = earlier_ratings(earlier_ratings(I.split_reviews(raw).valid, "user_id", "user"), "business_id", "business")
    return write_and_read(found, out_dir or run_folder(spark, "rating-history"))


def business_record_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the version of its business's profile that was current when it was written."""
    src = Build(spark, data_dir).src
    reviews = I.unique_reviews(src.reviews.select("review_id", "business_id", "date"))
    versions = src.table("business_history").withColumnsRenamed({"stars": "business_stars", "review_count": "business_reviews"})
    found = as_of_join(reviews, versions, "business_id", "date", "valid_from", "version_id")
    return found.select("review_id", "business_id", "date", "version_id", "valid_from", "business_stars", "business_reviews", "is_open")


def review_bursts(spark: SparkSession, data_dir: str, speed: int = 10, least: int = 4) -> DataFrame:
    """Spells of at least ``least`` reviews that reach a business ``speed`` times as fast as usual."""
    reviews = I.unique_reviews(Build(spark, data_dir).src.reviews.select("review_id", "business_id", "date", "stars"))
    return bursts(reviews, "business_id", "date", "stars", speed, least).withColumnsRenamed({"n_events": "n_reviews", "mean_value": "mean_stars"})


HISTORY_FEATURES = ("user_reviews", "user_mean_stars", "business_reviews", "business_mean_stars")
BACKTEST_TREES = TreeParams(rounds=20, learning_rate=0.2, max_depth=4)


def future_ratings_backtest(spark: SparkSession, data_dir: str, params: TreeParams = BACKTEST_TREES) -> DataFrame:
    """Error of trees trained on all earlier years over the reviews of the latest calendar year (UTC).

    One row, beside the error of the earlier reviews' mean stars; none without earlier reviews.
    A user or business without earlier reviews has 0 for its mean stars, which no mean can be.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("date") / 86_400).cast("int")))
    rows = rating_history_features(spark, data_dir).select(
        year.alias("year"), F.col("stars").alias("label"), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in HISTORY_FEATURES]
    )
    schema = "test_year int, n_train bigint, n_test bigint, baseline_rmse double, rmse double"
    latest = rows.agg(F.max("year")).first()[0]
    past = rows.where(F.col("year") < latest)
    n_train, mean = past.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n_train:
        return spark.createDataFrame([], schema)
    model = fit_rating_model(past, params, HISTORY_FEATURES)
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("label") - guess, 2)))
    tested = model.transform(rows.where(F.col("year") == latest))
    found = tested.agg(F.count(F.lit(1)), error(F.lit(mean)), error(clamp_stars("prediction"))).first()
    return spark.createDataFrame([(latest, n_train, *found)], schema)
