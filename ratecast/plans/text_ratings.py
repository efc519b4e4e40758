"""Stars that a text expresses, learned from the reviews instead of a fixed word list."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp_stars
from ratecast.operators.sentiment import latest_tip_per_pair
from ratecast.plans.build import Build, write_and_read
from ratecast.session import run_folder
from ratecast.sources import ingest as I

#: Slots that words and pairs of neighbouring words are hashed into.
SLOTS = 1 << 16
SEED, TEST_SHARE = 42, 0.2


def text_pipeline() -> Pipeline:
    """Linear regression of ``stars`` on which words and word pairs ``text`` has."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{M}\p{N}']+", gaps=False),
            NGram(inputCol="words", outputCol="pairs", n=2),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=SLOTS, binary=True),
            LinearRegression(labelCol="stars", regParam=0.1, standardization=False, maxIter=20, solver="l-bfgs"),
        ]
    )


def expressed_stars(model: PipelineModel, texts: DataFrame, name: str) -> DataFrame:
    """``texts`` with the stars that ``text`` expresses, within the star range; a null text counts as empty."""
    scored = model.transform(texts.withColumn("text", F.coalesce("text", F.lit(""))))
    return scored.select(*texts.columns, clamp_stars("prediction").alias(name))


def text_rating_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the text model, score the latest tip of every pair, and return its predictions for unseen reviews.

    Writes the ``model``, the table ``tip_stars`` (a feature for the rating job) and the ``test`` predictions
    under ``out_dir``. A hash of the text decides which reviews are for testing, so equal texts are all in
    the test or all outside. Without reviews to learn from the result is empty and no model is written.
    """
    out = out_dir or run_folder(spark, "text-ratings")
    b = Build(spark, data_dir)
    reviews = I.split_reviews(b.src.reviews.select("review_id", "text", "stars")).valid
    reviews = reviews.withColumn("tested", F.pmod(F.xxhash64(F.lit(SEED), "text"), F.lit(1000)) < int(1000 * TEST_SHARE))
    reviews = write_and_read(reviews, f"{out}/reviews")
    learned = reviews.where("not tested")
    if learned.isEmpty():
        return spark.createDataFrame([], "review_id string, stars double, predicted_stars double")
    model = text_pipeline().fit(learned)
    model.save(f"{out}/model")
    tips = latest_tip_per_pair(b.unique_tips).select("business_id", "user_id", "text")
    write_and_read(expressed_stars(model, tips, "tip_stars").drop("text"), f"{out}/tip_stars")
    tested = expressed_stars(model, reviews.where("tested"), "predicted_stars")
    return write_and_read(tested.select("review_id", "stars", "predicted_stars"), f"{out}/test")
