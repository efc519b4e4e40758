"""Shared derived tables of one data folder, built once per job.

``Build`` wraps the source tables with the clean views every job starts from
(latest profile records, copy-free activity tables, valid ratings). With
``materialize=True`` each view is written once to the job's run folder and read
back, which cuts the lineage of long jobs and keeps later stages from
re-deduplicating the sources. With ``reuse=True`` and a folder named after the
inputs, jobs share those written tables: a table whose write finished is read back
instead of being written again.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import features as FE
from ratecast.operators import sentiment as SE
from ratecast.session import path_exists, run_folder
from ratecast.sources import ingest as I
from ratecast.sources.tables import Sources

def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new path and return the table read back from it."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


class Build:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        materialize: bool = False,
        label: str = "build",
        folder: str | None = None,
        reuse: bool = False,
        pairs: DataFrame | None = None,
    ):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self.materialize = materialize
        self._folder = folder
        self._label = label
        self.reuse = reuse
        self._pairs = pairs

    @property
    def folder(self) -> str:
        if self._folder is None:
            self._folder = run_folder(self.spark, self._label)
        return self._folder

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        path = f"{self.folder}/{name}"
        if self.reuse and path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        try:
            return write_and_read(df, path)
        except AnalysisException:
            if not self.reuse:
                raise
            # Another job sharing this folder wrote the table first, or a stopped job
            # left it half written; then this job writes a copy of its own.
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return self.spark.read.parquet(path)
            return write_and_read(df, f"{path}-{uuid.uuid4().hex[:12]}")

    # Clean source views.
    @cached_property
    def latest_users(self) -> DataFrame:
        return self.keep("users", I.latest_users(self.src.users))

    @cached_property
    def latest_businesses(self) -> DataFrame:
        return self.keep("businesses", I.latest_businesses(self.src.businesses))

    @cached_property
    def latest_checkins(self) -> DataFrame:
        return self.keep("checkins", I.latest_checkins(self.src.checkins))

    @cached_property
    def unique_reviews(self) -> DataFrame:
        # Not written: jobs read a few columns of reviews, and counts take distinct ids.
        return I.unique_reviews(self.src.reviews)

    @cached_property
    def unique_tips(self) -> DataFrame:
        return self.keep("tips", I.unique_tips(self.src.tips))

    @cached_property
    def unique_photos(self) -> DataFrame:
        return I.unique_photos(self.src.photos)

    @cached_property
    def valid_ratings(self) -> DataFrame:
        return self.keep("ratings", I.valid_ratings(self.src.ratings))

    @cached_property
    def holdout_rows(self) -> DataFrame:
        """The pairs to score: those given, else the holdout table; ``stars`` may be missing."""
        pairs = self.src.holdout if self._pairs is None else self._pairs
        if "stars" not in pairs.columns:
            pairs = pairs.withColumn("stars", F.lit(None).cast("double"))
        return I.holdout_rows(pairs)

    # Feature tables.
    @cached_property
    def user_features(self) -> DataFrame:
        return self.keep(
            "user_features", FE.user_feature_table(self.latest_users, self.src.reviews, self.src.tips)
        )

    @cached_property
    def business_features(self) -> DataFrame:
        return self.keep(
            "business_features",
            FE.business_feature_table(
                self.latest_businesses, self.src.businesses, self.src.photos, self.latest_checkins,
                self.src.reviews,
            ),
        )

    @cached_property
    def tip_sentiment(self) -> DataFrame:
        return self.keep("tip_sentiment", SE.pair_tip_sentiment(self.unique_tips, self.src.lexicon))

    @cached_property
    def training_matrix(self) -> DataFrame:
        return self.keep(
            "training_matrix",
            FE.training_matrix(self.valid_ratings, self.user_features, self.business_features, self.tip_sentiment),
        )

    @cached_property
    def holdout_matrix(self) -> DataFrame:
        matrix = FE.scoring_matrix(self.holdout_rows, self.user_features, self.business_features, self.tip_sentiment)
        # The pairs are no input of the model: a folder shared by jobs must not keep them.
        return matrix if self.reuse else self.keep("holdout_matrix", matrix)
