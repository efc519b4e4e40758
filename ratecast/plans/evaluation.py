"""Evaluation jobs around the bias baseline (user mean + business mean - global mean).

The baseline is the stand-in predictor every evaluation step can be checked with:
it is exact arithmetic over the training ratings, so clamping, error, RMSE and the
prediction file round trip can be verified without a fitted model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import ratings as R
from ratecast.plans.build import Build
from ratecast.session import run_folder
from ratecast.sources.files import read_predictions_csv, same_rows, write_predictions_csv

log = logging.getLogger("ratecast")


def _baseline(b: Build) -> tuple[DataFrame, float | None]:
    g = R.global_mean(b.valid_ratings)
    return R.bias_baseline(b.valid_ratings, b.holdout_rows, g), g


def bias_baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped baseline prediction per distinct holdout pair."""
    return _baseline(Build(spark, data_dir))[0]


def clamped_baseline(spark: SparkSession, data_dir: str, extra: DataFrame | None = None) -> DataFrame:
    """Baseline per distinct holdout pair clamped to [1, 5], beside its raw value.

    ``extra`` adds pairs with a given ``raw_prediction`` (for example a null one).
    """
    raw = _baseline(Build(spark, data_dir))[0].withColumnRenamed("prediction", "raw_prediction")
    if extra is not None:
        raw = raw.unionByName(extra.select("user_id", "business_id", F.col("raw_prediction").cast("double")))
    return R.clamp_predictions(raw)


def _clamped(b: Build) -> tuple[DataFrame, float | None]:
    raw, g = _baseline(b)
    return R.clamp_predictions(raw.withColumnRenamed("prediction", "raw_prediction")).drop("raw_prediction"), g


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute error of every labelled holdout row against its pair's clamped baseline."""
    b = Build(spark, data_dir)
    preds, _ = _clamped(b)
    return R.prediction_errors(b.holdout_rows, preds)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the clamped baseline over labelled holdout rows, beside the global mean's."""
    b = Build(spark, data_dir)
    preds, g = _clamped(b)
    return R.rmse(b.holdout_rows, preds, baseline=g)


def write_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one clamped baseline prediction per holdout row as CSV, read it back and
    check that the file holds exactly the written rows."""
    b = Build(spark, data_dir)
    preds, _ = _clamped(b)
    rows = b.holdout_rows.select("user_id", "business_id").join(preds, ["user_id", "business_id"], "left")
    path = out_dir or f"{run_folder(spark, 'predictions')}/predictions.csv"
    write_predictions_csv(rows, path)
    back = read_predictions_csv(spark, path)
    if not same_rows(rows.select("user_id", "business_id", "prediction"), back):
        raise RuntimeError(f"prediction file {path} does not hold the written rows")
    return back


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Build(spark, data_dir)
    return R.cold_start_pairs(b.holdout_rows, b.valid_ratings, b.src.users, b.src.businesses)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_rating_stats(Build(spark, data_dir).valid_ratings)


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.business_rating_stats(Build(spark, data_dir).valid_ratings)
