"""Prediction file round trip, distributed ranking, ingest checks and plan shape."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from ratecast.plans import features
from ratecast.sources import ingest as I
from ratecast.sources.files import read_predictions_csv, same_rows, write_predictions_csv


def test_prediction_csv_round_trip_keeps_odd_ids(spark):
    # Made-up ids with spaces, commas, quotes and an empty string.
    rows = [("u 1", "b1", 3.25), (" u2", "b,2", 1.0), ('u"3', "", 5.0), ("u4", "b4", None)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, prediction double")
    path = os.path.join(tempfile.mkdtemp(prefix="ratecast-csv-"), "predictions.csv")
    write_predictions_csv(df.repartition(3), path)
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as f:
            assert f.readline().rstrip("\n") == "user_id, business_id, prediction"
    assert same_rows(df, read_predictions_csv(spark, path))
    # A second output takes the first one's place, and the first stays beside it.
    write_predictions_csv(df.limit(1), path)
    assert read_predictions_csv(spark, path).count() == 1
    (earlier,) = glob.glob(f"{path}.replaced-*")
    assert same_rows(df, read_predictions_csv(spark, earlier)) and not glob.glob(f"{path}.new-*")


def test_rating_split_reasons(spark):
    # Made-up rating rows, including a header read as data.
    rows = [("user_id", "business_id", None), ("a", "b", 4.0), ("a", "b", 4.0), ("c", "d", None), ("e", "f", 0.0),
            ("g", "h", 5.5)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    split = I.split_ratings(df)
    assert split.valid.count() == 2
    reasons = sorted(r.reason for r in split.quarantine.collect())
    assert reasons == ["null stars", "stars outside [1, 5]", "stars outside [1, 5]"]


def test_feature_plans_stay_in_the_jvm(spark, medium_dir):
    for job in (features.user_feature_table, features.business_feature_table, features.pair_tip_sentiment):
        plan = job(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_scans_prune_columns(spark, medium_dir):
    plan = features.user_review_count(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_id:string,user_id:string>" in plan


def test_raw_exports_read_like_the_tables(spark, small_dir):
    from ratecast.sources.files import read_json_lines, read_ratings_csv
    from ratecast.sources.tables import read_table

    work = tempfile.mkdtemp(prefix="ratecast-raw-")
    ratings = read_table(spark, small_dir, "ratings")
    ratings.select("user_id", "business_id", F.col("stars").cast("string")).write.option("quote", "").csv(
        f"{work}/ratings.csv")
    back = read_ratings_csv(spark, f"{work}/ratings.csv").select("user_id", "business_id", "stars")
    assert I.split_ratings(back).valid.exceptAll(I.split_ratings(ratings).valid).count() == 0
    assert back.count() == ratings.count()

    users = read_table(spark, small_dir, "users")
    users.drop("ingest_seq").coalesce(1).orderBy("user_id").write.json(f"{work}/users.json")
    loaded = read_json_lines(spark, f"{work}/users.json", "users")
    assert loaded.count() == users.count()
    assert loaded.select("ingest_seq").distinct().count() == users.count()
    assert loaded.drop("ingest_seq").exceptAll(users.drop("ingest_seq")).count() == 0
