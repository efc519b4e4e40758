"""Usual orders of visits, stars of texts and the test of recommendations, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ratecast.plans import  text_ratings


def followed(visits: dict[str, dt.datetime]) -> set[tuple[str, ...]]:
    """All sequences of two or more businesses with strictly rising dates."""
    found = (s for n in range(2, len(visits) + 1) for s in itertools.permutations(visits, n))
    return {s for s in found if all(visits[a] < visits[b] for a, b in itertools.pairwise(s))}


def test_texts_foretell_stars(spark, medium_dir, tmp_path):
    rows = text_ratings.text_rating_job(spark, medium_dir, f"{tmp_path}/out").toPandas()
    table = spark.read.parquet(f"{tmp_path}/out/reviews")
    mean = table.where("not tested").agg(F.avg("stars")).first()[0]
    error = lambda guess: math.sqrt(((rows.stars - guess) ** 2).mean())
    assert len(rows) == table.where("tested").count() >= 1000 and rows.predicted_stars.between(1, 5).all()
    assert error(rows.predicted_stars) <= 0.9 * error(mean)
    assert table.groupBy("text").agg(F.count_distinct("tested").alias("n")).where("n > 1").isEmpty()
    tips = spark.read.parquet(f"{tmp_path}/out/tip_stars")
    pairs = spark.read.parquet(f"{medium_dir}/tips.parquet").select("business_id", "user_id").distinct()
    assert tips.count() == pairs.count() and tips.where("tip_stars is null").isEmpty()
    model = PipelineModel.load(f"{tmp_path}/out/model")
    odd = spark.createDataFrame([(None,), ("",), ("qqqqq",)], "text string")
    assert all(1 <= r.stars <= 5 for r in text_ratings.expressed_stars(model, odd, "stars").collect())


def plain_measures(lists, liked):
    """Means over users of precision, recall and NDCG of ranked lists."""
    total = [0.0, 0.0, 0.0]
    for user, wanted in liked.items():
        hits = [i for i, b in enumerate(lists.get(user, []), start=1) if b in wanted]
        ideal = sum(1 / math.log2(i + 1) for i in range(1, min(10, len(wanted)) + 1))
        for i, x in enumerate((len(hits) / 10, len(hits) / len(wanted), sum(1 / math.log2(i + 1) for i in hits) / ideal)):
            total[i] += x / len(liked)
    return pytest.approx(total, abs=1e-9)
