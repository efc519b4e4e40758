"""Feature operators on the hand-made fixture, against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp_stars
from ratecast.operators import categories, counts, features, profiles, sentiment, social
from ratecast.sources import ingest as I
from tests.fixtures import golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_checkin_total_uses_latest_record(g):
    got = as_map(counts.checkin_total(I.latest_checkins(g["checkins"])), "business_id", "checkin_total")
    assert got == {"b1": 7, "b2": 1, "b3": 0}


def test_checkin_total_all_records(g):
    rows = {r.business_id: (r.total_all, r.n_records, r.total_latest)
            for r in counts.checkin_total_all_records(g["checkins"]).collect()}
    assert rows == {"b1": (7, 1, 7), "b2": (11, 2, 1), "b3": (0, 1, 0)}


def test_category_frequency_counts_repeats_and_null(g):
    got = as_map(categories.category_frequency(I.latest_businesses(g["businesses"])), "category", "n")
    assert got == {"Pizza": 3, "Restaurants": 2, "FastFood": 2, "None": 2, "Burgers": 1}


def test_category_score(g):
    rows = {r.business_id: (r.category_score, r.top_category)
            for r in categories.category_score(I.latest_businesses(g["businesses"])).collect()}
    assert rows["b1"] == (1.5, "Pizza")
    assert rows["b2"][0] == pytest.approx(2 / 3) and rows["b2"][1] == "FastFood"
    assert rows["b3"] == (2.0, "None") and rows["b4"] == (2.0, "None")
    assert rows["b5"] == (1.0, "Pizza")


def test_last_tip_business(g):
    got = as_map(social.last_tip_business(I.unique_tips(g["tips"])), "user_id", "business_id")
    assert got == {"u1": "b1", "u2": "b1", "u3": "b2"}


def test_friend_tip_overlap_counts_repeats_and_self_links(g):
    got = as_map(social.friend_tip_overlap(I.latest_users(g["users"]), I.unique_tips(g["tips"])),
                 "user_id", "friend_tip_overlap")
    assert got == {"u1": 1, "u2": 2, "u3": 1, "u4": 0}


def test_users_by_friend_overlap_positions(g):
    overlap = social.friend_tip_overlap(I.latest_users(g["users"]), I.unique_tips(g["tips"]))
    rows = sorted((r.position, r.user_id) for r in social.users_by_friend_overlap(overlap).collect())
    assert rows == [(1, "u4"), (2, "u1"), (3, "u3"), (4, "u2")]


def test_friend_edges(g):
    rows = {(r.user_id, r.friend_id): (r.n, r.is_self, r.friend_known)
            for r in social.friend_edges(I.latest_users(g["users"]), g["users"]).collect()}
    assert rows[("u2", "u1")] == (2, False, True)
    assert rows[("u3", "u3")] == (1, True, True)
    assert rows[("u1", "u9")] == (1, False, False)
    assert not any(f == "None" for _, f in rows)


def test_friend_shared_business_count(g):
    got = as_map(social.friend_shared_business_count(I.latest_users(g["users"]), I.unique_tips(g["tips"])),
                 "user_id", "n")
    # u1 tipped b1, b2; u2 tipped b1; u3 tipped b1, b2.
    assert got == {"u1": 2, "u2": 2, "u3": 2, "u4": 0}


def test_city_and_state_frequency(g):
    latest = I.latest_businesses(g["businesses"])
    city = as_map(counts.city_frequency_encode(latest, g["businesses"]), "business_id", "city_count")
    assert city == {"b1": 2, "b2": 2, "b3": 1, "b4": 1, "b5": 1}
    state = as_map(counts.state_frequency_encode(latest, g["businesses"]), "business_id", "state_count")
    assert state == {"b1": 3, "b2": 2, "b3": 3, "b4": 3, "b5": 2}


def test_price_and_flags(g):
    latest = I.latest_businesses(g["businesses"])
    price = as_map(profiles.business_profile(latest), "business_id", "price_range")
    assert price == {"b1": 2, "b2": 0, "b3": 0, "b4": 0, "b5": 4}
    flags = {r.business_id: r.asDict() for r in profiles.attribute_flags(latest).collect()}
    assert (flags["b1"]["Caters"], flags["b1"]["HasTV"], flags["b1"]["RestaurantsDelivery"]) == (1.0, 0.0, 0.5)
    assert flags["b2"]["BusinessAcceptsCreditCards"] == 0.0  # 'true' is not 'True'
    assert flags["b2"]["RestaurantsGoodForGroups"] == 0.0  # present but null
    assert flags["b2"]["OutdoorSeating"] == 0.0
    assert all(v == 0.5 for k, v in flags["b3"].items() if k != "business_id")
    assert all(v == 0.5 for k, v in flags["b4"].items() if k != "business_id")


def test_compliments_default_to_half(g):
    rows = {r.user_id: r for r in profiles.user_compliments(I.latest_users(g["users"])).collect()}
    assert (rows["u1"].compliment_hot, rows["u1"].compliment_more, rows["u1"].compliment_cute) == (7.0, 0.0, 0.5)
    assert rows["u4"].compliment_photos == 0.5


def test_pair_tip_sentiment_uses_latest_tip(g):
    rows = {(r.business_id, r.user_id): r.tip_sentiment
            for r in sentiment.pair_tip_sentiment(I.unique_tips(g["tips"]), g["lexicon"]).collect()}
    assert rows[("b1", "u1")] == pytest.approx(0.4588)
    assert rows[("b1", "u3")] == pytest.approx(0.4588)
    assert rows[("b2", "u1")] == pytest.approx(0.4588)
    assert rows[("b1", "u2")] == pytest.approx(-0.5423)
    assert rows[("b2", "u3")] == 0.0  # the latest tip has no text


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(0.2,), (3.7,), (6.1,), (None,)], "raw double")
    got = [r[0] for r in df.select(clamp_stars("raw")).collect()]
    assert got == [1.0, 3.7, 5.0, None]


def test_feature_matrix_rows(spark, g):
    latest_users, latest_businesses = I.latest_users(g["users"]), I.latest_businesses(g["businesses"])
    tips, reviews = I.unique_tips(g["tips"]), I.unique_reviews(g["reviews"])
    uf = features.user_feature_table(latest_users, reviews, tips)
    bf = features.business_feature_table(latest_businesses, g["businesses"], I.unique_photos(g["photos"]),
                                         I.latest_checkins(g["checkins"]), reviews)
    ts = sentiment.pair_tip_sentiment(tips, g["lexicon"])
    pairs = spark.createDataFrame(
        [("u1", "b1", 4.0), ("u3", "b2", 3.0), ("u4", "b3", 2.0), ("u2", "b5", 5.0), ("u9", "b1", 1.0)],
        "user_id string, business_id string, stars double",
    )
    matrix = {(r.user_id, r.business_id): r for r in features.scoring_matrix(pairs, uf, bf, ts).collect()}
    values = [matrix[("u1", "b1")][c] for c in features.FEATURE_COLUMNS]
    expected = [10, 4, 3, 2, 1, 4.2, 4.5, 120, 2, 2, 1, 0, 0, 1, .5, 1, 1, .5, .5, .5, .5, .5, 7, .4588,
                7, 0, .5, .5, .5, .5, .5, .5, .5, .5, 9, 2, 3, 3, 2, 1.5, 1]
    assert values == pytest.approx(expected, abs=1e-4)
    u3b2 = [matrix[("u3", "b2")][c] for c in features.FEATURE_COLUMNS]
    assert u3b2 == pytest.approx([2, 1, 0, 0, 0, 3, 3, 8, 0, 1, .5, .5, .5, .5, 1, .5, .5, 0, 0, 0, 0, 1, 1, 0,
                                  .5, .5, .5, .5, .5, .5, .5, .5, .5, .5, .5, 2, 2, 0, 2, 2 / 3, 1], abs=1e-4)
    assert matrix[("u9", "b1")].is_cold is True
    assert matrix[("u9", "b1")].user_profile_reviews is None
    assert matrix[("u9", "b1")].business_stars == 4.5
    assert not matrix[("u1", "b1")].is_cold


def test_training_matrix_drops_unknown_and_keeps_repeats(spark, g):
    latest_users, latest_businesses = I.latest_users(g["users"]), I.latest_businesses(g["businesses"])
    tips, reviews = I.unique_tips(g["tips"]), I.unique_reviews(g["reviews"])
    uf = features.user_feature_table(latest_users, reviews, tips)
    bf = features.business_feature_table(latest_businesses, g["businesses"], I.unique_photos(g["photos"]),
                                         I.latest_checkins(g["checkins"]), reviews)
    ts = sentiment.pair_tip_sentiment(tips, g["lexicon"])
    ratings = spark.createDataFrame(
        [("u1", "b1", 4.0), ("u1", "b1", 4.0), ("u9", "b1", 3.0), ("u2", "b7", 2.0)],
        "user_id string, business_id string, stars double",
    )
    m = features.training_matrix(ratings, uf, bf, ts)
    assert m.count() == 2
    assert m.where(F.col("label") == 4.0).count() == 2
