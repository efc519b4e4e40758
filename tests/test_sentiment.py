"""The rules of the lexicon-based sentiment score, one text at a time."""

from __future__ import annotations

import math

import pytest

from ratecast.operators.sentiment import text_sentiment

# Invented valences for the tests.
LEXICON = [("good", 2.0), ("bad", -2.5), ("great", 3.1)]


@pytest.fixture(scope="module")
def score(spark):
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double")

    def run(*texts):
        df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
        got = {r.id: r.sentiment for r in text_sentiment(df, lexicon, ["id"]).collect()}
        return [got[i] for i in range(len(texts))]

    return run


def norm(s):
    return round(s / math.sqrt(s * s + 15), 4)


def test_single_word(score):
    assert score("good", "bad") == [norm(2.0), norm(-2.5)]


def test_missing_and_unmatched_text_scores_zero(score):
    assert score(None, "", "   \t", "nothing here at all") == [0.0, 0.0, 0.0, 0.0]


def test_case_and_outer_punctuation_do_not_hide_words(score):
    assert score("Good.", "(good)", "good,") == [norm(2.0)] * 3


def test_negation_flips(score):
    assert score("not good")[0] == norm(2.0 * -0.74)
    assert score("never really good")[0] < 0


def test_degree_words(score):
    very, slightly, plain = score("very good", "slightly good", "good")
    assert very > plain > slightly > 0
    assert very == norm(2.0 + 0.293)


def test_capitals_in_mixed_case_text(score):
    loud, quiet = score("the food was GOOD", "the food was good")
    assert loud == norm(2.0 + 0.733)
    assert quiet == norm(2.0)
    # All capitals everywhere is no emphasis.
    assert score("GOOD FOOD")[0] == norm(2.0)


def test_contrastive_but(score):
    assert score("good but bad")[0] == norm(2.0 * 0.5 - 2.5 * 1.5)


def test_exclamation_marks(score):
    one, many = score("good!", "good!!!!!!!")
    assert one == norm(2.0 + 0.292)
    assert many == norm(2.0 + 4 * 0.292)


def test_scores_stay_in_range(score):
    values = score("great great great great great great great great!!!!", "bad bad bad bad bad bad bad")
    assert all(-1.0 <= v <= 1.0 for v in values)


def test_kind_of_softens_once(score):
    hedged, plain = score("kind of good", "good")
    assert hedged == norm(2.0 - 0.293)
    assert plain == norm(2.0)
