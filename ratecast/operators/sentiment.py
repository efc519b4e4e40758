"""Lexicon-based text sentiment as a table job, and the tip sentiment feature.

Per text, the word list and every modifier that depends only on neighbouring words
(degree words, negations, capitals, the position of "but") are computed with array
higher-order functions inside one row. The words are then exploded and joined to
the lexicon, and the scores summed back per text. The explode keeps a text's words
in its own partition, so the sum is combined map-side and the shuffle carries one
row per text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions import sentiment as S


def _token_structs(words: F.Column, lowers: F.Column, cap_diff: F.Column, but_pos: F.Column) -> F.Column:
    """For each word: lower form, whether it scores, and its rule modifiers."""

    def prev(i, d):
        return F.get(lowers, i - d)

    def degree_at(i, d):
        p, pp = prev(i, d), prev(i, d + 1)
        base = (
            F.when(p.isin(*S.BOOSTERS), F.lit(S.DEGREE_STEP))
            .when(p.isin(*S.DAMPENERS), F.lit(-S.DEGREE_STEP))
            .when((p == F.lit("of")) & pp.isin("kind", "sort"), F.lit(-S.DEGREE_STEP))
            .otherwise(F.lit(0.0))
        )
        caps = S.is_all_caps(F.get(words, i - d)) & cap_diff
        boosted = F.when((base != 0) & F.coalesce(caps, F.lit(False)), base + F.lit(S.CAPS_BOOST)).otherwise(base)
        return boosted * F.lit(S.DEGREE_DISTANCE[d - 1])

    def negations(i):
        n = F.lit(0)
        for d in (1, 2, 3):
            n = n + F.when(F.coalesce(prev(i, d).isin(*S.NEGATIONS), F.lit(False)), 1).otherwise(0)
        return n

    def one(w, i):
        lower = F.lower(w)
        # "kind of" / "sort of" soften what follows; the noun itself carries no sentiment.
        hedge = lower.isin("kind", "sort") & (F.coalesce(F.get(lowers, i + 1), F.lit("")) == F.lit("of"))
        but_factor = (
            F.when(but_pos <= 0, F.lit(1.0))
            .when(i + 1 < but_pos, F.lit(S.BEFORE_BUT))
            .when(i + 1 > but_pos, F.lit(S.AFTER_BUT))
            .otherwise(F.lit(1.0))
        )
        return F.struct(
            F.when(hedge, F.lit(None).cast("string")).otherwise(lower).alias("lower"),
            (S.is_all_caps(w) & cap_diff).alias("caps"),
            (degree_at(i, 1) + degree_at(i, 2) + degree_at(i, 3)).alias("degree"),
            negations(i).alias("negations"),
            but_factor.alias("but_factor"),
        )

    return F.transform(words, one)


def text_sentiment(
    texts: DataFrame,
    lexicon: DataFrame,
    id_cols: Sequence[str],
    text_col: str = "text",
    out_col: str = "sentiment",
) -> DataFrame:
    """Score every row of ``texts`` in [-1, 1]; one output row per distinct ``id_cols``.

    ``lexicon`` is a ``(token, valence)`` table of lower-case tokens. Null, empty or
    unmatched text scores 0.
    """
    ids = list(id_cols)
    text = F.col(text_col)
    words = texts.select(*ids, S.words_of(text).alias("__w"), S.exclamation_count(text).alias("__excl"))
    # Per-text arrays and flags get their own projection: the per-word lambda below
    # reads them many times, and inlined they would be recomputed for every word.
    n_caps = F.size(F.filter(F.col("__w"), S.is_all_caps))
    prepared = words.select(
        *ids,
        "__excl",
        "__w",
        F.transform(F.col("__w"), lambda w: F.lower(w)).alias("__l"),
        ((n_caps > 0) & (n_caps < F.size(F.col("__w")))).alias("__cap_diff"),
    ).select(
        *ids, "__excl", "__w", "__l", "__cap_diff",
        F.coalesce(F.array_position(F.col("__l"), "but"), F.lit(0)).cast("int").alias("__but"),
    )
    tokens = prepared.select(
        *ids,
        "__excl",
        F.explode_outer(
            _token_structs(F.col("__w"), F.col("__l"), F.col("__cap_diff"), F.col("__but"))
        ).alias("__t"),
    )

    lex = lexicon.select(F.col("token").alias("__token"), F.col("valence").cast("double").alias("__valence"))
    joined = tokens.join(lex, F.col("__t.lower") == F.col("__token"), "left")

    v = F.col("__valence")
    sign = F.signum(v)
    adjusted = v + sign * F.when(F.col("__t.caps"), F.lit(S.CAPS_BOOST)).otherwise(F.lit(0.0))
    adjusted = adjusted + sign * F.col("__t.degree")
    adjusted = adjusted * F.pow(F.lit(S.NEGATION_SCALE), F.col("__t.negations"))
    adjusted = adjusted * F.col("__t.but_factor")

    summed = joined.groupBy(*ids).agg(
        F.coalesce(F.sum(adjusted), F.lit(0.0)).alias("__s"),
        F.max("__excl").alias("__excl"),
    )
    s = F.col("__s")
    emphasis = F.coalesce(F.col("__excl"), F.lit(0)) * F.lit(S.EXCLAMATION_STEP)
    total = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(F.lit(0.0))
    return summed.select(*ids, S.normalise(total).alias(out_col))


def latest_tip_per_pair(unique_tips: DataFrame) -> DataFrame:
    """Text and ingest_seq of the latest tip of each (business, user) pair, with the tip count."""
    latest = F.max_by(F.struct("text", "ingest_seq"), "ingest_seq")
    return unique_tips.groupBy("business_id", "user_id").agg(
        latest.alias("__t"), F.count(F.lit(1)).alias("n_tips")
    ).select(
        "business_id", "user_id", F.col("__t.text").alias("text"), F.col("__t.ingest_seq").alias("ingest_seq"),
        "n_tips",
    )


def pair_tip_sentiment(unique_tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of the latest tip of each (business, user) pair, the model feature."""
    latest = latest_tip_per_pair(unique_tips)
    return text_sentiment(latest, lexicon, ["business_id", "user_id"], "text", "tip_sentiment")


def tip_text_sentiment(unique_tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of every tip, keyed by its ingest_seq."""
    return text_sentiment(
        unique_tips, lexicon, ["ingest_seq", "business_id", "user_id"], "text", "sentiment"
    )
