"""Invariants over generated rows: results do not depend on partitioning or order."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratecast.operators import counts, profiles, records
from ratecast.operators.features import scoring_matrix
from ratecast.sources.tables import schema_of

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["k1", "k2", "k3", "K1", "k1 "])
records_strategy = st.lists(st.tuples(keys, st.integers(0, 30), st.integers(-5, 5)), min_size=1, max_size=40,
                            unique_by=lambda r: r[1])


@SLOW
@given(rows=records_strategy, parts=st.integers(1, 5))
def test_latest_record_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "key string, ingest_seq int, value int")
    want = {}
    for k, seq, v in rows:
        if k not in want or seq > want[k][0]:
            want[k] = (seq, v)
    shuffled = df.repartition(parts).orderBy(F.rand(seed=parts))
    got = {r.key: (r.ingest_seq, r.value) for r in records.latest_by_key(shuffled, "key").collect()}
    assert got == want


@SLOW
@given(rows=st.lists(st.tuples(keys, st.sampled_from(["r1", "r2", "r3", "r4"])), min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_distinct_counts_ignore_copies_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "business_id string, review_id string").repartition(parts)
    want = {}
    for b, r in rows:
        want.setdefault(b, set()).add(r)
    got = {r.business_id: r.business_review_count for r in counts.business_review_count(df).collect()}
    assert got == {b: len(s) for b, s in want.items()}


flag_values = st.sampled_from(["True", "False", "true", "None", "u'yes'", None])
attribute_maps = st.one_of(
    st.none(),
    st.dictionaries(st.sampled_from(["Caters", "HasTV", "BikeParking", "RestaurantsPriceRange2", "WiFi"]),
                    flag_values, max_size=5),
)


@SLOW
@given(maps=st.lists(attribute_maps, min_size=1, max_size=10))
def test_flags_take_three_values(spark, maps):
    rows = [(f"b{i}", m) for i, m in enumerate(maps)]
    df = spark.createDataFrame(rows, "business_id string, attributes map<string,string>")
    for r in profiles.attribute_flags(df).collect():
        for name, value in r.asDict().items():
            if name != "business_id":
                assert value in (0.0, 0.5, 1.0)


@SLOW
@given(pairs=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u9"]), st.sampled_from(["b1", "b2", "b9"])),
                      min_size=1, max_size=20))
def test_scoring_keeps_every_pair_row(spark, pairs):
    from tests.fixtures import golden
    from ratecast.operators import features as FE
    from ratecast.sources import ingest as I

    g = golden(spark)
    uf = FE.user_feature_table(I.latest_users(g["users"]), g["reviews"], I.unique_tips(g["tips"]))
    bf = FE.business_feature_table(I.latest_businesses(g["businesses"]), g["businesses"], g["photos"],
                                   I.latest_checkins(g["checkins"]), g["reviews"])
    ts = spark.createDataFrame([], "business_id string, user_id string, tip_sentiment double")
    df = spark.createDataFrame([(u, b, None) for u, b in pairs], schema_of("holdout"))
    rows = scoring_matrix(df, uf, bf, ts).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        assert r.is_cold == (r.user_id == "u9" or r.business_id == "b9")
        if not r.is_cold:
            assert all(r[c] is not None for c in FE.FEATURE_COLUMNS)
