"""Timelines over many ranges, places around poles and meridian, and graph operators against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.operators import geography, graph, timelines
from ratecast.plans import friends


def test_current_version_over_many_ranges(spark):
    rng = random.Random(1)
    day = lambda n: dt.datetime(2015, 1, 1) + dt.timedelta(hours=n)
    events = [(i, rng.choice("aab"), day(rng.randrange(0, 40_000, 50))) for i in range(400)]
    versions = [(i, rng.choice("abc"), day(rng.randrange(5_000, 40_000, 50)), rng.choice([None, 1.5])) for i in range(60)]
    versions += [(100 + i, k, at, 9.0) for i, (_, k, at, _) in enumerate(versions[:20])]  # corrections
    got = timelines.as_of_join(
        spark.createDataFrame(events, "id int, k string, at timestamp"),
        spark.createDataFrame(versions, "number int, k string, valid_from timestamp, stars double"), "k", "at", "valid_from", "number",
    )
    want = {}
    for i, k, at in events:
        best = max(((v[2], v[0]), v) for v in versions if v[1] == k and v[2] <= at) if any(v[1] == k and v[2] <= at for v in versions) else None
        want[i] = (best[1][0], best[1][3]) if best else (None, None)
    rows = got.collect()
    assert {r.id: (r.number, r.stars) for r in rows} == want and len(rows) == len(events)


def test_bursts_reach_over_ranges(spark):
    """A spell of events 20 days apart among others years apart spans several ranges of days."""
    start = dt.datetime(2000, 1, 1)
    days = [0, 2000, *range(4000, 4200, 20), 9000, 9000, 9000]
    rows = [("k", start + dt.timedelta(days=d), 1.0 if d < 9000 else None) for d in days] + [("one", start, 2.0), *[("same", start, 3.0)] * 4]
    got = timelines.bursts(spark.createDataFrame(rows, "k string, at timestamp, v double"), "k", "at", "v").collect()
    assert sorted((r.k, (r.burst_start - start).days, (r.burst_end - start).days, r.n_events, r.mean_value) for r in got) == [
        ("k", 4000, 4180, 10, 1.0), ("same", 0, 0, 4, 3.0)
    ]


def test_places_around_poles_and_meridian(spark):
    rng = random.Random(2)
    near = [(lat + rng.uniform(-1, 1), lon + rng.uniform(-1, 1)) for lat, lon in ((0, 179.9), (0, -179.9), (50, 10)) for _ in range(25)]
    near += [(89.5 + rng.uniform(0, 0.5), rng.uniform(-180, 180)) for _ in range(25)] + [(90.0, 0.0), (90.0, 77.0), (-90.0, 0.0), near[0]]
    places = spark.createDataFrame([(i, *p) for i, p in enumerate(near)], "id int, latitude double, longitude double")

    def apart(p, q):
        x, y = ([math.cos(math.radians(a)) * math.cos(math.radians(o)), math.cos(math.radians(a)) * math.sin(math.radians(o)), math.sin(math.radians(a))] for a, o in (p, q))
        return 2 * geography.EARTH_KM * math.asin(min(1.0, math.dist(x, y) / 2))

    for radius in (1e-6, 30.0, 25_000.0):
        got = [(r.a.id, r.b.id) for r in geography.near_pairs(places, radius).collect()]
        want = {(i, j) for j in range(len(near)) for i in range(j) if apart(near[i], near[j]) <= radius}
        assert set(got) == want and len(got) == len(want) > 0


def test_groups_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (2000, 2000)]
    got = graph.connected_groups(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    want = {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1050), 1000), 2000: 2000}
    assert dict(map(tuple, got)) == want and len(got) == len(want)
    assert graph.connected_groups(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    n = 60
    links = {(rng.randrange(n), rng.choice([0, 1, rng.randrange(n - 10)])) for _ in range(200)}
    links = {(a, b) for a, b in links if a != b and a % 7}  # every seventh has no outgoing link
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    step = np.full((n, n), 1 / n)
    for a, targets in out.items():
        step[:, a] = [(b in targets) / len(targets) for b in range(n)]
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = graph.influence(spark.range(n), spark.createDataFrame(sorted(links), "source bigint, target bigint")).collect()
    assert len(got) == n and all(abs(r.influence / want[r.id] - 1) < 1e-3 for r in got)
    assert graph.influence(spark.range(0), spark.createDataFrame([], "source bigint, target bigint")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_influence_of_all_users(spark, data_root, tables):
    found = friends.friend_influence(spark, f"{data_root}/{tables}")
    users = spark.read.parquet(f"{data_root}/{tables}/users.parquet").select("user_id").distinct()
    total, least = found.agg(F.sum("influence"), F.min("influence")).first()
    assert abs(total - 1) < 1e-3 and least > 0 and found.join(users, "user_id", "left_semi").count() == found.count() == users.count()
