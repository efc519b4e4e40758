"""Raw exports: order of arrival, headers, broken lines, all fields. All lines are made up for the test."""

from __future__ import annotations

import json

import pytest

from ratecast.plans import exports, features
from ratecast.sources.files import arrival_numbers, read_json_lines, read_lines, read_pairs_csv


def _write(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 200 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, "200")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def test_exports_become_clean_tables(spark, tmp_path):
    folder = _write(tmp_path / "in", {
        "user-0001-0.json": [
            '{"user_id": "u", "review_count": 9.0, "fans": "3", "compliment_hot": 2, "unknown": [1]}',
            '{"user_id":"v","friends":"a, ',
        ],
        "user-0000-0.json": [
            '{"review_count":1,"user_id":"u"}', '{"user_id":"v","friends":null,"average_stars":4.5}',
            '{"user_id":"w"} {"user_id":"x"}', '["w"]', "", '{"user_id":"caf\\u00e9 \\"q\\""}',
        ],
        "business-0000-0.json": ['{"business_id":"b","state":"AZ","attributes":{"HasTV":true,"Caters":"True","WiFi":null,"RestaurantsPriceRange2":"2"}}'],
        "checkin-0000-0.json": ['{"business_id":"b","time":{"Fri-18":3,"Sat-1":4}}'],
        "tip-0000-0.json": ['{"user_id":"u","business_id":"b","text":"ok"}'] * 2,
        "train-0000-0.csv": ["user_id,business_id,stars", "u,b,4.0", "u,b,0.0", "user_id,business_id,stars", "u,b,", "v,b,4.0", "v,b,4.0"],
        "pairs-0000-0.csv": ["user_id,business_id", "u,b"],
        "review-0000-0.json": ['{"review_id":"r","stars":null}', '{"review_id":"s","stars":5,"user_id":"u","business_id":"b"}'],
    })
    out = f"{tmp_path}/out"
    rows = exports.ingest_exports(spark, folder, out).collect()
    assert sorted(r.source for r in rows) == ["business", "checkin", "review", "tip", "tip", "train", "train", "train", "user", "user", "user"]
    assert {r.user_id: (r.review_count, r.friends) for r in rows if r.source == "user"} == {"u": (9, None), "v": (None, None), 'café "q"': (None, None)}
    assert [r.attributes for r in rows if r.source == "business"] == [{"HasTV": "true", "Caters": "True", "WiFi": None, "RestaurantsPriceRange2": "2"}]
    assert [r.time for r in rows if r.source == "checkin"] == [{"Fri-18": 3, "Sat-1": 4}]

    bad = [(r.export, r.file, r.line) for r in spark.read.parquet(f"{out}/quarantine").collect()]
    assert sorted(bad) == [
        ("review", "review-0000-0.json", '{"review_id":"r","stars":null}'),
        ("train", "train-0000-0.csv", "u,b,"),
        ("train", "train-0000-0.csv", "u,b,0.0"),
        ("user", "user-0000-0.json", ""),
        ("user", "user-0000-0.json", '["w"]'),
        ("user", "user-0000-0.json", '{"user_id":"w"} {"user_id":"x"}'),
        ("user", "user-0001-0.json", '{"user_id":"v","friends":"a, '),
    ]
    report = {r.export: (r.lines, r.quarantined, r.records, r.superseded) for r in spark.read.json(f"{out}/report").collect()}
    assert report["user"] == (8, 4, 3, 1) and report["train"] == (5, 2, 3, 0) and report["photo"] == (0, 0, 0, 0)

    # The written tables have all fields and serve the feature jobs.
    users = {r.user_id: r for r in features.user_feature_table(spark, f"{out}/tables").collect()}
    assert users["u"].compliment_hot == 2 and users["u"].fans == 3 and users["u"].user_review_count == 1
    (business,) = features.business_feature_table(spark, f"{out}/tables").collect()
    assert (business.price_range, business.Caters, business.checkin_total, business.state_count) == (2, 1, 7, 1)


def test_later_lines_win_across_files_and_splits(spark, tmp_path, small_splits):
    files = {
        f"user-{f:04d}.json": [json.dumps({"user_id": f"u{i % 7}", "name": "x" * (i % 40), "review_count": f * 100 + i}) for i in range(100)]
        for f in (2, 0, 1)
    }
    folder = _write(tmp_path / "in", files)
    assert read_lines(spark, folder).select("path", "block").distinct().count() > 30
    rows = exports.ingest_exports(spark, folder, f"{tmp_path}/out")
    assert {r.user_id: r.review_count for r in rows.collect()} == {f"u{i % 7}": 200 + i for i in range(93, 100)}
    read_lines(spark, folder).write.parquet(f"{tmp_path}/lines")
    numbered = arrival_numbers(spark.read.parquet(f"{tmp_path}/lines")).orderBy("ingest_seq").collect()
    assert [r.line for r in numbered] == [line for name in sorted(files) for line in files[name]]
    users = read_json_lines(spark, folder, "users").orderBy("ingest_seq").collect()
    assert [r.review_count for r in users] == [f * 100 + i for f in range(3) for i in range(100)]


def test_strict_reading_names_the_broken_line(spark, tmp_path):
    folder = _write(tmp_path / "in", {"users.json": ['{"user_id":"u"}', '{"user_id":']})
    with pytest.raises(Exception, match="no complete JSON object in users.json"):
        read_json_lines(spark, folder, "users").collect()


def test_pairs_files(spark, tmp_path):
    folder = _write(tmp_path / "in", {"pairs-1.csv": ["user_id,business_id", "u,b", "u,b,9", "user_id,business_id,stars", "w"], "other.csv": ["x,y"]})
    pairs = sorted(map(tuple, read_pairs_csv(spark, folder, "pairs-*").collect()), key=str)
    assert pairs == [("u", "b"), ("u", "b"), ("user_id", "business_id"), ("w", None)]
    assert read_pairs_csv(spark, f"{folder}/other.csv").collect() == [("x", "y")]
