"""Streaming jobs on small made-up files: restarts, replays, copies and late rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ratecast.sources.tables import schema_of
from ratecast.streaming import jobs


def _write(spark, table, rows, folder):
    spark.createDataFrame(rows, schema_of(table)).coalesce(1).write.parquet(folder)


def _user(uid, seq, review_count):
    # Made-up user records: only the fields the test reads are meaningful.
    return (uid, "Name", review_count, dt.datetime(2015, 1, 1), 0, 0, 0, 0, 3.0, "None", *([None] * 11), seq)


@pytest.fixture()
def area():
    return tempfile.mkdtemp(prefix="ratecast-stream-")


def test_upsert_survives_restart_and_replay(spark, area):
    src, table, ckpt = f"{area}/src", f"{area}/table", f"{area}/ckpt"
    glob = f"{src}/s*/*.parquet"
    _write(spark, "users", [_user("a", 1, 1), _user("b", 2, 1)], f"{src}/s000")
    jobs.upsert_records(spark, glob, "users", "user_id", table, ckpt)
    # Second delivery: a newer record of a, an older (stale) record of b, and a copy.
    _write(spark, "users", [_user("a", 5, 9), _user("b", 0, 7), _user("a", 5, 9)], f"{src}/s001")
    jobs.upsert_records(spark, glob, "users", "user_id", table, ckpt)
    jobs.upsert_records(spark, glob, "users", "user_id", table, ckpt)  # nothing new: no change
    got = {r.user_id: (r.ingest_seq, r.review_count)
           for r in jobs.read_upserted(spark, "users", "user_id", table).collect()}
    assert got == {"a": (5, 9), "b": (2, 1)}


def _review(rid, biz, stars, when, seq):
    # Made-up review rows.
    return (rid, "u", biz, stars, 0, 0, 0, "text", when, seq)


def test_review_counts_ignore_copies_across_batches(spark, area):
    src, table, ckpt = f"{area}/src", f"{area}/table", f"{area}/ckpt"
    glob = f"{src}/s*/*.parquet"
    t = dt.datetime(2020, 5, 1, 12)
    _write(spark, "reviews", [_review("r1", "x", 4.0, t, 1), _review("r2", "x", 2.0, t, 2)], f"{src}/s000")
    jobs.business_review_counts(spark, glob, table, ckpt)
    _write(spark, "reviews", [_review("r1", "x", 4.0, t, 1), _review("r3", "y", 5.0, t, 3)], f"{src}/s001")
    jobs.business_review_counts(spark, glob, table, ckpt)
    got = {r.business_id: r.n_reviews for r in jobs.read_business_review_counts(spark, table).collect()}
    assert got == {"x": 2, "y": 1}


def test_daily_counts_take_late_rows_into_their_day(spark, area):
    src, table, ckpt = f"{area}/src", f"{area}/table", f"{area}/ckpt"
    glob = f"{src}/s*/*.parquet"
    day1, day200 = dt.datetime(2020, 1, 1, 23, 30), dt.datetime(2020, 7, 19, 8)
    _write(spark, "reviews", [_review("r1", "x", 4.0, day1, 1), _review("r2", "x", 2.0, day200, 2)], f"{src}/s000")
    jobs.daily_review_counts(spark, glob, table, ckpt)
    late = day200 - dt.timedelta(days=199)
    _write(spark, "reviews", [_review("r3", "x", 5.0, late, 3), _review("r2", "x", 2.0, day200, 2)], f"{src}/s001")
    jobs.daily_review_counts(spark, glob, table, ckpt)
    got = {(r.business_id, r.day): (r.n_reviews, r.mean_stars)
           for r in jobs.read_daily_review_counts(spark, table).collect()}
    assert got[("x", dt.date(2020, 1, 1))] == (1, 4.0)
    assert got[("x", day200.date())] == (1, 2.0)
    assert got[("x", late.date())] == (1, 5.0)


def test_checkin_totals_replace_older_records(spark, area):
    src, table, ckpt = f"{area}/src", f"{area}/table", f"{area}/ckpt"
    glob = f"{src}/s*/*.parquet"
    _write(spark, "checkins", [("b", {"Mon-1": 3, "Tue-2": 4}, 1), ("c", None, 2)], f"{src}/s000")
    jobs.checkin_totals(spark, glob, table, ckpt)
    _write(spark, "checkins", [("b", {"Fri-9": 1}, 5), ("c", {}, 1)], f"{src}/s001")
    jobs.checkin_totals(spark, glob, table, ckpt)
    got = {r.business_id: (r.checkin_total, r.ingest_seq) for r in jobs.read_checkin_totals(spark, table).collect()}
    assert got == {"b": (1, 5), "c": (0, 2)}


def test_replayed_batches_change_nothing(spark, area, monkeypatch):
    """A batch whose rows were appended before the job failed is appended again on restart."""
    src, glob = f"{area}/src", f"{area}/src/s*/*.parquet"
    t = dt.datetime(2020, 5, 1, 12)
    _write(spark, "reviews", [_review(f"r{i}", "x", float(i), t, i) for i in (1, 2)], f"{src}/s000")
    runs = {"counts": jobs.business_review_counts, "days": jobs.daily_review_counts}
    for name, run in runs.items():
        run(spark, glob, f"{area}/{name}", f"{area}/ckpt-{name}")
    _write(spark, "reviews", [_review(f"r{i}", "x", float(i), t, i) for i in (2, 3)], f"{src}/s001")
    append = jobs.append_batch

    def fails_after_writing(rows, table_dir, batch_id):
        append(rows, table_dir, batch_id)
        if not table_dir.endswith("-seen"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "append_batch", fails_after_writing)
        for name, run in runs.items():
            with pytest.raises(Exception, match="stopped"):
                run(spark, glob, f"{area}/{name}", f"{area}/ckpt-{name}")
    for name, run in runs.items():
        run(spark, glob, f"{area}/{name}", f"{area}/ckpt-{name}")
    assert [r.n_reviews for r in jobs.read_business_review_counts(spark, f"{area}/counts").collect()] == [3]
    assert [(r.n_reviews, r.mean_stars) for r in jobs.read_daily_review_counts(spark, f"{area}/days").collect()] == [(3, 2.0)]


def test_many_batches_leave_the_newest_record(spark, area):
    src, table, ckpt = f"{area}/src", f"{area}/table", f"{area}/ckpt"
    for i in range(9):
        _write(spark, "checkins", [("b", {"Mon-1": i}, i)], f"{src}/s{i:03d}")
    jobs.checkin_totals(spark, f"{src}/s*/*.parquet", table, ckpt, max_files_per_trigger=1)
    assert [r.checkin_total for r in jobs.read_checkin_totals(spark, table).collect()] == [8]
