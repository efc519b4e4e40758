"""Ingest jobs: read a source table, clean it, write the clean table, report counts.

Each job writes into a fresh folder under the session's work folder (or ``out_dir``)
and returns the table read back from what it wrote.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.records import latest_by_key, superseded_count
from ratecast.plans.build import write_and_read
from ratecast.session import run_folder
from ratecast.sources import ingest as I
from ratecast.sources.tables import Sources

log = logging.getLogger("ratecast")


@dataclass
class IngestReport:
    table: DataFrame
    path: str
    counts: dict[str, int] = field(default_factory=dict)


def _target(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or run_folder(spark, label)


def _latest_records(spark, data_dir, table, key, ordered_columns, out_dir) -> IngestReport:
    raw = Sources(spark, data_dir).table(table)
    path = _target(spark, out_dir, f"ingest-{table}")
    latest = latest_by_key(raw, key)
    clean = write_and_read(latest.select(*ordered_columns), path)
    superseded = superseded_count(raw, key).first()["superseded"]
    log.info("%s: %d superseded records", table, superseded)
    return IngestReport(clean, path, {"superseded": int(superseded)})


def ingest_users_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> IngestReport:
    cols = Sources(spark, data_dir).users.columns
    return _latest_records(spark, data_dir, "users", "user_id", cols, out_dir)


def ingest_businesses_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> IngestReport:
    cols = Sources(spark, data_dir).businesses.columns
    return _latest_records(spark, data_dir, "businesses", "business_id", cols, out_dir)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record of each user, every column unchanged."""
    return ingest_users_report(spark, data_dir).table


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record of each business, every column unchanged."""
    return ingest_businesses_report(spark, data_dir).table


def ingest_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest check-in histogram of each business; earlier records are replaced."""
    src = Sources(spark, data_dir)
    path = _target(spark, out_dir, "ingest-checkins")
    return write_and_read(I.latest_checkins(src.checkins), path)


def ingest_reviews_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> IngestReport:
    src = Sources(spark, data_dir)
    base = _target(spark, out_dir, "ingest-reviews")
    split = I.split_reviews(src.reviews)
    clean = write_and_read(split.valid, f"{base}/reviews")
    bad = write_and_read(split.quarantine, f"{base}/quarantine")
    n_bad = bad.count()
    log.info("reviews: %d quarantined", n_bad)
    return IngestReport(clean, base, {"quarantined": n_bad})


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review; copies collapsed, invalid stars set aside."""
    return ingest_reviews_report(spark, data_dir).table


def ingest_tips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per tip (ingest_seq); repeated tips of a user to a business stay."""
    src = Sources(spark, data_dir)
    return write_and_read(I.unique_tips(src.tips), _target(spark, out_dir, "ingest-tips"))


def ingest_photos_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> IngestReport:
    src = Sources(spark, data_dir)
    path = _target(spark, out_dir, "ingest-photos")
    clean = write_and_read(I.unique_photos(src.photos), path)
    orphans = I.photos_of_unknown_businesses(clean, src.businesses).count()
    log.info("photos: %d of unknown businesses", orphans)
    return IngestReport(clean, path, {"unknown_business": orphans})


def ingest_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per photo; photos of unknown businesses are kept and reported."""
    return ingest_photos_report(spark, data_dir).table


def load_training_ratings_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> IngestReport:
    src = Sources(spark, data_dir)
    base = _target(spark, out_dir, "ratings")
    split = I.split_ratings(src.ratings)
    valid = write_and_read(split.valid, f"{base}/valid")
    bad = write_and_read(split.quarantine, f"{base}/quarantine")
    counts = {r["reason"]: r["n"] for r in bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("ratings quarantined: %s", counts)
    return IngestReport(valid, base, counts)


def load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training ratings: header rows dropped, null or out-of-range stars set aside."""
    return load_training_ratings_report(spark, data_dir).table


def load_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs to score: header rows dropped, repeats and labels kept."""
    pairs = I.holdout_rows(Sources(spark, data_dir).holdout)
    if I.is_unlabelled(pairs):
        log.warning("holdout pairs carry no labels: evaluation will be skipped")
    return pairs
