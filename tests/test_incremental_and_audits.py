"""Multi-range late-review scan and the incremental business feature refresh."""

from __future__ import annotations

import os
import tempfile

from ratecast.operators.audits import late_reviews
from ratecast.operators.features import business_feature_table
from ratecast.plans.reference import reference_sql
from ratecast.sources import ingest as I
from ratecast.sources.tables import read_table
from tests.compare import assert_same, duck


def test_late_reviews_across_many_ranges(spark, medium_dir):
    reviews = I.unique_reviews(read_table(spark, medium_dir, "reviews"))
    got = late_reviews(reviews, rows_per_bucket=700)
    assert_same(got, duck(medium_dir, reference_sql("late_review_audit")))


def _write(tables, folder):
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
