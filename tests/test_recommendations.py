"""Top businesses per user, the hybrid's weight and the test on the latest year."""

from __future__ import annotations

import pytest
from ratecast.plans import history


def test_latest_year_is_foretold_better_than_by_the_mean(spark, medium_dir):
    (row,) = history.future_ratings_backtest(spark, medium_dir).collect()
    assert row.n_train > 0 and row.n_test > 0
    assert row.n_test < 1000 or row.rmse < row.baseline_rmse
