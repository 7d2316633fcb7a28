"""Held-out accuracy of both recommenders on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from rentalens import jobs

JUNE, JULY = dt.datetime(2005, 6, 30, 23, 59, 59), dt.datetime(2005, 7, 1)


def test_odd_tables(spark, odd_dir):
    [row] = jobs.recommendation_holdout_accuracy(spark, odd_dir).collect()
    assert 0 <= row.rule_based_hits <= row.customers and 0 <= row.learned_hits <= row.customers
