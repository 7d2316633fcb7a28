"""Estimated percentiles and distinct counts stay within their bounds; ingest guards its input."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rentalens import jobs
from rentalens.operators.ranking import approx_percentiles
from rentalens.plans import lifecycle
from rentalens.sources import SCHEMAS, SOURCE_TABLES, Sources


@pytest.mark.parametrize("n", [0, 1, 2, 7, 68, 3000])
def test_small_tables_have_exact_percentiles(spark, n):
    values = np.random.default_rng(n).gamma(2.0, 9.0, n).round(2)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = approx_percentiles(df, "v", {"a": 0.1, "b": 0.6, "c": 0.9}).first()
    expect = np.percentile(values, [10, 60, 90]) if n else [None] * 3
    assert list(got) == (pytest.approx(list(expect)) if n else expect)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_tier_cuts_lie_between_neighbouring_percentiles(spark, sf001, scale):
    src = Sources.from_dir(spark, os.path.join(os.path.dirname(sf001), scale))
    rows = lifecycle.customer_tiers_approx(src).toPandas()
    revenue = rows["first_30_day_revenue"].dropna().astype(float)
    for name, p in lifecycle.TIER_CUTS.items():
        low, high = np.percentile(revenue, [100 * p - 1, 100 * p + 1])
        assert low <= rows[name][0] <= high


def test_band_cuts_lie_between_neighbouring_percentiles(spark, sf001):
    small = os.path.join(os.path.dirname(sf001), "sf0.001")
    row = jobs.store_monthly_value_approx(spark, small).first()
    totals = jobs.customer_value_band(spark, small).toPandas()["total_amount"].astype(float)
    for cut, p in ((row.ten_perc, 10), (row.ninety_perc, 90)):
        assert np.percentile(totals, p - 1) <= cut <= np.percentile(totals, p + 1)


def test_ingest_fails_on_an_absent_column(spark, sf001, scratch):
    for name in SOURCE_TABLES:
        df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(sf001, f"{name}.parquet")).limit(5)
        (df.drop("description") if name == "film" else df).write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(ValueError, match="film lacks description"):
        jobs.source_ingest(spark, scratch)
