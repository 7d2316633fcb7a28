"""The return forecast: what it may know, how well it ranks, and what it stores."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from fixture import fixture_sources
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rentalens.plans import forecast
from rentalens.sources import Sources

CUT = dt.datetime(2007, 6, 1)


def test_ranks_better_than_the_last_rental_date(spark, sf001, scratch):
    src = Sources.from_dir(spark, sf001)
    rows = forecast.customer_return_forecast(src, CUT, f"{scratch}/model").toPandas()
    last = (src.rentals("customer_id", "rental_date").where(F.col("rental_date") < F.lit(CUT).cast(
        "timestamp_ntz")).groupBy("customer_id").agg(F.max("rental_date").alias("last")).toPandas())
    rows = rows.merge(last, on="customer_id", validate="one_to_one")
    assert len(rows) == len(last) and rows.chance.between(0, 1).all()
    back, away = rows[rows.rented], rows[~rows.rented]

    def ranked_rightly(col):
        a, b = back[col].to_numpy()[:, None], away[col].to_numpy()[None, :]
        return ((a > b) + 0.5 * (a == b)).mean()

    assert ranked_rightly("chance") > ranked_rightly("last") + 0.05
    assert abs(rows.chance.mean() - rows.rented.mean()) < 0.1


def test_later_rentals_change_only_what_happened(spark, sf001, scratch):
    src = Sources.from_dir(spark, sf001)
    cut = F.lit(CUT).cast("timestamp_ntz")
    blind = src.replace(rental=src.raw("rental").where(F.col("rental_date") < cut))
    known = forecast.customer_return_forecast(src, CUT, f"{scratch}/a").toPandas()
    unknown = forecast.customer_return_forecast(blind, CUT, f"{scratch}/b").toPandas()
    both = known.merge(unknown, on="customer_id")
    assert len(both) == len(known) == len(unknown)
    assert (both.chance_x - both.chance_y).abs().max() < 1e-5
    assert known.rented.any() and not unknown.rented.any()
    again = forecast.score(PipelineModel.load(f"{scratch}/a"),
                           forecast.customer_months(src, CUT).where("ago = 0")).toPandas()
    assert (known.merge(again, on="customer_id").eval("chance_x - chance_y").abs() < 1e-5).all()


def test_features_by_hand(spark):
    """Customer 1 rented on 1 June and twice on 1 July 2005, customer 2 twice around 11 June."""
    rows = {(r.customer_id, r.ago): r for r in forecast.customer_months(
        fixture_sources(spark), dt.datetime(2005, 7, 11, 10), months=1).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0)} | {(2, 1)}
    now, then = rows[1, 0], rows[1, 1]
    assert not now.rented and then.rented
    assert now.log_tenure == pytest.approx(math.log1p(40))
    assert now.log_idle == pytest.approx(math.log1p(10), abs=1e-5)
    assert [now.log_last_30, now.log_last_60] == pytest.approx([math.log(3), math.log(4)])
    assert then.log_all == pytest.approx(math.log(2))


def test_nothing_to_learn_from(spark, scratch):
    src = fixture_sources(spark)
    rows = forecast.customer_return_forecast(src, dt.datetime(2005, 6, 15), f"{scratch}/m").collect()
    assert sorted(map(tuple, rows)) == [(1, 0.5, True), (2, 0.5, False)]
    assert forecast.customer_return_forecast(
        src, dt.datetime(2005, 1, 1), f"{scratch}/n").isEmpty()
