"""Results on the hand-worked rows, checked value by value."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from fixture import fixture_sources

from rentalens.plans import catalogue, lifecycle, preferences
from rentalens.plans import store_value


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_films_by_category(spark):
    out = catalogue.top_films_by_category(fixture_sources(spark))
    assert _rows(out, "category_id", "film_id", "rentals", "ranked") == [
        (1, 10, 2, 1), (1, 20, 1, 2), (2, 30, 1, 1), (2, 50, 1, 2)]


def test_taste_profile(spark):
    out = preferences.customer_taste_profile(fixture_sources(spark))
    assert _rows(out, "customer_id", "top_category", "top_actor", "films", "film_count") == [
        (1, 1, 7, [10, 10, 50], 2), (2, 1, 7, [20, 30], 2), (3, 2, 8, [30], 1)]


def _recs(df):
    return {r.customer_id: [x["film_id"] for x in json.loads(r.recommendations)]
            for r in df.collect()}


def test_tiers(spark):
    out = lifecycle.customer_tiers(fixture_sources(spark))
    rows = {r.customer_id: r for r in out.collect()}
    assert [rows[1].p30, rows[1].p60, rows[1].p90] == [5.6, 6.2, 6.8]
    assert {c: r.tier_rank for c, r in rows.items()} == {
        1: "bronze", 2: "platinum", 3: "did_not_purchase", 4: "did_not_purchase"}


def test_lifecycle(spark):
    out = {r.customer_id: r for r in lifecycle.lifecycle_rows(fixture_sources(spark)).collect()}
    one = out[1]
    assert (one.first_30_day_revenue, one.total_revenue) == (Decimal("5.00"), Decimal("6.00"))
    assert (one.first_film, one.last_film, one.avg_days_between_rentals) == ("ALPHA", "ECHO", 15.0)
    assert one.last_rental_date == dt.datetime(2005, 7, 1, 10, 0, 1)
    assert one.top_3_favourite_actors == (
        '[{"rank":1,"actor_id":7},{"rank":2,"actor_id":8},{"rank":3,"actor_id":null}]')
    two = out[2]
    assert (two.first_30_day_revenue, two.avg_days_between_rentals) == (Decimal("7.00"), 0.5)
    assert (two.first_film, two.last_film) == ("BRAVO", "CHARLIE")
    three = out[3]
    assert three.total_revenue is None and three.avg_days_between_rentals is None
    assert three.top_3_favourite_actors == '[{"rank":1,"actor_id":8}]'
    four = out[4]
    assert four.first_film is None and four.last_rental_date is None
    assert four.top_3_favourite_actors == '[{"rank":1,"actor_id":null}]'


def test_lifecycle_once_per_rental(spark):
    rows = lifecycle.rental_cadence(fixture_sources(spark), once_per_rental=True).collect()
    assert {r.customer_id: r.avg_days_between_rentals for r in rows}[2] == 1.0


def test_store_value_split(spark):
    src = fixture_sources(spark)
    outliers = _rows(store_value.store_monthly_value(src), "store_id", "rental_month",
                     "average_amount")
    assert outliers == [(1, dt.datetime(2005, 6, 1), 4.5), (1, dt.datetime(2005, 7, 1), 4.0)]
    assert store_value.store_monthly_value(src, keep="inliers").count() == 0
