"""A hand-worked set of source rows small enough to check every result by hand.

Five films, four customers and six rentals: two films share six description
words, one shares only five, one is never rented and one has no cast; one
rental lies exactly 30 days after the first and one a second beyond; one
rental is paid twice and one is unpaid and after the top-films period.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from rentalens.sources import SCHEMAS, Sources

T0 = dt.datetime(2005, 1, 1)

FILMS = [
    (10, "ALPHA", "A Epic Drama of a Cat And a Dog who must Fight in Peru"),
    (20, "BRAVO", "An Epic Drama of a Cat and a Dog who must Fight in Chad"),
    (30, "CHARLIE", "The Epic Drama of a Cat and a Dog who must Sing in Mali"),
    (40, "DELTA", "A Epic Drama of a Cat And a Dog who must Fight in Peru"),
    (50, "ECHO", "A Quiet Tale"),
]
RENTALS = [
    (1, dt.datetime(2005, 6, 1, 10, 0, 0), 100, 1),
    (2, dt.datetime(2005, 7, 1, 10, 0, 0), 100, 1),
    (3, dt.datetime(2005, 7, 1, 10, 0, 1), 500, 1),
    (4, dt.datetime(2005, 6, 10, 23, 59, 0), 200, 2),
    (5, dt.datetime(2005, 6, 11, 0, 1, 0), 300, 2),
    (6, dt.datetime(2006, 6, 30, 9, 0, 0), 300, 3),
]
PAYMENTS = [(1, 1, "2.00"), (2, 1, "3.00"), (3, 1, "1.00"), (4, 2, "4.00"), (4, 2, "1.00"),
            (5, 2, "2.00")]


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def fixture_sources(spark: SparkSession, rentals=RENTALS, payments=PAYMENTS, films=FILMS,
                    film_category=None) -> Sources:
    fc = film_category or [(10, 1), (20, 1), (30, 2), (40, 1), (50, 2)]
    frames = {
        "renter": _frame(spark, "renter", [
            {"customer_id": c, "store_id": s, "first_name": "N", "last_name": "M",
             "active": True, "create_date": dt.date(2005, 1, 1), "last_update": T0}
            for c, s in [(1, 1), (2, 1), (3, 2), (4, 2)]]),
        "inventory": _frame(spark, "inventory", [
            {"inventory_id": i, "film_id": f, "store_id": 1, "last_update": T0}
            for i, f in [(100, 10), (200, 20), (300, 30), (400, 40), (500, 50)]]),
        "film": _frame(spark, "film", [
            {"film_id": f, "title": t, "description": d, "release_year": 2005,
             "rental_duration": 3, "rental_rate": Decimal("0.99"), "replacement_cost":
             Decimal("9.99"), "rating": "G", "last_update": T0} for f, t, d in films]),
        "film_category": _frame(spark, "film_category", [
            {"film_id": f, "category_id": c, "last_update": T0} for f, c in fc]),
        "film_actor": _frame(spark, "film_actor", [
            {"film_id": f, "actor_id": a, "last_update": T0}
            for f, a in [(10, 7), (10, 8), (20, 7), (30, 8), (40, 7)]]),
        "rental": _frame(spark, "rental", [
            {"rental_id": r, "rental_date": d, "inventory_id": i, "customer_id": c,
             "staff_id": 1, "last_update": d} for r, d, i, c in rentals]),
        "payment": _frame(spark, "payment", [
            {"payment_id": n + 1, "rental_id": r, "customer_id": c, "amount": Decimal(a),
             "staff_id": 1, "payment_date": T0} for n, (r, c, a) in enumerate(payments)]),
    }
    return Sources(spark, frames)
