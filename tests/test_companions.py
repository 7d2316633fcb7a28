"""Films that share customers, and the join that splits large keys, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from fixture import FILMS, fixture_sources

from rentalens.operators.skew import join_split
from rentalens.plans.companions import films_rented_by_same_customers


def by_brute_force(rented: set[tuple[int, int]], k: int) -> list[tuple]:
    customers: dict[int, set[int]] = {}
    for customer, film in rented:
        customers.setdefault(film, set()).add(customer)
    rows = []
    for film, own in customers.items():
        found = sorted((-len(own & other) / len(own | other), -len(own & other), match)
                       for match, other in customers.items() if match != film and own & other)
        rows += [(film, n, match, -shared, -overlap)
                 for n, (overlap, shared, match) in enumerate(found[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("mass_films", [1000, 20, 0])
def test_lists_equal_brute_force_with_and_without_mass_accounts(spark, mass_films):
    """Three accounts rented nearly everything; many films have no other customer."""
    rng = random.Random(3)
    rented = {(c, f) for c in (1, 2, 3) for f in range(60) if rng.random() < (0, .95, .6, .5)[c]}
    rented |= {(rng.randint(4, 25), rng.randint(0, 30)) for _ in range(90)}
    when = dt.datetime(2005, 6, 1)
    src = fixture_sources(spark, rentals=[(n, when, f, c) for n, (c, f) in enumerate(sorted(rented) * 2)],
                          films=[(f, f"FILM {f}", "") for f in range(60)])
    src = src.replace(
        renter=src.raw("renter").limit(1).drop("customer_id").crossJoin(
            spark.range(1, 26).withColumnRenamed("id", "customer_id")),
        inventory=src.raw("inventory").limit(1).drop("inventory_id", "film_id").crossJoin(
            spark.range(60).selectExpr("id AS inventory_id", "id AS film_id")))
    found = films_rented_by_same_customers(src, 5, mass_films)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rented, 5)


def test_films_without_shared_customers_have_no_list(spark):
    src = fixture_sources(spark, rentals=[(1, dt.datetime(2005, 6, 1), 100, 1),
                                          (2, dt.datetime(2005, 6, 1), 200, 2)], films=FILMS)
    assert films_rented_by_same_customers(src).count() == 0


def test_split_join_spreads_one_dominant_key(spark):
    """One key holds half of the left and most of the right rows."""
    left = spark.range(2000).selectExpr("id AS a", "IF(id % 2 = 0, 7, id % 50) AS k")
    right = spark.range(900).selectExpr("id AS b", "IF(id % 3 > 0, 7, id % 60) AS k")
    plain = left.join(right, "k").select("k", "a", "b")
    split = join_split(left, right, "k", "a", "b", 0.05).select("k", "a", "b")
    assert split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()
    none = join_split(left.where("a < 0"), right, "k", "a", "b")
    assert none.count() == 0
