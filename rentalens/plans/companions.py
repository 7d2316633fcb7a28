"""Customers who rented this also rented: the films that share most of a film's customers.

Counting shared customers means meeting, for each customer, every film with every other film
they rented. That is cheap for ordinary customers. A shop's walk-in account has rented nearly
every film, and its pairs alone would be the square of the catalogue. So up to :data:`MASS_ACCOUNTS`
such accounts are left out of the meeting and kept as one bit each beside every film:

- Pairs that share an ordinary customer are counted by joining, and the mass accounts that both
  films have in common are added from their bits.
- All other pairs share mass accounts only. There the overlap depends on nothing but the bits and
  the number of customers, so for each combination of bits only the films with the fewest
  customers can reach a list, and these are few.

The result is the same as if all pairs had been compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.operators.skew import join_split
from rentalens.operators.topk import top_k_per_group
from rentalens.plans.preferences import history_keys
from rentalens.sources import Sources

#: Accounts kept as bits: the largest ones, if they rented more films than a customer plausibly does.
MASS_ACCOUNTS = 8
MASS_FILMS = 1000


def _mass_accounts(rented: DataFrame, films: int) -> list[int]:
    per_customer = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return [r["customer_id"] for r in per_customer.where(F.col("n") > films).orderBy(
        F.desc("n"), "customer_id").limit(MASS_ACCOUNTS).collect()]


def _mass_only_matches(films: DataFrame, accounts: int, k: int) -> DataFrame:
    """Matches that mass accounts alone can bring into a film's first ``k``: ``film_id, other_id``.

    ``films`` has ``film_id, customers, mass``. Of the films with equal bits, and then of those that
    share equally many accounts with a combination, the ``k + 1`` with the fewest customers come
    first, one more than needed because a film can't match itself.
    """
    order = [F.col("customers"), F.col("other_id")]
    first = top_k_per_group(films.where("mass > 0").withColumnRenamed("film_id", "other_id")
                            .withColumnRenamed("mass", "other_mass"), ["other_mass"], order, k + 1)
    set_bits = lambda mass: F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(accounts - 1)),
        lambda b: F.getbit(F.col(mass), b) == 1)).alias("bit")
    masses = films.where("mass > 0").select("mass").distinct().select("mass", set_bits("mass"))
    met = (masses.join(first.select("other_id", "customers", "other_mass", set_bits("other_mass")),
                       "bit").drop("bit").distinct()
           .withColumn("shared", F.bit_count(F.col("mass").bitwiseAND(F.col("other_mass")))))
    # At most 2^accounts combinations, each with k + 1 films for every number of shared accounts.
    best = top_k_per_group(met, ["mass", "shared"], order, k + 1).select("mass", "other_id")
    return films.select("film_id", "mass").join(F.broadcast(best), "mass").where(
        "film_id != other_id").select("film_id", "other_id")


def films_rented_by_same_customers(src: Sources, k: int = 10, mass_films: int = MASS_FILMS
                                   ) -> DataFrame:
    """The ``k`` films whose customers overlap most with each film's own.

    Overlap is the number of customers who rented both films, divided by the number who rented at
    least one. Equal overlaps go to more shared customers, then to the lower id. Accounts that
    rented more than ``mass_films`` films may be counted the other way; the result is the same.
    Columns: ``film_id, position, matched_film_id, shared_customers, overlap``.
    """
    rented = history_keys(src).select("customer_id", "film_id").distinct().checkpoint()
    mass = _mass_accounts(rented, mass_films)
    bits = [F.when(F.col("customer_id") == c, F.lit(1 << b)).otherwise(0) for b, c in enumerate(mass)]
    films = rented.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.bit_or(reduce(lambda a, b: a + b, bits, F.lit(0)).cast("long")).alias("mass")).checkpoint()

    others = rented.where(~F.col("customer_id").isin(mass)) if mass else rented
    met = join_split(others, others.withColumnRenamed("film_id", "other_id"), "customer_id",
                     "film_id", "other_id").where("film_id < other_id").select(
        "film_id", "other_id", F.lit(1).alias("n"))
    if mass:
        met = met.unionByName(_mass_only_matches(films, len(mass), k).select(
            F.least("film_id", "other_id").alias("film_id"),
            F.greatest("film_id", "other_id").alias("other_id"), F.lit(0).alias("n")))
    counted = met.groupBy("film_id", "other_id").agg(F.sum("n").alias("n"))

    of_other = films.select(F.col("film_id").alias("other_id"),
                            F.col("customers").alias("other_customers"),
                            F.col("mass").alias("other_mass"))
    shared = F.col("n") + F.bit_count(F.col("mass").bitwiseAND(F.col("other_mass")))
    pairs = counted.join(films, "film_id").join(of_other, "other_id").withColumn(
        "shared_customers", shared.cast("long")).withColumn(
        "overlap", F.col("shared_customers") / (
            F.col("customers") + F.col("other_customers") - F.col("shared_customers")))
    both_ways = pairs.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("film_id"), F.col(b).alias("matched_film_id"), "shared_customers",
                 "overlap") for a, b in (("film_id", "other_id"), ("other_id", "film_id"))])))
    ranked = top_k_per_group(both_ways, ["film_id"], [
        F.desc("overlap"), F.desc("shared_customers"), F.col("matched_film_id")], k, "position")
    return ranked.select("film_id", "position", "matched_film_id", "shared_customers", "overlap")
