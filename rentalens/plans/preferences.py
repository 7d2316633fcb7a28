"""What each customer rents: rental history, favourite category and actor, taste profile.

Rentals are counted per (customer, film) before they meet the category and
cast bridges, so a blockbuster rented a million times reaches the bridge join
as one row per customer who rented it, not one per rental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.operators.topk import argmax_per_group
from rentalens.sources import Sources


def history_keys(src: Sources, *more: str) -> DataFrame:
    """``customer_id, rental_id, inventory_id, film_id`` of every resolvable rental.

    A rental takes part when its customer, copy and film all exist. ``more`` names
    further rental columns to keep.
    """
    # Lists of all customers and films are long in small files, and would be broadcast.
    copies = src.inventory("inventory_id", "film_id").join(
        src.films("film_id").hint("merge"), "film_id", "left_semi")
    return (src.rentals("rental_id", "customer_id", "inventory_id", *more)
            .join(src.renters("customer_id").hint("merge"), "customer_id", "left_semi")
            .join(copies.hint("merge"), "inventory_id"))


def rental_history(src: Sources) -> DataFrame:
    """One row per resolvable rental with the film's title and description.

    Columns: ``customer_id, rental_id, inventory_id, film_id, title, description``.
    """
    # Titles and descriptions of a whole catalogue are too much to broadcast.
    return (history_keys(src).join(src.films("film_id", "title", "description").hint("merge"), "film_id")
            .select("customer_id", "rental_id", "inventory_id", "film_id", "title",
                    "description"))


def rented_films(src: Sources, history: DataFrame | None = None) -> DataFrame:
    """Distinct film ids that appear in the rental history."""
    h = history if history is not None else history_keys(src)
    return h.select("film_id").distinct()


def customer_films(history: DataFrame) -> DataFrame:
    """Rentals per (customer, film): ``customer_id, film_id, n``."""
    return history.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("n"))


def _favourite(per_film: DataFrame, bridge: DataFrame, item: str, out: str,
               points: str) -> DataFrame:
    scored = (per_film.join(bridge, "film_id")
              .groupBy("customer_id", item).agg(F.sum("n").alias("_points")))
    best = argmax_per_group(scored, ["customer_id"], item, "_points", out, points)
    customers = per_film.select("customer_id").distinct()
    return customers.join(best, "customer_id", "left").select(
        "customer_id", out, F.coalesce(F.col(points), F.lit(0)).cast("long").alias(points))


def favourite_category(src: Sources, history: DataFrame | None = None) -> DataFrame:
    """Most rented category of each customer in the history, ties to the lower id.

    Columns: ``customer_id, top_category, category_points``.
    """
    per_film = customer_films(history if history is not None else history_keys(src))
    return _favourite(per_film, src.film_categories(), "category_id", "top_category",
                      "category_points")


def favourite_actor(src: Sources, history: DataFrame | None = None) -> DataFrame:
    """Most rented actor of each customer in the history, ties to the lower id.

    Columns: ``customer_id, top_actor, actor_points``.
    """
    per_film = customer_films(history if history is not None else history_keys(src))
    return _favourite(per_film, src.film_actors(), "actor_id", "top_actor", "actor_points")


def customer_taste_profile(src: Sources, history: DataFrame | None = None,
                           per_film: DataFrame | None = None) -> DataFrame:
    """Favourite category and actor, every rented film id and the distinct count.

    ``films`` repeats a film once per rental and is sorted. It is rebuilt from
    per-film counts, so the shuffle carries one row per (customer, film).
    ``per_film`` may give those counts (:func:`customer_films`) in place of
    the history. Columns: ``customer_id, top_category, top_actor, films,
    film_count``.
    """
    if per_film is None:
        per_film = customer_films(history if history is not None else history_keys(src))
    lists = per_film.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("film_id", "n"))).alias("_pf"),
        F.count(F.lit(1)).alias("film_count"))
    films = F.flatten(F.transform("_pf", lambda x: F.array_repeat(x["film_id"], x["n"].cast("int"))))
    cat = _favourite(per_film, src.film_categories(), "category_id", "top_category",
                     "category_points").select("customer_id", "top_category")
    act = _favourite(per_film, src.film_actors(), "actor_id", "top_actor",
                     "actor_points").select("customer_id", "top_actor")
    return (lists.join(cat, "customer_id").join(act, "customer_id")
            .select("customer_id", F.col("top_category").cast("int"),
                    F.col("top_actor").cast("long"), films.alias("films"),
                    F.col("film_count").cast("long")))
