"""Rental counts over the catalogue: top films per category, period and audit views."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.functions import ntz, within
from rentalens.operators.topk import top_k_per_group
from rentalens.sources import Sources

TOP_FILMS_START = _dt.date(2005, 1, 1)
TOP_FILMS_END = _dt.date(2006, 6, 30)


def rental_period_filter(src: Sources, start=TOP_FILMS_START, end=TOP_FILMS_END) -> DataFrame:
    """Each rental with ``start <= rental_date <= end``; a date bound means midnight."""
    return src.rentals(where=within("rental_date", start, end))


def film_rental_counts(src: Sources, start=TOP_FILMS_START, end=TOP_FILMS_END) -> DataFrame:
    """Distinct rentals per film in a period: ``film_id, rentals``.

    Rentals are first counted per copy, so the join to ``inventory`` sees one
    row per copy instead of one per rental.
    """
    per_copy = (src.rentals("rental_id", "inventory_id", where=within("rental_date", start, end))
                .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_copy.join(src.inventory("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("n").alias("rentals")))


def top_films_by_category(src: Sources, start=TOP_FILMS_START, end=TOP_FILMS_END,
                          k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each category in a period.

    A film counts in each of its categories; ties go to the lower film_id.
    Columns: ``category_id, film_id, rentals, ranked``.
    """
    return top_films_from_counts(film_rental_counts(src, start, end), src.film_categories(), k)


def top_films_from_counts(per_film: DataFrame, film_categories: DataFrame, k: int = 10
                          ) -> DataFrame:
    """Rank per-film rental counts within each category and keep the top ``k``."""
    cats = per_film.join(film_categories, "film_id")
    top = top_k_per_group(cats, ["category_id"], [F.desc("rentals"), F.asc("film_id")], k)
    return top.select(
        F.col("category_id").cast("int"),
        F.col("film_id").cast("long"),
        F.col("rentals").cast("long"),
        F.col("ranked").cast("long"),
    )


def late_rental_audit(src: Sources, mark=_dt.datetime(2007, 1, 1)) -> DataFrame:
    """Rentals that happened by ``mark`` but reached the warehouse after it.

    A refresh that only looks for rentals newer than its high-water mark never
    sees these rows. ``delay_days`` is the whole days from rental to arrival.
    """
    m = ntz(mark)
    late = src.rentals("rental_id", "customer_id", "rental_date", "last_update",
                       where=(F.col("rental_date") <= m) & (F.col("last_update") > m))
    return late.select(
        "rental_id", "customer_id", "rental_date", "last_update",
        F.floor(F.expr("timestampdiff(MICROSECOND, rental_date, last_update)")
                / F.lit(86_400_000_000)).cast("long").alias("delay_days"),
    )
