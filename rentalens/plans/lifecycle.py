"""Customer lifecycle: early and lifetime revenue, first and last film, cadence,
top actors and revenue tiers, one row per customer.

The original statement runs four windows over every activity row of a
customer. Here the windows collapse into aggregates that combine map-side:
``min``/``max`` of ``(rental_date, rental_id, ...)`` structs give the first and
last rental, and because gaps between consecutive dates telescope, the mean
gap is ``(last date - first date) / (rows - 1)``. Only the 30-day revenue needs
the first rental date back on each row; that join splits the hot accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.functions import json_array
from rentalens.operators.ranking import approx_percentiles, exact_percentiles
from rentalens.operators.skew import join_per_key_salted
from rentalens.operators.topk import top_k_per_group
from rentalens.sources import Sources

LIFECYCLE_COLUMNS = (
    "customer_id", "first_30_day_revenue", "total_revenue", "first_film", "last_film",
    "avg_days_between_rentals", "last_rental_date", "top_3_favourite_actors",
)
TIER_CUTS = {"p30": 0.3, "p60": 0.6, "p90": 0.9}
NO_RENTAL_ACTORS = '[{"rank":1,"actor_id":null}]'
_RENTAL_COLS = ("rental_id", "customer_id", "rental_date", "inventory_id")


def customer_activity(src: Sources) -> DataFrame:
    """Every renter with each rental and each payment of that rental.

    One row per (rental, payment), one for an unpaid rental and one all-NULL
    row for a customer who never rented. A payment stays with its rental even
    when someone else paid it.
    """
    rentals = src.rentals("rental_id", "customer_id", "rental_date", "inventory_id")
    pays = src.payments("payment_id", "rental_id", "amount", where=F.col("rental_id").isNotNull())
    renters = src.renters("customer_id")
    # One row per customer on the other side, so an account with a tenth of all rentals can be
    # split. Customers without rentals are added on their own.
    firsts = _first_rentals(rentals).join(renters, "customer_id", "left_semi")
    rows = join_per_key_salted(rentals, firsts, "customer_id", "_rows", "rental_id")
    active = rows.join(pays, "rental_id", "left").select(
        "customer_id", "rental_id", "rental_date", "inventory_id", "payment_id", "amount",
        "first_rental_date")
    return active.unionByName(renters.join(firsts, "customer_id", "left_anti"),
                              allowMissingColumns=True)


def rental_rows(src: Sources) -> DataFrame:
    """One row per rental with its payments folded in.

    ``amt`` is the sum of the rental's payments (NULL when unpaid) and
    ``pay_rows`` the number of activity rows it yields (1 when unpaid).
    Payments are summed per rental before the join, and both sides arrive
    partitioned by rental_id, so the join adds no shuffle.
    """
    rentals = src.rentals(*_RENTAL_COLS)
    per_rental = (src.payments("payment_id", "rental_id", "amount",
                               where=F.col("rental_id").isNotNull())
                  .groupBy("rental_id")
                  .agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("n_pay")))
    return (rentals.join(per_rental, "rental_id", "left")
            .withColumn("pay_rows", F.greatest(F.coalesce(F.col("n_pay"), F.lit(0)), F.lit(1)))
            .drop("n_pay"))


def _first_rentals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental_date"), F.count(F.lit(1)).alias("_rows"))


def _with_first_date(rows: DataFrame) -> DataFrame:
    firsts = _first_rentals(rows)
    return join_per_key_salted(rows, firsts, "customer_id", "_rows", "rental_id")


def _revenue_aggs() -> list:
    in_window = F.col("rental_date") <= F.col("first_rental_date") + F.expr("INTERVAL 30 DAYS")
    return [
        F.sum(F.when(in_window, F.col("amt"))).cast("decimal(15,2)").alias("first_30_day_revenue"),
        F.sum("amt").cast("decimal(15,2)").alias("total_revenue"),
    ]


def _history_aggs(once_per_rental: bool) -> list:
    rows = F.count(F.lit(1)) if once_per_rental else F.sum("pay_rows")
    span = F.datediff(F.max("rental_date").cast("date"), F.min("rental_date").cast("date"))
    return [
        F.min(F.struct("rental_date", "rental_id", "inventory_id")).alias("_first"),
        F.max(F.struct("rental_date", "rental_id", "inventory_id")).alias("_last"),
        F.max("rental_date").alias("last_rental_date"),
        F.try_divide(span.cast("double"), (rows - 1).cast("double"))
        .alias("avg_days_between_rentals"),
    ]


def customer_revenue(src: Sources) -> DataFrame:
    """Revenue in the first 30 days (720 hours, inclusive) and over the whole life.

    Amounts count on the rental's time; NULL when there is no payment.
    Columns: ``customer_id, first_30_day_revenue, total_revenue``.
    """
    per_customer = _with_first_date(rental_rows(src)).groupBy("customer_id").agg(*_revenue_aggs())
    return src.renters("customer_id").join(per_customer, "customer_id", "left")


def _titles(per_customer: DataFrame, src: Sources) -> DataFrame:
    """Resolve the first and last rentals' copies to film titles."""
    titles = (src.inventory("inventory_id", "film_id")
              .join(src.films("film_id", "title"), "film_id", "left")
              .select("inventory_id", "title"))
    first_t = titles.select(F.col("inventory_id").alias("_fi"), F.col("title").alias("first_film"))
    last_t = titles.select(F.col("inventory_id").alias("_li"), F.col("title").alias("last_film"))
    return (per_customer
            .withColumn("_fi", F.col("_first.inventory_id"))
            .withColumn("_li", F.col("_last.inventory_id"))
            .join(first_t, "_fi", "left")
            .join(last_t, "_li", "left")
            .drop("_fi", "_li", "_first", "_last"))


def first_last_rental(src: Sources) -> DataFrame:
    """Title of each customer's first and last rental, and the last rental's time.

    Ties on time go to the lowest rental_id for the first and the highest for
    the last. Columns: ``customer_id, first_film, last_film, last_rental_date``.
    """
    per_customer = rental_rows(src).groupBy("customer_id").agg(*_history_aggs(False))
    out = _titles(per_customer, src)
    return (src.renters("customer_id").join(out, "customer_id", "left")
            .select("customer_id", "first_film", "last_film", "last_rental_date"))


def rental_cadence(src: Sources, once_per_rental: bool = False) -> DataFrame:
    """Mean calendar days between consecutive activity rows of each customer.

    With ``once_per_rental=False`` a rental paid twice is two rows (a zero
    gap), as the original computes; ``True`` counts each rental once.
    Columns: ``customer_id, avg_days_between_rentals``.
    """
    per_customer = (rental_rows(src).groupBy("customer_id")
                    .agg(*_history_aggs(once_per_rental))
                    .select("customer_id", "avg_days_between_rentals"))
    return src.renters("customer_id").join(per_customer, "customer_id", "left")


def top_actors(src: Sources, k: int = 3, rentals: DataFrame | None = None) -> DataFrame:
    """Each renter's ``k`` most rented actors as compact JSON text.

    Rentals are counted per (customer, film) first, then spread over the
    film's cast. A rental with no cast or unknown copy counts for a NULL
    actor. Ties go to the lower actor_id, NULL last.
    Columns: ``customer_id, top_3_favourite_actors``.
    """
    base = rentals if rentals is not None else src.rentals("rental_id", "customer_id",
                                                           "inventory_id")
    per_film = (base.join(src.inventory("inventory_id", "film_id"), "inventory_id", "left")
                .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("n")))
    per_actor = (per_film.join(src.film_actors(), "film_id", "left")
                 .groupBy("customer_id", "actor_id").agg(F.sum("n").alias("rentals")))
    ranked = top_k_per_group(per_actor, ["customer_id"],
                             [F.desc("rentals"), F.asc_nulls_last("actor_id")], k, "rank")
    listed = ranked.groupBy("customer_id").agg(
        json_array(F.array_sort(F.collect_list(F.struct(F.col("rank").cast("long").alias("rank"),
                                                        F.col("actor_id")))))
        .alias("top_3_favourite_actors"))
    return src.renters("customer_id").join(listed, "customer_id", "left").select(
        "customer_id",
        F.coalesce("top_3_favourite_actors", F.lit(NO_RENTAL_ACTORS)).alias("top_3_favourite_actors"))


def lifecycle_rows(src: Sources, once_per_rental: bool = False,
                   renters: DataFrame | None = None) -> DataFrame:
    """The lifecycle summary for every renter (or the given customer set).

    Columns: :data:`LIFECYCLE_COLUMNS`.
    """
    who = renters if renters is not None else src.renters("customer_id")
    per_customer = (_with_first_date(rental_rows(src)).groupBy("customer_id")
                    .agg(*_revenue_aggs(), *_history_aggs(once_per_rental)))
    summary = _titles(per_customer, src)
    # The same de-duplicated rentals as above, so Spark reuses that shuffle.
    actors = top_actors(src, rentals=src.rentals(*_RENTAL_COLS))
    return (who.join(summary, "customer_id", "left")
            .join(actors, "customer_id", "left")
            .select(*LIFECYCLE_COLUMNS))


def with_tiers(lifecycle: DataFrame) -> DataFrame:
    """Add ``tier_rank`` from exact p30/p60/p90 of first-30-day revenue.

    Cuts are over every non-NULL value of the given table; a NULL value is
    ``did_not_purchase`` even when the customer paid later.
    """
    cuts = exact_percentiles(lifecycle, "first_30_day_revenue", TIER_CUTS)
    c = cuts.select(F.struct(*cuts.columns).alias("c")).scalar()
    v = F.col("first_30_day_revenue")
    tier = (F.when(v.isNull(), F.lit("did_not_purchase"))
            .when(v >= c.getField("p90_exact"), F.lit("platinum"))
            .when(v >= c.getField("p60_exact"), F.lit("gold"))
            .when(v >= c.getField("p30_exact"), F.lit("silver"))
            .otherwise(F.lit("bronze")))
    return lifecycle.select("*", tier.alias("tier_rank"),
                            c.getField("p30").alias("p30"), c.getField("p60").alias("p60"),
                            c.getField("p90").alias("p90"))


def customer_tiers(src: Sources) -> DataFrame:
    """Revenue tier of each renter with the cuts it was derived from.

    Columns: ``customer_id, first_30_day_revenue, p30, p60, p90, tier_rank``.
    """
    return with_tiers(customer_revenue(src).checkpoint()).select(
        "customer_id", "first_30_day_revenue", "p30", "p60", "p90", "tier_rank")


def customer_tiers_approx(src: Sources, accuracy: int = 10_000) -> DataFrame:
    """Tiers from Spark's quantile sketch; each cut's rank error is at most 1/accuracy."""
    rev = customer_revenue(src).checkpoint()
    cuts = approx_percentiles(rev, "first_30_day_revenue", TIER_CUTS, accuracy)
    c = cuts.select(F.struct(*cuts.columns).alias("c")).scalar()
    v = F.col("first_30_day_revenue")
    tier = (F.when(v.isNull(), F.lit("did_not_purchase"))
            .when(v >= c.getField("p90"), F.lit("platinum"))
            .when(v >= c.getField("p60"), F.lit("gold"))
            .when(v >= c.getField("p30"), F.lit("silver"))
            .otherwise(F.lit("bronze")))
    return rev.select("customer_id", "first_30_day_revenue", c.getField("p30").alias("p30"),
                      c.getField("p60").alias("p60"), c.getField("p90").alias("p90"),
                      tier.alias("tier_rank"))
