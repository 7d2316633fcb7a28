"""Where revenue goes: what each month's new customers bring in later, and what reports leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalens.functions import month_start
from rentalens.sources import Sources


def _months(ts: str):
    return F.year(ts) * 12 + F.month(ts)


def cohort_retention(src: Sources) -> DataFrame:
    """How many customers of each first-rental month rent again in later months, and their revenue.

    Rentals are summed per customer and month first, so an account with very many of them is a
    few rows when customers meet their cohort. Columns: ``cohort_month, months_since,
    cohort_customers, active_customers, revenue``.
    """
    paid = src.payments("payment_id", "rental_id", "amount", where=F.col("rental_id").isNotNull()
                        ).groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    monthly = (src.rentals("rental_id", "customer_id", "rental_date").join(paid, "rental_id", "left")
               .groupBy("customer_id", month_start("rental_date").alias("month"))
               .agg(F.sum("amount").alias("amount"))
               .join(src.renters("customer_id"), "customer_id", "left_semi"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (monthly.withColumn("cohort_month", first)
             .withColumn("months_since", (_months("month") - _months("cohort_month")).cast("int"))
             .groupBy("cohort_month", "months_since")
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.sum("amount").cast("decimal(15,2)").alias("revenue")))
    # Every customer of a cohort rented in its first month.
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "revenue")


def revenue_reconciliation(src: Sources) -> DataFrame:
    """Every payment by month and by what becomes of it in the reports.

    Reports join payments with rentals, customers and copies, and whatever finds no partner drops
    out unseen. The outcome names the first partner that is missing: ``no_rental``,
    ``unknown_rental``, ``unknown_customer`` or ``unknown_copy``, else ``counted``. Payments without a
    rental id skip the joins, and the others are summed before they meet the customers, so no join
    depends on a single large key. Columns: ``payment_month, outcome, payments, amount``.
    """
    payments = src.payments("payment_id", "rental_id", "amount", "payment_date").withColumn(
        "payment_month", month_start("payment_date"))
    sums = [F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")]
    unlinked = payments.where("rental_id IS NULL").groupBy(
        "payment_month", F.lit("no_rental").alias("outcome")).agg(*sums)

    copies = src.inventory("inventory_id").withColumn("copy_known", F.lit(True))
    rentals = (src.rentals("rental_id", "customer_id", "inventory_id")
               .join(copies, "inventory_id", "left")
               .select("rental_id", "customer_id", "copy_known", F.lit(True).alias("rental_known")))
    per_customer = (payments.where("rental_id IS NOT NULL").join(rentals, "rental_id", "left")
                    .groupBy("payment_month", "customer_id", "rental_known", "copy_known").agg(*sums))
    renters = src.renters("customer_id").withColumn("customer_known", F.lit(True))
    outcome = (F.when(F.col("rental_known").isNull(), "unknown_rental")
               .when(F.col("customer_known").isNull(), "unknown_customer")
               .when(F.col("copy_known").isNull(), "unknown_copy").otherwise("counted"))
    linked = per_customer.join(renters, "customer_id", "left").select(
        "payment_month", outcome.alias("outcome"), "payments", "amount")
    return linked.unionByName(unlinked).groupBy("payment_month", "outcome").agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"))


def revenue_summary(src: Sources) -> DataFrame:
    """Rentals, customers and revenue by shop, category and month, with every subtotal.

    NULL in a key column stands for all. A film in two categories counts in both, but once where the
    category is NULL. A customer belongs to one shop, so shops add up; months don't, because the same
    customer may rent in several, so customers are counted once more over all months.
    Columns: ``store_id, category_id, rental_month, rentals, customers, revenue``.
    """
    paid = src.payments("payment_id", "rental_id", "amount", where=F.col("rental_id").isNotNull()
                        ).groupBy("rental_id").agg(F.sum("amount").alias("revenue"))
    sums = [F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")]
    keys = ["customer_id", "category_id", "rental_month"]
    per_film = (src.rentals("rental_id", "customer_id", "inventory_id", "rental_date")
                .join(src.inventory("inventory_id", "film_id"), "inventory_id", "left")
                .join(paid, "rental_id", "left")
                .groupBy("customer_id", "film_id", month_start("rental_date").alias("rental_month"))
                .agg(F.count(F.lit(1)).alias("rentals"), F.sum("revenue").alias("revenue"))
                .checkpoint())
    of_category = per_film.join(src.film_categories(), "film_id").groupBy(*keys).agg(*sums)
    of_all = per_film.withColumn("category_id", F.lit(None).cast("int")).groupBy(*keys).agg(*sums)
    monthly = of_category.unionByName(of_all)
    ever = monthly.groupBy("customer_id", "category_id").agg(*sums).withColumn(
        "rental_month", F.lit(None).cast("timestamp_ntz"))
    of_shop = (monthly.unionByName(ever).join(src.renters("customer_id", "store_id"), "customer_id")
               .groupBy("store_id", "category_id", "rental_month")
               .agg(*sums, F.count(F.lit(1)).alias("customers")))
    of_chain = of_shop.groupBy("category_id", "rental_month").agg(
        *sums, F.sum("customers").alias("customers")).withColumn("store_id", F.lit(None).cast("int"))
    return of_shop.unionByName(of_chain).select(
        "store_id", F.col("category_id").cast("int"), "rental_month", "rentals", "customers",
        F.col("revenue").cast("decimal(15,2)"))
