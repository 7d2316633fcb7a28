"""Rentals and payments seen so far, laid out so that a few customers' history is quick to find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.operators.buckets import BucketTable
from rentalens.sources import SCHEMAS, Sources


def change_feed(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Two streams as one: each row has a ``rental`` or a ``payment``, and null in the other."""
    none = lambda name: F.lit(None).cast(SCHEMAS[name].simpleString()).alias(name)
    return rentals.select(F.struct(*SCHEMAS["rental"].names).alias("rental"), none("payment")
                          ).unionByName(payments.select(
                              none("rental"), F.struct(*SCHEMAS["payment"].names).alias("payment")))


class RentalLog:
    """The landed rows of a change feed.

    Rentals are kept by customer and payments by rental. A third, narrow table tells the customer of a
    rental, which is how a late payment finds whose history it changes. Repeated rows are kept and
    dropped by whoever reads them, so a batch may land twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.rentals = BucketTable(spark, f"{root}/rentals", "customer_id")
        self.customers = BucketTable(spark, f"{root}/customers", "rental_id")
        self.payments = BucketTable(spark, f"{root}/payments", "rental_id")

    def add(self, batch: DataFrame) -> DataFrame:
        """Land a batch of :func:`change_feed` and return the customers whose history it changes."""
        rentals = batch.where("rental IS NOT NULL").select("rental.*")
        payments = batch.where("payment.rental_id IS NOT NULL").select("payment.*")
        self.rentals.append(rentals)
        self.customers.append(rentals.select("rental_id", "customer_id"))
        self.payments.append(payments)
        paid_for = self.customers.matching(payments).select("customer_id")
        return rentals.select("customer_id").unionByName(paid_for).distinct()

    def history(self, src: Sources, customers: DataFrame) -> Sources:
        """``src`` with all landed rentals of ``customers`` and the payments for them."""
        rentals = self.rentals.matching(customers)
        return src.replace(rental=rentals, payment=self.payments.matching(rentals))
