"""Customers who hold several accounts, and tables in which each has one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.sources import Sources


def account_owners(renter: DataFrame) -> DataFrame:
    """``customer_id, kept_customer_id, accounts``: whose account each is, by its lowest id.

    Accounts belong together if first name, last name and e-mail are equal, whatever their case and
    the spaces around them. An account without an e-mail stands alone.
    """
    plain = lambda c: F.lower(F.trim(F.col(c)))
    alone = F.when(F.coalesce(F.trim("email"), F.lit("")) == "", F.col("customer_id"))
    person = renter.select("customer_id", F.struct(
        plain("first_name").alias("first"), plain("last_name").alias("last"),
        plain("email").alias("email"), alone.alias("alone")).alias("person"))
    key = F.to_json("person")  # null parts are left out, so equal people have equal keys
    person = person.select("customer_id", key.alias("person"))
    owners = person.groupBy("person").agg(F.min("customer_id").alias("kept_customer_id"),
                                          F.count(F.lit(1)).alias("accounts"))
    return person.join(owners, "person").select("customer_id", "kept_customer_id", "accounts")


def merge_duplicate_accounts(src: Sources, out_dir: str) -> DataFrame:
    """Write ``renter``, ``rental`` and ``payment`` under ``out_dir`` with one account per person.

    Rentals and payments of an account that goes are put on the one that stays; everything else is
    unchanged. Columns of the returned summary, one row per account: ``customer_id,
    kept_customer_id, accounts, rentals``.
    """
    owners = account_owners(src.raw("renter")).checkpoint()
    moved = owners.where("customer_id != kept_customer_id").select("customer_id", "kept_customer_id")
    (src.raw("renter").join(moved, "customer_id", "left_anti").select(*src.raw("renter").columns)
     .write.mode("overwrite").parquet(f"{out_dir}/renter.parquet"))
    for name in ("rental", "payment"):
        table = src.raw(name)
        (table.join(moved, "customer_id", "left")
         .withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
         .select(*table.columns).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet"))
    rentals = src.rentals("rental_id", "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    return owners.join(rentals, "customer_id", "left").select(
        "customer_id", "kept_customer_id", "accounts", F.coalesce("rentals", F.lit(0)).alias("rentals"))
