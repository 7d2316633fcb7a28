"""Keeping a stored lifecycle table current without recomputing every customer.

A refresh reads the high-water mark (the latest ``last_rental_date``) from the
stored table, finds the customers with a rental after it, recomputes those
customers over their whole history and upserts them by ``customer_id``. A
rental that arrives late with a date at or before the mark is missed until
its customer rents again; ``lookback`` widens the window to catch such rows.
Tiers depend on every customer, so they are derived from the merged table
and never stored or upserted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.operators.buckets import BucketTable
from rentalens.operators.upsert import SnapshotTable, upsert
from rentalens.plans.lifecycle import LIFECYCLE_COLUMNS, lifecycle_rows, with_tiers
from rentalens.sources import Sources


def high_water_mark(target: DataFrame | None):
    """Latest ``last_rental_date`` of the target as a scalar column (NULL if none)."""
    if target is None:
        return F.lit(None).cast("timestamp_ntz")
    return target.agg(F.max("last_rental_date").alias("m")).scalar()


def changed_customers(rental: DataFrame, target: DataFrame | None,
                      lookback: _dt.timedelta | None = None) -> DataFrame:
    """Customers with a rental strictly after the target's mark (minus ``lookback``).

    With no target, or an empty one, every customer in ``rental``.
    """
    mark = high_water_mark(target)
    if lookback:
        mark = mark - F.make_dt_interval(F.lit(lookback.days), F.lit(0), F.lit(0),
                                         F.lit(lookback.seconds))
    cond = mark.isNull() | (F.col("rental_date") > mark)
    return rental.where(cond).select("customer_id").distinct()


def lifecycle_delta(src: Sources, changed: DataFrame) -> DataFrame:
    """Lifecycle rows, over their whole history, of the changed customers in ``renter``.

    Rentals, their payments and renters are cut to the changed set before any
    aggregation.
    """
    keys = changed.select("customer_id").distinct()
    rentals = src.raw("rental").join(keys, "customer_id", "left_semi")
    narrowed = src.replace(
        rental=rentals,
        payment=src.raw("payment").join(rentals.select("rental_id"), "rental_id", "left_semi"),
        renter=src.raw("renter").join(keys, "customer_id", "left_semi"),
    )
    return lifecycle_rows(narrowed)


def renting_customers(src: Sources) -> DataFrame:
    """Renters with at least one rental."""
    return src.renters("customer_id").join(src.raw("rental").select("customer_id"),
                                           "customer_id", "left_semi")


def lifecycle_incremental(src: Sources, table: BucketTable | SnapshotTable,
                          lookback: _dt.timedelta | None = None) -> DataFrame:
    """Create or refresh the stored lifecycle table and return its current rows.

    First run: every customer with a rental. Later runs: upsert the changed
    customers. A run that finds no changed customer writes nothing.
    """
    current = table.read()
    if current is None:
        table.commit(lifecycle_rows(src, renters=renting_customers(src)))
        return table.read()
    changed = changed_customers(src.raw("rental"), current, lookback)
    if changed.isEmpty():
        return current
    upsert(table, lifecycle_delta(src, changed).select(*LIFECYCLE_COLUMNS), "customer_id")
    return table.read()


def lifecycle_tiers(table: BucketTable | SnapshotTable) -> DataFrame:
    """The stored table's rows with tiers from the whole merged table."""
    current = table.read()
    if current is None:
        raise ValueError(f"no lifecycle table at {table.root}")
    return with_tiers(current).select(*LIFECYCLE_COLUMNS, "tier_rank")
