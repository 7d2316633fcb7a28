"""Which films run out in which shop, how often and for how long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalens.sources import Sources

_DAY = 86_400_000_000


def _micros(ts: str) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` column, free of the session time zone."""
    day = F.col(ts).cast("date")
    within_day = F.date_diff(day, F.lit("1970-01-01").cast("date")).cast("long") * _DAY
    time = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)
    return within_day + (time * 1_000_000).cast("long")


def out_periods(src: Sources) -> DataFrame:
    """Unbroken periods in which a copy was out: ``inventory_id, out_from, out_to`` in microseconds.

    A rental without a return lasts until the copy's next one, or until the latest rental of all.
    """
    end = src.raw("rental").agg(F.max(_micros("rental_date")).alias("m")).scalar()
    rentals = src.rentals("rental_id", "inventory_id", "rental_date", "return_date").select(
        "inventory_id", _micros("rental_date").alias("out_from"), _micros("return_date").alias("back"))
    of_copy = Window.partitionBy("inventory_id").orderBy("out_from")
    # From the latest back, the frame only grows. A frame that shrinks towards the end is summed up
    # anew for every row, which takes the square of a popular copy's rentals.
    latest_first = Window.partitionBy("inventory_id").orderBy(F.desc("out_from"))
    following = F.min("out_from").over(latest_first.rangeBetween(Window.unboundedPreceding, -1))
    until = F.least(F.coalesce("back", following, end), end)
    out = rentals.withColumn("out_to", until).where("out_to > out_from")
    before = F.max("out_to").over(of_copy.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("before").isNull() | (F.col("out_from") > F.col("before")), 1).otherwise(0)
    return (out.withColumn("before", before).withColumn("period", F.sum(starts).over(
        of_copy.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("inventory_id", "period")
        .agg(F.min("out_from").alias("out_from"), F.max("out_to").alias("out_to")).drop("period"))


def film_stockouts(src: Sources) -> DataFrame:
    """Copies of each film in each shop, the most that were out at once, and when none was left.

    The number of copies out is a running sum over departures and returns. It is summed by month
    first and then within each month, so a blockbuster's events are spread over many tasks.
    Columns: ``store_id, film_id, copies, most_out, times_sold_out, days_sold_out``.
    """
    inventory = src.inventory("inventory_id", "film_id", "store_id")
    owned = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    title = ["store_id", "film_id"]
    events = (out_periods(src).join(inventory, "inventory_id")
              .select(*title, F.inline(F.array(
                  F.struct(F.col("out_from").alias("at"), F.lit(1).alias("change")),
                  F.struct(F.col("out_to").alias("at"), F.lit(-1).alias("change")))))
              .groupBy(*title, "at").agg(F.sum("change").alias("change"))
              .withColumn("month", F.floor(F.col("at") / (30 * _DAY))).checkpoint())
    earlier = Window.partitionBy(*title).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*title, "month").agg(F.sum("change").alias("n")).select(
        *title, "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy(*title, "month").orderBy("at").rowsBetween(
        Window.unboundedPreceding, 0)
    levels = (events.join(carried, [*title, "month"]).join(owned, title)
              .withColumn("out", F.col("carried") + F.sum("change").over(so_far))
              .withColumn("sold_out", F.col("out") == F.col("copies"))
              .withColumn("was_sold_out", F.col("out") - F.col("change") == F.col("copies")))
    begins, ends = (F.col("sold_out") & ~F.col("was_sold_out"), ~F.col("sold_out") & F.col("was_sold_out"))
    # Every period ends, so its length is the sum of ends less the sum of beginnings.
    edge = F.when(ends, F.col("at")).when(begins, -F.col("at")).cast("decimal(20,0)")
    found = levels.groupBy(*title).agg(
        F.max("out").alias("most_out"), F.count_if(begins).alias("times_sold_out"),
        (F.coalesce(F.sum(edge), F.lit(0)).cast("double") / _DAY).alias("days_sold_out"))
    return owned.join(found, title, "left").select(
        *title, "copies", F.coalesce("most_out", F.lit(0)).cast("long").alias("most_out"),
        F.coalesce("times_sold_out", F.lit(0)).cast("long").alias("times_sold_out"),
        F.coalesce("days_sold_out", F.lit(0.0)).alias("days_sold_out"))
