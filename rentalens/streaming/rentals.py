"""Structured Streaming jobs fed by rental and payment rows as they arrive.

Files are read as streams in arrival order; the other tables are
opened anew for every refresh, since they grow too. No job sets a watermark: a rental of any age can change a
lifetime total or a period count, so no row is ever too old.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.functions import within
from rentalens.operators.buckets import BucketTable
from rentalens.operators.upsert import SnapshotTable, upsert
from rentalens.plans.catalogue import TOP_FILMS_END, TOP_FILMS_START, top_films_from_counts
from rentalens.plans.incremental import lifecycle_delta
from rentalens.plans.lifecycle import LIFECYCLE_COLUMNS
from rentalens.plans.store_value import (
    VALUE_END,
    VALUE_START,
    monthly_customer_value,
    store_value_report,
)
from rentalens.sources import SCHEMAS, Sources
from rentalens.streaming.history import RentalLog, change_feed


def table_stream(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    """Rows of the source table ``name`` as a stream from Parquet under ``path``.

    ``path`` is a folder or a single file, which is watched through its folder with a file-name
    filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def rental_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                  ) -> DataFrame:
    """Rental rows as a stream; see :func:`table_stream`."""
    return table_stream(spark, "rental", path, files_per_batch)


def payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                   ) -> DataFrame:
    """Payment rows as a stream; see :func:`table_stream`."""
    return table_stream(spark, "payment", path, files_per_batch)


def _persisted(fn):
    """Keep a micro-batch for the duration of its handler, which reads it several times."""
    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return wrapped


def _run(query_builder, checkpoint: str, available_now: bool, interval: str):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def lifecycle_stream(open_tables: Callable[[], Sources], rentals: DataFrame, payments: DataFrame,
                     landing: str, table: BucketTable | SnapshotTable, checkpoint: str,
                     available_now: bool = True, interval: str = "1 hour"):
    """Keep the lifecycle table current as rentals and payments arrive.

    Each micro-batch lands in a :class:`RentalLog` under ``landing``. The customers of its rentals,
    and those whose rentals its payments are for, are recomputed over their whole history and
    upserted into ``table``. Nobody else's rentals or payments are read. A replayed batch lands rows
    that are de-duplicated by their ids, so it changes nothing. ``open_tables`` is called for
    every refresh and must list the files of the other tables anew.
    """
    @_persisted
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        log = RentalLog(table.spark, landing)
        changed = log.add(batch).checkpoint()
        delta = lifecycle_delta(log.history(open_tables(), changed), changed)
        upsert(table, delta.select(*LIFECYCLE_COLUMNS), "customer_id")

    return _run(change_feed(rentals, payments).writeStream.foreachBatch(apply), checkpoint,
                available_now, interval)


def top_films_stream(open_tables: Callable[[], Sources], rentals: DataFrame, table: SnapshotTable,
                     checkpoint: str, start=TOP_FILMS_START, end=TOP_FILMS_END, k: int = 10,
                     available_now: bool = True, interval: str = "1 hour"):
    """Keep the top films per category current.

    The stream de-duplicates rental ids in its state store (no age limit) and
    keeps a running count per copy; after each batch the counts are resolved
    to films, with the other tables opened anew, and the top ``k`` per category
    replace the stored result.
    """
    counts = (rentals.where(within("rental_date", start, end))
              .select("rental_id", "inventory_id")
              .dropDuplicates(["rental_id"])
              .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")))

    @_persisted
    def apply(batch: DataFrame, batch_id: int) -> None:
        src = open_tables()
        per_film = (batch.join(src.inventory("inventory_id", "film_id"), "inventory_id")
                    .groupBy("film_id").agg(F.sum("n").alias("rentals")))
        table.commit(top_films_from_counts(per_film, src.film_categories(), k))

    return _run(counts.writeStream.outputMode("complete").foreachBatch(apply), checkpoint,
                available_now, interval)


def store_value_stream(open_tables: Callable[[], Sources], rentals: DataFrame, payments: DataFrame,
                       landing: str, table: SnapshotTable, checkpoint: str, start=VALUE_START,
                       end=VALUE_END, keep: str = "outliers", available_now: bool = True,
                       interval: str = "1 hour"):
    """Keep the store-month value report current, and replace it after each batch.

    Rentals of the period and all payments land in a :class:`RentalLog` under ``landing``. Beside it
    lies the revenue of every customer and month, where each batch replaces the rows of the
    customers it changes. The report and its percentile cuts are read from these sums, so no batch
    goes back to the rentals and payments of other customers.
    """
    @_persisted
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        log = RentalLog(table.spark, f"{landing}/log")
        sums = BucketTable(table.spark, f"{landing}/customer_months", "customer_id")
        changed = log.add(batch).checkpoint()
        src = open_tables()
        sums.upsert(monthly_customer_value(log.history(src, changed), start, end))
        table.commit(store_value_report(sums.read(), src.renters("customer_id", "store_id"), keep))

    feed = change_feed(rentals.where(within("rental_date", start, end)), payments)
    return _run(feed.writeStream.foreachBatch(apply), checkpoint, available_now, interval)


def rental_payments_stream(rentals: DataFrame, payments: DataFrame, table: BucketTable,
                           checkpoint: str, available_now: bool = True, interval: str = "1 hour"):
    """Keep what has been paid for each rental current, whichever of the two arrives first.

    Both streams meet in one running aggregate by rental id. Its state remembers payments whose
    rental has not arrived and rentals of any age, since a payment may come years later. Rows whose
    totals changed are upserted into ``table``, which is split by ``rental_id``; a rental shows once
    it has arrived itself. Repeated rows are known by their ids and count once.
    Columns: ``rental_id, customer_id, payments, amount_paid, last_payment_date``.
    """
    events = change_feed(rentals, payments.where("rental_id IS NOT NULL")).select(
        F.coalesce("rental.rental_id", "payment.rental_id").alias("rental_id"),
        "rental.customer_id", "payment.payment_id", "payment.amount", "payment.payment_date")
    totals = (events.dropDuplicates(["rental_id", "payment_id"]).groupBy("rental_id").agg(
        F.max("customer_id").alias("customer_id"), F.count("payment_id").alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("amount_paid"),
        F.max("payment_date").alias("last_payment_date")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.where("customer_id IS NOT NULL"))

    return _run(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint,
                available_now, interval)
