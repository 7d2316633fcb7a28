"""The nightly build: clean the sources, rebuild the customer-facing tables, publish all or none.

Every run writes into a folder of its own: the cleaned sources with their quarantined rows under
``sources``, and beside them the six tables built from the kept rows. Only when all of them pass
their tests does the folder become the current release. After a failure readers still see the
release of the night before, and the failed folder shows what went wrong.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalens.operators.upsert import TableRelease
from rentalens.plans.lifecycle import lifecycle_rows
from rentalens.plans.mart import QualityCheckFailed, recommendation_mart
from rentalens.sources import Sources
from rentalens.sources.ingest import kept_sources, source_ingest
from rentalens.sources.sinks import write_table

#: The tables of a release and the columns that identify their rows.
RELEASE_KEYS: dict[str, tuple[str, ...]] = {
    "rental_history": ("rental_id",),
    "similar_films": ("film_id", "matched_film_id"),
    "customer_taste_profile": ("customer_id",),
    "film_rankings": ("film_id",),
    "film_recommendations": ("customer_id",),
    "customer_lifecycle": ("customer_id",),
}


def key_report(name: str, table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: ``table_name, row_count, null_keys, repeated_keys``.

    ``null_keys`` counts rows with a NULL in a key column, ``repeated_keys`` the key values that
    stand in more than one row.
    """
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(no_key, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"))


def nightly_build(src: Sources, release: TableRelease) -> DataFrame:
    """Build, test and publish the six tables; one row of :func:`key_report` for each.

    Raises :class:`QualityCheckFailed`, and publishes nothing, if a key is NULL or repeated or the
    recommendations fail one of their declared tests.
    """
    folder = release.next_path()
    source_ingest(src, f"{folder}/sources")
    kept = kept_sources(src.spark, f"{folder}/sources")
    recommendation_mart(kept, folder)
    write_table(lifecycle_rows(kept), f"{folder}/customer_lifecycle")
    report = write_table(
        reduce(DataFrame.unionByName, [
            key_report(name, src.spark.read.parquet(f"{folder}/{name}"), keys)
            for name, keys in RELEASE_KEYS.items()]), f"{folder}/report")
    unsound = report.where("null_keys > 0 OR repeated_keys > 0").collect()
    if unsound:
        raise QualityCheckFailed("; ".join(
            f"{r.table_name}: {r.null_keys} rows without a key, {r.repeated_keys} repeated keys"
            for r in unsound))
    release.publish(folder)
    return report
