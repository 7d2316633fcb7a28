"""Reading the source tables and the clean views every job starts from.

A :class:`Sources` bundle holds the raw DataFrames of the ten tables. Its
methods return the rows that jobs count on: each rental, payment and bridge
row once (the loads deliver some rows a second time), projected to the
columns a job needs so that the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from rentalens.sources.schemas import SCHEMAS, SOURCE_TABLES


def _once(df: DataFrame, key: str, cols: tuple[str, ...], where: Column | None) -> DataFrame:
    if where is not None:
        df = df.where(where)
    if cols:
        df = df.select(*dict.fromkeys((key, *cols)))
    df = df.dropDuplicates([key])
    return df.select(*cols) if cols else df


def table_path(source_dir: str, name: str) -> str:
    """Location of one table's Parquet data under a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def require_columns(spark: SparkSession, source_dir: str,
                    names: Iterable[str] = SOURCE_TABLES) -> None:
    """Fail if a table's files lack a column, which a fixed schema would read as NULL."""
    for name in names:
        present = spark.read.parquet(table_path(source_dir, name)).columns
        if missing := [c for c in SCHEMAS[name].names if c not in present]:
            raise ValueError(f"table {name} lacks {', '.join(missing)}")


class Sources:
    """The ten source tables of one warehouse load, read lazily.

    ``Sources.from_dir`` reads Parquet files; ``Sources(spark, frames)`` wraps
    DataFrames that are already built, which is how tests and streaming jobs
    substitute one table (for example the rentals seen so far).
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._frames = dict(frames)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str,
                 names: Iterable[str] = SOURCE_TABLES) -> "Sources":
        return cls(spark, {n: read_table(spark, source_dir, n) for n in names})

    def raw(self, name: str) -> DataFrame:
        """The table exactly as delivered, repeated rows included."""
        try:
            return self._frames[name]
        except KeyError:
            raise KeyError(f"source table {name!r} was not loaded") from None

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy of this bundle with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(self.spark, merged)

    # Clean views. Copies share their id, so keeping one row per id is exact. Copies of films and
    # the two bridges have many rows in small files. Spark goes by the size of the files and would
    # send whole tables through its driver, many times in one job, so they ask for a merge join.

    def rentals(self, *cols: str, where: Column | None = None) -> DataFrame:
        """Each rental once, projected to ``cols`` (default all).

        ``where`` is applied before the de-duplication so that it reaches the
        Parquet scan; copies are identical, so filtering first is exact.
        """
        return _once(self.raw("rental"), "rental_id", cols, where)

    def payments(self, *cols: str, where: Column | None = None) -> DataFrame:
        """Each payment once, projected to ``cols`` (default all)."""
        return _once(self.raw("payment"), "payment_id", cols, where)

    def film_categories(self) -> DataFrame:
        """Distinct (film_id, category_id) pairs."""
        return self.raw("film_category").select("film_id", "category_id").distinct().hint("merge")

    def film_actors(self) -> DataFrame:
        """Distinct (film_id, actor_id) pairs."""
        return self.raw("film_actor").select("film_id", "actor_id").distinct().hint("merge")

    def inventory(self, *cols: str) -> DataFrame:
        df = self.raw("inventory")
        return df.select(*(cols or ("inventory_id", "film_id"))).hint("merge")

    def films(self, *cols: str) -> DataFrame:
        df = self.raw("film")
        return df.select(*(cols or ("film_id", "title", "description")))

    def renters(self, *cols: str) -> DataFrame:
        df = self.raw("renter")
        return df.select(*(cols or ("customer_id", "store_id")))
