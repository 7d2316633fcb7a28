"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` from the folder ``sf_dir``, wherever Spark can read it."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
