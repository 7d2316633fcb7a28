"""Nightly ingest: enforce schemas, drop repeated rows, quarantine broken links.

Each table is read with its fixed schema. A row that repeats an earlier one
(same id for rentals and payments, same content elsewhere) is dropped. A
remaining row with a NULL in a never-NULL column, or a link that does not
resolve, is written to a separate folder named for the reason; the
rest is stored unchanged (no trimming, no re-casing).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rentalens.sources.schemas import COPY_KEYS, NEVER_NULL, SCHEMAS, SOURCE_TABLES
from rentalens.sources.tables import Sources

#: Outcome of the rows that pass.
KEPT = "kept"

# (table, column, referenced table, referenced column); NULL links are not checked here.
LINKS = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
)


def _first_reason(reasons: list[Column]) -> Column:
    return F.coalesce(*reasons) if reasons else F.lit(None).cast("string")


def flag_rows(src: Sources, name: str) -> tuple[DataFrame, DataFrame]:
    """``(once, flagged)``: the table without repeats, and the same rows with ``reason``."""
    once = src.raw(name).dropDuplicates(list(COPY_KEYS[name]))
    df = once
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in NEVER_NULL[name]]
    for i, (t, col, ref, ref_col) in enumerate(LINKS):
        if t != name:
            continue
        keys = (src.raw(ref).select(F.col(ref_col).alias(col)).distinct()
                .withColumn(f"_ok{i}", F.lit(True)))
        df = df.join(keys, col, "left")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_ok{i}").isNull(),
                              F.lit(f"unknown {col}")))
    flagged = df.withColumn("reason", _first_reason(reasons)).select(*once.columns, "reason")
    return once, flagged


def outcome_path(out_dir: str, name: str, outcome: str = KEPT) -> str:
    """Where the rows of a table with one outcome lie."""
    return f"{out_dir}/{name}/outcome={outcome}"


def kept_sources(spark: SparkSession, out_dir: str) -> Sources:
    """The rows that :func:`source_ingest` kept under ``out_dir``, as source tables."""
    return Sources(spark, {
        name: spark.read.schema(StructType([*SCHEMAS[name], StructField("outcome", StringType())]))
        .parquet(f"{out_dir}/{name}").where(F.col("outcome") == KEPT).drop("outcome")
        for name in SOURCE_TABLES})


def source_ingest(src: Sources, out_dir: str) -> DataFrame:
    """Store every row of the ten tables once, by outcome, and return one summary row per table.

    A table is a folder with a subfolder for each outcome: ``kept``, or the reason for quarantine. The
    counts come from the written files, so a repeated task cannot count twice.
    Columns: ``table_name, rows_read, rows_repeated, rows_quarantined, rows_kept``.
    """
    spark = src.spark
    summary = []
    for name in SOURCE_TABLES:
        flagged = flag_rows(src, name)[1]
        rows = flagged.withColumn("outcome", F.coalesce("reason", F.lit(KEPT))).drop("reason")
        rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}").agg(F.struct(
            F.count_if(F.col("outcome") == KEPT).alias("kept"),
            F.count_if(F.col("outcome") != KEPT).alias("quarantined")).alias("n")).scalar()
        read = src.raw(name).agg(F.count(F.lit(1)).alias("n")).scalar()
        # Every row left after de-duplication is either kept or quarantined.
        summary.append(spark.range(1).select(
            F.lit(name).alias("table_name"), read.alias("rows_read"), stored.alias("n")).select(
            "table_name", "rows_read",
            (F.col("rows_read") - F.col("n.kept") - F.col("n.quarantined")).alias("rows_repeated"),
            F.col("n.quarantined").alias("rows_quarantined"), F.col("n.kept").alias("rows_kept")))
    return reduce(DataFrame.unionByName, summary)
