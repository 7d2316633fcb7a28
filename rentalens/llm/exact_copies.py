"""Exact duplicates of whole texts, blind to how white space is written.

Texts are grouped by a 128-bit hash, and the bytes inside each hash group are compared by
grouping on the text itself, so two texts whose hashes collide stay apart. Both steps are
aggregates with a map-side combine: a text with millions of copies leaves each task as one
row. Only ids and digests are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, the copy that stays and how many copies there are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of equal texts exactly
    one row is ``kept``: the one with the smallest ``doc_id``, null ids coming last. Of rows
    that repeat an id and its text, one counts as the first.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text")).select(
        "doc_id", "text", _content_hash(F.col("text")).alias("hash"))
    groups = rows.groupBy("hash", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        "hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    members = rows.groupBy("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")).count()
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("count"))).alias("repeat")).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    key = lambda digest: F.unhex(F.sha2(F.concat_ws(":", "doc_id", digest), 256)).alias("__key")
    kept = exact_copies(docs).where("kept").select(key(F.col("text_sha256")))
    keyed = docs.select("*", key(F.sha2(normalised(F.col("text")), 256)))
    # One key serves the join and the numbering of repeated rows, so texts are shuffled once.
    one = Window.partitionBy("__key").orderBy("__key")
    return (keyed.join(kept, "__key").withColumn("__repeat", F.row_number().over(one))
            .where("__repeat = 1").select(*docs.columns))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_table(spark, sf_dir, "documents"))
