"""Turn the raw documents into packed training sequences.

Each stage reads what its predecessor kept, as Parquet, and its decisions take effect: a
document or passage that one stage removes is gone for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalens.llm import exact_copies, line_rules, packing, repeated_spans, simhash_groups
from rentalens.llm.tables import read_table
from rentalens.session import run_dir

#: Passages of more than 50 words have at least about so many bytes.
PASSAGE_BYTES = 250


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that lose too much or fail as a whole."""
    return line_rules.cleaned(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    return simhash_groups.without_near_copies(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once."""
    return repeated_spans.without_repeated_passages(docs, PASSAGE_BYTES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences; every piece carries its ids."""
    return packing.packed(docs, packing.word_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the pieces of the packed sequences.

    Every stage's result is stored under the shared checkpoint folder, so lost executors cost
    no more than the stage at work.
    """
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
