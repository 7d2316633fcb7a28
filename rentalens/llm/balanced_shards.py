"""Shards of near-equal size that keep equal texts together.

Documents are laid out in the order of their text's hash, and the order is cut into
contiguous shards so that the largest shard is as small as it can be. The smallest feasible
capacity is found by binary search: a capacity is feasible if filling shards greedily from
the left needs no more than the shards there are. A group over the capacity takes a shard of its
own, so one very common text does not let the other shards grow as large as itself. The order
starts at the largest group, which leaves the rest in one stretch that is cut evenly.

The atoms that are never split are ranges of the hash, :data:`HASH_RANGES` at most, so a
text and its copies always share a shard, and the search reads one bounded list whatever
the size of the corpus. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table

SHARDS = 16
HASH_RANGES = 1 << 16


def _fill(groups: Column, capacity: Column) -> Column:
    """Shards that greedy filling opens at ``capacity``: their first group and rows before."""
    none = F.array().cast("array<struct<first:int,rows:bigint>>")
    start = F.struct((capacity + 1).alias("load"), F.lit(0).cast("long").alias("rows"),
                     none.alias("shards"))

    def place(s: Column, g: Column) -> Column:
        fits = s["load"] + g["size"] <= capacity
        opened = F.array_append(s["shards"], F.struct(g["range"].alias("first"),
                                                      s["rows"].alias("rows")))
        return F.struct(F.when(fits, s["load"] + g["size"]).otherwise(g["size"]).alias("load"),
                        (s["rows"] + g["rows"]).alias("rows"),
                        F.when(fits, s["shards"]).otherwise(opened).alias("shards"))

    return F.aggregate(groups, start, place, lambda s: s["shards"])


def _half(a: Column, b: Column) -> Column:
    return F.floor((a + b) / 2).cast("long")


def smallest_capacity(groups: Column, total: Column, largest: Column, shards: int) -> Column:
    """Binary search for the least capacity at which ``groups`` fit into ``shards``.

    An even share and the largest group together always suffice, since greedy filling leaves less
    than a group free in each shard.
    """
    start = F.struct(F.lit(0).cast("long").alias("low"),
                     (F.ceil(total / shards).cast("long") + largest).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        mid = _half(s["low"], s["high"])
        feasible = F.size(_fill(groups, mid)) <= shards
        return F.when(s["low"] >= s["high"], s).when(
            feasible, F.struct(s["low"].alias("low"), mid.alias("high"))).otherwise(
            F.struct((mid + 1).alias("low"), s["high"].alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve, lambda s: s["high"])


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus one; null texts count as empty. ``slot`` numbers
    the rows of a shard from 0 without gaps. Repeated rows are kept, other columns ignored,
    and an empty table gives no rows. If there are fewer distinct texts than shards, the last
    shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("range"))
    heaviest = rows.groupBy("range").agg(F.sum("size").alias("size")).orderBy(
        F.desc("size"), "range").first()
    rows = rows.withColumn("range", F.pmod(
        F.col("range") - (heaviest["range"] if heaviest else 0), F.lit(HASH_RANGES)))
    # Stored once: the layout must not move between counting rows and numbering them.
    laid_out = (rows.repartitionByRange("range", "doc_id").sortWithinPartitions("range", "doc_id")
                .withColumn("part", F.spark_partition_id())
                .withColumn("row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
                .checkpoint())
    groups = laid_out.groupBy("range").agg(F.sum("size").alias("size"),
                                           F.count(F.lit(1)).alias("rows"))
    listed = groups.agg(  # one row that lists HASH_RANGES groups at most
        F.sort_array(F.collect_list(F.struct("range", "size", "rows"))).alias("groups"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("total"),
        F.coalesce(F.max("size"), F.lit(0)).alias("largest"))
    cuts = listed.select("groups", smallest_capacity(
        F.col("groups"), F.col("total"), F.col("largest"), shards).alias("capacity")).select(
        _fill(F.col("groups"), F.col("capacity")).alias("shards")).first()["shards"]

    parts = laid_out.groupBy("part").count()  # one row for each partition
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count"))
                          .alias("before"))
    later = cuts[1:]
    shard = reduce(lambda a, c: a + (F.col("range") >= c["first"]).cast("int"), later, F.lit(0))
    first_row = reduce(lambda a, c: F.when(F.col("range") >= c["first"], c["rows"]).otherwise(a),
                       later, F.lit(0))
    return laid_out.join(F.broadcast(before), "part").select(
        "doc_id", "size", "text_crc32", shard.alias("shard"),
        (F.col("before") + F.col("row") - first_row).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes.

    Adding a shard moves documents between all shards, so ``grown_shard`` is null.
    """
    return balanced_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
