"""Joining fact rows to a one-row-per-key table when a few keys are huge.

The walk-in account holds a tenth of all rentals, and any key may hold a
third. A plain sort-merge join on such a key sends all of its rows to one
task. Here a key is *hot* when it holds more than ``hot_share`` of all fact
rows, so at most ``1 / hot_share`` keys can be hot and their list is safe to
broadcast. Fact rows of a hot key are spread over ``salts`` sub-keys and the
key's single row is repeated once per sub-key; other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key_salted(facts: DataFrame, per_key: DataFrame, key: str, weight_col: str,
                        salt_by: str, hot_share: float = 1e-3,
                        salts: int | None = None) -> DataFrame:
    """Inner-join ``facts`` to ``per_key`` on ``key``, splitting hot keys.

    ``per_key`` has one row per key and ``weight_col`` = number of fact rows of
    that key. ``salt_by`` is a fact column that varies within a key (an id).
    """
    n_salts = salts or max(1, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total = per_key.agg(F.sum(weight_col).alias("_t")).scalar()
    # At most 1 / hot_share keys can pass this filter: a proven broadcast bound.
    hot = per_key.where(F.col(weight_col) > total * F.lit(hot_share)).select(
        key, F.lit(True).alias("_hot"))
    salted_facts = facts.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(salt_by), F.lit(n_salts))).otherwise(F.lit(0))
        .cast("int"),
    ).drop("_hot")
    spread_keys = per_key.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(n_salts - 1)))
                  .otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_facts.join(spread_keys, [key, "_salt"]).drop("_salt")


def join_split(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str,
               hot_share: float = 1e-3) -> DataFrame:
    """Inner-join two tables that both may have many rows for a key, splitting large products.

    A key is *hot* when it makes more than ``hot_share`` of all joined rows, so at most
    ``1 / hot_share`` keys can be hot and their list is safe to broadcast. The product of a hot
    key is laid out as a grid with at most about ``hot_share`` of all joined rows in a cell: its
    left rows are dealt to the grid's rows by ``left_id`` and repeated for every column, and its
    right rows the other way round. Both inputs are read twice.
    """
    counted = lambda df, n: df.groupBy(key).agg(F.count(F.lit(1)).alias(n))
    sizes = counted(left, "_l").join(counted(right, "_r"), key).withColumn(
        "_joined", F.col("_l").cast("double") * F.col("_r"))
    total = sizes.agg(F.sum("_joined").alias("_t")).scalar()
    cells = F.ceil(F.col("_joined") / (total * F.lit(hot_share)))
    down = F.greatest(F.lit(1), F.least(cells, F.round(F.sqrt(cells * F.col("_l") / F.col("_r")))))
    grid = (sizes.where(F.col("_joined") > total * F.lit(hot_share))
            .withColumn("_down", down.cast("int"))
            .select(key, "_down", F.ceil(cells / F.col("_down")).cast("int").alias("_across")))

    def dealt(df: DataFrame, by: str, own: str, other: str) -> DataFrame:
        place = F.coalesce(F.pmod(F.xxhash64(by), F.col(own)).cast("int"), F.lit(0))
        every = F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)
        return (df.join(F.broadcast(grid), key, "left")
                .withColumn(f"{own}_at", place).withColumn(f"{other}_at", F.explode(every))
                .drop("_down", "_across"))

    return dealt(left, left_id, "_down", "_across").join(
        dealt(right, right_id, "_across", "_down"), [key, "_down_at", "_across_at"]).drop(
        "_down_at", "_across_at")
