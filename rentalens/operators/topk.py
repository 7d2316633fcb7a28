"""Per-group top-k and arg-max.

``top_k_per_group`` is a ``row_number`` filter, which Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps at most
``k`` rows per group before anything moves, so a hot group costs ``k`` rows
per task, not its full size. ``argmax_per_group`` is a plain aggregate with
map-side combine and no window at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "ranked") -> DataFrame:
    """Keep at most ``k`` rows per group, numbered 1..k in ``order``.

    ``order`` must break ties fully for the result to be deterministic.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def argmax_per_group(df: DataFrame, by: Sequence[str], value: str, metric: str,
                     value_alias: str | None = None, metric_alias: str | None = None
                     ) -> DataFrame:
    """One row per group: the ``value`` with the largest ``metric``.

    Ties go to the smallest ``value``; rows with a NULL ``value`` are ignored.
    """
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*by).agg(
        F.min_by(F.col(value), F.struct((-F.col(metric)).alias("m"), F.col(value).alias("v")))
        .alias(value_alias or value),
        F.max(metric).alias(metric_alias or metric),
    )
