"""Global ranks and exact percentiles without a single-task window.

``Window.orderBy(...)`` with no partition sorts every row in one task. Here
the distinct values are counted first (a shuffle with map-side combine), then
cut into range buckets whose bounds come from an approximate quantile sketch
over the distinct values. Each bucket is ranked in its own task and shifted
by the counts of the buckets below it, which a tiny table of one row per
bucket supplies. Results are exact; the sketch only balances the work.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bucket_count(spark) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _range_bounds(counts: DataFrame, col: str, buckets: int) -> list[float]:
    """Bucket bounds from quantiles of the distinct values (at most ``buckets - 1``)."""
    if buckets <= 1:
        return []
    qs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(
        F.percentile_approx(F.col(col).cast("double"), qs, max(10_000, 20 * buckets)).alias("b")
    ).first()
    bounds = row["b"] if row is not None and row["b"] is not None else []
    return sorted({float(b) for b in bounds if b is not None})


def value_ranks(df: DataFrame, col: str, buckets: int | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Rank the distinct non-NULL values of ``col`` in ascending order.

    Returns ``(ranks, totals)``. ``ranks`` has one row per distinct value with
    ``_n`` (rows holding it), ``_rows_below`` (rows with a smaller value) and
    ``_values_below`` (distinct smaller values). ``totals`` is one row with
    ``_rows_total`` and ``_values_total``.

    The distinct values are checkpointed and the bucket bounds computed once,
    eagerly (a list of at most ``buckets - 1`` numbers), so every later use of
    the plan agrees on them.
    """
    # Stored once to the reliable checkpoint folder: the bounds, the bucket
    # totals and the ranks below all read the same rows.
    counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
              .checkpoint())
    nb = buckets if buckets is not None else _bucket_count(df.sparkSession)
    bounds = _range_bounds(counts, col, nb)
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        v = F.col(col).cast("double")
        bucket = F.size(F.filter(arr, lambda b: b < v))
    else:
        bucket = F.lit(0)
    with_bucket = counts.withColumn("_bucket", bucket.cast("int"))

    per_bucket = with_bucket.groupBy("_bucket").agg(
        F.sum("_n").alias("_bn"), F.count(F.lit(1)).alias("_bd"))
    # At most one row per bucket, so this small ordered window is bounded.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_bd").over(before), F.lit(0)).alias("_values_before"),
    )
    totals = per_bucket.agg(
        F.coalesce(F.sum("_bn"), F.lit(0)).cast("long").alias("_rows_total"),
        F.coalesce(F.sum("_bd"), F.lit(0)).cast("long").alias("_values_total"),
    )
    inside = Window.partitionBy("_bucket").orderBy(col)
    ranks = (
        with_bucket.join(F.broadcast(offsets), "_bucket")
        .select(
            col,
            "_n",
            (F.col("_rows_before") + F.coalesce(
                F.sum("_n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             ).cast("long").alias("_rows_below"),
            (F.col("_values_before") + F.row_number().over(inside) - 1).cast("long")
            .alias("_values_below"),
        )
    )
    return ranks, totals


def dense_rank_by(df: DataFrame, col: str, rank_col: str, descending: bool = True,
                  buckets: int | None = None) -> DataFrame:
    """Add the global dense rank of ``col`` (1 = highest when ``descending``).

    Equal values share a rank and the next value gets the next integer. NULL
    values get a NULL rank. A descending rank is the ascending rank of the
    negated value, so no total is needed.
    """
    keyed = df.withColumn("_key", -F.col(col) if descending else F.col(col))
    ranks, _ = value_ranks(keyed, "_key", buckets)
    rank = (F.col("_values_below") + 1).cast("long").alias(rank_col)
    # There may be as many values as rows, too many to broadcast.
    return keyed.join(ranks.select("_key", rank).hint("merge"), on="_key", how="left").drop("_key")


def exact_percentiles(df: DataFrame, col: str, ps: dict[str, float],
                      buckets: int | None = None) -> DataFrame:
    """Exact continuous (linearly interpolated) percentiles as one row.

    For each ``name -> p`` the row holds ``name`` (double) and ``name_exact``
    (decimal for decimal input, else double): the value at position
    ``p * (n - 1)`` of the sorted non-NULL values, interpolated between its
    neighbours. ``p`` may have at most six decimals. With no values the row
    holds NULLs.
    """
    ranks, totals = value_ranks(df, col, buckets)
    src_type = df.schema[col].dataType
    is_decimal = isinstance(src_type, T.DecimalType)
    n1 = F.col("_rows_total") - 1
    targets = []
    for name, p in ps.items():
        pos = F.lit(Decimal(str(p))).cast("decimal(10,6)") * n1.cast("decimal(20,0)")
        lo = F.floor(pos).cast("long")
        frac = pos - F.floor(pos)
        targets.append(F.struct(F.lit(name).alias("name"), F.lit("lo").alias("side"),
                                lo.alias("r"), frac.alias("frac")))
        targets.append(F.struct(F.lit(name).alias("name"), F.lit("hi").alias("side"),
                                F.ceil(pos).cast("long").alias("r"), frac.alias("frac")))
    wanted = (totals.where(F.col("_rows_total") > 0)
              .select(F.explode(F.array(*targets)).alias("t")).select("t.*"))
    # ``wanted`` has two rows per percentile, a proven bound for broadcasting.
    hit = ranks.join(
        F.broadcast(wanted),
        (F.col("r") >= F.col("_rows_below")) & (F.col("r") < F.col("_rows_below") + F.col("_n")),
    )
    per_name = hit.groupBy("name").agg(
        F.max(F.when(F.col("side") == "lo", F.col(col))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col(col))).alias("_hi"),
        F.max("frac").alias("_frac"),
    )
    if is_decimal:
        cut = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    else:
        cut = F.col("_lo") + F.col("_frac").cast("double") * (F.col("_hi") - F.col("_lo"))
    per_name = per_name.select("name", cut.alias("_cut"))
    out: list[Column] = []
    for name in ps:
        exact = F.max(F.when(F.col("name") == name, F.col("_cut")))
        out.append(exact.cast("double").alias(name))
        out.append(exact.alias(f"{name}_exact"))
    # Aggregating with no grouping always yields one row, NULL when empty.
    return per_name.agg(*out)


def approx_percentiles(df: DataFrame, col: str, ps: dict[str, float],
                       accuracy: int = 10_000) -> DataFrame:
    """Continuous percentiles from Spark's quantile sketch, as one row of doubles.

    The two values beside each position ``p * (n - 1)`` come from the sketch, with a rank error
    of at most ``1 / accuracy`` each, and are interpolated. So tables with fewer values than
    ``accuracy`` give the exact percentiles. NULLs are ignored; with no values the row is NULL.
    """
    value = F.col(col).cast("double")
    n = df.agg(F.count(value)).first()[0]
    places = {name: p * (n - 1) for name, p in ps.items()}
    # The middle of a value's rank, so that rounding cannot move on to its neighbour.
    share = lambda place: min(max((int(place) + 0.5) / max(n, 1), 0.0), 1.0)
    asked = [share(x) for place in places.values() for x in (place, min(place + 1, n - 1))]
    q = df.agg(F.percentile_approx(value, asked, accuracy).alias("q"))
    return q.select(*[
        (F.col("q")[2 * k] + (place - int(place)) * (F.col("q")[2 * k + 1] - F.col("q")[2 * k]))
        .alias(name) for k, (name, place) in enumerate(places.items())])
