"""Data-quality checks returned as DataFrames, one pass over each table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_rows`` for every column of every table.

    Each table is scanned once; an empty string or list is not NULL.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in df.columns]))
        frames.append(counts.select(F.lit(name).alias("table_name"), cells.alias("x"))
                      .select("table_name", "x.column_name", "x.null_rows"))
    return _union_all(frames)


def check_unique(tables: Mapping[str, DataFrame], key: str | None = None) -> DataFrame:
    """``table_name, key_value, occurrences`` for key values held by several rows.

    The key is the table's first column unless ``key`` is given; NULLs are ignored.
    """
    frames = []
    for name, df in tables.items():
        k = key or df.columns[0]
        frames.append(df.where(F.col(k).isNotNull()).groupBy(k)
                      .agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("occurrences") > 1)
                      .select(F.lit(name).alias("table_name"),
                              F.col(k).cast("long").alias("key_value"),
                              F.col("occurrences").cast("long")))
    return _union_all(frames)


def check_column_set(spark: SparkSession, tables: Mapping[str, DataFrame],
                     expected: Mapping[str, Sequence[str]]) -> DataFrame:
    """``table_name, missing, unexpected, passed``: column names against an expected set.

    Only schemas are compared; no data is read.
    """
    rows = []
    for name, df in tables.items():
        have, want = set(df.columns), set(expected[name])
        missing, unexpected = sorted(want - have), sorted(have - want)
        rows.append((name, missing, unexpected, not missing and not unexpected))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
        T.StructField("unexpected", T.ArrayType(T.StringType())),
        T.StructField("passed", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def table_checks(df: DataFrame, columns: Sequence[str], not_null: Sequence[str],
                 unique: Sequence[str]) -> DataFrame:
    """Declared tests of one table as ``check_name, column_name, failing_rows, passed``.

    ``column_set`` fails by the number of missing plus unexpected columns;
    ``not_null`` counts NULLs; ``unique`` counts rows whose non-NULL value
    repeats. All value checks share one scan.
    """
    spark = df.sparkSession
    have, want = set(df.columns), set(columns)
    set_fail = len(want - have) + len(have - want)
    parts = [spark.range(1).select(F.lit("column_set").alias("check_name"),
                                   F.lit("*").alias("column_name"),
                                   F.lit(set_fail).cast("long").alias("failing_rows"))]
    present_nn = [c for c in not_null if c in have]
    if present_nn:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in present_nn])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("failing_rows")) for c in present_nn])).alias("x"))
                     .select("x.*"))
    for c in unique:
        if c not in have:
            continue
        rep = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1))
        parts.append(rep.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failing_rows"))
                     .select(F.lit("unique").alias("check_name"), F.lit(c).alias("column_name"),
                             "failing_rows"))
    out = _union_all(parts)
    return out.withColumn("passed", F.col("failing_rows") == 0)
