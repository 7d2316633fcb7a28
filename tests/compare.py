"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np

from rentalens.sources import SOURCE_TABLES, table_path


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table and the large catalogue."""
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, "group_film"):
        con.execute(f"create view {t} as select * from read_parquet('{table_path(source_dir, t)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.9g}") for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def diff_results(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two results as readable lines; empty when equal."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return [f"columns differ: spark={scols} reference={dcols}"]
    out = []
    if len(srows) != len(drows):
        out.append(f"row counts differ: spark={len(srows)} reference={len(drows)}")
    a, b = sorted(srows, key=_key), sorted(drows, key=_key)
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            out.append(f"spark={x} reference={y}")
            if len(out) >= limit:
                break
    return out
