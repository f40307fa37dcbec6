"""Bag comparison of a Spark result with a DuckDB result, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["patient_docs", "code_docs", "feeding_sheet", "curve_zscores", "curve_percentiles"]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows, duck_rows, ordered: bool = False) -> str | None:
    """None when both bags (or sequences, if ``ordered``) agree; otherwise a short description."""
    left = [tuple(_norm(x) for x in r) for r in spark_rows]
    right = [tuple(_norm(x) for x in r) for r in duck_rows]
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            return f"row {i} differs:\n spark {a}\n sql   {b}"
    return None


def compare_query(spark, con, df, sql: str, ordered: bool = False) -> str | None:
    """Compare a Spark DataFrame with SQL over the DuckDB views; checks column names too."""
    rel = con.sql(sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        return f"columns differ: {df.columns} vs {rel.columns}"
    return compare(df.collect(), rel.fetchall(), ordered)
