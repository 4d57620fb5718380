"""Compare a Spark result with a DuckDB oracle query over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "personal_information", "cards", "sku_group", "product_grid", "stores", "receipts", "checks",
    "analysis_date", "receipt_feed", "check_feed",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), _norm(v) if v is not None else 0) for v in row)


def differences(spark_rows, duck_rows, columns, limit: int = 5) -> list[str]:
    """Rows of both results compared as bags, after sorting; returns problems."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} (spark) != {len(duck_rows)} (sql)")
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(columns, ra, rb) if not _close(x, y)]
        if bad:
            problems.append(f"{bad}: spark {ra} vs sql {rb}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark, df, sql: str, folder: str) -> list[str]:
    con = duck(folder)
    rel = con.sql(sql)
    duck_rows = rel.fetchall()
    cols = df.columns
    if [c.lower() for c in rel.columns] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} vs sql {rel.columns}"]
    return differences([tuple(r) for r in df.collect()], duck_rows, cols)
