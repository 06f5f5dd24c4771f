"""Order-insensitive comparison of a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("order_lines", "partner_lines", "products", "deliveries", "stock_levels")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def compare(spark_cols, spark_rows, ref_cols, ref_rows, rel_tol: float = 0.0) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(ref_cols)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    bad = 0
    for ra, rb in zip(a, b, strict=True):
        for va, vb in zip(ra, rb, strict=True):
            if va == vb:
                continue
            if isinstance(va, float) and isinstance(vb, float) and rel_tol and math.isclose(va, vb, rel_tol=rel_tol):
                continue
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: {ra} vs {rb}")
            break
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
