"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from mailsift.tables import TABLE_NAMES, table_path


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    if v is None:
        return ("0", None)
    return ("s", v)


def _sort_key(v):
    t, x = v
    if t == "n":
        return (t, round(x, 6) if math.isfinite(x) else (str(x)))
    if t == "l":
        return (t, tuple(_sort_key(e) for e in x))
    return (t, x)


def _close(a, b, tol) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y) or math.isnan(x) or math.isnan(y):
            return (x == y) or (math.isnan(x) and math.isnan(y))
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, tol) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def compare(spark_cols, spark_rows, duck_cols, duck_rows, tol=1e-9) -> str | None:
    """None when equal as multisets of rows (floats within tol), else a description."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {spark_cols} vs {duck_cols}"
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    bad = 0
    first = None
    for x, y in zip(a, b):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            bad += 1
            if first is None:
                first = (x, y)
    if bad:
        return f"{bad} rows differ, first: spark={str(first[0])[:400]} duckdb={str(first[1])[:400]}"
    return None
