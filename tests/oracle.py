"""Compare a Spark job's rows with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["daily_sales", "extracts", "channels", "channel_groups", "price_bands", "report_requests"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else repr(v)) for k, v in row)


def diff_rows(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) >= limit:
                break
    return problems
