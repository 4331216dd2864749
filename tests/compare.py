"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("link_lines", "link_changes", "run_reports")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-9, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_rows, duck_rows_, digits: int = 6, limit: int = 5) -> str:
    a, b = normalise(spark_rows, digits), normalise(duck_rows_, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}; "
        f"only in spark {only_a}; only in duckdb {only_b}"
    )
