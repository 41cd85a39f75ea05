"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def compare(df: DataFrame, sql: str, tables_dir: str) -> tuple[Counter, Counter]:
    """Multiset difference (only in Spark, only in DuckDB) over the SQL's columns."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    g, w = Counter(got), Counter(want)
    return g - w, w - g
