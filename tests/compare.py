"""Compare a Spark query's rows with the rows of a DuckDB statement.

Used by the tests: both sides are turned into sorted lists of normalised
tuples (floats rounded, arrays as tuples), so row order plays no part.
"""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["registrations", "deliveries", "ledger", "review_edits", "review_sheets"]


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    rows = rel.fetchall()
    con.close()
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def differences(df: DataFrame, sql: str, data_dir: str, limit: int = 5) -> tuple[int, int, list, list]:
    """(spark row count, oracle row count, rows only in Spark, rows only in the oracle)."""
    cols = df.columns
    left = normalise(spark_rows(df))
    right = normalise(duckdb_rows(sql, data_dir, cols))
    from collections import Counter
    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())
    only_r = list((rc - lc).elements())
    return len(left), len(right), only_l[:limit], only_r[:limit]
