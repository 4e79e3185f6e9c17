"""Compare a Spark result with rows computed by DuckDB as multisets.

Floats match within a relative and absolute tolerance, NaN equals NaN,
timestamps are compared as UTC instants and dates as dates."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "train_files",
    "test_files",
    "incoming_docs",
    "model_class_lines",
    "model_token_lines",
    "prediction_lines",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return ("f", float(v))
    except ImportError:
        pass
    return ("v", v)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    return a[1] == b[1]


def compare(spark_df: DataFrame, sql: str, folder: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty if equal)."""
    cols, ref = duckdb_rows(sql, folder)
    ours = spark_df.select(*cols).collect()
    a = sorted((tuple(_norm(v) for v in r) for r in ours), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in ref), key=repr)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    # Exact-key matching first, then tolerant matching of what is left.
    left = Counter(a)
    right = Counter(b)
    common = left & right
    rest_a = list((left - common).elements())
    rest_b = list((right - common).elements())
    unmatched = []
    for ra in rest_a:
        hit = next((i for i, rb in enumerate(rest_b) if all(_close(x, y, rel, abs_) for x, y in zip(ra, rb))), None)
        if hit is None:
            unmatched.append(ra)
        else:
            rest_b.pop(hit)
    if unmatched or rest_b:
        problems.append(f"{len(unmatched)} rows only in Spark, e.g. {unmatched[:3]}")
        problems.append(f"{len(rest_b)} rows only in SQL, e.g. {rest_b[:3]}")
    return problems
