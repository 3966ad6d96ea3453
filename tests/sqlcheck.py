"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same columns and the same bag of rows."""
    expected_rel = con.sql(sql)
    cols = spark_df.columns
    if list(expected_rel.columns) != cols:
        return False, f"columns differ: spark {cols} duckdb {list(expected_rel.columns)}"
    got = bag([tuple(r) for r in spark_df.collect()], digits)
    want = bag(expected_rel.fetchall(), digits)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
                   f"only in spark {extra}; only in duckdb {missing}")
