"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from lumbung.schemas import SOURCE_SCHEMAS


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in r)


def assert_same_rows(spark_df, con, sql: str, drop: tuple[str, ...] = ()):
    cols, expected = rows_of_duck(con, sql)
    assert [c for c in spark_df.columns] == cols, f"columns differ: {spark_df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in drop]
    got = sorted((tuple(r[i] for i in keep) for r in rows_of_spark(spark_df)), key=_key)
    exp = sorted((tuple(r[i] for i in keep) for r in expected), key=_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"first differing row:\n spark {a}\n duck  {b}"
