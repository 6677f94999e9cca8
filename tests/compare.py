"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

SOURCE_TABLES = ["facility", "physician", "measurement", "processing_status", "table_mapping", "column_catalog"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_columns: bool = False):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, str) and json_columns and v[:1] in "[{":
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], True) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(_norm(dict(zip(names, r))[c], True) for c in columns) for r in rel.fetchall()]


def _coarse(x):
    if isinstance(x, tuple) and len(x) == 2 and x[0] == "f":
        return ("f", round(x[1], 3))
    return x


def key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    got = sorted(rows_of_spark(df, columns), key=key)
    want = sorted(rows_of_duck(con, sql, columns), key=key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} reference {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b), f"first difference:\n spark     {a}\n reference {b}"
