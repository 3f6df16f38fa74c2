"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("bank_tx", "tx_feed_lines", "tx_json_lines", "transfers", "corpus_lines",
               "glossary_lines", "letter_codes", "people")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(spark_rows, sql_rows, rel=1e-9, abs_tol=1e-6, context=""):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_sort_key)
    assert len(a) == len(b), f"{context}: {len(a)} rows from Spark, {len(b)} from SQL"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rel, abs_tol), f"{context}: row {i} differs: {x} != {y}"


def check_against_sql(df, data_dir: str, sql: str, rel=1e-9, abs_tol=1e-6, context=""):
    cols, expected = run_sql(data_dir, sql)
    assert list(df.columns) == cols, f"{context}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of(df), expected, rel, abs_tol, context)
