"""Order-insensitive comparison of a Spark result with DuckDB SQL over the
same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_part(x):
    if isinstance(x, float):
        return (False, f"{x:.3f}")
    return (x is None, str(x))


def key(row):
    return tuple(_sort_part(x) for x in row)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    got_rows = [tuple(norm(r[c]) for c in spark_df.columns) for r in spark_df.collect()]
    exp_rows = [tuple(norm(x) for x in r) for r in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_sorted = sorted(got_rows, key=key)
    exp_sorted = sorted(exp_rows, key=key)
    for g, e in zip(got_sorted, exp_sorted):
        assert same(g, e), (g, e)
