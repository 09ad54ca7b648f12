"""Compare a Spark result with SQL evaluated by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "rosterflow", "plans")


def read_sql(name: str) -> str:
    with open(os.path.join(PLANS_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB returns a struct as a dict in field order; compare by field order.
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
