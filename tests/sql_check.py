"""Run the SQL statement of a result with DuckDB over a folder of staged tables and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter


def duckdb_rows(sf_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for p in sorted(glob.glob(f"{sf_dir}/*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, sf_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(sf_dir, sql)
    assert df.columns == cols
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected)
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert not missing and not extra, f"missing {missing}; extra {extra}"
