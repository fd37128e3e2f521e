"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from provender.sources.schemas import SCHEMAS

TABLES = list(SCHEMAS)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def _close(x, y) -> bool:
    x, y = norm(x), norm(y)
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9)
    return x == y


def close_enough(srows, drows) -> bool:
    """Equal up to floating-point summation order: rows paired after sorting on coarsely rounded values."""
    if len(srows) != len(drows):
        return False

    def key(r):
        return tuple((0, float(f"{v:.5g}")) if isinstance(v, float) else (1, str(v)) for v in map(norm, r))

    return all(all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(sorted(srows, key=key), sorted(drows, key=key)))


def assert_same(df, sql: str, root: str, ordered: bool = False) -> int:
    con = duck(root)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    srows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == dcols, f"columns differ:\nspark {df.columns}\nduck  {dcols}"
    if ordered:
        assert [tuple(norm(x) for x in r) for r in srows] == [tuple(norm(x) for x in r) for r in drows]
    a, b = rows_of(srows), rows_of(drows)
    if a != b and not close_enough(srows, drows):
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} duckdb rows\n"
                             f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(srows)
