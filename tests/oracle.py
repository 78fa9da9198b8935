"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b) or a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row, cols):
    return tuple((row[c] is None, str(row[c])) for c in cols)


def assert_matches(df, sql: str, data_root: str, key: list[str] | None = None, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same row count and, row by row after sorting on ``key``, the same values."""
    got = [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]
    con = duck(data_root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    exp = [{n: _norm(v) for n, v in zip(names, r)} for r in cur.fetchall()]
    assert set(names) == set(df.columns), f"columns differ: {sorted(set(names) ^ set(df.columns))}"
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    key = key or names
    got.sort(key=lambda r: _sort_key(r, key))
    exp.sort(key=lambda r: _sort_key(r, key))
    bad = []
    for g, e in zip(got, exp):
        for c in names:
            if not _same(g[c], e[c], rel, abs_tol):
                bad.append((c, {k: g[k] for k in key}, g[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
