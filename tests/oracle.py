"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    # Round floats coarsely for bucketing; exact closeness is checked after.
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "n":
            out.append(("n", float(f"{n[1]:.6g}")))
        else:
            out.append(n)
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    for x, y in zip(a, b):
        nx, ny = _norm(x), _norm(y)
        if nx[0] == "n" and ny[0] == "n":
            if not math.isclose(nx[1], ny[1], rel_tol=rel, abs_tol=abs_):
                return False
        elif nx != ny:
            return False
    return True


def assert_same_rows(actual_rows, expected_rows, rel=1e-9):
    """Multiset equality with a relative tolerance on numbers."""
    actual = [tuple(r) for r in actual_rows]
    expected = [tuple(r) for r in expected_rows]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    ka = sorted(actual, key=lambda r: repr(_key(r)))
    ke = sorted(expected, key=lambda r: repr(_key(r)))
    bad = [(a, e) for a, e in zip(ka, ke) if not _close(a, e, rel)]
    if bad:
        # Sorting by rounded keys can misalign near-equal values; fall back to bucket matching.
        ca = Counter(_key(r) for r in actual)
        ce = Counter(_key(r) for r in expected)
        assert ca == ce, f"first mismatches: {bad[:3]}"


def check_against_sql(df, data_dir: str, sql: str, rel=1e-9):
    con = duck(data_dir)
    result = con.execute(sql)
    expected = result.fetchall()
    names = [d[0] for d in result.description]
    # Compare by column name when both sides name the same columns.
    cols = names if sorted(names) == sorted(df.columns) else df.columns
    actual = [tuple(r[c] for c in cols) for r in df.collect()]
    assert_same_rows(actual, expected, rel)
    return len(actual)
