"""Compare a Spark result with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ticket_purchases", "trip_legs", "customer_profiles", "segment_names"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


class Expected:
    """Rows and column names returned by a DuckDB query."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_rows(data_dir: str, sql: str) -> Expected:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Expected(cols, cur.fetchall())


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float = 1e-6, abs_: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b) or a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{round(float(v), 3):020.3f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def compare(spark_df, expected: Expected, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and expected rows (same column names)."""
    cols = expected.columns
    problems = []
    if spark_df.columns != cols:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        cols = [c for c in cols if c in spark_df.columns]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    idx = [expected.columns.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in expected.rows]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for i, (x, y) in enumerate(zip(got, exp)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
