"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from functools import lru_cache
from decimal import Decimal

import duckdb

TABLES = ["gas_reports", "source_reports", "registry_pages", "dashboard_selections", "report_requests", "gas_exports", "export_headers"]


@lru_cache(maxsize=2)
def _loaded(input_dir: str) -> duckdb.DuckDBPyConnection:
    """The landed tables, copied. Long queries can fail inside DuckDB on views of Parquet files or with several threads."""
    con = duckdb.connect(config={"threads": 1})
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    return con


def duck_rows(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _loaded(input_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((2, str(v)))
    return out


def same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def diff(spark_rows: list[tuple], duck: list[tuple], tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck], key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count {len(s)} != {len(d)}")
    for i, (x, y) in enumerate(zip(s, d)):
        if len(x) != len(y) or not all(same(a, b, tol) for a, b in zip(x, y)):
            problems.append(f"row {i}: spark={x} duckdb={y}")
            if len(problems) >= limit:
                break
    return problems
