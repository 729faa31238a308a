"""Run expected-result SQL in DuckDB over a folder of tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("feed_actions", "message_actions", "summarized_metrics")


def sql_text(folder: Path, name: str) -> str:
    return (folder / f"{name}.sql").read_text()


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        source = f"{path}/*.parquet" if path.is_dir() else str(path)
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')")
    cur = con.execute(sql)
    columns = [c[0] for c in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9) -> str | None:
    """None when both multisets of rows agree (floats within ``tol``), else a description."""
    a = sorted(([_norm(v) for v in r] for r in actual), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    if len(a) != len(e):
        return f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i}: width {len(ra)} != {len(re_)}"
        for x, y in zip(ra, re_):
            if x is None or y is None:
                if x is not y:
                    return f"row {i}: {ra} != {re_}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return f"row {i}: {ra} != {re_}"
            elif x != y:
                return f"row {i}: {ra} != {re_}"
    return None
