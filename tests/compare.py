"""Order-insensitive comparison of result rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["ev_registrations", "ev_csv_lines", "stage_runs", "ev_summary_stored"]


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return v.date()
    return v


def canon(rows) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r))


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def assert_same_rows(got, expected):
    a, b = canon(got), canon(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only got: {list(sa - sb)[:3]}; "
            f"only expected: {list(sb - sa)[:3]}"
        )
