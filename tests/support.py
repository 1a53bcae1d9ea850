"""Comparison of a Spark result with the same query written for DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["spend_feed", "manual_spend", "billed_spend", "auction_events", "ad_accounts", "provider_networks", "fx_rates",
          "revenue_daily", "commissions", "share_rules", "task_nodes", "task_runs", "load_log"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 4)
    return v


def same_rows(a: list, b: list, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floats."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    key = lambda r: tuple((x is None, str(type(x).__name__) if x is None else "", _sortable(x)) for x in r)
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    for x, y in zip(sa, sb):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                    continue
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""


def _sortable(x):
    if x is None:
        return ""
    if isinstance(x, float):
        return f"{round(x, 4):020.4f}"
    return str(x)


def check_against_sql(df, folder: str, sql: str) -> None:
    got = [tuple(r) for r in df.collect()]
    want = duck(folder, sql)
    ok, msg = same_rows(got, want, rel=1e-6)
    assert ok, msg
