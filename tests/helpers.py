"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

TABLES = ["bank_clients", "bank_accounts", "bank_cards", "warehouse_clients",
          "terminal_snapshots", "blacklist_files", "card_transactions", "client_snapshots",
          "account_snapshots", "card_snapshots"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
