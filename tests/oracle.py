"""DuckDB over a folder of billing tables, and order-free comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

BILLING_TABLES = (
    "patient_encounter",
    "vw_enc_balance",
    "charges",
    "person",
    "accounts",
    "system_counters",
    "practice",
    "enterprise",
    "location_mstr",
    "employer_mstr",
    "user_mstr",
)


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in BILLING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, float):
        return ("n", repr(round(v, 9)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def bag(records) -> list:
    """Rows as a sorted list of normalised tuples (a multiset comparison)."""
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def sql_rows(root: str, sql: str) -> list:
    con = connect(root)
    try:
        return bag(con.execute(sql).fetchall())
    finally:
        con.close()
