"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["fire_calls", "call_feed_lines", "call_updates", "neighborhood_zones", "unit_status_messages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, places))
    if isinstance(v, decimal.Decimal):
        return ("2num", round(float(v), places))
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", round(float(v), places))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("4time", v.isoformat())
    return ("5str", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple], places: int = 6) -> tuple[bool, str]:
    na = sorted(tuple(_norm(v, places) for v in r) for r in a)
    nb = sorted(tuple(_norm(v, places) for v in r) for r in b)
    if na == nb:
        return True, ""
    sa, sb = set(na), set(nb)
    only_a = [r for r in na if r not in sb][:5]
    only_b = [r for r in nb if r not in sa][:5]
    return False, f"rows {len(na)} vs {len(nb)}; only spark {only_a}; only duckdb {only_b}"


def same_list(a: list[tuple], b: list[tuple], places: int = 6) -> tuple[bool, str]:
    na = [tuple(_norm(v, places) for v in r) for r in a]
    nb = [tuple(_norm(v, places) for v in r) for r in b]
    if na == nb:
        return True, ""
    for i, (x, y) in enumerate(zip(na, nb)):
        if x != y:
            return False, f"first difference at {i}: {x} vs {y}"
    return False, f"lengths {len(na)} vs {len(nb)}"
