"""Table-writing jobs, streams and building blocks give the rows their SQL statements state."""

from __future__ import annotations

import datetime as dt

import pytest

from sirenworks.plans import building_blocks as B
from tests.rows import calls_frame


# Their rows come in the order of the statement.
SORTED = {"sort_desc", "sort_by_aggregate", "sort_asc", "top_k"}


def test_default_dates_are_iso_days_or_null(spark, scratch):
    texts = {"a": "2018-02-28", "b": "2018-02-30", "c": "02/28/2018", "d": "", "e": None}
    rows = [{"row_id": k, "call_date": v} for k, v in texts.items()]
    calls_frame(spark, rows).write.parquet(f"{scratch}/default_dates/fire_calls.parquet")
    got = {r.row_id: r.day for r in B.to_date_default(spark, f"{scratch}/default_dates").collect()}
    assert got == {"a": dt.date(2018, 2, 28), "b": None, "c": None, "d": None, "e": None}


def test_catalog_blocks_report_their_state(spark, odd):
    for run in (B.create_database, B.drop_schema, B.reset_database, B.create_parquet_table, B.drop_view):
        state = {r["check"]: r["value"] for r in run(spark, odd).collect()}
        flags = {k: v for k, v in state.items() if k not in ("rows", "rows_kept", "rows_before", "tables_after")}
        assert all(v == 1 for v in flags.values()), (run.__name__, state)
    assert B.truncate_table(spark, odd).count() == 0
