"""Histories and daily summaries after corrections, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from sirenworks.operators import catalog
from sirenworks.schema import CALL_FIELDS, CALLS_SCHEMA
from sirenworks.sources import corrections, loading
from sirenworks.sources.tables import read_calls, read_updates
from tests.compare import rows_of_spark, same_bag
from tests.rows import calls_frame


def changes_frame(spark, rows: list[tuple]):
    """Made-up changes: (feed_seq, op, hour, row_id, call_date, delay)."""
    out = []
    for seq, op, hour, row_id, day, delay in rows:
        call = {"row_id": row_id, "call_number": 1, "unit_id": "E1", "call_date": day, "delay": delay}
        out.append((seq, op, dt.datetime(2019, 1, 1, hour), *(call.get(c) for c in CALL_FIELDS)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CALLS_SCHEMA)
    return spark.createDataFrame(out, f"feed_seq long, op string, update_ts timestamp_ntz, {fields}")


def test_versions_follow_the_time_of_the_change(spark):
    calls = calls_frame(spark, [{"row_id": r, "call_number": 1, "unit_id": "E1", "delay": 1.0} for r in "aab"])
    feed = changes_frame(
        spark,
        [
            (1, "upsert", 5, "a", None, 5.0),
            (2, " Upsert", 3, "a", None, 3.0),
            (3, "delete", 7, "a", None, None),
            (4, "upsert", 7, "a", None, 7.0),
            (5, None, 8, "a", None, 8.0),
            (6, "DELETE", 9, "c", None, None),
        ],
    )
    found = {
        (r.row_id, r.delay): tuple(t and t.hour for t in (r.valid_from, r.valid_to))
        for r in corrections.record_versions(calls, feed).collect()
    }
    assert found == {("a", 1.0): (None, 3), ("a", 3.0): (3, 5), ("a", 5.0): (5, 7), ("a", 7.0): (7, None), ("b", 1.0): (None, None)}


def test_open_versions_are_the_merged_calls(spark, odd):
    calls, updates = read_calls(spark, odd), read_updates(spark, odd)
    now = corrections.record_versions(calls, updates).where("valid_to IS NULL").select(CALL_FIELDS)
    merged = loading.merge_changes(calls, loading.winning_changes(updates)).distinct()
    ok, msg = same_bag(rows_of_spark(now), rows_of_spark(merged))
    assert ok, msg


def test_summary_refresh_rewrites_touched_months_only(spark):
    days = {"a": "2018-01-05", "b": "2018-01-06", "c": "2018-02-01", "d": "2018-03-01", "e": "not a day"}
    calls = calls_frame(spark, [{"row_id": r, "call_number": 1, "unit_id": "E1", "call_date": d, "delay": 2.0} for r, d in days.items()])
    feed = changes_frame(
        spark, [(1, "upsert", 1, "a", "2018-01-07", 4.0), (2, "delete", 1, "c", None, None), (3, "upsert", 1, "e", "2018-01-07", float("nan"))]
    )
    name = corrections.store_daily_summary(spark, calls, "t_daily")
    march = spark.table(name).where("month = '2018-03'").inputFiles()
    for _ in range(2):
        fresh = corrections.refresh_daily_summary(spark, calls, feed, name)
        found = sorted((str(r.day), r.n_rows, r.n_calls, r.n_delays, r.max_delay) for r in fresh.collect())
        assert found == [("2018-01-06", 1, 1, 1, 2.0), ("2018-01-07", 2, 1, 1, 4.0), ("2018-03-01", 1, 1, 1, 2.0)]
        assert fresh.where("month = '2018-03'").inputFiles() == march
    assert catalog.table_names(spark, "t_daily") == ["summary"]
