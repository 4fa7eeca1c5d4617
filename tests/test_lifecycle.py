"""Catalog lifecycle and table jobs are repeatable and keep every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sirenworks.operators import catalog
from sirenworks.plans import analyses as A
from sirenworks.plans.report import analysis_report, preview_calls
from sirenworks.sources import loading
from sirenworks.sources.tables import read_calls, read_updates
from tests.compare import same_bag


@pytest.fixture(scope="module")
def calls(spark, odd):
    return read_calls(spark, odd)


def test_full_reload_twice_gives_the_same_table(spark, calls):
    first = loading.full_reload_calls(spark, calls, database="t_reload")
    second = loading.full_reload_calls(spark, calls, database="t_reload")
    assert first.rows_stored == second.rows_stored == calls.count()
    stored = spark.table(second.table)
    assert stored.schema == calls.schema
    assert spark.newSession().table("global_temp." + loading.SHARED_VIEW).count() == calls.count()
    assert spark.catalog.isCached(loading.CACHED_VIEW)
    ok, msg = same_bag([tuple(r) for r in stored.collect()], [tuple(r) for r in calls.collect()])
    assert ok, msg


def test_drop_view_and_schema_are_repeatable(spark, calls):
    calls.limit(5).createOrReplaceTempView("t_view")
    assert catalog.drop_view(spark, "t_view") is True
    assert catalog.drop_view(spark, "t_view") is False
    catalog.create_database(spark, "t_empty")
    catalog.drop_schema(spark, "t_empty")
    catalog.drop_schema(spark, "t_empty")
    assert not spark.catalog.databaseExists("t_empty")


def test_insert_by_position_and_truncate(spark, calls):
    catalog.reset_database(spark, "t_insert")
    from sirenworks.schema import CALLS_SCHEMA

    catalog.create_parquet_table(spark, "t_insert.calls", CALLS_SCHEMA)
    catalog.insert_select(calls, "t_insert.calls")
    catalog.insert_select(calls, "t_insert.calls")
    assert spark.table("t_insert.calls").count() == 2 * calls.count()
    catalog.truncate_table(spark, "t_insert.calls")
    assert spark.table("t_insert.calls").count() == 0
    catalog.insert_select(calls, "t_insert.calls", overwrite=True)
    assert spark.table("t_insert.calls").count() == calls.count()


def test_partition_by_year_prunes_and_keeps_rows(spark, calls):
    report = loading.partition_calls_by_year(spark, calls, database="t_years")
    stored = spark.table(report.table)
    assert report.rows_stored == calls.count()
    assert None in report.extra["rows_per_year"]
    plan = stored.where(A.in_year(stored, 2018))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(call_year" in plan and "(call_year#" in plan
    same = sorted(map(tuple, A.calls_per_week(stored).collect())) == sorted(map(tuple, A.calls_per_week(calls).collect()))
    assert same


def test_upsert_is_idempotent(spark, calls, odd):
    updates = read_updates(spark, odd)
    first = loading.upsert_call_updates(spark, calls, updates, database="t_merge")
    rows1 = sorted(map(repr, map(tuple, spark.table(first.table).collect())))
    merged = spark.table(first.table)
    again = loading.merge_changes(merged, loading.winning_changes(updates))
    assert sorted(map(repr, map(tuple, again.collect()))) == rows1
    applied = spark.table(first.extra["applied_table"]).first()[0]
    assert applied == updates.agg(F.max("feed_seq")).first()[0]


def test_report_stores_every_answer(spark, calls):
    summary = analysis_report(spark, calls, database="t_report").collect()
    assert len(summary) == 10
    for name, table, n in summary:
        assert spark.table(table).count() == n


def test_preview_is_ordered_and_bounded(calls):
    got = preview_calls(calls, n=50).collect()
    ids = [r["row_id"] for r in got]
    assert len(got) == 50 and ids == sorted(ids)
    assert ids[-1] <= calls.orderBy("row_id").collect()[50]["row_id"]
