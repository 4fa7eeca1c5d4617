"""Jobs finish what they begin: long chains, missing weeks, moved files, leftovers of earlier applications."""

from __future__ import annotations

import datetime as dt

import pytest
from sirenworks.operators import catalog
from sirenworks.operators.graph import connected_components
from sirenworks.plans import analyses, sketches
from sirenworks.plans import building_blocks as blocks
from sirenworks.plans.calls import incident_call_groups
from sirenworks.session import input_version, release_staged, stage
from sirenworks.sources.loading import load_calls_csv_inferred
from sirenworks.sources.tables import read_calls
from tests.rows import calls_frame


def test_a_long_chain_of_calls_is_one_group(spark):
    # Made-up calls: each shares an incident with the next one.
    n = 1500
    rows = [{"row_id": f"{i}-{j}", "call_number": i, "incident_number": i + j} for i in range(1, n + 1) for j in (0, 1)]
    groups = incident_call_groups(calls_frame(spark, rows)).collect()
    assert len(groups) == n
    assert {(g.group_id, g.group_size) for g in groups} == {(1, n)}


def test_components_of_repeated_edges_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 2), (2, 5), (2, 9), (7, 7), (4, None), (3, 8)], "a long, b long")
    found = {tuple(r) for r in connected_components(edges, "a", "b").collect()}
    assert found == {(2, 2), (5, 2), (9, 2), (3, 3), (8, 3)}


def test_sample_is_the_same_from_another_folder(spark, odd, scratch):
    calls = read_calls(spark, odd)
    calls.write.parquet(f"{scratch}/moved/fire_calls.parquet")
    moved = read_calls(spark, f"{scratch}/moved")
    first, second = (sorted(map(repr, sketches.stratified_sample_calls(c).collect())) for c in (calls, moved))
    assert first == second


def test_year_filters_reach_the_scan(spark, odd):
    calls = read_calls(spark, odd)
    for query in (analyses.calls_per_week, analyses.calls_per_week_as_written, analyses.slowest_responses_in_year):
        plan = query(calls)._jdf.queryExecution().executedPlan().toString()
        pushed = plan.split("PushedFilters:")[1].split("]")[0]
        assert "call_date,2018-" in pushed


def test_csv_files_are_read_by_their_own_header(spark, scratch):
    from sirenworks.schema import CALL_COLUMNS

    names = [source for source, _, _ in CALL_COLUMNS]
    for i, order in enumerate((names, names[::-1])):
        lines = [",".join(order), ",".join(f"{name} {i}" for name in order)]
        spark.createDataFrame([("\n".join(lines),)], "value string").write.text(f"{scratch}/orders/{i}")
    rows = load_calls_csv_inferred(spark, f"{scratch}/orders/*/*.txt", "t_orders").collect()
    assert len(rows) == 2
    assert all(row[name].startswith(f"{name} ") for row in rows for name in names)


def test_reset_discards_what_an_earlier_application_left(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.range(3).write.parquet(f"{warehouse}/t_leftover.db/numbers")
    catalog.reset_database(spark, "t_leftover")
    spark.range(2).write.saveAsTable("t_leftover.numbers")
    assert spark.table("t_leftover.numbers").count() == 2


def test_replacing_a_table_recovers_from_a_stop_in_between(spark):
    catalog.reset_database(spark, "t_replace")
    spark.range(3).write.saveAsTable("t_replace.numbers__old")
    assert catalog.replace_table(spark.range(5), "t_replace.numbers").count() == 5
    assert catalog.table_names(spark, "t_replace") == ["numbers"]


def test_replacing_a_partitioned_table_keeps_its_rows_every_time(spark):
    catalog.reset_database(spark, "t_parts")
    rows = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS part")
    for _ in range(3):
        assert catalog.replace_table(rows, "t_parts.numbers", partition_by=["part"]).count() == 6
    stored = spark.table("t_parts.numbers")
    assert catalog.replace_table(stored.where("id < 4"), "t_parts.numbers").count() == 4
    assert catalog.table_names(spark, "t_parts") == ["numbers"]


def test_a_reset_database_counts_as_empty_beside_temporary_views(spark, odd):
    spark.range(1).createOrReplaceTempView("t_a_view_beside")
    state = {r["check"]: r["value"] for r in blocks.reset_database(spark, odd).collect()}
    assert state["tables_after"] == 0


def test_input_version_follows_the_files(spark, scratch):
    path = f"{scratch}/version"
    spark.range(3).write.parquet(path)
    first = input_version(spark, path)
    assert first == input_version(spark, path)
    spark.range(4).write.mode("append").parquet(path)
    assert first != input_version(spark, path)


def test_staged_tables_are_released(spark):
    frame = stage(spark.range(3))
    assert frame.count() == 3
    release_staged(spark)
    with pytest.raises(Exception, match="exist"):
        spark.read.parquet(frame.inputFiles()[0])
