"""The standard questions on hand-built rows whose answers are worked out by hand."""

from __future__ import annotations

import math

import pytest

from sirenworks.plans import analyses as A
from tests.rows import calls_frame, edge_rows


@pytest.fixture(scope="module")
def edge(spark):
    return calls_frame(spark, edge_rows())


@pytest.fixture(scope="module")
def empty(spark):
    return calls_frame(spark, [])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_call_type_count(edge, empty):
    assert rows(A.call_type_count(edge)) == [(4,)]
    assert rows(A.call_type_count(empty)) == [(0,)]


def test_distinct_call_types_keeps_null(edge):
    assert sorted(rows(A.distinct_call_types(edge)), key=str) == sorted(
        [("Alarm",), ("Medical",), ("Rescue",), ("medical",), (None,)], key=str
    )


def test_delayed_responses_strictly_above(edge):
    assert sorted(rows(A.delayed_responses(edge))) == sorted([(1, 5.25), (2, 12.5), (3, 12.5), (4, 30.0), (8, 7.25)])


def test_top_call_types_order_and_ties(edge):
    assert rows(A.top_call_types(edge)) == [("Medical", 3), ("Alarm", 2), ("Rescue", 2), ("medical", 1)]
    assert rows(A.top_call_types(edge, k=2)) == [("Medical", 3), ("Alarm", 2)]


def test_calls_by_zip_and_type_order(edge):
    got = rows(A.calls_by_zip_and_type(edge))
    assert got[0] == (94102, "Medical", 2)
    assert got[1] == (None, "Rescue", 1)
    assert len(got) == 7 and all(n == 1 for _, _, n in got[1:])


def test_neighborhoods_in_zips_keeps_repeats(edge):
    got = sorted(rows(A.neighborhoods_in_zips(edge)), key=str)
    assert got.count(("North", 94102)) == 2 and len(got) == 5


def test_response_summary(edge, empty):
    assert rows(A.response_summary(edge)) == [(11, 9.0, -0.5, 30.0)]
    assert rows(A.response_summary(empty)) == [(None, None, None, None)]


def test_distinct_year_count(edge, empty):
    assert rows(A.distinct_year_count(edge)) == [(3,)]
    assert rows(A.distinct_year_count(empty)) == [(0,)]


def test_calls_per_week(edge):
    assert rows(A.calls_per_week(edge)) == [(1, 3), (28, 2)]


def test_calls_per_week_as_written(edge):
    assert rows(A.calls_per_week_as_written(edge)) == [(2, 1), (3, 1), (5, 1), (1, 2)]


def test_weekly_count_as_written_takes_dates_with_times(spark):
    texts = [" 2018-07-09", "2018-7-9\t", "2018-07-09 10:00\nlate", "2018-07-09Tx", "2018-07-09Z", "2018-07-09\n10:00", "2018-02-30", "2017-07-09"]
    df = calls_frame(spark, [{"row_id": t, "call_date": t} for t in texts])
    assert rows(A.calls_per_week_as_written(df)) == [(2, 4)]


def test_slowest_responses_order(edge):
    assert rows(A.slowest_responses_in_year(edge)) == [
        ("East", 12.5), ("South", 12.5), ("North", 5.25), ("North", 5.0), (None, None)
    ]


def test_nan_delay_counts_as_greatest(spark):
    df = calls_frame(
        spark,
        [
            {"row_id": "a", "call_number": 1, "unit_id": "E1", "call_date": "2018-03-01", "delay": float("nan")},
            {"row_id": "b", "call_number": 2, "unit_id": "E1", "call_date": "2018-03-01", "delay": 4.0},
            {"row_id": "c", "call_number": 3, "unit_id": "E1", "call_date": "2018-02-30", "delay": 9.0},
        ],
    )
    assert len(rows(A.delayed_responses(df))) == 2
    (total, avg, lo, hi), = rows(A.response_summary(df))
    assert math.isnan(avg) and math.isnan(hi) and lo == 4.0
    first = rows(A.slowest_responses_in_year(df))
    assert math.isnan(first[0][1]) and len(first) == 2
