"""Relations that must hold between the results of different queries on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sirenworks.plans import analyses as A
from sirenworks.plans import calls as C
from sirenworks.plans import quality as Q
from sirenworks.plans import timeline as T
from sirenworks.sources.loading import with_call_year
from sirenworks.sources.tables import read_calls


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def calls(request, spark, sf001, odd):
    return read_calls(spark, sf001 if request.param == "sf0.01" else odd)


def test_type_count_equals_distinct_types_without_null(calls):
    n = A.call_type_count(calls).first()[0]
    types = A.distinct_call_types(calls)
    assert n == types.where(F.col("call_type").isNotNull()).count()


def test_zip_counts_sum_to_type_counts(calls):
    by_zip = A.calls_by_zip_and_type(calls).groupBy("call_type").agg(F.sum("n_calls").alias("n"))
    per_type = calls.where(F.col("call_type").isNotNull()).groupBy("call_type").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, by_zip.collect())) == sorted(map(tuple, per_type.collect()))
    top = A.top_call_types(calls, k=5).collect()
    assert [tuple(r) for r in top] == sorted(map(tuple, per_type.collect()), key=lambda r: (-r[1], r[0]))[:5]


def test_weekly_counts_sum_to_rows_of_the_year(calls):
    total = A.calls_per_week(calls).agg(F.sum("n_calls")).first()[0]
    assert total == A.slowest_responses_in_year(calls).count()


def test_busiest_week_agrees_with_weekly_counts(calls):
    first = A.calls_per_week(calls, year=2018).first()
    best = T.busiest_week_per_year(calls).where("year = 2018").first()
    assert (best["week"], best["n_calls"]) == (first["week"], first["n_calls"])


def test_units_per_call_sum_to_calls(calls):
    n = C.units_per_call_distribution(calls).agg(F.sum("n_calls")).first()[0]
    assert n == calls.select("call_number").distinct().count()


def test_parse_failures_fill_the_null_year(calls):
    failures = Q.date_parse_failures(calls).agg(F.sum("n_rows")).first()[0]
    assert failures == with_call_year(calls).where(F.col("call_year").isNull()).count()


def test_dedupe_is_idempotent(calls):
    once = Q.dedupe_exact_rows(calls)
    assert once.count() == Q.dedupe_exact_rows(once).count()


def test_column_profile_rows_agree(calls):
    prof = Q.column_profile(calls)
    assert prof.count() == 28
    assert {r[0] for r in prof.select("n_rows").distinct().collect()} == {calls.count()}
