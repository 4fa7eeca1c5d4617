"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sirenworks.functions.dates import strict_day
from sirenworks.plans import sketches as S
from sirenworks.sources.tables import read_calls


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def calls(request, spark, sf001, odd):
    return read_calls(spark, sf001 if request.param == "sf0.01" else odd)


def test_distinct_types_by_zip_within_bound(calls):
    est = {r["zipcode"]: r["est_types"] for r in S.approx_distinct_call_types_by_zip(calls).collect()}
    exact = {
        r["zipcode"]: r["n"]
        for r in calls.where("zipcode IS NOT NULL AND call_type IS NOT NULL")
        .groupBy("zipcode").agg(F.count_distinct("call_type").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[z] - exact[z]) <= 0.15 * exact[z] for z in exact)


def test_units_per_day_within_bound_and_mergeable(calls):
    est = {r["day"]: r["est_units"] for r in S.approx_distinct_units_per_day(calls).collect()}
    exact = {
        r["day"]: r["n"]
        for r in calls.where(strict_day("call_date").isNotNull())
        .groupBy(strict_day("call_date").alias("day")).agg(F.count_distinct("unit_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.15 * exact[d] for d in exact)
    weekly = {r.week_start: r.est_units for r in S.weekly_units_from_sketches(S.daily_unit_sketches(calls)).collect()}
    week = F.date_trunc("week", strict_day("call_date")).cast("date")
    exact = {
        r.week: r.n
        for r in calls.where(week.isNotNull()).groupBy(week.alias("week")).agg(F.count_distinct("unit_id").alias("n")).collect()
    }
    assert weekly.keys() == exact.keys()
    assert all(abs(weekly[w] - exact[w]) <= 0.15 * exact[w] for w in exact)


def test_delay_quantiles_rank_bound(calls):
    got = S.approx_delay_quantiles(calls).toPandas().set_index("call_type")
    pdf = calls.where("call_type IS NOT NULL AND delay IS NOT NULL AND NOT isnan(delay)").select("call_type", "delay").toPandas()
    for t, g in pdf.groupby("call_type"):
        v = np.sort(g["delay"].to_numpy())
        n = len(v)
        assert got.loc[t, "n_delays"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            q = got.loc[t, col]
            assert (v < q).sum() <= (p + 0.01) * n
            assert (v <= q).sum() >= (p - 0.01) * n


def test_heavy_hitters_bounds(spark, calls):
    n_total = calls.count()
    counts = calls.where("address IS NOT NULL").groupBy("address").count().toPandas().set_index("address")["count"]
    for phi, eps in ((0.002, 0.0005), (0.0005, 0.0002)):
        got = S.approx_heavy_hitter_addresses(calls, phi, eps).toPandas().set_index("address")["est_rows"]
        must = set(counts[counts >= phi * n_total].index)
        assert must <= set(got.index)
        assert all(counts[a] >= (phi - eps) * n_total for a in got.index)
        assert all(abs(got[a] - counts[a]) <= eps * n_total for a in got.index)


def test_stratified_sample_bounds_and_repeatable(calls):
    cols = calls.columns
    s1 = S.stratified_sample_calls(calls, 0.1, seed=5)
    s2 = S.stratified_sample_calls(calls, 0.1, seed=5)
    a = sorted(map(repr, map(tuple, s1.collect())))
    assert a == sorted(map(repr, map(tuple, s2.collect())))
    per = calls.groupBy("call_type").count().toPandas()
    got = s1.groupBy("call_type").count().toPandas()
    got_n = dict(zip(got["call_type"].astype(object), got["count"]))
    for t, n in zip(per["call_type"].astype(object), per["count"]):
        k = got_n.get(t, 0)
        assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    inp = calls.groupBy(*cols).count().withColumnRenamed("count", "n_in")
    out = s1.groupBy(*cols).count().withColumnRenamed("count", "n_out")
    joined = out.join(inp, [out[c].eqNullSafe(inp[c]) for c in cols], "left")
    assert joined.where("n_in IS NULL OR n_out > n_in").count() == 0


def test_sample_does_not_depend_on_input_splits(spark, odd):
    first = sorted(map(repr, map(tuple, S.stratified_sample_calls(read_calls(spark, odd), 0.1, seed=9).collect())))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64KB")
    try:
        calls = read_calls(spark, odd)
        assert calls.rdd.getNumPartitions() > 1
        second = sorted(map(repr, map(tuple, S.stratified_sample_calls(calls, 0.1, seed=9).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert first == second


def test_sample_of_an_in_memory_frame_draws_each_copy(spark):
    from tests.rows import calls_frame

    # Made-up rows for the test: one row repeated 4000 times and one other row.
    rows = [{"row_id": "same", "call_number": 1, "unit_id": "E1", "call_type": "Alarm"}] * 4000
    rows.append({"row_id": "other", "call_number": 2, "unit_id": "E2", "call_type": None})
    df = calls_frame(spark, rows)
    sample = S.stratified_sample_calls(df, 0.1, seed=3)
    n_same = sample.where("row_id = 'same'").count()
    assert abs(n_same - 400) <= 4 * math.sqrt(4000 * 0.1 * 0.9) + 1
    assert n_same == S.stratified_sample_calls(df.repartition(7), 0.1, seed=3).where("row_id = 'same'").count()
