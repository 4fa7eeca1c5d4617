"""Physical plans: filters reach the Parquet scan, only needed columns are read, top-k avoids a sort."""

from __future__ import annotations

import pyarrow.parquet as pq
import pandas as pd

from sirenworks.plans import analyses as A
from sirenworks.plans import quality as Q
from sirenworks.sources.tables import read_calls


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_threshold_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(A.delayed_responses(read_calls(spark, sf001)))
    assert "PushedFilters: [IsNotNull(delay), GreaterThan(delay,5.0)]" in plan
    assert "ReadSchema: struct<call_number:int,delay:float>" in plan


def test_zip_list_filter_is_pushed(spark, sf001):
    plan = _plan(A.neighborhoods_in_zips(read_calls(spark, sf001)))
    assert "In(zipcode, [94102,94103])" in plan
    assert "ReadSchema: struct<zipcode:int,neighborhood:string>" in plan


def test_top_k_is_planned_without_a_global_sort(spark, sf001):
    plan = _plan(A.top_call_types(read_calls(spark, sf001)))
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_late_rows_match_a_single_scan(spark, sf001):
    got = Q.late_arriving_rows(read_calls(spark, sf001)).toPandas()
    t = pq.read_table(f"{sf001}/fire_calls.parquet", columns=["row_id", "available_dttm"]).to_pandas()
    ts = pd.to_datetime(t.available_dttm, format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    minutes = ts.astype("int64").where(ts.notna()) / 6e10
    frontier = minutes.shift(1).rolling(9, min_periods=1).median()
    expected = t[(frontier - minutes) > 60]
    assert sorted(got.row_id) == sorted(expected.row_id)


def test_late_rows_follow_file_order_across_files(spark, odd, scratch):
    """Several files of different sizes: the order is by file, then by row within the file."""
    import os

    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    base = read_calls(spark, odd)
    ranked = base.withColumn("_k", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    cuts = [0, 3000, 3500, 12000, 10**9]
    path = f"{scratch}/late_multi"
    files = []
    for i in range(len(cuts) - 1):
        folder = f"{path}/chunk={i}"
        chunk = ranked.where((F.col("_k") > cuts[i]) & (F.col("_k") <= cuts[i + 1])).orderBy("_k").drop("_k")
        chunk.coalesce(1).write.mode("overwrite").parquet(folder)
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    got = Q.late_arriving_rows(spark.read.parquet(*files).select(*base.columns)).toPandas()
    t = pd.concat([pq.read_table(f, columns=["row_id", "available_dttm"]).to_pandas() for f in sorted(files)], ignore_index=True)
    ts = pd.to_datetime(t.available_dttm, format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    minutes = ts.astype("int64").where(ts.notna()) / 6e10
    frontier = minutes.shift(1).rolling(9, min_periods=1).median()
    expected = t[(frontier - minutes) > 60]
    assert sorted(got.row_id) == sorted(expected.row_id)
