"""Category mixes: shares of one attribute within another.

Shares are computed from counts that are already aggregated per pair of
values, so the windows that total them run over small frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sirenworks.functions.common import ratio
from sirenworks.functions.text import normal_form
from sirenworks.operators.grouping import most_common, share_within
from sirenworks.plans.analyses import DEFAULT_ZIPS
from sirenworks.plans.sql_fragments import normal
from sirenworks.sources.tables import on_calls


def als_share_by_call_type(calls: DataFrame) -> DataFrame:
    """Share of dispatched units carrying advanced life support, per call type."""
    return (
        calls.where(F.col("call_type").isNotNull() & F.col("als_unit").isNotNull())
        .groupBy("call_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("als_unit"), 1)).alias("n_als"))
        .withColumn("share_als", ratio(F.col("n_als"), F.col("n_rows")))
    )


ALS_SHARE_BY_CALL_TYPE_SQL = """
SELECT call_type, count(*) AS n_rows, count(CASE WHEN als_unit THEN 1 END) AS n_als,
  count(CASE WHEN als_unit THEN 1 END) / count(*) AS share_als
FROM fire_calls WHERE call_type IS NOT NULL AND als_unit IS NOT NULL GROUP BY call_type
"""


def priority_changes(calls: DataFrame) -> DataFrame:
    """Cross-tab of priority at first call against dispatch priority, with shares per original priority."""
    pairs = calls.groupBy("original_priority", "priority").agg(F.count(F.lit(1)).alias("n_rows"))
    return pairs.withColumn("share", share_within("n_rows", "original_priority"))


PRIORITY_CHANGES_SQL = """
SELECT original_priority, priority, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY original_priority) AS share
FROM (SELECT original_priority, priority, count(*) AS n_rows FROM fire_calls GROUP BY original_priority, priority)
"""


def disposition_by_call_type(calls: DataFrame) -> DataFrame:
    """Distinct calls per (call type, final disposition) and their share of the type's distinct calls."""
    typed = calls.where(F.col("call_type").isNotNull())
    pairs = typed.groupBy("call_type", "call_final_disposition").agg(
        F.count_distinct("call_number").alias("n_calls")
    )
    per_type = typed.groupBy("call_type").agg(F.count_distinct("call_number").alias("_type_calls"))
    return pairs.join(per_type, "call_type").select(
        "call_type", "call_final_disposition", "n_calls", ratio(F.col("n_calls"), F.col("_type_calls")).alias("share")
    )


DISPOSITION_BY_CALL_TYPE_SQL = """
WITH p AS (SELECT call_type, call_final_disposition, count(DISTINCT call_number) AS n_calls
           FROM fire_calls WHERE call_type IS NOT NULL GROUP BY call_type, call_final_disposition),
t AS (SELECT call_type, count(DISTINCT call_number) AS m FROM fire_calls WHERE call_type IS NOT NULL GROUP BY call_type)
SELECT p.call_type, p.call_final_disposition, p.n_calls, p.n_calls / t.m AS share
FROM p JOIN t ON p.call_type = t.call_type
"""


def call_group_mix_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Rows per (neighborhood, call type group) and their share of the neighborhood's rows."""
    pairs = calls.groupBy("neighborhood", "call_type_group").agg(F.count(F.lit(1)).alias("n_rows"))
    return pairs.withColumn("share", share_within("n_rows", "neighborhood"))


CALL_GROUP_MIX_BY_NEIGHBORHOOD_SQL = """
SELECT neighborhood, call_type_group, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY neighborhood) AS share
FROM (SELECT neighborhood, call_type_group, count(*) AS n_rows FROM fire_calls GROUP BY neighborhood, call_type_group)
"""


def top_call_type_per_zip(calls: DataFrame) -> DataFrame:
    """Each zip code's most common call type (ties to the smaller name) and its share of the zip's rows."""
    pairs = (
        calls.where(F.col("zipcode").isNotNull() & F.col("call_type").isNotNull())
        .groupBy("zipcode", "call_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("call_type").alias("t"), F.col("n").alias("n")))
    per_zip = pairs.groupBy("zipcode").agg(best.alias("b"), F.sum("n").alias("total"))
    return per_zip.select(
        "zipcode",
        F.col("b.t").alias("top_call_type"),
        F.col("b.n").alias("n_calls"),
        ratio(F.col("b.n"), F.col("total")).alias("share"),
    )


TOP_CALL_TYPE_PER_ZIP_SQL = """
WITH p AS (SELECT zipcode, call_type, count(*) AS n FROM fire_calls
           WHERE zipcode IS NOT NULL AND call_type IS NOT NULL GROUP BY zipcode, call_type)
SELECT zipcode, arg_min(call_type, (-n, call_type)) AS top_call_type, CAST(max(n) AS BIGINT) AS n_calls,
  max(n) / sum(n) AS share
FROM p GROUP BY zipcode
"""


def rank_neighborhoods_within_zip(calls: DataFrame) -> DataFrame:
    """Neighborhoods ranked by dispatch rows inside each zip code; ties share a rank."""
    pairs = (
        calls.where(F.col("zipcode").isNotNull() & F.col("neighborhood").isNotNull())
        .groupBy("zipcode", "neighborhood")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("zipcode").orderBy(F.desc("n_rows"))
    return pairs.withColumn("rnk", F.rank().over(w).cast("int"))


RANK_NEIGHBORHOODS_WITHIN_ZIP_SQL = """
SELECT zipcode, neighborhood, n_rows, CAST(rank() OVER (PARTITION BY zipcode ORDER BY n_rows DESC) AS INTEGER) AS rnk
FROM (SELECT zipcode, neighborhood, count(*) AS n_rows FROM fire_calls
      WHERE zipcode IS NOT NULL AND neighborhood IS NOT NULL GROUP BY zipcode, neighborhood)
"""


def neighborhoods_per_zip(calls: DataFrame, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """Distinct neighborhoods in the given zip codes, spelling variants merged by normal form.

    Each (zip code, normal form) group is named by its most frequent stored
    spelling, ties to the smaller.
    """
    rows = calls.where(F.col("zipcode").isin(list(zips)) & F.col("neighborhood").isNotNull()).select(
        "zipcode", "neighborhood", normal_form("neighborhood").alias("_norm")
    )
    counts = rows.groupBy("zipcode", "_norm").agg(F.count(F.lit(1)).alias("n_rows"))
    names = most_common(rows, ["zipcode", "_norm"], "neighborhood")
    return counts.join(names, ["zipcode", "_norm"]).select("zipcode", "neighborhood", "n_rows")


NEIGHBORHOODS_PER_ZIP_SQL = f"""
WITH r AS (SELECT zipcode, neighborhood, {normal("neighborhood")} AS nf FROM fire_calls
           WHERE zipcode IN (94102, 94103) AND neighborhood IS NOT NULL),
s AS (SELECT zipcode, nf, neighborhood, count(*) AS n FROM r GROUP BY zipcode, nf, neighborhood)
SELECT zipcode, arg_min(neighborhood, (-n, neighborhood)) AS neighborhood, CAST(sum(n) AS BIGINT) AS n_rows
FROM s GROUP BY zipcode, nf
"""

run_als_share_by_call_type = on_calls(als_share_by_call_type)
run_priority_changes = on_calls(priority_changes)
run_disposition_by_call_type = on_calls(disposition_by_call_type)
run_call_group_mix_by_neighborhood = on_calls(call_group_mix_by_neighborhood)
run_top_call_type_per_zip = on_calls(top_call_type_per_zip)
run_rank_neighborhoods_within_zip = on_calls(rank_neighborhoods_within_zip)
run_neighborhoods_per_zip = on_calls(neighborhoods_per_zip)
