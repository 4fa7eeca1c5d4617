"""Approximate answers in bounded memory, with stated error.

Distinct counts use HyperLogLog sketches, quantiles use Spark's
Greenwald-Khanna summary, and samples are drawn by hashing, so the same seed
gives the same sample whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenworks.functions.common import usable_delay
from sirenworks.functions.dates import strict_day
from sirenworks.operators.grouping import count_copies
from sirenworks.sources.tables import on_calls

# HyperLogLog++ relative standard deviation for distinct-count estimates.
DISTINCT_RSD = 0.01
# Log2 of the register count of the mergeable daily sketches (error about 1.04 / sqrt(2^k)).
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_call_types_by_zip(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct call types per zip code (HyperLogLog++)."""
    return (
        calls.where(F.col("zipcode").isNotNull() & F.col("call_type").isNotNull())
        .groupBy("zipcode")
        .agg(F.approx_count_distinct("call_type", rsd).alias("est_types"))
    )


def approx_delay_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of usable delays per call type, with exact counts."""
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (
        calls.where(F.col("call_type").isNotNull() & usable_delay())
        .groupBy("call_type")
        .agg(F.count(F.lit(1)).alias("n_delays"), q.alias("_q"))
        .select("call_type", "n_delays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_hitter_addresses(calls: DataFrame, phi: float = 0.002, eps: float = 0.0005) -> DataFrame:
    """Addresses holding at least a ``phi`` share of all rows, with their row counts.

    Counts are aggregated map-side per address before the shuffle, so memory
    per task is bounded by the number of distinct addresses in a partition and
    spills beyond it; the counts are exact, which meets the ``eps`` bound with
    no error. Only addresses at or above ``(phi - eps) * N`` are kept.
    """
    n_total = calls.count()
    counts = calls.where(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit((phi - eps) * n_total))


def _unit_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.abs(h % (1 << 53))).cast("double") / float(1 << 53)


def stratified_sample_calls(calls: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of rows, independent within every call type.

    Identical rows are counted, and copy i of a row is kept when a 64-bit hash of
    (row, i, seed) falls below the fraction. So the sample depends on nothing but
    the rows and the seed, wherever they are stored and however Spark splits them.
    """
    cols = calls.columns
    counted = count_copies(calls, "_copies")
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_i"))
    u = _unit_hash(*[F.col(f"`{c}`") for c in cols], F.col("_i"), F.lit(seed))
    return copies.where(u < fraction).select(*cols)


def approx_distinct_units_per_day(calls: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct units per day from a mergeable HyperLogLog sketch per day."""
    return daily_unit_sketches(calls, lg_k).select("day", F.hll_sketch_estimate("sketch").alias("est_units"))


def daily_unit_sketches(calls: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of unit_id per day; sketches merge with ``weekly_units_from_sketches``."""
    day = strict_day("call_date")
    return (
        calls.where(day.isNotNull() & F.col("unit_id").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.hll_sketch_agg("unit_id", lg_k).alias("sketch"))
    )


def weekly_units_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct units per week (Monday start), merged from daily sketches without rereading rows."""
    return (
        sketches.groupBy(F.date_trunc("week", "day").cast("date").alias("week_start"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("week_start", F.hll_sketch_estimate("sketch").alias("est_units"))
    )


def approx_distinct_units_per_week(calls: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct units per week (Monday start), merged from the daily sketches."""
    return weekly_units_from_sketches(daily_unit_sketches(calls, lg_k))


run_approx_distinct_call_types_by_zip = on_calls(approx_distinct_call_types_by_zip)
run_approx_distinct_units_per_week = on_calls(approx_distinct_units_per_week)
run_approx_delay_quantiles = on_calls(approx_delay_quantiles)
run_approx_heavy_hitter_addresses = on_calls(approx_heavy_hitter_addresses)
run_stratified_sample_calls = on_calls(stratified_sample_calls)
run_approx_distinct_units_per_day = on_calls(approx_distinct_units_per_day)
