"""Response-delay analyses.

``delay`` is in minutes. A usable delay is present and a number: NULL and
NaN are left out, while negative and very large values are kept as recorded
(``invalid_delay_report`` counts them). Means are taken in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sirenworks.functions.common import ratio, usable_delay, with_parsed
from sirenworks.functions.dates import month_text, strict_day
from sirenworks.operators.grouping import nearest_rank_percentiles
from sirenworks.operators.joins import broadcast_if_small
from sirenworks.plans.analyses import in_year
from sirenworks.plans.sql_fragments import DAY, USABLE
from sirenworks.sources.tables import on_calls


def _usable():
    return F.when(usable_delay(), F.col("delay"))


def delay_stats_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Per neighborhood (as stored, NULL a group) and year: rows, usable delays, mean, least, greatest."""
    return (
        with_parsed(calls, day=strict_day("call_date"))
        .where(F.col("day").isNotNull())
        .groupBy("neighborhood", F.year("day").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(_usable()).alias("n_delays"),
            F.avg(_usable().cast("double")).alias("avg_delay"),
            F.min(_usable()).alias("min_delay"),
            F.max(_usable()).alias("max_delay"),
        )
    )


DELAY_STATS_BY_NEIGHBORHOOD_SQL = f"""
SELECT neighborhood, CAST(year(d) AS INTEGER) AS year, count(*) AS n_rows,
  count(CASE WHEN {USABLE} THEN delay END) AS n_delays,
  avg(CASE WHEN {USABLE} THEN CAST(delay AS DOUBLE) END) AS avg_delay,
  min(CASE WHEN {USABLE} THEN delay END) AS min_delay, max(CASE WHEN {USABLE} THEN delay END) AS max_delay
FROM (SELECT *, {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL GROUP BY neighborhood, year(d)
"""


def worst_neighborhoods_by_avg_delay(calls: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """The k neighborhoods with the highest mean usable delay in one year."""
    return (
        calls.where(in_year(calls, year) & F.col("neighborhood").isNotNull() & usable_delay())
        .groupBy("neighborhood")
        .agg(F.avg(F.col("delay").cast("double")).alias("avg_delay"), F.count(F.lit(1)).alias("n_delays"))
        .orderBy(F.desc("avg_delay"), F.asc("neighborhood"))
        .limit(k)
    )


WORST_NEIGHBORHOODS_BY_AVG_DELAY_SQL = f"""
SELECT neighborhood, avg(CAST(delay AS DOUBLE)) AS avg_delay, count(*) AS n_delays
FROM fire_calls WHERE year({DAY}) = 2018 AND neighborhood IS NOT NULL AND {USABLE}
GROUP BY neighborhood ORDER BY avg_delay DESC, neighborhood ASC LIMIT 10
"""


def delay_percentiles_by_call_type(calls: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of usable delays per call type."""
    usable = calls.where(F.col("call_type").isNotNull() & usable_delay()).select("call_type", "delay")
    return nearest_rank_percentiles(
        usable, ["call_type"], "delay", {"p50": 50, "p90": 90, "p99": 99}, count_name="n_delays"
    ).select("call_type", "n_delays", "p50", "p90", "p99")


def _nearest_rank_sql(keys: str, where: str, percents: dict[str, int], count_name: str = "n_delays") -> str:
    picks = ", ".join(f"min(CASE WHEN cum >= ((n * {p} + 99) // 100) THEN delay END) AS {name}" for name, p in percents.items())
    return f"""
WITH v AS (SELECT {keys}, delay FROM fire_calls WHERE {where}),
c AS (SELECT {keys}, delay, count(*) AS k FROM v GROUP BY {keys}, delay),
r AS (SELECT {keys}, delay, sum(k) OVER (PARTITION BY {keys} ORDER BY delay ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(k) OVER (PARTITION BY {keys}) AS n FROM c)
SELECT {keys}, CAST(max(n) AS BIGINT) AS {count_name}, {picks} FROM r GROUP BY {keys}
"""


DELAY_PERCENTILES_BY_CALL_TYPE_SQL = _nearest_rank_sql(
    "call_type", f"call_type IS NOT NULL AND {USABLE}", {"p50": 50, "p90": 90, "p99": 99}
)


def response_sla_by_battalion_month(calls: DataFrame, minutes: float = 5) -> DataFrame:
    """Share of usable delays at most ``minutes`` per battalion and month (yyyy-MM)."""
    return (
        with_parsed(calls.where(F.col("battalion").isNotNull() & usable_delay()), day=strict_day("call_date"))
        .where(F.col("day").isNotNull())
        .groupBy("battalion", month_text(F.col("day")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_delays"),
            F.count(F.when(F.col("delay") <= minutes, 1)).alias("n_within"),
        )
        .withColumn("share_within", ratio(F.col("n_within"), F.col("n_delays")))
    )


RESPONSE_SLA_BY_BATTALION_MONTH_SQL = f"""
SELECT battalion, strftime(d, '%Y-%m') AS month, count(*) AS n_delays,
  count(CASE WHEN delay <= 5 THEN 1 END) AS n_within,
  count(CASE WHEN delay <= 5 THEN 1 END) / count(*) AS share_within
FROM (SELECT *, {DAY} AS d FROM fire_calls) t
WHERE d IS NOT NULL AND battalion IS NOT NULL AND {USABLE} GROUP BY battalion, month
"""


def delay_histogram(calls: DataFrame) -> DataFrame:
    """Usable delays in one-minute buckets; -1 holds negatives and 60 holds 60 minutes or more."""
    d = F.col("delay")
    bucket = F.when(d < 0, -1).when(d >= 60, 60).otherwise(F.floor(d)).cast("int")
    return calls.where(usable_delay()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


DELAY_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN delay < 0 THEN -1 WHEN delay >= 60 THEN 60 ELSE floor(delay) END AS INTEGER) AS bucket,
  count(*) AS n_rows
FROM fire_calls WHERE {USABLE} GROUP BY bucket
"""


def delay_outliers_by_call_type(calls: DataFrame, factor: float = 3.0) -> DataFrame:
    """Rows whose usable delay is above q3 + factor * (q3 - q1) of their call type.

    q1 and q3 are exact nearest-rank quartiles. The fences are one row per
    call type; Spark's adaptive planner broadcasts them when they are small.
    """
    usable = calls.where(F.col("call_type").isNotNull() & usable_delay())
    q = nearest_rank_percentiles(usable.select("call_type", "delay"), ["call_type"], "delay", {"q1": 25, "q3": 75})
    fences = q.select(
        "call_type",
        (F.col("q3").cast("double") + F.lit(factor) * (F.col("q3").cast("double") - F.col("q1").cast("double"))).alias(
            "upper_fence"
        ),
    )
    return (
        usable.select("row_id", "call_type", "delay")
        .join(broadcast_if_small(fences), "call_type")
        .where(F.col("delay") > F.col("upper_fence"))
        .select("row_id", "call_type", "delay", "upper_fence")
    )


DELAY_OUTLIERS_BY_CALL_TYPE_SQL = f"""
WITH q AS ({_nearest_rank_sql("call_type", f"call_type IS NOT NULL AND {USABLE}", {"q1": 25, "q3": 75})}),
f AS (SELECT call_type, CAST(q3 AS DOUBLE) + 3 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_fence FROM q)
SELECT c.row_id, c.call_type, c.delay, f.upper_fence
FROM fire_calls c JOIN f ON c.call_type = f.call_type
WHERE {USABLE.replace("delay", "c.delay")} AND c.delay > f.upper_fence
"""


def delay_by_unit_type_and_priority(calls: DataFrame) -> DataFrame:
    """Mean and greatest usable delay per unit type and final priority (NULL a group on either side)."""
    return (
        calls.where(usable_delay())
        .groupBy("unit_type", "final_priority")
        .agg(
            F.count(F.lit(1)).alias("n_delays"),
            F.avg(F.col("delay").cast("double")).alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


DELAY_BY_UNIT_TYPE_AND_PRIORITY_SQL = f"""
SELECT unit_type, final_priority, count(*) AS n_delays, avg(CAST(delay AS DOUBLE)) AS avg_delay, max(delay) AS max_delay
FROM fire_calls WHERE {USABLE} GROUP BY unit_type, final_priority
"""


def monthly_delay_trend(calls: DataFrame) -> DataFrame:
    """Mean usable delay per month and its change from the latest earlier month present.

    The window runs over one row per month, so it is small whatever the size
    of the table.
    """
    monthly = (
        with_parsed(calls.where(usable_delay()), day=strict_day("call_date"))
        .where(F.col("day").isNotNull())
        .groupBy(month_text(F.col("day")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_delays"), F.avg(F.col("delay").cast("double")).alias("avg_delay"))
    )
    w = Window.orderBy("month")
    return monthly.withColumn("change", F.col("avg_delay") - F.lag("avg_delay").over(w))


MONTHLY_DELAY_TREND_SQL = f"""
SELECT month, n_delays, avg_delay, avg_delay - lag(avg_delay) OVER (ORDER BY month) AS change FROM (
  SELECT strftime(d, '%Y-%m') AS month, count(*) AS n_delays, avg(CAST(delay AS DOUBLE)) AS avg_delay
  FROM (SELECT *, {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL AND {USABLE} GROUP BY month)
"""


def invalid_delay_report(calls: DataFrame, max_minutes: float = 1440) -> DataFrame:
    """Per call year (NULL for rows without a day): NULL, NaN, negative and too-large delays."""
    d = F.col("delay")
    return calls.groupBy(F.year(strict_day("call_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(d.isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan(d), 1)).alias("n_nan"),
        F.count(F.when(d < 0, 1)).alias("n_negative"),
        F.count(F.when((d > max_minutes) & ~F.isnan(d), 1)).alias("n_too_large"),
    )


INVALID_DELAY_REPORT_SQL = f"""
SELECT CAST(year({DAY}) AS INTEGER) AS year, count(*) AS n_rows,
  count(CASE WHEN delay IS NULL THEN 1 END) AS n_null, count(CASE WHEN isnan(delay) THEN 1 END) AS n_nan,
  count(CASE WHEN delay < 0 THEN 1 END) AS n_negative,
  count(CASE WHEN delay > 1440 AND NOT isnan(delay) THEN 1 END) AS n_too_large
FROM fire_calls GROUP BY year({DAY})
"""

run_delay_stats_by_neighborhood = on_calls(delay_stats_by_neighborhood)
run_worst_neighborhoods_by_avg_delay = on_calls(worst_neighborhoods_by_avg_delay)
run_delay_percentiles_by_call_type = on_calls(delay_percentiles_by_call_type)
run_response_sla_by_battalion_month = on_calls(response_sla_by_battalion_month)
run_delay_histogram = on_calls(delay_histogram)
run_delay_outliers_by_call_type = on_calls(delay_outliers_by_call_type)
run_delay_by_unit_type_and_priority = on_calls(delay_by_unit_type_and_priority)
run_monthly_delay_trend = on_calls(monthly_delay_trend)
run_invalid_delay_report = on_calls(invalid_delay_report)
