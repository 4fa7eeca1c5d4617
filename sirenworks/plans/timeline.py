"""Call volume over time: days, weeks, months, years and weekdays.

A "call" is a distinct call_number. Daily series cover every calendar day
from the first to the last day present; the day spine is generated from the
two end dates, so its size depends on the span of time, not on the number of
rows. Windows over daily or weekly series run over that small frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sirenworks.functions.common import with_parsed
from sirenworks.functions.dates import clock_timestamp, iso_week, iso_weekday, month_text, strict_day
from sirenworks.plans.sql_fragments import DAY
from sirenworks.sources.tables import on_calls


def _with_day(calls: DataFrame) -> DataFrame:
    return with_parsed(calls, day=strict_day("call_date")).where(F.col("day").isNotNull())


def daily_call_volume(calls: DataFrame) -> DataFrame:
    """Distinct calls and dispatch rows per day."""
    return (
        _with_day(calls)
        .groupBy("day")
        .agg(F.count_distinct("call_number").alias("n_calls"), F.count(F.lit(1)).alias("n_dispatches"))
    )


DAILY_CALL_VOLUME_SQL = f"""
SELECT d AS day, count(DISTINCT call_number) AS n_calls, count(*) AS n_dispatches
FROM (SELECT *, {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL GROUP BY d
"""


def daily_calls_filled(calls: DataFrame) -> DataFrame:
    """Distinct calls per day for every day between the first and last day present (0 when none)."""
    daily = _with_day(calls).groupBy("day").agg(F.count_distinct("call_number").alias("n_calls"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return spine.join(daily, "day", "left").select("day", F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls"))


def calls_per_month_by_type(calls: DataFrame) -> DataFrame:
    """Distinct calls per month (yyyy-MM) and call type as stored."""
    return (
        _with_day(calls)
        .where(F.col("call_type").isNotNull())
        .groupBy(month_text(F.col("day")).alias("month"), "call_type")
        .agg(F.count_distinct("call_number").alias("n_calls"))
    )


CALLS_PER_MONTH_BY_TYPE_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, call_type, count(DISTINCT call_number) AS n_calls
FROM (SELECT *, {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL AND call_type IS NOT NULL GROUP BY month, call_type
"""


def yearly_calls_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Distinct calls per neighborhood and year, with the previous year's count and the change in percent."""
    yearly = (
        _with_day(calls)
        .where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood", F.year("day").alias("year"))
        .agg(F.count_distinct("call_number").alias("n_calls"))
    )
    w = Window.partitionBy("neighborhood").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("n_calls").over(w))
    return yearly.withColumn("prev_calls", prev).withColumn(
        "pct_change",
        F.when(
            F.col("prev_calls").isNotNull() & (F.col("prev_calls") != 0),
            100.0 * (F.col("n_calls") - F.col("prev_calls")) / F.col("prev_calls"),
        ),
    )


YEARLY_CALLS_BY_NEIGHBORHOOD_SQL = f"""
WITH y AS (SELECT neighborhood, CAST(year(d) AS INTEGER) AS year, count(DISTINCT call_number) AS n_calls
           FROM (SELECT *, {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL AND neighborhood IS NOT NULL
           GROUP BY neighborhood, year(d))
SELECT a.neighborhood, a.year, a.n_calls, b.n_calls AS prev_calls,
  100.0 * (a.n_calls - b.n_calls) / b.n_calls AS pct_change
FROM y a LEFT JOIN y b ON a.neighborhood = b.neighborhood AND b.year = a.year - 1
"""


def busiest_week_per_year(calls: DataFrame) -> DataFrame:
    """For each calendar year, the ISO week with most dispatch rows (ties to the smaller week)."""
    weekly = (
        _with_day(calls)
        .groupBy(F.year("day").alias("year"), iso_week(F.col("day")).alias("week"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("week").alias("w"), F.col("n").alias("n")))
    return weekly.groupBy("year").agg(best.alias("b")).select("year", F.col("b.w").alias("week"), F.col("b.n").alias("n_calls"))


BUSIEST_WEEK_PER_YEAR_SQL = f"""
WITH w AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week, count(*) AS n
           FROM (SELECT {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL GROUP BY year(d), weekofyear(d))
SELECT year, arg_min(week, (-n, week)) AS week, CAST(max(n) AS BIGINT) AS n_calls FROM w GROUP BY year
"""


def moving_avg_daily_calls(calls: DataFrame) -> DataFrame:
    """Daily distinct calls and their trailing seven-day average (days before the first count as 0)."""
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return daily_calls_filled(calls).withColumn("avg_7d", F.sum("n_calls").over(w) / 7.0)


MOVING_AVG_DAILY_CALLS_SQL = f"""
WITH d AS (SELECT d AS day, count(DISTINCT call_number) AS n FROM (SELECT *, {DAY} AS d FROM fire_calls) t
           WHERE d IS NOT NULL GROUP BY d),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, coalesce(d.n, 0) AS n_calls,
  sum(coalesce(d.n, 0)) OVER (ORDER BY s.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM s LEFT JOIN d ON s.day = d.day
"""


def weekday_profile(calls: DataFrame) -> DataFrame:
    """Distinct (call, day) pairs and dispatch rows per ISO weekday (1 Monday to 7 Sunday)."""
    return (
        _with_day(calls)
        .groupBy(iso_weekday(F.col("day")).alias("weekday"))
        .agg(
            F.count_distinct("call_number", "day").alias("n_calls"),
            F.count(F.lit(1)).alias("n_dispatches"),
        )
    )


WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(DISTINCT (call_number, d)) AS n_calls, count(*) AS n_dispatches
FROM (SELECT *, {DAY} AS d FROM fire_calls) t WHERE d IS NOT NULL GROUP BY isodow(d)
"""


def anomalous_call_days(calls: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Days whose distinct calls are at least ``z_min`` standard deviations above the 28 days before."""
    w = Window.orderBy("day").rowsBetween(-28, -1)
    daily = daily_calls_filled(calls)
    scored = daily.select(
        "day",
        "n_calls",
        F.count(F.lit(1)).over(w).alias("_k"),
        F.avg(F.col("n_calls").cast("double")).over(w).alias("mean_28"),
        F.stddev_pop(F.col("n_calls").cast("double")).over(w).alias("sd_28"),
    )
    return (
        scored.where((F.col("_k") == 28) & (F.col("sd_28") > 0))
        .withColumn("z", (F.col("n_calls") - F.col("mean_28")) / F.col("sd_28"))
        .where(F.col("z") >= z_min)
        .select("day", "n_calls", "mean_28", "sd_28", "z")
    )


ANOMALOUS_CALL_DAYS_SQL = f"""
WITH d AS (SELECT d AS day, count(DISTINCT call_number) AS n FROM (SELECT *, {DAY} AS d FROM fire_calls) t
           WHERE d IS NOT NULL GROUP BY d),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, coalesce(d.n, 0) AS n_calls FROM s LEFT JOIN d ON s.day = d.day),
z AS (SELECT day, n_calls,
        count(*) OVER w AS k, avg(CAST(n_calls AS DOUBLE)) OVER w AS mean_28, stddev_pop(CAST(n_calls AS DOUBLE)) OVER w AS sd_28
      FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, n_calls, mean_28, sd_28, (n_calls - mean_28) / sd_28 AS z FROM z
WHERE k = 28 AND sd_28 > 0 AND (n_calls - mean_28) / sd_28 >= 3
"""

def dispatches_by_hour_of_day(calls: DataFrame) -> DataFrame:
    """Dispatch rows and distinct calls per ISO weekday and hour of the day a unit became free.

    Shows when units are busiest in the week, for staffing; rows whose
    availability time does not parse are left out.
    """
    return (
        with_parsed(calls.select("call_number", "available_dttm"), ts=clock_timestamp("available_dttm"))
        .where(F.col("ts").isNotNull())
        .groupBy(iso_weekday(F.to_date("ts")).alias("weekday"), F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_dispatches"), F.count_distinct("call_number").alias("n_calls"))
    )


DISPATCHES_BY_HOUR_OF_DAY_SQL = """
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_dispatches,
  count(DISTINCT call_number) AS n_calls
FROM (SELECT call_number,
        CASE WHEN regexp_matches(available_dttm, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$')
          THEN try_strptime(available_dttm, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM fire_calls) t
WHERE ts IS NOT NULL GROUP BY 1, 2
"""

run_dispatches_by_hour_of_day = on_calls(dispatches_by_hour_of_day)
run_daily_call_volume = on_calls(daily_call_volume)
run_calls_per_month_by_type = on_calls(calls_per_month_by_type)
run_yearly_calls_by_neighborhood = on_calls(yearly_calls_by_neighborhood)
run_busiest_week_per_year = on_calls(busiest_week_per_year)
run_moving_avg_daily_calls = on_calls(moving_avg_daily_calls)
run_weekday_profile = on_calls(weekday_profile)
run_anomalous_call_days = on_calls(anomalous_call_days)
