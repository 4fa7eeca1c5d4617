"""The ten standard questions about fire-department calls.

Each function takes the calls table (28 columns, see ``sirenworks.schema``)
and returns a lazy DataFrame. Counts of "calls" here are counts of dispatch
rows, one per unit sent, because that is the grain of the table. ``call_type``
and ``neighborhood`` are compared exactly as stored.

Year filters parse ``call_date`` strictly (see ``functions.dates``). When the
frame carries a ``call_year`` column, as tables written by
``sources.loading.partition_calls_by_year`` do, the filter also names that column
so Spark reads only the year's partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenworks.functions.common import with_parsed
from sirenworks.functions.dates import ISO_DAY_PATTERN, iso_week, lenient_day, strict_day
from sirenworks.plans.sql_fragments import DAY
from sirenworks.sources.tables import on_calls

DEFAULT_ZIPS = (94102, 94103)


def _year_text(year: int) -> Column:
    """The texts between which every ``yyyy-MM-dd`` day of a year lies. Parquet skips row groups by this range."""
    return F.col("call_date").between(f"{year:04d}-01-01", f"{year:04d}-12-31")


def in_year(calls: DataFrame, year: int, fmt: str = ISO_DAY_PATTERN) -> Column:
    """Predicate: the row's call day falls in the calendar year."""
    cond = F.year(strict_day("call_date", fmt)) == year
    if fmt == ISO_DAY_PATTERN:
        cond = _year_text(year) & cond
    if "call_year" in calls.columns and fmt == ISO_DAY_PATTERN:
        cond = (F.col("call_year") == year) & cond
    return cond


def call_type_count(calls: DataFrame) -> DataFrame:
    """Number of distinct non-NULL call types, compared exactly as stored."""
    return calls.agg(F.count_distinct("call_type").alias("n_call_types"))


CALL_TYPE_COUNT_SQL = "SELECT count(DISTINCT call_type) AS n_call_types FROM fire_calls"


def distinct_call_types(calls: DataFrame) -> DataFrame:
    """Each distinct call type once, NULL included when some row has none."""
    return calls.select("call_type").distinct()


DISTINCT_CALL_TYPES_SQL = "SELECT DISTINCT call_type FROM fire_calls"


def delayed_responses(calls: DataFrame, minutes: float = 5) -> DataFrame:
    """Every dispatch row whose delay is strictly above ``minutes`` (NaN counts as above)."""
    return calls.where(F.col("delay") > F.lit(minutes)).select("call_number", "delay")


DELAYED_RESPONSES_SQL = "SELECT call_number, delay FROM fire_calls WHERE delay > 5"


def top_call_types(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k call types with most dispatch rows; ties go to the smaller name."""
    return (
        calls.where(F.col("call_type").isNotNull())
        .groupBy("call_type")
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .orderBy(F.desc("n_calls"), F.asc("call_type"))
        .limit(k)
    )


TOP_CALL_TYPES_SQL = """
SELECT call_type, count(*) AS n_calls FROM fire_calls
WHERE call_type IS NOT NULL GROUP BY call_type
ORDER BY n_calls DESC, call_type ASC LIMIT 10
"""


def calls_by_zip_and_type(calls: DataFrame) -> DataFrame:
    """Dispatch rows per (zip code, call type), most common first; NULL zip is a group."""
    return (
        calls.where(F.col("call_type").isNotNull())
        .groupBy("zipcode", "call_type")
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .orderBy(F.desc("n_calls"), F.asc_nulls_first("zipcode"), F.asc("call_type"))
    )


CALLS_BY_ZIP_AND_TYPE_SQL = """
SELECT zipcode, call_type, count(*) AS n_calls FROM fire_calls
WHERE call_type IS NOT NULL GROUP BY zipcode, call_type
ORDER BY n_calls DESC, zipcode ASC NULLS FIRST, call_type ASC
"""


def neighborhoods_in_zips(calls: DataFrame, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """Neighborhood and zip code of every dispatch row in the given zip codes, repeats kept."""
    return calls.where(F.col("zipcode").isin(list(zips))).select("neighborhood", "zipcode")


NEIGHBORHOODS_IN_ZIPS_SQL = "SELECT neighborhood, zipcode FROM fire_calls WHERE zipcode IN (94102, 94103)"


def response_summary(calls: DataFrame) -> DataFrame:
    """Total alarms and mean, least and greatest delay, in one pass over the rows."""
    return calls.agg(
        F.sum("num_alarms").cast("bigint").alias("total_alarms"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )


RESPONSE_SUMMARY_SQL = """
SELECT CAST(sum(num_alarms) AS BIGINT) AS total_alarms, avg(CAST(delay AS DOUBLE)) AS avg_delay,
       min(delay) AS min_delay, max(delay) AS max_delay
FROM fire_calls
"""


def distinct_year_count(calls: DataFrame, fmt: str = ISO_DAY_PATTERN) -> DataFrame:
    """Number of distinct calendar years among rows whose call date parses."""
    return calls.agg(F.count_distinct(F.year(strict_day("call_date", fmt))).alias("n_years"))


DISTINCT_YEAR_COUNT_SQL = f"SELECT count(DISTINCT year({DAY})) AS n_years FROM fire_calls"


def calls_per_week(
    calls: DataFrame, year: int = 2018, fmt: str = ISO_DAY_PATTERN, ascending: bool = False
) -> DataFrame:
    """Dispatch rows per ISO week of one calendar year, busiest week first.

    Late-December days can fall in ISO week 1. ``fmt`` and ``ascending``
    exist to reproduce other readings; the defaults answer the question.
    """
    order = F.asc("n_calls") if ascending else F.desc("n_calls")
    keep = ["call_date", "call_year"] if "call_year" in calls.columns else ["call_date"]
    rows = calls.select(*keep)
    dated = with_parsed(rows.where(_year_text(year)) if fmt == ISO_DAY_PATTERN else rows, day=strict_day("call_date", fmt))
    if "call_year" in calls.columns and fmt == ISO_DAY_PATTERN:
        dated = dated.where(F.col("call_year") == year)
    return (
        dated.where(F.year("day") == year)
        .groupBy(iso_week(F.col("day")).alias("week"))
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .orderBy(order, F.asc("week"))
    )


CALLS_PER_WEEK_SQL = f"""
SELECT CAST(weekofyear(d) AS INTEGER) AS week, count(*) AS n_calls
FROM (SELECT {DAY} AS d FROM fire_calls) t
WHERE year(d) = 2018 GROUP BY week ORDER BY n_calls DESC, week ASC
"""


def calls_per_week_as_written(calls: DataFrame, year: int = 2018) -> DataFrame:
    """The weekly count under the pattern ``yyyy-mm-dd``, kept to compare with earlier results.

    In that pattern ``mm`` means minutes, so the month is ignored and every
    day lands in January: the week is that of January D (D the day of the
    month). Rows are kept by a lenient date cast, and the quietest week is
    listed first. ``calls_per_week`` is the corrected count.
    """
    day = lenient_day("call_date")
    january = F.make_date(F.year(day), F.lit(1), F.dayofmonth(day))
    return (
        # For the scan: the text starts with the year, or with white space, which sorts before "!".
        calls.where(F.col("call_date").startswith(f"{year:04d}-") | (F.col("call_date") < "!"))
        .where(F.year(day) == year)
        .groupBy(iso_week(january).alias("week"))
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .orderBy(F.asc("n_calls"), F.asc("week"))
    )


CALLS_PER_WEEK_AS_WRITTEN_SQL = """
SELECT CAST(weekofyear(make_date(year(d), 1, day(d))) AS INTEGER) AS week, count(*) AS n_calls
FROM (
  SELECT CASE WHEN regexp_matches(written, '(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$')
    THEN CAST(try_strptime(regexp_extract(written, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE)
  END AS d FROM (SELECT regexp_replace(call_date, '^\\s+|\\s+$', '', 'g') AS written FROM fire_calls) w) t
WHERE year(d) = 2018 GROUP BY week ORDER BY n_calls ASC, week ASC
"""


def slowest_responses_in_year(calls: DataFrame, year: int = 2018, fmt: str = ISO_DAY_PATTERN) -> DataFrame:
    """Every dispatch row of one year with its neighborhood, longest delay first.

    NaN sorts first, NULL last; ties go to the smaller neighborhood, NULL first.
    """
    return (
        calls.where(in_year(calls, year, fmt))
        .select("neighborhood", "delay")
        .orderBy(F.desc_nulls_last("delay"), F.asc_nulls_first("neighborhood"))
    )


SLOWEST_RESPONSES_IN_YEAR_SQL = f"""
SELECT neighborhood, delay FROM fire_calls WHERE year({DAY}) = 2018
ORDER BY delay DESC NULLS LAST, neighborhood ASC NULLS FIRST
"""

run_call_type_count = on_calls(call_type_count)
run_distinct_call_types = on_calls(distinct_call_types)
run_delayed_responses = on_calls(delayed_responses)
run_top_call_types = on_calls(top_call_types)
run_calls_by_zip_and_type = on_calls(calls_by_zip_and_type)
run_neighborhoods_in_zips = on_calls(neighborhoods_in_zips)
run_response_summary = on_calls(response_summary)
run_distinct_year_count = on_calls(distinct_year_count)
run_calls_per_week = on_calls(calls_per_week)
run_calls_per_week_as_written = on_calls(calls_per_week_as_written)
run_slowest_responses_in_year = on_calls(slowest_responses_in_year)
