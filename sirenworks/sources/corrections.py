"""What a feed of corrections makes of the stored calls: a history of versions, and fresh daily figures.

A change counts when its op, trimmed and in lower case, is ``upsert`` or ``delete``. Changes
may be repeated and arrive in any order: their time at the source decides, then ``feed_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.functions.common import usable_delay
from sirenworks.functions.dates import strict_day
from sirenworks.operators import catalog
from sirenworks.operators.grouping import count_copies
from sirenworks.operators.joins import broadcast_if_small
from sirenworks.operators.ordered import following
from sirenworks.plans.sql_fragments import DAY
from sirenworks.schema import CALL_FIELDS, select_calls
from sirenworks.session import stage
from sirenworks.sources.loading import UPSERT_CALL_UPDATES_SQL, merge_changes, winning_changes
from sirenworks.sources.tables import read_calls, read_updates

VERSION_FIELDS = [*CALL_FIELDS, "valid_from", "valid_to"]
DAILY_FIELDS = ["day", "n_rows", "n_calls", "n_delays", "avg_delay", "max_delay"]


def counting_changes(updates: DataFrame) -> DataFrame:
    """One change per record and moment: of those with equal times the one with the greatest feed_seq."""
    valid = updates.withColumn("op", F.lower(F.trim("op"))).where(F.col("op").isin("upsert", "delete"))
    fields = [c for c in CALL_FIELDS if c != "row_id"]
    last = F.max_by(F.struct("op", *fields), "feed_seq").alias("last")
    return valid.groupBy("row_id", "update_ts").agg(last).select("row_id", "update_ts", "last.*")


def record_versions(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each record with the time from and until which it was valid.

    The stored calls are valid from the beginning (``valid_from`` NULL) until their record's first
    change; every upsert starts a version and the next change, also a delete, ends it. Versions
    with ``valid_to`` NULL are those valid now.
    """
    changes = counting_changes(updates)
    months = changes.withColumn("month", F.date_trunc("month", "update_ts"))
    upserts = (
        following(months, ["row_id"], "month", "update_ts", "valid_to")
        .where("op = 'upsert'")
        .withColumnRenamed("update_ts", "valid_from")
    )
    ended = changes.groupBy("row_id").agg(F.min("update_ts").alias("valid_to"))
    stored = count_copies(select_calls(calls), "copies").drop("copies").join(ended, "row_id", "left")
    stored = stored.withColumn("valid_from", F.lit(None).cast(ended.schema["valid_to"].dataType))
    return stored.select(VERSION_FIELDS).unionByName(upserts.select(VERSION_FIELDS))


def dispatch_record_history(
    spark: SparkSession, calls: DataFrame, updates: DataFrame, database: str = "dispatch_history", table: str = "records"
) -> DataFrame:
    """Store every version of each record; the same calls and feed give the same table again."""
    catalog.open_database(spark, database)
    return catalog.replace_table(record_versions(calls, updates), f"{database}.{table}")


_FIELDS = ", ".join(CALL_FIELDS)
DISPATCH_RECORD_HISTORY_SQL = f"""
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id, update_ts ORDER BY feed_seq DESC) AS place
    FROM call_updates WHERE lower(trim(op)) IN ('upsert', 'delete')) x
  WHERE place = 1),
v AS (SELECT *, lead(update_ts) OVER (PARTITION BY row_id ORDER BY update_ts) AS valid_to FROM c)
SELECT {_FIELDS}, NULL::TIMESTAMP AS valid_from, (SELECT min(update_ts) FROM c WHERE c.row_id = f.row_id) AS valid_to
FROM (SELECT DISTINCT {_FIELDS} FROM fire_calls) f
UNION ALL
SELECT {_FIELDS}, update_ts, valid_to FROM v WHERE lower(trim(op)) = 'upsert'
"""


def run_dispatch_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of the records in a tables folder."""
    return dispatch_record_history(spark, read_calls(spark, tables_dir), read_updates(spark, tables_dir))


def daily_summary(calls: DataFrame) -> DataFrame:
    """Rows, calls and usable delays of each day; rows whose date is not a real yyyy-MM-dd day are left out."""
    delay = F.when(usable_delay(), F.col("delay"))
    days = calls.select(strict_day("call_date").alias("day"), "call_number", delay.alias("delay")).where("day IS NOT NULL")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("call_number").alias("n_calls"),
        F.count("delay").alias("n_delays"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def _with_month(summary: DataFrame) -> DataFrame:
    return summary.select(*DAILY_FIELDS, F.date_format("day", "yyyy-MM").alias("month"))


def store_daily_summary(spark: SparkSession, calls: DataFrame, database: str = "dispatch_daily", table: str = "summary") -> str:
    """Store the daily summary of all calls, in one partition for each month."""
    catalog.open_database(spark, database)
    name = f"{database}.{table}"
    catalog.replace_table(_with_month(daily_summary(calls)).repartition("month"), name, partition_by=["month"])
    return name


def touched_days(calls: DataFrame, winners: DataFrame) -> DataFrame:
    """The days on which a corrected record stands before or after its correction."""
    before = select_calls(calls).join(winners.select("row_id"), "row_id", "left_semi").select("call_date")
    after = winners.where("op = 'upsert'").select("call_date")
    return before.unionByName(after).select(strict_day("call_date").alias("day")).where("day IS NOT NULL").distinct()


def refresh_daily_summary(spark: SparkSession, calls: DataFrame, updates: DataFrame, name: str) -> DataFrame:
    """Bring a stored daily summary up to date with a feed of corrections to ``calls``.

    Only the days that a correction touches are computed again, from their corrected rows; the other
    days of their months are carried over as stored, and other months are not rewritten. A day
    left without rows disappears. The same feed gives the same days the same values again.
    """
    winners = stage(winning_changes(updates))
    touched = stage(touched_days(calls, winners))
    few = broadcast_if_small(touched)
    here = select_calls(calls).withColumn("day", strict_day("call_date")).join(few, "day", "left_semi")
    # Every upsert with a day has a touched one.
    fresh = daily_summary(merge_changes(here, winners))

    months = touched.select(F.date_format("day", "yyyy-MM").alias("month")).distinct()
    kept = spark.table(name).join(F.broadcast(months), "month", "left_semi").join(few, "day", "left_anti")
    new = stage(_with_month(fresh.unionByName(kept.select(DAILY_FIELDS))))
    catalog.replace_partitions(new, name, months)
    return spark.table(name)


REFRESH_DAILY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT {DAY} AS day, call_number, CASE WHEN NOT isnan(delay) THEN delay END AS delay FROM ({UPSERT_CALL_UPDATES_SQL}) m)
SELECT CAST(day AS DATE) AS day, count(*) AS n_rows, count(DISTINCT call_number) AS n_calls, count(delay) AS n_delays,
  avg(CAST(delay AS DOUBLE)) AS avg_delay, max(delay) AS max_delay
FROM t WHERE day IS NOT NULL GROUP BY 1
"""


def run_refresh_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summary of a tables folder's calls, then refresh it with the folder's corrections."""
    calls = read_calls(spark, tables_dir)
    name = store_daily_summary(spark, calls)
    return refresh_daily_summary(spark, calls, read_updates(spark, tables_dir), name).select(DAILY_FIELDS)
