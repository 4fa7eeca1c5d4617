"""What the units were doing: timelines, busy units and last known status, from their status messages.

``status`` is compared trimmed and without regard to case, ``unit_id`` as stored. A dispatch is
one unit sent to one call: (call_number, unit_id). Messages may be repeated, delivered late
and in any order; none of that changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.functions.text import normal_form
from sirenworks.operators.ordered import running
from sirenworks.sources.tables import read_calls, read_messages

STATUSES = ("dispatched", "en_route", "on_scene", "transporting", "at_hospital", "available")
DISPATCH = ["call_number", "unit_id"]


def status_name() -> Column:
    """A message's status, trimmed and in lower case."""
    return F.lower(F.trim("status"))


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one timestamp to another with their fraction, whatever the session's time zone."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)").cast("double")


def first_times(messages: DataFrame, keys: list[str], statuses: tuple[str, ...] = STATUSES) -> DataFrame:
    """One row per key with the earliest time of each status, in columns such as ``on_scene_ts``."""
    named = messages.withColumn("status", status_name()).where(F.col("status").isin(*statuses))
    times = [F.min(F.when(F.col("status") == s, F.col("status_ts"))).alias(f"{s}_ts") for s in statuses]
    return named.groupBy(*keys).agg(*times)


def response_timelines(messages: DataFrame) -> DataFrame:
    """Each dispatch's times, with its turnout, travel, response and committed seconds.

    A span is NULL when either of its ends is missing, and negative when a clock was wrong.
    """
    return first_times(messages, DISPATCH).select(
        "*",
        seconds_between("dispatched_ts", "en_route_ts").alias("turnout_s"),
        seconds_between("en_route_ts", "on_scene_ts").alias("travel_s"),
        seconds_between("dispatched_ts", "on_scene_ts").alias("response_s"),
        seconds_between("dispatched_ts", "available_ts").alias("committed_s"),
    )


_TIMES = ", ".join(f"min(status_ts) FILTER (WHERE s = '{s}') AS {s}_ts" for s in STATUSES)
_NAMES = ", ".join(f"'{s}'" for s in STATUSES)
_TIMELINES = f"""
SELECT call_number, unit_id, {_TIMES}
FROM (SELECT *, lower(trim(status)) AS s FROM unit_status_messages) m WHERE s IN ({_NAMES}) GROUP BY call_number, unit_id
"""


def _seconds_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}_ts) - epoch_us({start}_ts)) / 1e6"


RESPONSE_TIMELINES_SQL = f"""
SELECT *, {_seconds_sql("dispatched", "en_route")} AS turnout_s, {_seconds_sql("en_route", "on_scene")} AS travel_s,
  {_seconds_sql("dispatched", "on_scene")} AS response_s, {_seconds_sql("dispatched", "available")} AS committed_s
FROM ({_TIMELINES}) t
"""


def run_response_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline of every dispatch in a tables folder."""
    return response_timelines(read_messages(spark, tables_dir))


def first_arrival_by_neighborhood(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """How long callers wait for the first unit, as median and 90th percentile per neighborhood.

    A call waits from its first dispatch to its first unit on scene, over all its units. It counts
    once in every neighborhood that its records name.
    """
    times = first_times(messages, ["call_number"], ("dispatched", "on_scene"))
    waits = times.select("call_number", seconds_between("dispatched_ts", "on_scene_ts").alias("wait_s")).where("wait_s >= 0")
    places = calls.select("call_number", normal_form("neighborhood").alias("neighborhood")).dropna().distinct()
    located = places.join(waits, "call_number")
    equal = located.groupBy("neighborhood", "wait_s").agg(F.count(F.lit(1)).alias("n"))
    ranked = running(
        equal.withColumn("minute", F.floor(F.col("wait_s") / 60)), ["neighborhood"], "minute", "wait_s", "n", F.sum, "rank"
    )
    all_calls = equal.groupBy("neighborhood").agg(F.sum("n").alias("n_calls"))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("n_calls") * percent, F.col("wait_s")))

    return (
        ranked.join(all_calls, "neighborhood")
        .groupBy("neighborhood", "n_calls")
        .agg(percentile(50).alias("median_s"), percentile(90).alias("p90_s"))
    )


FIRST_ARRIVAL_BY_NEIGHBORHOOD_SQL = f"""
WITH t AS (
  SELECT call_number, min(status_ts) FILTER (WHERE s = 'dispatched') AS dispatched_ts,
    min(status_ts) FILTER (WHERE s = 'on_scene') AS on_scene_ts
  FROM (SELECT *, lower(trim(status)) AS s FROM unit_status_messages) m GROUP BY call_number),
w AS (SELECT call_number, {_seconds_sql("dispatched", "on_scene")} AS wait_s FROM t),
p AS (
  SELECT DISTINCT call_number, lower(regexp_replace(trim(neighborhood), '\\s+', ' ', 'g')) AS neighborhood
  FROM fire_calls WHERE neighborhood IS NOT NULL)
SELECT neighborhood, count(*) AS n_calls, quantile_disc(wait_s, 0.5) AS median_s, quantile_disc(wait_s, 0.9) AS p90_s
FROM p JOIN w USING (call_number) WHERE wait_s >= 0 GROUP BY neighborhood
"""


def run_first_arrival_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting times by neighborhood over a tables folder."""
    return first_arrival_by_neighborhood(read_messages(spark, tables_dir), read_calls(spark, tables_dir))


def _hour(ts: str) -> Column:
    return F.date_trunc("hour", ts)


def busy_changes(messages: DataFrame) -> DataFrame:
    """(ts, change): how many more units are busy from each moment on.

    A unit on several calls at once is busy once: its open dispatches are counted along its own
    time line, and only the steps from none to some and back change the number of busy units.
    """
    spans = first_times(messages, DISPATCH, ("dispatched", "available")).where("available_ts > dispatched_ts")
    ends = F.inline(
        F.array(
            F.struct(F.col("dispatched_ts").alias("ts"), F.lit(1).alias("opened")),
            F.struct(F.col("available_ts").alias("ts"), F.lit(-1).alias("opened")),
        )
    )
    steps = spans.select("unit_id", ends).groupBy("unit_id", "ts").agg(F.sum("opened").alias("opened"))
    counted = running(steps.withColumn("hour", _hour("ts")), ["unit_id"], "hour", "ts", "opened", F.sum, "open")
    was_busy, is_busy = F.col("open") > F.col("opened"), F.col("open") > 0
    return (
        counted.where(was_busy != is_busy)
        .groupBy("ts")
        .agg(F.sum(F.when(is_busy, 1).otherwise(-1)).alias("change"))
    )


def peak_busy_units(messages: DataFrame) -> DataFrame:
    """Each day's greatest number of units busy at one moment, and the first moment it was reached.

    A unit is busy from its dispatch until it is available again. Units busy over midnight
    count from the first moment of the next day; days without a busy unit have no row.
    """
    changes = busy_changes(messages)
    days = F.sequence(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).cast("array<timestamp_ntz>")
    midnights = changes.agg(days.alias("days")).select(F.explode("days").alias("ts"), F.lit(0).cast("bigint").alias("change"))
    moments = changes.unionByName(midnights).groupBy("ts").agg(F.sum("change").alias("change"))
    levels = running(moments.withColumn("hour", _hour("ts")), [], "hour", "ts", "change", F.sum, "busy").where("busy > 0")
    best = F.min(F.struct((-F.col("busy")).alias("less"), "ts"))
    return levels.groupBy(F.to_date("ts").alias("day")).agg(best.alias("b")).select(
        "day", (-F.col("b.less")).alias("peak_units"), F.col("b.ts").alias("peak_ts")
    )


PEAK_BUSY_UNITS_SQL = f"""
WITH spans AS (SELECT unit_id, dispatched_ts AS s, available_ts AS e FROM ({_TIMELINES}) t WHERE available_ts > dispatched_ts),
moments AS (
  SELECT s AS ts FROM spans UNION
  SELECT d FROM (SELECT unnest(generate_series(min(s)::DATE::TIMESTAMP, max(e), INTERVAL 1 DAY)) AS d FROM spans) x),
busy AS (
  SELECT ts, count(DISTINCT unit_id) AS n FROM moments JOIN spans ON s <= ts AND ts < e GROUP BY ts),
best AS (SELECT *, row_number() OVER (PARTITION BY ts::DATE ORDER BY n DESC, ts) AS place FROM busy)
SELECT ts::DATE AS day, n AS peak_units, ts AS peak_ts FROM best WHERE place = 1
"""


def run_peak_busy_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's peak of busy units over a tables folder."""
    return peak_busy_units(read_messages(spark, tables_dir))


def unit_status_at_dispatch(messages: DataFrame) -> DataFrame:
    """What each dispatched unit was last known to be doing at the moment it was sent.

    Known are the unit's messages, on any call, that had been received before that moment;
    the one with the latest event time counts, ties going to the greater message_id. All
    messages and dispatches of a unit are put in one order of time, and the latest message so
    far is carried along it.
    """
    sent = first_times(messages, DISPATCH, ("dispatched",)).select(
        "unit_id", F.col("dispatched_ts").alias("at"), F.lit(0).alias("turn"), F.col("call_number").alias("sent_to")
    )
    known = F.struct("status_ts", "message_id", status_name().alias("status"), "call_number").alias("last")
    heard = messages.where("status IS NOT NULL").select(
        "unit_id", F.col("received_ts").alias("at"), F.lit(1).alias("turn"), known, F.lit(None).cast("bigint").alias("sent_to")
    )
    both = heard.unionByName(sent, allowMissingColumns=True)
    # A message received at the very moment of a dispatch was not yet known then.
    both = both.withColumn("moment", F.struct("at", "turn")).withColumn("month", F.date_trunc("month", "at"))
    carried = running(both, ["unit_id"], "month", "moment", "last", F.max, "known").where("turn = 0")
    return carried.select(
        F.col("sent_to").alias("call_number"), "unit_id", F.col("at").alias("dispatched_ts"),
        F.col("known.status").alias("last_status"), F.col("known.call_number").alias("last_call_number"),
        F.col("known.status_ts").alias("last_status_ts"),
    )


UNIT_STATUS_AT_DISPATCH_SQL = """
WITH d AS (
  SELECT call_number, unit_id, min(status_ts) AS dispatched_ts FROM unit_status_messages
  WHERE lower(trim(status)) = 'dispatched' GROUP BY call_number, unit_id),
k AS (
  SELECT d.call_number, d.unit_id, lower(trim(m.status)) AS status, m.call_number AS on_call, m.status_ts,
    row_number() OVER (PARTITION BY d.call_number, d.unit_id ORDER BY m.status_ts DESC, m.message_id DESC) AS place
  FROM d JOIN unit_status_messages m ON m.unit_id = d.unit_id AND m.received_ts < d.dispatched_ts AND m.status IS NOT NULL)
SELECT d.*, k.status AS last_status, k.on_call AS last_call_number, k.status_ts AS last_status_ts
FROM d LEFT JOIN k ON k.call_number = d.call_number AND k.unit_id = d.unit_id AND k.place = 1
"""


def run_unit_status_at_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known status at every dispatch of a tables folder."""
    return unit_status_at_dispatch(read_messages(spark, tables_dir))
