"""Call-level views: from dispatch rows (one per unit) to calls and addresses.

A call is a ``call_number``; it has one row per unit sent, and repeated or
conflicting rows may exist. Every aggregation here groups by call number
first, so the shuffles are keyed by call and pre-combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sirenworks.functions.common import usable_delay
from sirenworks.functions.dates import strict_day
from sirenworks.operators.graph import bipartite_components
from sirenworks.operators.grouping import most_common
from sirenworks.plans.sql_fragments import DAY, USABLE
from sirenworks.sources.tables import on_calls


def _usable(col: str = "delay"):
    return F.when(usable_delay(col), F.col(col))


def call_level_rollup(calls: DataFrame) -> DataFrame:
    """One row per call: rows, distinct units, most common type, first day, alarm level, delay range."""
    per_call = calls.groupBy("call_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("unit_id").alias("n_units"),
        F.min(strict_day("call_date")).alias("first_day"),
        F.max("num_alarms").alias("max_alarms"),
        F.min(_usable()).alias("min_delay"),
        F.max(_usable()).alias("max_delay"),
    )
    types = most_common(calls, ["call_number"], "call_type")
    return per_call.join(types, "call_number", "left").select(
        "call_number", "n_rows", "n_units", "call_type", "first_day", "max_alarms", "min_delay", "max_delay"
    )


CALL_LEVEL_ROLLUP_SQL = f"""
WITH t AS (
  SELECT call_number, call_type, count(*) AS n FROM fire_calls WHERE call_type IS NOT NULL
  GROUP BY call_number, call_type),
best AS (
  SELECT call_number, arg_min(call_type, (-n, call_type)) AS call_type FROM t GROUP BY call_number)
SELECT c.call_number, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units, any_value(b.call_type) AS call_type,
       min({DAY}) AS first_day, max(num_alarms) AS max_alarms,
       min(CASE WHEN {USABLE} THEN delay END) AS min_delay, max(CASE WHEN {USABLE} THEN delay END) AS max_delay
FROM fire_calls c LEFT JOIN best b ON c.call_number = b.call_number
GROUP BY c.call_number
"""


def units_per_call_distribution(calls: DataFrame) -> DataFrame:
    """How many calls had one, two, three ... distinct units."""
    per_call = calls.groupBy("call_number").agg(F.count_distinct("unit_id").alias("n_units"))
    return per_call.groupBy("n_units").agg(F.count(F.lit(1)).alias("n_calls"))


UNITS_PER_CALL_DISTRIBUTION_SQL = """
SELECT n_units, count(*) AS n_calls FROM (
  SELECT call_number, count(DISTINCT unit_id) AS n_units FROM fire_calls GROUP BY call_number)
GROUP BY n_units
"""


def unit_workload_by_year(calls: DataFrame) -> DataFrame:
    """Per unit and year: distinct dispatches, distinct calls and mean usable delay.

    The mean is over distinct rows: exact repeats count once, while
    conflicting versions of a record each count.
    """
    day = strict_day("call_date")
    rows = calls.where(day.isNotNull()).distinct()
    return rows.groupBy("unit_id", F.year(strict_day("call_date")).alias("year")).agg(
        F.count_distinct("row_id").alias("n_dispatches"),
        F.count_distinct("call_number").alias("n_calls"),
        F.avg(_usable().cast("double")).alias("avg_delay"),
    )


UNIT_WORKLOAD_BY_YEAR_SQL = f"""
SELECT unit_id, CAST(year(d) AS INTEGER) AS year, count(DISTINCT row_id) AS n_dispatches,
       count(DISTINCT call_number) AS n_calls, avg(CASE WHEN {USABLE} THEN CAST(delay AS DOUBLE) END) AS avg_delay
FROM (SELECT DISTINCT *, {DAY} AS d FROM fire_calls) t
WHERE d IS NOT NULL GROUP BY unit_id, year(d)
"""


def multi_alarm_calls(calls: DataFrame, min_alarms: int = 2) -> DataFrame:
    """Calls whose greatest alarm level reached ``min_alarms``, with units, first day and neighborhood."""
    per_call = (
        calls.groupBy("call_number")
        .agg(
            F.max("num_alarms").alias("max_alarms"),
            F.count_distinct("unit_id").alias("n_units"),
            F.min(strict_day("call_date")).alias("first_day"),
        )
        .where(F.col("max_alarms") >= min_alarms)
    )
    hood = most_common(calls, ["call_number"], "neighborhood")
    return per_call.join(hood, "call_number", "left").select(
        "call_number", "max_alarms", "n_units", "first_day", "neighborhood"
    )


MULTI_ALARM_CALLS_SQL = f"""
WITH t AS (
  SELECT call_number, neighborhood, count(*) AS n FROM fire_calls WHERE neighborhood IS NOT NULL
  GROUP BY call_number, neighborhood),
best AS (SELECT call_number, arg_min(neighborhood, (-n, neighborhood)) AS neighborhood FROM t GROUP BY call_number),
c AS (
  SELECT call_number, max(num_alarms) AS max_alarms, count(DISTINCT unit_id) AS n_units, min({DAY}) AS first_day
  FROM fire_calls GROUP BY call_number)
SELECT c.call_number, c.max_alarms, c.n_units, c.first_day, b.neighborhood
FROM c LEFT JOIN best b ON c.call_number = b.call_number WHERE c.max_alarms >= 2
"""


def first_unit_delay_per_call(calls: DataFrame) -> DataFrame:
    """Each call's delay as that of its first dispatched unit (smallest unit_sequence).

    Among rows with the smallest non-NULL unit_sequence, the least usable delay
    is taken; NULL when there is none.
    """
    seq = F.col("unit_sequence")
    first = F.min(F.when(seq.isNotNull(), F.struct(seq.alias("seq"), (~usable_delay()).alias("bad"), F.col("delay"))))
    out = calls.groupBy("call_number").agg(
        F.count_distinct("unit_id").alias("n_units"), first.alias("_first")
    )
    return out.select(
        "call_number",
        "n_units",
        F.when(~F.col("_first.bad"), F.col("_first.delay")).alias("first_delay"),
    )


FIRST_UNIT_DELAY_PER_CALL_SQL = f"""
WITH m AS (SELECT call_number, min(unit_sequence) AS s FROM fire_calls GROUP BY call_number),
u AS (SELECT call_number, count(DISTINCT unit_id) AS n_units FROM fire_calls GROUP BY call_number),
f AS (
  SELECT c.call_number, min(CASE WHEN {USABLE} THEN delay END) AS first_delay
  FROM fire_calls c JOIN m ON c.call_number = m.call_number AND c.unit_sequence = m.s GROUP BY c.call_number)
SELECT u.call_number, u.n_units, f.first_delay FROM u LEFT JOIN f ON u.call_number = f.call_number
"""


def repeat_address_calls(calls: DataFrame) -> DataFrame:
    """Calls to an address that had another, smaller-numbered call the same or the previous day.

    Works on distinct (call_number, address, day) triples. The previous day's
    triples are shifted one day forward and merged with the day's own, so a
    range window per (address, day) finds the largest smaller call number
    without pairing every call at an address with every other.
    """
    day = strict_day("call_date")
    triples = (
        calls.select("call_number", "address", day.alias("day"))
        .where(F.col("address").isNotNull() & F.col("day").isNotNull() & F.col("call_number").isNotNull())
        .distinct()
    )
    shifted = triples.select(
        "call_number", "address", F.date_add("day", 1).alias("day"), F.lit(False).alias("own")
    )
    both = triples.withColumn("own", F.lit(True)).unionByName(shifted)
    w = (
        Window.partitionBy("address", "day")
        .orderBy(F.col("call_number").cast("long"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    found = both.withColumn("prev_call_number", F.max("call_number").over(w))
    return found.where(F.col("own") & F.col("prev_call_number").isNotNull()).select(
        "call_number", "address", "day", "prev_call_number"
    )


REPEAT_ADDRESS_CALLS_SQL = f"""
WITH t AS (
  SELECT DISTINCT call_number, address, {DAY} AS day FROM fire_calls
  WHERE address IS NOT NULL AND {DAY} IS NOT NULL)
SELECT a.call_number, a.address, a.day, max(b.call_number) AS prev_call_number
FROM t a JOIN t b ON a.address = b.address AND b.call_number < a.call_number
  AND (b.day = a.day OR b.day = a.day - INTERVAL 1 DAY)
GROUP BY a.call_number, a.address, a.day
"""


def top_addresses(calls: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with most distinct calls; ties go to the smaller address."""
    return (
        calls.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count_distinct("call_number").alias("n_calls"))
        .orderBy(F.desc("n_calls"), F.asc("address"))
        .limit(k)
    )


TOP_ADDRESSES_SQL = """
SELECT address, count(DISTINCT call_number) AS n_calls FROM fire_calls WHERE address IS NOT NULL
GROUP BY address ORDER BY n_calls DESC, address ASC LIMIT 20
"""

def incident_call_groups(calls: DataFrame) -> DataFrame:
    """Groups of calls linked through shared incident numbers, followed transitively.

    group_id is the smallest call number in the group and group_size the
    number of calls in it; a call without links is a group of one.
    """
    nodes = calls.where(F.col("call_number").isNotNull()).select("call_number").distinct()
    links = (
        calls.where(F.col("call_number").isNotNull() & F.col("incident_number").isNotNull())
        .select("call_number", "incident_number")
        .distinct()
    )
    comps = bipartite_components(nodes, links, "call_number", "incident_number")
    return comps.select("call_number", F.col("label").alias("group_id"), F.col("size").alias("group_size"))


run_call_level_rollup = on_calls(call_level_rollup)
run_incident_call_groups = on_calls(incident_call_groups)
run_units_per_call_distribution = on_calls(units_per_call_distribution)
run_unit_workload_by_year = on_calls(unit_workload_by_year)
run_multi_alarm_calls = on_calls(multi_alarm_calls)
run_first_unit_delay_per_call = on_calls(first_unit_delay_per_call)
run_repeat_address_calls = on_calls(repeat_address_calls)
run_top_addresses = on_calls(top_addresses)
