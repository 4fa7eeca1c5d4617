"""Data-quality checks and clean-up of dispatch records.

These find what would mislead the analyses: dates that do not parse,
repeated and conflicting rows, spelling variants of names, zip codes that
do not match their neighborhood, clock errors and rows delivered late.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenworks.functions.common import with_parsed
from sirenworks.functions.dates import clock_timestamp, is_month_first_date, strict_day
from sirenworks.functions.text import collapsed, normal_form
from sirenworks.operators.grouping import count_copies, most_common
from sirenworks.operators.joins import broadcast_if_small
from sirenworks.plans.sql_fragments import DAY, collapsed as collapsed_sql, normal
from sirenworks.schema import CALL_FIELDS
from sirenworks.session import checkpoint_dir
from sirenworks.sources.tables import on_calls, on_calls_and_zones


def date_parse_failures(calls: DataFrame) -> DataFrame:
    """call_date values without a day, with their row counts and whether they are MM/dd/yyyy dates."""
    return (
        calls.where(strict_day("call_date").isNull())
        .groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("month_first", is_month_first_date("call_date"))
    )


DATE_PARSE_FAILURES_SQL = f"""
SELECT call_date, count(*) AS n_rows,
  coalesce(regexp_matches(call_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND try_strptime(call_date, '%m/%d/%Y') IS NOT NULL, false) AS month_first
FROM fire_calls WHERE {DAY} IS NULL GROUP BY call_date
"""


def column_profile(calls: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column.

    Rows and NULLs are counted in one pass without a shuffle. For the distinct values only
    two independent hashes of each value (96 bits) are shuffled, and repeated ones are combined before.
    """
    cols = calls.columns
    counts = calls.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
    totals = counts.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("k"), F.lit(c).alias("column_name"), F.col("rows").alias("n_rows"),
                                    (F.col("rows") - F.col(f"c{i}")).alias("n_null")) for i, c in enumerate(cols)]))
    )

    def digest(i: int, name: str) -> Column:
        value = F.col(f"`{name}`")
        return F.struct(F.lit(i).alias("k"), F.when(value.isNotNull(), F.xxhash64(value)).alias("a"), F.hash(value).alias("b"))

    values = calls.select(F.inline(F.array(*[digest(i, c) for i, c in enumerate(cols)]))).where("a IS NOT NULL")
    distinct = values.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n_distinct"))
    return totals.join(distinct, "k", "left").select(
        "column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM fire_calls"
    for c in CALL_FIELDS
)


def dedupe_exact_rows(calls: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULLs equal, NaN equal to NaN)."""
    return calls.distinct()


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM fire_calls"


def conflicting_row_versions(calls: DataFrame) -> DataFrame:
    """Records (row_id) delivered in two or more distinct versions, with versions and rows."""
    versions = count_copies(calls, "_c")
    return (
        versions.groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_c").alias("n_rows"))
        .where(F.col("n_versions") >= 2)
    )


CONFLICTING_ROW_VERSIONS_SQL = """
SELECT row_id, count(*) AS n_versions, CAST(sum(c) AS BIGINT) AS n_rows
FROM (SELECT *, count(*) AS c FROM fire_calls GROUP BY ALL) GROUP BY row_id HAVING count(*) >= 2
"""


def normalize_call_types(calls: DataFrame) -> DataFrame:
    """Each stored call type with its canonical spelling and row count.

    Spellings with the same normal form (trimmed, spaces collapsed, any case)
    are one type; the canonical spelling is the collapsed spelling held by
    most rows, ties to the smaller.
    """
    rows = calls.where(F.col("call_type").isNotNull()).select(
        "call_type", normal_form("call_type").alias("_norm"), collapsed("call_type").alias("_coll")
    )
    canonical = most_common(rows, ["_norm"], "_coll", out="canonical")
    stored = rows.groupBy("call_type", "_norm").agg(F.count(F.lit(1)).alias("n_rows"))
    return stored.join(canonical, "_norm").select("call_type", "canonical", "n_rows")


NORMALIZE_CALL_TYPES_SQL = f"""
WITH r AS (SELECT call_type, {normal("call_type")} AS nf, {collapsed_sql("call_type")} AS co FROM fire_calls WHERE call_type IS NOT NULL),
c AS (SELECT nf, co, count(*) AS n FROM r GROUP BY nf, co),
b AS (SELECT nf, arg_min(co, (-n, co)) AS canonical FROM c GROUP BY nf),
s AS (SELECT call_type, nf, count(*) AS n_rows FROM r GROUP BY call_type, nf)
SELECT s.call_type, b.canonical, s.n_rows FROM s JOIN b ON s.nf = b.nf
"""


def normalize_neighborhoods(calls: DataFrame, zones: DataFrame) -> DataFrame:
    """Each stored neighborhood spelling with the reference-list name of the same normal form, or NULL."""
    names = zones.select(F.col("neighborhood").alias("canonical"), normal_form("neighborhood").alias("_norm")).distinct()
    stored = (
        calls.where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("_norm", normal_form("neighborhood"))
    )
    return stored.join(broadcast_if_small(names), "_norm", "left").select("neighborhood", "canonical", "n_rows")


NORMALIZE_NEIGHBORHOODS_SQL = f"""
WITH z AS (SELECT DISTINCT neighborhood AS canonical, {normal("neighborhood")} AS nf FROM neighborhood_zones),
s AS (SELECT neighborhood, count(*) AS n_rows FROM fire_calls WHERE neighborhood IS NOT NULL GROUP BY neighborhood)
SELECT s.neighborhood, z.canonical, s.n_rows FROM s LEFT JOIN z ON {normal("s.neighborhood")} = z.nf
"""


def zip_neighborhood_mismatch(calls: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows whose zip code and neighborhood do not appear together in the reference list."""
    pairs = zones.select("zipcode", normal_form("neighborhood").alias("_norm")).distinct()
    rows = calls.where(F.col("zipcode").isNotNull() & F.col("neighborhood").isNotNull()).select(
        "row_id", "zipcode", "neighborhood", normal_form("neighborhood").alias("_norm")
    )
    return rows.join(broadcast_if_small(pairs), ["zipcode", "_norm"], "left_anti").select("row_id", "zipcode", "neighborhood")


ZIP_NEIGHBORHOOD_MISMATCH_SQL = f"""
SELECT row_id, zipcode, neighborhood FROM fire_calls c
WHERE zipcode IS NOT NULL AND neighborhood IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM neighborhood_zones z WHERE z.zipcode = c.zipcode AND {normal("z.neighborhood")} = {normal("c.neighborhood")})
"""


def available_before_call(calls: DataFrame) -> DataFrame:
    """Rows whose unit was recorded free on a date before the call's own day (clock errors)."""
    parsed = with_parsed(
        calls.select("row_id", "call_date", "available_dttm"),
        day=strict_day("call_date"),
        available_ts=clock_timestamp("available_dttm"),
    )
    return parsed.where(F.to_date("available_ts") < F.col("day")).select("row_id", "day", "available_ts")


AVAILABLE_BEFORE_CALL_SQL = f"""
SELECT row_id, day, available_ts FROM (
  SELECT row_id, {DAY} AS day,
    CASE WHEN regexp_matches(available_dttm, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)$')
      THEN try_strptime(available_dttm, '%m/%d/%Y %I:%M:%S %p') END AS available_ts
  FROM fire_calls)
WHERE day IS NOT NULL AND available_ts IS NOT NULL AND CAST(available_ts AS DATE) < day
"""


def calls_per_1000_residents(calls: DataFrame, zones: DataFrame) -> DataFrame:
    """Yearly distinct calls per reference-list zone (neighborhood part of a zip code) per 1000 residents."""
    day = strict_day("call_date")
    z = zones.select(
        F.col("neighborhood").alias("zone"), "zipcode", "population", normal_form("neighborhood").alias("_norm")
    )
    rows = calls.where(day.isNotNull() & F.col("zipcode").isNotNull() & F.col("neighborhood").isNotNull()).select(
        "call_number", "zipcode", F.year(day).alias("year"), normal_form("neighborhood").alias("_norm")
    )
    joined = rows.join(broadcast_if_small(z), ["zipcode", "_norm"])
    return (
        joined.groupBy("zone", "zipcode", "year", "population")
        .agg(F.count_distinct("call_number").alias("n_calls"))
        .select(
            F.col("zone").alias("neighborhood"),
            "zipcode",
            "year",
            "n_calls",
            "population",
            F.when(F.col("population") > 0, 1000.0 * F.col("n_calls") / F.col("population")).alias("calls_per_1000"),
        )
    )


CALLS_PER_1000_RESIDENTS_SQL = f"""
SELECT z.neighborhood, z.zipcode, CAST(year(c.d) AS INTEGER) AS year, count(DISTINCT c.call_number) AS n_calls,
  z.population, 1000.0 * count(DISTINCT c.call_number) / z.population AS calls_per_1000
FROM (SELECT *, {DAY} AS d FROM fire_calls) c JOIN neighborhood_zones z
  ON c.zipcode = z.zipcode AND {normal("c.neighborhood")} = {normal("z.neighborhood")}
WHERE c.d IS NOT NULL GROUP BY z.neighborhood, z.zipcode, year(c.d), z.population
"""

LATE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("call_number", T.IntegerType()),
        T.StructField("available_ts", T.TimestampNTZType()),
        T.StructField("frontier_ts", T.TimestampNTZType()),
        T.StructField("lateness_minutes", T.DoubleType()),
    ]
)
_TAIL_SCHEMA = "part int, seq long, minute double"
# How many earlier deliveries form the frontier a row is compared with.
FRONTIER_ROWS = 9


def _minutes(ts: pd.Series) -> pd.Series:
    ts = pd.to_datetime(ts)
    return (ts.astype("int64") / 60e9).where(ts.notna())


def delivery_order(calls: DataFrame) -> list:
    """Columns that give the stored (delivery) order of rows.

    For a frame read from files these are the file path and the row's index
    within the file, which do not depend on how Spark splits the input; for
    any other frame, the generated row id, which follows partition order.
    """
    try:
        calls.select("_metadata.file_path", "_metadata.row_index").schema
        return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    except Exception:
        return [F.lit("").alias("_file"), F.monotonically_increasing_id().alias("_row")]


def late_arriving_rows(calls: DataFrame, tolerance_minutes: float = 60.0) -> DataFrame:
    """Rows delivered well after rows of later calls, with how late they are.

    Delivery order is the stored order, and a row's event time is when its
    unit became available. The frontier at a row is the median event time of
    the nine rows delivered just before it, which follows the stream without
    being thrown off by a single row from the future. A row is late when its
    event time is more than ``tolerance_minutes`` behind its frontier; the gap
    sizes the watermark a streaming job needs.

    The rows (four narrow columns) are range-partitioned in delivery order and
    checkpointed, then scanned per partition in two distributed passes: first each
    partition reports its last nine event times, then every partition scans
    its rows seeded with the tail of the partitions before it. Only those
    tails, nine values per partition, pass through the driver.
    """
    spark = calls.sparkSession
    order = delivery_order(calls)
    events = calls.select("row_id", "call_number", clock_timestamp("available_dttm").alias("available_ts"), *order)
    n_parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = (
        events.repartitionByRange(n_parts, "_file", "_row")
        .sortWithinPartitions("_file", "_row")
        .select("row_id", "call_number", "available_ts", F.spark_partition_id().alias("_part"))
    )
    checkpoint_dir(spark)
    ordered = ordered.checkpoint()

    def tails(batches):
        part, last = None, pd.Series(dtype="float64")
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf["_part"].iloc[0])
            last = pd.concat([last, _minutes(pdf["available_ts"])], ignore_index=True).iloc[-FRONTIER_ROWS:]
        if part is not None:
            yield pd.DataFrame({"part": part, "seq": range(len(last)), "minute": last.values})

    tail_rows = ordered.mapInPandas(tails, _TAIL_SCHEMA).collect()
    by_part: dict[int, list[float]] = {}
    for r in sorted(tail_rows, key=lambda r: (r["part"], r["seq"])):
        by_part.setdefault(r["part"], []).append(r["minute"])
    seeds, carried = {}, []
    for part in sorted(by_part):
        seeds[part] = list(carried)
        carried = (carried + by_part[part])[-FRONTIER_ROWS:]
    seeds_b = spark.sparkContext.broadcast(seeds)

    def scan(batches):
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carry is None:
                carry = [float("nan") if v is None else v for v in seeds_b.value.get(int(pdf["_part"].iloc[0]), [])]
            own = _minutes(pdf["available_ts"]).reset_index(drop=True)
            series = pd.concat([pd.Series(carry, dtype="float64"), own], ignore_index=True)
            frontier = series.shift(1).rolling(FRONTIER_ROWS, min_periods=1).median().iloc[len(carry):].reset_index(drop=True)
            carry = series.iloc[-FRONTIER_ROWS:].tolist()
            gap = frontier - own
            late = (gap > tolerance_minutes).fillna(False).values
            out = pdf.reset_index(drop=True).loc[late, ["row_id", "call_number", "available_ts"]].copy()
            out["frontier_ts"] = pd.to_datetime((frontier[late] * 60e6).round().astype("int64") * 1000)
            out["lateness_minutes"] = gap[late].values
            yield out

    return ordered.mapInPandas(scan, LATE_SCHEMA)


run_date_parse_failures = on_calls(date_parse_failures)
run_column_profile = on_calls(column_profile)
run_dedupe_exact_rows = on_calls(dedupe_exact_rows)
run_conflicting_row_versions = on_calls(conflicting_row_versions)
run_normalize_call_types = on_calls(normalize_call_types)
run_normalize_neighborhoods = on_calls_and_zones(normalize_neighborhoods)
run_zip_neighborhood_mismatch = on_calls_and_zones(zip_neighborhood_mismatch)
run_available_before_call = on_calls(available_before_call)
run_calls_per_1000_residents = on_calls_and_zones(calls_per_1000_residents)
run_late_arriving_rows = on_calls(late_arriving_rows)
