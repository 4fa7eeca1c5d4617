"""Jobs that load and rewrite the stored calls table.

Each job writes managed Parquet tables in a database the caller names and
returns what it stored. Jobs check their own row counts and raise when rows
go missing, so a partial load is never taken for a complete one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.functions.dates import strict_day
from sirenworks.operators import catalog
from sirenworks.operators.grouping import count_copies
from sirenworks.plans.sql_fragments import DAY
from sirenworks.schema import CALL_COLUMNS, CALL_FIELDS, CALLS_SCHEMA, select_calls
from sirenworks.sources import feed
from sirenworks.sources.tables import read_calls, read_feed_lines, read_updates

CALLS_DB = "fire_response_db"
CALLS_TABLE = "fire_service_calls_tbl"
SHARED_VIEW = "fire_service_calls_view"
CACHED_VIEW = "fire_service_calls_cache"


class LoadCheckError(RuntimeError):
    """Stored rows do not agree with the rows read."""


@dataclass
class LoadReport:
    table: str
    rows_read: int
    rows_stored: int
    files: int = 0
    bad_call_dates: int = 0
    extra: dict = field(default_factory=dict)


def _require_equal(read: int, stored: int, what: str) -> None:
    if read != stored:
        raise LoadCheckError(f"{what}: read {read} rows but stored {stored}")


def count_bad_call_dates(df: DataFrame) -> int:
    """Rows whose call_date does not parse as yyyy-MM-dd, so a wrong format is noticed."""
    return df.where(strict_day("call_date").isNull()).count()


def load_calls_csv(spark: SparkSession, lines: DataFrame, database: str = "dispatch_feed", table: str = "calls") -> LoadReport:
    """Load delivered CSV lines into the managed 28-column calls table, replacing its rows.

    Headers bind fields by name; empty or unconvertible fields become NULL,
    missing trailing fields NULL and extra fields are dropped. Text is kept
    exactly. Raises when a header does not name the declared columns or when
    the stored row count differs from the record count.
    """
    catalog.open_database(spark, database)
    name = f"{database}.{table}"
    catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    bound = feed.bind_records(lines)
    rows = feed.typed_calls(bound.records)
    rows_read = feed.record_lines(lines).count()
    catalog.insert_select(rows, name, overwrite=True)
    stored = spark.table(name)
    rows_stored = stored.count()
    _require_equal(rows_read, rows_stored, name)
    return LoadReport(name, rows_read, rows_stored, files=bound.n_files, bad_call_dates=count_bad_call_dates(stored))


def run_load_calls_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered feed lines of a tables folder and return the stored calls table."""
    report = load_calls_csv(spark, read_feed_lines(spark, tables_dir))
    return spark.table(report.table)


def load_calls_folder(spark: SparkSession, path: str, database: str = "dispatch_files", table: str = "calls") -> LoadReport:
    """Load the CSV files under a path, or one file, into the managed 28-column calls table, replacing its rows.

    The fields follow the rules of ``load_calls_csv``. Large files are read in splits. Raises when
    a header does not name the declared columns or when rows go missing.
    """
    catalog.open_database(spark, database)
    name = f"{database}.{table}"
    catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    bound = feed.bind_file_lines(feed.file_lines(spark.read, path))
    catalog.insert_select(feed.typed_calls(bound.records), name, overwrite=True)
    rows_read, stored = bound.records.select("line").count(), spark.table(name)
    rows_stored = stored.count()
    _require_equal(rows_read, rows_stored, name)
    return LoadReport(name, rows_read, rows_stored, files=bound.n_files, bad_call_dates=count_bad_call_dates(stored))


def validate_feed_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    database: str = "dispatch_checked",
    table: str = "calls",
    quarantine_table: str = "quarantine",
) -> LoadReport:
    """Store valid CSV records in the calls table and bad lines, with a reason, in a quarantine table.

    Checks that valid, quarantined, header and empty lines add up to all lines.
    """
    catalog.open_database(spark, database)
    name, qname = f"{database}.{table}", f"{database}.{quarantine_table}"
    catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    bound = feed.bind_records(lines)
    judged = bound.records.withColumn("reason", feed.quarantine_reason(bound.records)).persist()
    try:
        valid = feed.typed_calls(judged.where(F.col("reason").isNull()))
        bad = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        catalog.insert_select(valid, name, overwrite=True)
        catalog.replace_table(bad, qname)
        n_valid = spark.table(name).count()
        n_bad = spark.table(qname).count()
        n_records = judged.count()
    finally:
        judged.unpersist()
    n_lines = lines.count()
    cleaned = feed.clean_line("line")
    n_other = lines.where((F.col("line_no") == 1) | (cleaned == "")).count()
    _require_equal(n_lines, n_valid + n_bad + n_other, f"{name} + {qname}")
    _require_equal(n_records, n_valid + n_bad, name)
    return LoadReport(name, n_records, n_valid, files=bound.n_files, extra={"quarantined": n_bad, "quarantine_table": qname})


def run_validate_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the feed lines of a tables folder and return the quarantined lines."""
    report = validate_feed_quarantine(spark, read_feed_lines(spark, tables_dir))
    return spark.table(report.extra["quarantine_table"])


# Types to try for a column, narrowest first; text fits every value.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")


def infer_types(df: DataFrame) -> dict[str, str]:
    """For each text column the narrowest type that all its values convert to, found in one pass."""
    fits = [F.count(F.col(c).try_cast(t)).alias(f"{c} {t}") for c in df.columns for t in INFERRED_TYPES]
    found = df.agg(*[F.count(c).alias(c) for c in df.columns], *fits).first()
    return {
        c: next((t for t in INFERRED_TYPES if found[c] and found[f"{c} {t}"] == found[c]), "string") for c in df.columns
    }


def load_calls_csv_inferred(spark: SparkSession, path: str, view: str = "fire_service_calls_staging") -> DataFrame:
    """Read CSV files with column types inferred from the values into a shared staging view.

    This is the exploratory load, with the source's column names: a type is taken when all values
    fit it, so codes such as ``01`` lose their leading zero. ``load_calls_folder`` is the checked load.
    """
    records = feed.bind_file_lines(feed.file_lines(spark.read, path)).records
    text = records.select(*[F.col(feed.raw_name(i)).alias(source) for i, (source, _, _) in enumerate(CALL_COLUMNS)])
    kinds = infer_types(text)
    return catalog.global_temp_view(text.select(*[F.col(c).cast(t).alias(c) for c, t in kinds.items()]), view)


def full_reload_calls(
    spark: SparkSession,
    calls: DataFrame,
    database: str = CALLS_DB,
    table: str = CALLS_TABLE,
    shared_view: str = SHARED_VIEW,
    cached_view: str = CACHED_VIEW,
) -> LoadReport:
    """Rebuild the dispatch database and its calls table from raw rows, repeatably.

    Releases the cached view before the table changes, drops and recreates
    the database through the catalog, creates the table, truncates it and
    inserts all rows, checks the stored count against the input count,
    publishes the table as a view every session of the application can read,
    and caches the table again lazily.
    """
    catalog.drop_view(spark, cached_view)
    catalog.reset_database(spark, database)
    name = f"{database}.{table}"
    catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    rows = select_calls(calls)
    rows_read = rows.count()
    catalog.truncate_table(spark, name)
    catalog.insert_select(rows, name)
    stored = spark.table(name)
    rows_stored = stored.count()
    _require_equal(rows_read, rows_stored, name)
    catalog.global_temp_view(stored, shared_view)
    catalog.cache_lazy_table(spark, cached_view, name)
    return LoadReport(name, rows_read, rows_stored, extra={"shared_view": f"global_temp.{shared_view}", "cached_view": cached_view})


FULL_RELOAD_CALLS_SQL = "SELECT * FROM fire_calls"


def run_full_reload_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the calls table from a tables folder and return the stored table."""
    report = full_reload_calls(spark, read_calls(spark, tables_dir))
    return spark.table(report.table)


def with_call_year(calls: DataFrame) -> DataFrame:
    """The calls with ``call_year``: the year of the strictly parsed call date, NULL without one."""
    return calls.withColumn("call_year", F.year(strict_day("call_date")))


def partition_calls_by_year(
    spark: SparkSession, calls: DataFrame, database: str = "dispatch_by_year", table: str = "calls"
) -> LoadReport:
    """Rewrite the calls as a table partitioned by call year; rows without a day go to the NULL partition.

    No shuffle is needed: each task writes its rows into the year folders it
    meets. Year filters on ``call_year`` then read only their partition.
    """
    catalog.open_database(spark, database)
    name = f"{database}.{table}"
    rows = with_call_year(select_calls(calls))
    rows_read = calls.count()
    stored = catalog.replace_table(rows, name, partition_by=["call_year"])
    per_year = {r["call_year"]: r["n"] for r in stored.groupBy("call_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows_stored = sum(per_year.values())
    _require_equal(rows_read, rows_stored, name)
    return LoadReport(name, rows_read, rows_stored, extra={"rows_per_year": per_year})


PARTITION_CALLS_BY_YEAR_SQL = f"SELECT *, CAST(year({DAY}) AS INTEGER) AS call_year FROM fire_calls"


def run_partition_calls_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition the calls of a tables folder by year and return the stored table."""
    report = partition_calls_by_year(spark, read_calls(spark, tables_dir))
    return spark.table(report.table)


def winning_changes(updates: DataFrame) -> DataFrame:
    """The latest valid change per row_id: greatest update_ts, ties to the greatest feed_seq.

    Ops are trimmed and case-folded; anything but upsert and delete is
    ignored, and exact repeated rows count once. ``max_by`` is a map-side
    combinable aggregate, so a record changed many times does not gather its
    changes in one task.
    """
    op = F.lower(F.trim(F.col("op")))
    valid = updates.withColumn("op", op).where(F.col("op").isin("upsert", "delete")).distinct()
    payload = F.struct(*[F.col(c) for c in ["op", "update_ts", "feed_seq", *CALL_FIELDS]])
    order = F.struct("update_ts", "feed_seq")
    best = valid.groupBy("row_id").agg(F.max_by(payload, order).alias("w"))
    return best.select(
        F.col("w.op").alias("op"), F.col("w.update_ts").alias("update_ts"), F.col("w.feed_seq").alias("feed_seq"),
        *[F.col(f"w.{c}").alias(c) for c in CALL_FIELDS]
    )


def merge_changes(calls: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning changes: upserts replace all rows of their row_id, deletes remove them."""
    untouched = select_calls(calls).join(winners.select("row_id"), "row_id", "left_anti").select(*CALL_FIELDS)
    upserts = winners.where(F.col("op") == "upsert").select(*CALL_FIELDS)
    return untouched.unionByName(upserts)


def upsert_call_updates(
    spark: SparkSession, calls: DataFrame, updates: DataFrame, database: str = "dispatch_merged", table: str = "calls"
) -> LoadReport:
    """Merge the correction feed into the calls and store the result; records the highest feed_seq applied.

    Applying the same feed again gives the same table: the winners are the
    same and replace their records with the same rows.
    """
    catalog.open_database(spark, database)
    name = f"{database}.{table}"
    winners = winning_changes(updates)
    merged = merge_changes(calls, winners)
    stored = catalog.replace_table(merged, name)
    is_change = F.lower(F.trim(F.col("op"))).isin("upsert", "delete")
    applied = updates.where(is_change).agg(F.max("feed_seq").alias("max_feed_seq"))
    catalog.replace_table(applied, f"{name}_applied_feed")
    n = stored.count()
    return LoadReport(name, n, n, extra={"applied_table": f"{name}_applied_feed"})


_COLS = ", ".join(CALL_FIELDS)
UPSERT_CALL_UPDATES_SQL = f"""
WITH c AS (
  SELECT DISTINCT feed_seq, lower(trim(op)) AS op, update_ts, {_COLS} FROM call_updates
  WHERE lower(trim(op)) IN ('upsert', 'delete')),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY update_ts DESC, feed_seq DESC) AS rn FROM c)
  WHERE rn = 1)
SELECT {_COLS} FROM fire_calls f WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.row_id = f.row_id)
UNION ALL
SELECT {_COLS} FROM w WHERE op = 'upsert'
"""


def run_upsert_call_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a tables folder's correction feed into its calls and return the stored table."""
    report = upsert_call_updates(spark, read_calls(spark, tables_dir), read_updates(spark, tables_dir))
    return spark.table(report.table)


def store_deduplicated(spark: SparkSession, calls: DataFrame, database: str = "dispatch_clean", table: str = "calls_deduped") -> LoadReport:
    """Write the distinct rows of the calls as a new table."""
    catalog.open_database(spark, database)
    name = f"{database}.{table}"
    stored = catalog.replace_table(count_copies(select_calls(calls), "copies").drop("copies"), name)
    n = stored.count()
    return LoadReport(name, calls.count(), n)


def run_dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the calls of a tables folder into a new table and return it."""
    report = store_deduplicated(spark, read_calls(spark, tables_dir))
    return spark.table(report.table)


