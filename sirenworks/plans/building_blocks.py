"""The building blocks of the standard questions, each run on its own over the calls table.

Every function reads the calls of a tables folder, applies one operation
with the parameters the standard questions use, and returns the rows, so
that each operation can be checked against SQL by itself. Catalog
operations run in a private database and return the state they leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.functions.dates import ISO_DAY_PATTERN, strict_day
from sirenworks.operators import catalog
from sirenworks.operators import relational as R
from sirenworks.plans.sql_fragments import DAY
from sirenworks.schema import CALLS_SCHEMA, to_calls_schema
from sirenworks.sources.tables import read_calls

PRIVATE_DB = "sirenworks_blocks"


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_calls(spark, tables_dir)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """call_number and delay of every row."""
    return R.project_columns(_calls(spark, tables_dir), ["call_number", "delay"])


PROJECT_COLUMNS_SQL = "SELECT call_number, delay FROM fire_calls"


def alias_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """call_type renamed, one row per row."""
    return _calls(spark, tables_dir).select(R.alias_column("call_type", "call_type_name"))


ALIAS_COLUMN_SQL = "SELECT call_type AS call_type_name FROM fire_calls"


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a call type."""
    return R.filter_not_null(_calls(spark, tables_dir), "call_type").select("row_id", "call_type")


FILTER_NOT_NULL_SQL = "SELECT row_id, call_type FROM fire_calls WHERE call_type IS NOT NULL"


def filter_greater_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a delay above five minutes."""
    return R.filter_greater_than(_calls(spark, tables_dir), "delay", 5).select("row_id", "delay")


FILTER_GREATER_THAN_SQL = "SELECT row_id, delay FROM fire_calls WHERE delay > 5"


def filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in zip codes 94102 and 94103."""
    return R.filter_in_list(_calls(spark, tables_dir), "zipcode", [94102, 94103]).select("row_id", "zipcode")


FILTER_IN_LIST_SQL = "SELECT row_id, zipcode FROM fire_calls WHERE zipcode IN (94102, 94103)"


def filter_equals_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose call year is 2018."""
    # The range of texts reaches the scan; the expression decides.
    calls = _calls(spark, tables_dir).where(F.col("call_date").between("2018-01-01", "2018-12-31"))
    return R.filter_equals_expr(calls, F.year(strict_day("call_date")), 2018).select("row_id", "call_date")


FILTER_EQUALS_EXPR_SQL = f"SELECT row_id, call_date FROM fire_calls WHERE year({DAY}) = 2018"


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the calls table, counted."""
    return R.count_rows(_calls(spark, tables_dir))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM fire_calls"


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL call types, counted exactly."""
    return R.count_distinct(_calls(spark, tables_dir), "call_type")


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT call_type) AS n_distinct FROM fire_calls"


def count_distinct_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct call years (a computed value), counted exactly."""
    return R.count_distinct(_calls(spark, tables_dir), F.year(strict_day("call_date")))


COUNT_DISTINCT_EXPR_SQL = f"SELECT count(DISTINCT year({DAY})) AS n_distinct FROM fire_calls"


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (zip code, neighborhood) pairs, NULL kept as a value."""
    return R.distinct_rows(_calls(spark, tables_dir), ["zipcode", "neighborhood"])


DISTINCT_ROWS_SQL = "SELECT DISTINCT zipcode, neighborhood FROM fire_calls"


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL call types counted per call type."""
    return R.group_count(_calls(spark, tables_dir), ["call_type"], "call_type")


GROUP_COUNT_SQL = "SELECT call_type, count(call_type) AS n FROM fire_calls GROUP BY call_type"


def group_count_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL call types counted per (zip code, call type); a NULL key part forms a group."""
    return R.group_count(_calls(spark, tables_dir), ["zipcode", "call_type"], "call_type")


GROUP_COUNT_MULTI_SQL = "SELECT zipcode, call_type, count(call_type) AS n FROM fire_calls GROUP BY zipcode, call_type"


def group_count_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per ISO week of the call day (NULL for rows without a day)."""
    week = F.weekofyear(strict_day("call_date")).alias("week")
    return R.group_count(_calls(spark, tables_dir), [week])


GROUP_COUNT_EXPR_SQL = f"SELECT CAST(weekofyear({DAY}) AS INTEGER) AS week, count(*) AS n FROM fire_calls GROUP BY week"


def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the non-NULL alarm levels."""
    return _calls(spark, tables_dir).agg(F.sum("num_alarms").alias("total_alarms"))


AGG_SUM_SQL = "SELECT CAST(sum(num_alarms) AS BIGINT) AS total_alarms FROM fire_calls"


def agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-NULL delays, in double precision."""
    return _calls(spark, tables_dir).agg(F.avg(F.col("delay").cast("double")).alias("avg_delay"))


AGG_AVG_SQL = "SELECT avg(CAST(delay AS DOUBLE)) AS avg_delay FROM fire_calls"


def agg_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least non-NULL delay."""
    return _calls(spark, tables_dir).agg(F.min("delay").alias("min_delay"))


AGG_MIN_SQL = "SELECT min(delay) FILTER (WHERE true) AS min_delay FROM fire_calls"


def agg_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest non-NULL delay (NaN counts as greatest)."""
    return _calls(spark, tables_dir).agg(F.max("delay").alias("max_delay"))


# The FILTER keeps DuckDB from answering from Parquet statistics, which leave NaN out.
AGG_MAX_SQL = "SELECT max(delay) FILTER (WHERE true) AS max_delay FROM fire_calls"


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delays, longest first (NULL last)."""
    return R.sort_rows(_calls(spark, tables_dir).select("row_id", "delay"), F.desc_nulls_last("delay"), F.asc("row_id"))


SORT_DESC_SQL = "SELECT row_id, delay FROM fire_calls ORDER BY delay DESC NULLS LAST, row_id"


def sort_by_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call types by their row count, most common first."""
    counted = R.group_count(_calls(spark, tables_dir), ["call_type"], name="n_calls")
    return R.sort_rows(counted, F.desc("n_calls"), F.asc_nulls_first("call_type"))


SORT_BY_AGGREGATE_SQL = "SELECT call_type, count(*) AS n_calls FROM fire_calls GROUP BY call_type ORDER BY n_calls DESC, call_type NULLS FIRST"


def sort_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by call date text, ascending (NULL first)."""
    return R.sort_rows(_calls(spark, tables_dir).select("row_id", "call_date"), F.asc_nulls_first("call_date"), F.asc("row_id"))


SORT_ASC_SQL = "SELECT row_id, call_date FROM fire_calls ORDER BY call_date ASC NULLS FIRST, row_id"


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest delays (NaN first), ties to the smaller row_id."""
    calls = _calls(spark, tables_dir).select("row_id", "delay")
    return R.top_k(calls, [F.desc_nulls_last("delay"), F.asc("row_id")], 10)


TOP_K_SQL = "SELECT row_id, delay FROM fire_calls ORDER BY delay DESC NULLS LAST, row_id LIMIT 10"


def to_date_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's call day under the strict yyyy-MM-dd pattern."""
    return _calls(spark, tables_dir).select("row_id", strict_day("call_date", ISO_DAY_PATTERN).alias("day"))


TO_DATE_PATTERN_SQL = f"SELECT row_id, {DAY} AS day FROM fire_calls"


def to_date_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's call day by Spark's plain string-to-date cast rules (NULL when it fails)."""
    return _calls(spark, tables_dir).select("row_id", F.try_to_date("call_date").alias("day"))


def date_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's call year, NULL without a day."""
    return _calls(spark, tables_dir).select("row_id", F.year(strict_day("call_date")).alias("year"))


DATE_YEAR_SQL = f"SELECT row_id, CAST(year({DAY}) AS INTEGER) AS year FROM fire_calls"


def date_week_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's ISO week of the call day, NULL without a day."""
    return _calls(spark, tables_dir).select("row_id", F.weekofyear(strict_day("call_date")).alias("week"))


DATE_WEEK_OF_YEAR_SQL = f"SELECT row_id, CAST(weekofyear({DAY}) AS INTEGER) AS week FROM fire_calls"


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls read as text in every column, cast back by position to the 28-column schema."""
    as_text = _calls(spark, tables_dir).select(*[F.col(f.name).cast("string").alias(f"c{i}") for i, f in enumerate(CALLS_SCHEMA.fields)])
    return to_calls_schema(as_text)


CAST_TO_SCHEMA_SQL = "SELECT * FROM fire_calls"


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a catalog table loaded from the calls."""
    name = _stage_table(spark, tables_dir, "scan")
    return catalog.table_scan(spark, name)


TABLE_SCAN_SQL = "SELECT * FROM fire_calls"


def insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of an empty table after inserting the calls into it by position."""
    catalog.open_database(spark, PRIVATE_DB)
    name = f"{PRIVATE_DB}.inserted"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    catalog.insert_select(_calls(spark, tables_dir), name)
    return spark.table(name)


INSERT_SELECT_SQL = "SELECT * FROM fire_calls"


def _stage_table(spark: SparkSession, tables_dir: str, short: str) -> str:
    catalog.open_database(spark, PRIVATE_DB)
    name = f"{PRIVATE_DB}.{short}"
    catalog.replace_table(_calls(spark, tables_dir), name)
    return name


def _state(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    """Observed state after a catalog operation: named flags (1 or 0) and row counts."""
    return spark.createDataFrame([(k, int(v)) for k, v in rows], "check string, value bigint")


def create_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creating a database twice is no error; a table of the calls can then be stored in it."""
    catalog.create_database(spark, PRIVATE_DB)
    catalog.create_database(spark, PRIVATE_DB)
    name = _stage_table(spark, tables_dir, "in_created")
    return _state(spark, [("exists", spark.catalog.databaseExists(PRIVATE_DB)), ("rows", spark.table(name).count())])


def drop_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropping an empty database works, dropping a missing one is a no-op, a non-empty one is refused."""
    db = f"{PRIVATE_DB}_dropped"
    catalog.create_database(spark, db)
    catalog.drop_schema(spark, db)
    gone = not spark.catalog.databaseExists(db)
    catalog.drop_schema(spark, db)
    name = _stage_table(spark, tables_dir, "keep")
    refused = False
    try:
        catalog.drop_schema(spark, PRIVATE_DB)
    except Exception:
        refused = spark.catalog.tableExists(name)
    return _state(spark, [("empty_dropped", gone), ("non_empty_refused", refused), ("rows_kept", spark.table(name).count())])


def reset_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reset database exists and is empty, whatever it held before."""
    name = _stage_table(spark, tables_dir, "before_reset")
    before = spark.table(name).count()
    catalog.reset_database(spark, PRIVATE_DB)
    return _state(
        spark,
        [("rows_before", before), ("exists", spark.catalog.databaseExists(PRIVATE_DB)), ("tables_after", len(catalog.table_names(spark, PRIVATE_DB)))],
    )


def create_parquet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A created table has the 28-column schema, takes the calls, and creating it again keeps them."""
    catalog.open_database(spark, PRIVATE_DB)
    name = f"{PRIVATE_DB}.created"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    catalog.insert_select(_calls(spark, tables_dir), name)
    second = catalog.create_parquet_table(spark, name, CALLS_SCHEMA)
    t = spark.table(name)
    return _state(spark, [("created", first), ("kept", not second), ("schema", t.schema == CALLS_SCHEMA), ("rows", t.count())])


def global_temp_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls published as a global view, read back from another session."""
    catalog.global_temp_view(_calls(spark, tables_dir), "sirenworks_calls_view")
    return spark.newSession().table("global_temp.sirenworks_calls_view")


GLOBAL_TEMP_VIEW_SQL = "SELECT * FROM fire_calls"


def truncate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A loaded table after truncation: no rows, same schema."""
    name = _stage_table(spark, tables_dir, "truncated")
    catalog.truncate_table(spark, name)
    return spark.table(name)


def drop_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cached view of the calls is dropped with its cache; dropping it again is a no-op."""
    view = _calls(spark, tables_dir).cache()
    view.createOrReplaceTempView("sirenworks_drop_me")
    rows = spark.table("sirenworks_drop_me").count()
    first = catalog.drop_view(spark, "sirenworks_drop_me")
    second = catalog.drop_view(spark, "sirenworks_drop_me")
    view.unpersist()
    return _state(spark, [("rows", rows), ("dropped", first), ("second_is_noop", not second)])


def cache_lazy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table cached lazily under a view name, read through the cache."""
    name = _stage_table(spark, tables_dir, "cached_source")
    return catalog.cache_lazy_table(spark, "sirenworks_calls_cache", name)


CACHE_LAZY_TABLE_SQL = "SELECT * FROM fire_calls"
