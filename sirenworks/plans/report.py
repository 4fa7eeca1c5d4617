"""The analysis report: load the calls, answer the ten standard questions, keep every answer.

``analysis_report`` is the end-to-end entry point. It rebuilds the calls
table, runs each analysis with its default parameters against the stored
(and lazily cached) table, and writes each result as a table next to it, so
the answers can be read later without recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.operators import catalog
from sirenworks.plans import analyses
from sirenworks.sources.loading import CALLS_DB, full_reload_calls
from sirenworks.sources.tables import read_calls

STANDARD_ANALYSES = {
    "call_type_count": analyses.call_type_count,
    "distinct_call_types": analyses.distinct_call_types,
    "delayed_responses": analyses.delayed_responses,
    "top_call_types": analyses.top_call_types,
    "calls_by_zip_and_type": analyses.calls_by_zip_and_type,
    "neighborhoods_in_zips": analyses.neighborhoods_in_zips,
    "response_summary": analyses.response_summary,
    "distinct_year_count": analyses.distinct_year_count,
    "calls_per_week": analyses.calls_per_week,
    "slowest_responses_in_year": analyses.slowest_responses_in_year,
}


def analysis_report(spark: SparkSession, calls: DataFrame, database: str = CALLS_DB) -> DataFrame:
    """Load the calls, run the ten analyses and store each result; returns one row per stored result."""
    report = full_reload_calls(spark, calls, database=database)
    stored = spark.table(report.table)
    rows = []
    for name, analysis in STANDARD_ANALYSES.items():
        target = f"{database}.report_{name}"
        result = catalog.replace_table(analysis(stored), target)
        rows.append((name, target, result.count()))
    return spark.createDataFrame(rows, "analysis string, table_name string, n_rows bigint")


def run_analysis_report_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report over the calls of a tables folder."""
    return analysis_report(spark, read_calls(spark, tables_dir))


def preview_calls(calls: DataFrame, n: int = 1000) -> DataFrame:
    """The first n rows by row_id (byte order), all 28 columns, for a quick look.

    Planned as a top-k: each task keeps its n smallest rows and only those
    are merged, so no full sort or shuffle of the table happens.
    """
    return calls.orderBy(F.asc("row_id")).limit(n)


def run_preview_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_calls(read_calls(spark, tables_dir))
