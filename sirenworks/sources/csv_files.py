"""Reading and writing dispatch records as CSV files with a header.

The checked reader binds columns by the declared schema and verifies each
file's header against it (``enforceSchema`` off), so a file whose columns are
in another order fails instead of loading values into the wrong columns.
NULL is written as ``\\N`` so that empty strings survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.schema import CALL_COLUMNS, SOURCE_SCHEMA

NULL_TEXT = "\\N"
# Compressed files are not read in splits, so their length is bounded.
ROWS_PER_FILE = 1_000_000


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under the declared 28-column schema, renamed to the stored column names."""
    df = (
        spark.read.schema(SOURCE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )
    return df.select(*[F.col(src).alias(name) for src, name, _ in CALL_COLUMNS])


def csv_infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with column types inferred from the values (an extra pass over the data)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )


def write_calls_csv(calls: DataFrame, path: str) -> None:
    """Write calls as compressed CSV files with the source header names."""
    (
        calls.select(*[F.col(name).alias(src) for src, name, _ in CALL_COLUMNS])
        .write.mode("overwrite")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .csv(path)
    )
