"""Readers for the stored Parquet tables.

Tables live as ``<name>.parquet`` in one folder. Readers return lazy frames;
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sirenworks.schema import select_calls


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch records (``fire_calls``), 28 columns in table order."""
    return select_calls(read_table(spark, tables_dir, "fire_calls"))


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighborhood reference list (``neighborhood_zones``)."""
    return read_table(spark, tables_dir, "neighborhood_zones")


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction feed (``call_updates``)."""
    return read_table(spark, tables_dir, "call_updates")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw CSV feed, one row per text line (``call_feed_lines``)."""
    return read_table(spark, tables_dir, "call_feed_lines")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The units' status messages (``unit_status_messages``)."""
    return read_table(spark, tables_dir, "unit_status_messages")


def on_calls(fn: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Run an analysis of the calls table over the tables in a folder, with its defaults."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_calls(spark, tables_dir))

    return run


def on_calls_and_zones(fn: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Run an analysis of calls against the neighborhood list over the tables in a folder."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_calls(spark, tables_dir), read_zones(spark, tables_dir))

    return run
