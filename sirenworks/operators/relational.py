"""Reusable relational building blocks of the standard questions.

Each is one or two DataFrame calls; they exist so that a question can be
assembled from named, tested parts and so that each part can be checked on
its own. All keep to built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenworks.functions.common import as_col


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select columns by name (case-insensitive, duplicates kept)."""
    return df.select(*cols)


def alias_column(expr: Column | str, name: str) -> Column:
    """Name a column, expression or aggregate."""
    return as_col(expr).alias(name)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column has a value."""
    return df.where(F.col(col).isNotNull())


def filter_greater_than(df: DataFrame, col: str, value: float) -> DataFrame:
    """Rows strictly above a number; NULL never qualifies, NaN always does."""
    return df.where(F.col(col) > F.lit(value))


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose value is in a literal list; NULL never matches."""
    return df.where(F.col(col).isin(list(values)))


def filter_equals_expr(df: DataFrame, expr: Column, value) -> DataFrame:
    """Rows where a computed value equals a literal (plain SQL equality)."""
    return df.where(expr == F.lit(value))


def count_rows(df: DataFrame) -> DataFrame:
    """All rows, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def count_distinct(df: DataFrame, expr: Column | str, name: str = "n_distinct") -> DataFrame:
    """Exact count of distinct non-NULL values of a column or expression."""
    return df.agg(F.count_distinct(as_col(expr)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns; NULL is one value."""
    return df.select(*cols).distinct()


def group_count(df: DataFrame, keys: Sequence[Column | str], col: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or non-NULL values of ``col``) per key; NULL keys form their own group."""
    counted = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(name))


def agg_summary(df: DataFrame, col: str) -> DataFrame:
    """Sum, mean, least and greatest of the non-NULL values of a column."""
    return df.agg(
        F.sum(col).alias(f"sum_{col}"),
        F.avg(F.col(col).cast("double")).alias(f"avg_{col}"),
        F.min(col).alias(f"min_{col}"),
        F.max(col).alias(f"max_{col}"),
    )


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Sort all rows; ascending puts NULL first, descending puts it last."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of a sort, planned as a top-k without a full sort."""
    return df.orderBy(*order).limit(k)
