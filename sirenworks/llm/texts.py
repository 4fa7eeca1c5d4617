"""Shared pieces of the corpus operators: Arrow batches, hashed folds, names for scratch columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a batch that are turned into Python objects at a time.
SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds the memory for Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def crc32_fold(column: str, folds: int) -> Column:
    """The unsigned CRC-32 of a column's text form modulo ``folds``; NULL counts as no text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``rows`` rows of a frame by the order of their hashed key: the same rows on every run.

    Only about twice as many rows as wanted leave the tasks, however many tasks there are.
    """
    place = F.xxhash64(F.col(key).cast("string"))
    share = min(1.0, 2 * rows / max(df.count(), 1))
    few = df if share == 1.0 else df.where(place < int((share - 0.5) * 2**64))
    return few.orderBy(place, key).limit(rows)


def with_fields(
    df: DataFrame, run: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], fields: str, column: str
) -> DataFrame:
    """Add the fields that ``run`` makes from one column's Arrow batches; the rest of a row stays in the JVM."""
    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Not deterministic for the planner, or a filter on a field would run the function a second time.
    made = F.arrow_udf(run, fields).asNondeterministic()
    own = "_made"
    while own in df.columns:
        own += "_"
    return df.withColumn(own, made(df[column])).select(*df.columns, f"{own}.*")
