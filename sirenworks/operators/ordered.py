"""Running values over ordered rows in which one key may hold most of the rows.

A plain window sends all rows of a key to one task. Here the order is cut into slices (an
hour, a month: any column that never falls while the order rises). Each slice is a window of
its own, and starts from an opening row that carries what the slices before it add up to. Only
one row for each key and slice is needed for that, made by a map-side combined aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING = "_opening"


def running(
    df: DataFrame, keys: list[str], slice_by: str, order: str, value: str, combine: Callable[[Column], Column], out: str
) -> DataFrame:
    """Add ``out``: ``value`` combined over all rows of the same keys up to and including each row.

    ``combine`` is an aggregate such as ``F.sum`` or ``F.max``; rows equal in ``order`` are
    ranked with each other, so all of them get the value after the last one. ``slice_by`` must
    not fall while ``order`` rises.
    """
    totals = df.groupBy(*keys, slice_by).agg(combine(F.col(value)).alias(value), F.min(order).alias(order))
    before = Window.partitionBy(*keys).orderBy(slice_by).rowsBetween(Window.unboundedPreceding, -1)
    openings = totals.withColumn(value, combine(F.col(value)).over(before)).withColumn(OPENING, F.lit(True))
    rows = df.withColumn(OPENING, F.lit(False)).unionByName(openings, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, slice_by).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out, combine(F.col(value)).over(so_far)).where(~F.col(OPENING)).drop(OPENING)


def following(df: DataFrame, keys: list[str], slice_by: str, order: str, out: str) -> DataFrame:
    """Add ``out``: the ``order`` value of the next row of the same keys, NULL for the last one.

    ``order`` is distinct within the keys, and ``slice_by`` does not fall while it rises.
    """
    firsts = df.groupBy(*keys, slice_by).agg(F.min(order).alias(order))
    later = Window.partitionBy(*keys).orderBy(slice_by)
    closing = firsts.withColumn(order, F.lead(order).over(later)).where(F.col(order).isNotNull())
    rows = df.withColumn(OPENING, F.lit(False)).unionByName(
        closing.withColumn(OPENING, F.lit(True)), allowMissingColumns=True
    )
    inside = Window.partitionBy(*keys, slice_by).orderBy(order)
    return rows.withColumn(out, F.lead(order).over(inside)).where(~F.col(OPENING)).drop(OPENING)
