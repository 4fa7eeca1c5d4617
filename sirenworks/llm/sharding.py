"""Shards of near equal size: a minimax contiguous partition of ordered groups.

Equal texts form a group that is never split. Groups stand in the order of their text's
hash, and each shard takes the next ones. The smallest capacity at which the groups fit
into the given number of shards is found by binary search; a capacity is checked by
filling shard after shard to the last group that fits.

The sizes are summed up over hash buckets first. Bucket ends bracket the capacity and
every cut between two bounds; only groups that end between them are fetched to decide
it exactly. A document's shard follows from its hash and the last hash of each shard, so
documents meet their groups without a join.

Defined cases: a NULL text has no bytes, checksum 0 and a group of its own; with fewer
groups than shards the last shards stay empty; repeated rows each get a place; an empty
table gives an empty result; other columns are kept, except ones named like the added ones.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenworks.session import stage

ADDED = ("size", "text_crc32", "shard", "slot")
# Hash buckets, at least, and groups in a bucket on average.
LEAST_BUCKETS, GROUPS_PER_BUCKET = 4096, 4096
# Documents that are numbered together, on average, within a shard.
ROWS_PER_CELL = 10_000


def _fill(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """The end of each shard when filled in order, or None if something is left over."""
    cuts, filled = [], 0
    for _ in range(shards):
        at = bisect_right(ends, filled + capacity)
        filled = max(filled, ends[at - 1] if at else 0)
        cuts.append(filled)
    return cuts if filled == ends[-1] else None


def smallest_capacity(ends: list[int], shards: int, least: int = 0) -> int:
    """The smallest capacity, from ``least`` up, at which groups with these ascending ends fit."""
    low, high = max(least, -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fill(ends, middle, shards) else (middle + 1, high)
    return low


def _cut_ranges(ends: list[int], low: int, high: int, shards: int) -> list[tuple[int, int]]:
    """Between which bucket ends each cut lies for any capacity from ``low`` to ``high``."""
    ranges, a, b = [], 0, 0
    for _ in range(shards - 1):
        at = bisect_right(ends, a + low)
        a = ends[at - 1] if at else 0
        b = ends[min(bisect_left(ends, b + high), len(ends) - 1)]
        ranges.append((a, b))
    return ranges


def partition_groups(groups: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The last (h1, h2) of every shard but the last; groups have (h1, h2, size)."""
    buckets = max(LEAST_BUCKETS, groups.count() // GROUPS_PER_BUCKET)
    bucket = F.least(F.floor((F.col("h1") / float(2**64) + 0.5) * buckets), F.lit(buckets - 1)).cast("int")
    placed = groups.withColumn("bucket", bucket)
    # One row per bucket, so one task can add them up.
    filled = placed.groupBy("bucket").agg(F.sum("size").alias("n"), F.max("size").alias("most"))
    filled = filled.withColumn("filled", F.sum("n").over(Window.orderBy("bucket")))
    sums = filled.orderBy("bucket").collect()
    if not sums:
        return []
    ends, total = [row.filled for row in sums], sums[-1].filled
    starts = filled.select("bucket", (F.col("filled") - F.col("n")).alias("start"))
    within = F.sum("size").over(Window.partitionBy("bucket").orderBy("h1", "h2"))
    ended = placed.withColumn("end", within).join(starts, "bucket").select("h1", "h2", (F.col("start") + F.col("end")).alias("end"))

    least = max(row.most for row in sums)
    low, high = max(least, -(-total // shards)), smallest_capacity(ends, shards, least)
    between = F.lit(False)
    for a, b in _cut_ranges(ends, low, high, shards):
        between |= F.col("end").between(a, b)
    near = {r.end: (r.h1, r.h2) for r in ended.where(between).collect()}
    points = sorted({*ends, *near})
    cuts = _fill(points, smallest_capacity(points, shards, least), shards)
    return [near[c] for c in cuts[:-1] if c < total]


def assign_shards(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` to each document.

    ``slot`` numbers the documents of a shard from 0 without gaps, in a hashed order.
    """
    docs = docs.drop(*ADDED)
    content = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        "*",
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_h1"),
        F.xxhash64(text, F.lit(1)).alias("_h2"),
    )
    groups = sized.groupBy(F.col("_h1").alias("h1"), F.col("_h2").alias("h2")).agg(F.sum("size").alias("size"))
    shard: Column = F.lit(0)
    for h1, h2 in partition_groups(stage(groups), shards):
        shard = shard + ((F.col("_h1") > h1) | ((F.col("_h1") == h1) & (F.col("_h2") > h2))).cast("int")

    cells = 1 + docs.count() // (ROWS_PER_CELL * shards)
    order = F.xxhash64("_h1", *(c for c, kind in docs.dtypes if c != text and "map<" not in kind))
    sharded = sized.withColumn("shard", shard).withColumn("_order", order)
    sharded = sharded.withColumn("_cell", F.pmod("_order", F.lit(cells)))
    cell = ["shard", "_cell"]
    counts = sharded.groupBy(cell).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("_rows")
    within = F.row_number().over(Window.partitionBy(cell).orderBy("_order"))
    return (
        sharded.join(counts.select(*cell, before.alias("_before")), cell)
        .withColumn("slot", F.col("_before") + within - 1)
        .select(*docs.columns, *ADDED)
    )
