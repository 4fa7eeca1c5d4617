"""Mixing sources to target weights by systematic sampling.

Every source has a weight and may be repeated up to a limit. Targets share out the words
of all sources by weight; what a source cannot take, because it would repeat more than
the limit allows, goes to the others by weight, until no target is above its limit.

Within a source each document is expected target / size times. Documents stand in order
of their size, these expected copies are added up from a random offset, and a document is
taken once for each whole number that its own share crosses. So each document is taken the
expected number of times, rounded up or down. Where a few long documents make up much of a
source, the taken words depend on the offset: of several drawn ones, each source uses the
one that brings it nearest its target. A rerun takes the same.

A document's place in its source comes from counts of small cells of documents, so a
source with a large part of all rows is numbered by many tasks.

Defined cases: a NULL text has no words; documents without a source form a source of their
own, last in order; sources without words have target 0; repeated rows are documents of
their own; other columns are kept, except ones named like the added ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenworks.session import stage

ADDED = ("size", "source_size", "target", "copies", "taken")
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# A size class of a source is numbered in one cell for so many documents of the table, within bounds.
ROWS_PER_CELL, MOST_CELLS = 10_000, 1024
# Offsets drawn for each source.
OFFSETS = 32


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Weights go to the sources by code point, NULL last, and repeat. Targets are
    ``least(limit * size, level * weight)`` with the one level at which they add up to all
    words. In order of size / weight, the sources at their limit come first; each source
    suggests the level that holds if it is the first one below its limit, and the first
    for which that is true sets it.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(named) - 1) % len(weights)
    given = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    table = sources.withColumn("_weight", given).withColumn("_order", F.col("source_size") / F.col("_weight"))

    everything = Window.partitionBy()
    filled = Window.orderBy("_order", "_weight", F.col("source").isNull(), "source")
    full = F.sum("source_size").over(filled) - F.col("source_size")
    level = (F.sum("source_size").over(everything) - limit * full) / F.sum("_weight").over(
        filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    table = table.withColumn("_level", level)
    below = F.col("_level") * F.col("_weight") <= limit * F.col("source_size")
    first = F.min(F.when(below, F.struct("_order", "_level"))).over(everything)["_level"]
    target = F.least(limit * F.col("source_size"), first * F.col("_weight"))
    return table.withColumn("target", target.cast("double")).drop("_weight", "_order", "_level")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: float = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """Add to each document (doc_id, text, source, ...) how often the mix takes it.

    ``size`` is its number of words, ``source_size`` and ``target`` are those of its source,
    ``copies`` is how often it is taken and ``taken`` the number of words that makes.
    """
    docs = docs.drop(*ADDED)
    cells = min(MOST_CELLS, 1 + docs.count() // ROWS_PER_CELL)
    sized = (
        docs.withColumn("size", word_count("text"))
        # A source's key that is never NULL, size classes of an eighth of a doubling, and parts of a class.
        .withColumn("_source", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
        .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
        .withColumn("_id", F.xxhash64("doc_id", "text", F.lit(seed)))
        .withColumn("_cell", F.pmod("_id", F.lit(cells)).cast("int"))
    )
    cell = ["_source", "_class", "_cell"]
    sizes = stage(sized.select("source", *cell, "_id", "size"))
    counts = sizes.groupBy(cell).agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size")
    )
    sources = counts.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
    targets = source_targets(sources, weights, limit).drop("source")
    before = F.sum("_rows").over(Window.partitionBy("_source").orderBy("_class", "_cell")) - F.col("_rows")
    places = counts.select(*cell, before.alias("_before")).join(targets, "_source")
    place = F.col("_before") + F.row_number().over(Window.partitionBy(cell).orderBy("size", "_id"))

    drawn = [F.pmod(F.xxhash64("_source", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / float(1 << 20) for i in range(OFFSETS)]
    tried = sizes.join(places, cell).withColumn("_place", place).groupBy("_source", "target")
    taken = tried.agg(*(F.sum(F.col("size") * _copies(offset)).alias(f"_taken{i}") for i, offset in enumerate(drawn)))
    misses = (F.struct(F.abs(F.col(f"_taken{i}") - F.col("target")), offset.alias("offset")) for i, offset in enumerate(drawn))
    offsets = stage(taken.select("_source", F.array_min(F.array(*misses))["offset"].alias("_offset")))
    return (
        sized.join(places.join(offsets, "_source"), cell)
        .withColumn("_place", place)
        .withColumn("copies", _copies(F.col("_offset")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*docs.columns, *ADDED)
    )


def _copies(offset: Column) -> Column:
    """The whole numbers that the expected copies of the document at ``_place`` cross."""
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return F.floor(F.col("_place") * expected + offset) - F.floor((F.col("_place") - 1) * expected + offset)


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, without the added columns."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select("*", copies.alias("_copy")).drop("_copy", *ADDED)
