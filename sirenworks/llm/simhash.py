"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint has a bit set where over half of its shingles' hashes have it set,
so texts with most shingles in common differ in few bits. Fingerprints are cut into so
many segments that of two within ``distance`` bits of each other at least one segment
differs in one bit or none. Every fingerprint is entered in one table per segment; each
segment value is looked up together with the values one bit away, and the whole
fingerprints of the matches are compared. Equal fingerprints are one entry.

Looking up a segment value that very many fingerprints share would take the square of
their number. For distance 2, fingerprints that meet such a value are linked in another
exact way: each lists itself and its neighbours one bit away, and all that list the same
neighbour, which are at most two bits apart, are linked to the least of them.

Defined cases: texts with fewer words than a shingle are one shingle; texts without words,
NULL among them, have fingerprint zero and are linked like any other; repeated rows are
linked to each other; a document without an id is represented by one that has an id; other
columns are kept, except ones named like the added ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sirenworks.llm.texts import with_fields
from sirenworks.operators.graph import connected_components
from sirenworks.session import stage

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
# Fingerprints that share a segment value before they are linked by their neighbours.
CROWDED = 2000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle_words, len(words)) :]
    hashes = [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends, strict=False)]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (bigint) to each document, replacing such a column."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [fingerprint(value.as_py(), shingle_words) for value in column]
            yield pa.StructArray.from_arrays([pa.array(found, pa.int64())], ["fingerprint"])

    return with_fields(docs.drop("fingerprint"), run, "fingerprint bigint", text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    cuts = [64 * i // (distance // 2 + 1) for i in range(distance // 2 + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _value(start: int, width: int) -> str:
    """The fingerprint's segment as a SQL expression."""
    return f"(shiftrightunsigned(fingerprint, {start}) & {(1 << width) - 1 if width < 64 else -1}L)"


def _one_more_bit(start: int, width: int) -> str:
    """A segment's values with one more bit set. The other of a pair has that bit, so no value needs one less."""
    value = _value(start, width)
    return f"filter(transform(sequence(0, {width - 1}), i -> {value} | shiftleft(1L, i)), v -> v != {value})"


def fingerprint_links(entries: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``distance`` bits apart."""
    segments = _segments(distance)
    tables = F.array(*(F.struct(F.lit(i).alias("segment"), F.expr(_value(*s)).alias("value")) for i, s in enumerate(segments)))
    table = entries.select(F.col("fingerprint").alias("b"), F.inline(tables))
    looked_up = F.expr(
        "concat("
        + ", ".join(
            f"transform(concat(array({_value(*s)}), {_one_more_bit(*s)}), v -> struct({i} AS segment, v AS value))"
            for i, s in enumerate(segments)
        )
        + ")"
    )
    lookups = entries.select(F.col("fingerprint").alias("a"), F.inline(looked_up))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    at = ["segment", "value"]
    crowded = table.groupBy(at).count().where(F.col("count") > CROWDED).select(at) if distance == 2 else None
    if crowded is None or crowded.isEmpty():
        return lookups.join(table, at).where((F.col("a") != F.col("b")) & (apart <= distance)).select("a", "b")

    crowded = stage(crowded)
    links = lookups.join(table.join(crowded, at, "left_anti"), at).where((F.col("a") != F.col("b")) & (apart <= 2))
    near = F.expr("concat(array(a), transform(sequence(0, 63), i -> a ^ shiftleft(1L, i)))")
    listed = lookups.join(crowded, at, "left_semi").select("a").distinct().select("a", F.explode(near).alias("near"))
    least = listed.groupBy("near").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = listed.join(least, "near").where("a != b").select("a", "b")
    return links.select("a", "b").unionByName(met).distinct()


def group_fingerprints(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Add the group of near-duplicates to each row of (doc_id, fingerprint, ...).

    ``group`` is the least fingerprint reachable over links, ``component_id`` the smallest
    doc_id of the group. ``docs`` is read twice: it should be a stored table.
    """
    entries = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = connected_components(fingerprint_links(entries, distance), "a", "b")
    entries = entries.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    groups = entries.groupBy("group").agg(F.min("least").alias("component_id"))
    return docs.join(entries.drop("least").join(groups, "group"), "fingerprint").select(
        *docs.columns, "group", "component_id"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """Add to each document (doc_id, text, ...) its ``fingerprint``, ``group`` and ``component_id``."""
    docs = docs.drop("fingerprint", "group", "component_id")
    return group_fingerprints(stage(add_fingerprints(docs, shingle_words)), distance)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    grouped = group_near_duplicates(docs, shingle_words, distance)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["group"])
    return first.drop("fingerprint", "group", "component_id")
