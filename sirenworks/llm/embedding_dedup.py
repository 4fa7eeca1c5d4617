"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of their projections
on a random direction. Vectors near a cut go to both sides, so a close pair is seldom
parted in one tree and hardly ever in all. Pairs are compared within the leaves only, by
exact cosine in double precision, and joined into components.

The upper part of a tree is fitted on a bounded sample of a label's vectors and deals all
of them out to tasks; a task goes on splitting what it gets. Equal vectors are one entry
with a count. A dense group of near copies has a square number of pairs, so it is found
first: vectors within half the allowed angle of a common centre are all linked to each
other without being compared, and are counted as one ball.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite components, and
vectors without a label, link with nothing; vectors of different length never link;
repeated rows are vectors of their own, linked to each other; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from sirenworks.operators.graph import connected_components
from sirenworks.session import stage

SIMILARITY = 0.93
TREES = 4
# Vectors in a leaf, and in a group that one task splits further.
LEAF, GROUP = 256, 8192
# Sampled vectors for each group of a tree's upper part, and at most.
SAMPLE_PER_GROUP, MOST_SAMPLED = 32, 50_000
LEAST_BALL = 32


def _unit(raw: list[bytes]) -> np.ndarray:
    found = np.frombuffer(b"".join(raw), dtype="<f8").reshape(len(raw), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _cut(vectors: np.ndarray, direction: np.ndarray, similarity: float) -> tuple[float, float]:
    """Where to split, and how near to the cut a vector goes to both sides."""
    reach = np.sqrt(2 - 2 * similarity) / np.sqrt(vectors.shape[1])
    return float(np.median(vectors @ direction)), reach


def _direction(dimensions: int, *seed: int) -> np.ndarray:
    found = np.random.default_rng(seed).normal(size=dimensions)
    return found / np.linalg.norm(found)


def leaves(vectors: np.ndarray, size: int, similarity: float, seed: int) -> Iterator[np.ndarray]:
    """Row numbers of each leaf of one tree; a row may be in several.

    A node that no direction divides, such as one dense group, is a leaf whatever its size.
    """
    waiting, node = [np.arange(len(vectors))], 0
    while waiting:
        rows = waiting.pop()
        node += 1
        parts = None
        for attempt in range(4 if len(rows) > size else 0):
            direction = _direction(vectors.shape[1], seed, node, attempt)
            at, reach = _cut(vectors[rows], direction, similarity)
            place = vectors[rows] @ direction
            left, right = rows[place <= at + reach], rows[place >= at - reach]
            if max(len(left), len(right)) <= 0.9 * len(rows):
                parts = [left, right]
                break
        if parts:
            waiting += parts
        else:
            yield rows


def balls(vectors: np.ndarray, similarity: float) -> np.ndarray:
    """A number for each row in a dense ball, -1 for the others. All rows of a ball link to each other."""
    found = np.full(len(vectors), -1)
    inner = np.cos(np.arccos(similarity) / 2) + 1e-9
    rest, ball = np.arange(len(vectors)), 0
    while len(rest) >= LEAST_BALL:
        near = rest[vectors[rest] @ vectors[rest[0]] >= similarity]
        centre = vectors[near].mean(axis=0)
        inside = near[vectors[near] @ (centre / np.linalg.norm(centre)) >= inner]
        if len(inside) >= LEAST_BALL:
            found[inside] = ball
            ball += 1
        rest = np.setdiff1d(rest[1:], inside)
    return found


def named_balls(
    names: np.ndarray, vectors: np.ndarray, parts: Iterable[np.ndarray], similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """The members of all balls in parts of the rows, and the ball of each: a digest of all its members.

    Balls in overlapping parts can share members, but only equal balls share a name.
    """
    held, of = [names[:0]], [names[:0]]
    for rows in parts:
        ball = balls(vectors[rows], similarity)
        for b in range(ball.max(initial=-1) + 1):
            members = np.sort(names[rows[ball == b]])
            held.append(members)
            of.append(np.full(len(members), np.uint64(xxh64_intdigest(members.tobytes())).astype(np.int64)))
    return np.concatenate(held), np.concatenate(of)


def close_pairs(vectors: np.ndarray, ball: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of linked pairs, without those within one ball (-1: in none)."""
    order = np.argsort(ball, kind="stable")
    ball = ball[order]
    single = int(np.searchsorted(ball, 0))
    starts = [*range(0, single, 1024), *(single + np.flatnonzero(np.diff(ball[single:], prepend=-1))), len(order)]
    for start, end in zip(starts, starts[1:], strict=False):
        # Rows outside balls meet each other, too.
        first = start if start < single else end
        for some in range(start, end, 1024):
            a = order[some : min(some + 1024, end)]
            for others in range(first, len(order), 8192):
                b = order[others : others + 8192]
                i, j = np.nonzero(vectors[a] @ vectors[b].T >= similarity)
                keep = (some + i < others + j) if start < single else np.ones(len(i), dtype=bool)
                yield a[i[keep]], b[j[keep]]


def _fit_upper(sample: DataFrame, sizes: dict, trees: int, similarity: float) -> dict:
    """For labels with more than a group of vectors, the cuts of each tree's upper part by node."""
    rows: dict = {}
    for r in sample.collect():
        rows.setdefault((r.label, r.dimensions), []).append(bytes(r.vector))
    fitted = {}
    for key, raw in rows.items():
        vectors = _unit(raw)
        depth = int(np.ceil(np.log2(sizes[key] / GROUP)))
        for tree in range(trees):
            nodes = {1: vectors}
            for node in range(1, 1 << depth):
                held = nodes.pop(node, vectors[:0])
                if len(held) < 8:
                    continue
                direction = _direction(vectors.shape[1], tree, node)
                at, reach = _cut(held, direction, similarity)
                place = held @ direction
                parts = held[place <= at + reach], held[place >= at - reach]
                if max(map(len, parts)) <= 0.9 * len(held):
                    fitted.setdefault((*key, tree), {})[node] = (at, reach)
                    nodes[2 * node], nodes[2 * node + 1] = parts
    return fitted


def _deal(entries: DataFrame, fitted: dict, trees: int) -> DataFrame:
    """Each entry once for every tree and node that it reaches."""
    columns = entries.columns
    shared = entries.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column(columns.index("label")).to_pylist(), batch.column(columns.index("dimensions")).to_pylist()
            at_row, at_tree, at_node = [], [], []
            for row, key in enumerate(zip(labels, sizes, strict=True)):
                vector = None
                for tree in range(trees):
                    cuts = shared.value.get((*key, tree), {})
                    waiting = [1]
                    while waiting:
                        node = waiting.pop()
                        if node not in cuts:
                            at_row.append(row)
                            at_tree.append(tree)
                            at_node.append(node)
                            continue
                        if vector is None:
                            vector = _unit([batch.column(columns.index("vector"))[row].as_py()])[0]
                        (at, reach), place = cuts[node], vector @ _direction(len(vector), tree, node)
                        waiting += [2 * node] * bool(place <= at + reach) + [2 * node + 1] * bool(place >= at - reach)
            dealt = batch.take(pa.array(at_row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*dealt.columns, pa.array(at_tree, pa.int32()), pa.array(at_node, pa.int64())], [*columns, "tree", "node"]
            )

    schema = StructType([*entries.schema.fields, StructField("tree", IntegerType()), StructField("node", LongType())])
    return entries.mapInArrow(run, schema)


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label)."""
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))
    keyed = vectors.select(
        "vec_id", "label", "embedding", F.when(usable, F.xxhash64(F.col("label").cast("string"), numbers)).alias("entry")
    )
    kinds = keyed.where("entry IS NOT NULL").groupBy("entry").agg(
        F.first("label").cast("string").alias("label"),
        F.first("embedding").cast("array<double>").alias("embedding"),
        F.min("vec_id").alias("least"),
        F.count(F.lit(1)).alias("copies"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.array(x, dtype="<f8").tobytes() for x in batch.column(2).to_pylist()]
            sizes = pa.array([len(x) // 8 for x in raw], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], sizes, pa.array(raw, pa.binary())], ["entry", "label", "dimensions", "vector"]
            )

    kinds = stage(kinds)
    entries = stage(
        kinds.select("entry", "label", "embedding").mapInArrow(
            pack, "entry bigint, label string, dimensions int, vector binary"
        )
    )
    sizes = {(r.label, r.dimensions): r["count"] for r in entries.groupBy("label", "dimensions").count().collect()}
    large = {k: n for k, n in sizes.items() if n > GROUP}
    share = F.lit(0.0)
    for (label, dimensions), n in large.items():
        wanted = min(SAMPLE_PER_GROUP * n / GROUP + 1000, MOST_SAMPLED / len(large))
        share = F.when((F.col("label") == label) & (F.col("dimensions") == dimensions), wanted / n).otherwise(share)
    sample = entries.where(F.pmod(F.xxhash64("entry"), F.lit(1 << 30)) < share * (1 << 30))
    fitted = _fit_upper(sample, large, trees, similarity) if large else {}
    group = ["label", "dimensions", "tree", "node"]

    def find_balls(table: pa.Table) -> pa.Table:
        names, units = table["entry"].to_numpy(), _unit(table["vector"].to_pylist())
        held, of = named_balls(names, units, leaves(units, LEAF, similarity, 0), similarity)
        return pa.table({"entry": held, "ball": of})

    first_tree = _deal(entries, fitted, 1)
    ball = first_tree.groupBy(group).applyInArrow(find_balls, "entry bigint, ball bigint")
    # A part of a ball is one, too: an entry found in several stays in one of them.
    ball = stage(ball.groupBy("entry").agg(F.min("ball").alias("ball")))

    def compare(table: pa.Table) -> pa.Table:
        names, units = table["entry"].to_numpy(), _unit(table["vector"].to_pylist())
        own = table["ball"].to_pandas()
        number = np.where(own.isna(), -1, np.unique(own.fillna(0).to_numpy(), return_inverse=True)[1])
        found = [np.zeros((0, 2), dtype=np.int64)]
        for rows in leaves(units, LEAF, similarity, 1 + table["tree"][0].as_py()):
            for a, b in close_pairs(units[rows], number[rows], similarity):
                pairs = np.column_stack([names[rows[a]], names[rows[b]]])
                found.append(np.sort(pairs, axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = _deal(entries.join(ball, "entry", "left"), fitted, trees)
    pairs = stage(dealt.groupBy(group).applyInArrow(compare, "a bigint, b bigint").distinct())

    counts = kinds.select("entry", "copies", "least").join(ball, "entry", "left")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(counts.select(F.col("entry").alias("b"), "copies"), "b").groupBy(F.col("a").alias("entry"))
    linked = linked.agg(F.sum("copies").alias("_pairs"))
    in_ball = counts.where("ball IS NOT NULL").groupBy("ball").agg(F.sum("copies").alias("_ball"))
    edges = pairs.unionByName(ball.select(F.col("entry").alias("a"), F.col("ball").alias("b")))
    components = connected_components(edges, "a", "b").withColumnRenamed("node", "entry")
    found = counts.join(linked, "entry", "left").join(in_ball, "ball", "left").join(components, "entry", "left")
    found = found.select(
        "entry",
        "least",
        F.coalesce("component", "entry").alias("component"),
        (F.coalesce("_ball", "copies") - 1 + F.coalesce("_pairs", F.lit(0))).alias("n_links"),
    )
    smallest = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = found.join(smallest, "component").select("entry", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "entry").join(found, "entry", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
