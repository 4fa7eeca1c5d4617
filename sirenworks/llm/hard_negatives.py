"""Hard negatives: for an anchor and its best matches, the rows of other labels that score just below them.

Scores are inner products. Vectors are cut into two halves, each with a codebook of its own; a
pair of codes is a cell of an inverted multi-index. Every task indexes the rows it reads and
searches them for all anchors: a heap visits the cells by the greatest score that they can hold,
the sum of two half-scores with the cells' radii added. It stops when the windows are certified,
that is when no cell left can hold a row that would enter them. So results are exact, and no row
is shuffled: only each task's few best rows per anchor are.

The search runs twice, for the matches of the same label and then, within the scores that these
allow, for the negatives. Anchors are taken in chunks of a fixed size, the only vectors that
pass through the driver; every chunk reads all rows again. The codebooks are fitted on a bounded
sample, which decides how fast a search is, never what it finds.

Defined cases: rows with a NULL id or label, or a vector that is NULL or holds NULL or non-finite
components, take no part; neither do vectors shorter than the longest; ties go to the
smaller id; a row repeated exactly counts once; an empty table gives an empty result; other columns
are ignored. Scores are exact while they are whole numbers below 2**53.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenworks.llm.texts import hashed_sample
from sirenworks.session import stage

CODES = 8
SAMPLE_ROWS = 4096
# Rows that a task indexes at a time, and anchors that it searches for at a time.
INDEX_ROWS = 32_768
CHUNK_ANCHORS = 20_000

FOUND = "anchor bigint, slot int, vec_id bigint, score double"


@dataclass
class Anchors:
    """A chunk of anchors and the score windows to fill for each: rows of ``low`` <= score <= ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # one row per anchor, one column per window
    high: np.ndarray


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """At most ``codes`` centers of the points, by k-means from evenly spread starts."""
    distinct = np.unique(points, axis=0)
    centers = distinct[np.linspace(0, len(distinct) - 1, min(codes, len(distinct))).astype(int)]
    for _ in range(rounds):
        near = nearest(points, centers)
        centers = np.array([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centers)])
    return centers


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The index of each point's nearest center."""
    return np.argmin((centers**2).sum(axis=1) - 2 * points @ centers.T, axis=1)


class CellIndex:
    """The inverted multi-index of a block of rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]) -> None:
        self.half = codebooks[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest(points, book) for points, book in zip(halves, codebooks, strict=True)]
        self.codebooks, self.radii = codebooks, []
        for points, book, code in zip(halves, codebooks, codes, strict=True):
            radius = np.full(len(book), -np.inf)  # a code without rows is never worth a visit
            np.maximum.at(radius, code, np.linalg.norm(points - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        cells = np.arange(len(codebooks[0]) * len(codebooks[1]))
        self.starts = np.searchsorted(cell[order], cells, side="left")
        self.ends = np.searchsorted(cell[order], cells, side="right")

    def visit(self, vector: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows, and the greatest score each can hold, from the greatest to the least."""
        bounds, orders = [], []
        for part, book, radius in zip((vector[: self.half], vector[self.half :]), self.codebooks, self.radii, strict=True):
            length = np.linalg.norm(part)
            # A little is added for rounding.
            bound = book @ part + (radius + 1e-9 * (1 + np.abs(book).max(initial=0))) * max(length, 1e-9) * (1 + 1e-9)
            order = np.argsort(-bound)
            bounds.append(bound[order])
            orders.append(order)
        heap = [(-(bounds[0][0] + bounds[1][0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-(bounds[0][i] + bounds[1][j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-(bounds[0][i + 1] + bounds[1][0]), i + 1, 0))
            cell = orders[0][i] * len(bounds[1]) + orders[1][j]
            if self.starts[cell] < self.ends[cell]:
                yield -bound, slice(self.starts[cell], self.ends[cell])


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest scores and their ids; ties go to smaller ids and repeated rows count once."""
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
    return scores[fresh][:k], ids[fresh][:k]


class Search:
    """The best k rows seen so far in each window of each anchor."""

    def __init__(self, anchors: Anchors, same_label: bool, k: int) -> None:
        self.anchors, self.same_label, self.k = anchors, same_label, k
        self.floor = anchors.low.copy()  # a row must reach it to enter its window
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, index: CellIndex) -> None:
        for a, vector in enumerate(self.anchors.vectors):
            floor, high = self.floor[a], self.anchors.high[a]
            for bound, rows in index.visit(vector):
                if not (bound >= floor).any():
                    break
                scores, ids = index.vectors[rows] @ vector, index.ids[rows]
                fits = (index.labels[rows] == self.anchors.labels[a]) == self.same_label
                fits &= (ids != self.anchors.ids[a]) & (scores >= floor.min())
                scores, ids = scores[fits], ids[fits]
                if len(ids):
                    self._fill(a, scores, ids, floor, high)

    def _fill(self, a: int, scores: np.ndarray, ids: np.ndarray, floor: np.ndarray, high: np.ndarray) -> None:
        for slot in range(len(floor)):
            enter = (scores >= floor[slot]) & (scores <= high[slot])
            if enter.any():
                held = self.found.get((a, slot), (scores[:0], ids[:0]))
                best = best_rows(np.append(held[0], scores[enter]), np.append(held[1], ids[enter]), self.k)
                self.found[a, slot] = best
                if len(best[0]) == self.k:
                    floor[slot] = best[0][-1]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for (a, slot), (scores, ids) in self.found.items():
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(self.anchors.ids[a])] * n, pa.int64()), pa.array([slot] * n, pa.int32()), pa.array(ids), pa.array(scores)],
                ["anchor", "slot", "vec_id", "score"],
            )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def search_rows(vectors: DataFrame, codebooks: list[np.ndarray], anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """(anchor, slot, vec_id, score): the best k rows of all tasks in every window of the anchors."""
    width = anchors.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held = Search(anchors, same_label, k), []

        def index() -> CellIndex:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            ids, labels = (table.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            return CellIndex(ids, labels, _matrix(table.column(2), width), codebooks)

        for batch in batches:
            held += [batch] if batch.num_rows else []
            if sum(b.num_rows for b in held) >= INDEX_ROWS:
                search.add(index())
                held.clear()
        if held:
            search.add(index())
        yield from search.rows()

    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    found = vectors.select("vec_id", "label", "vector").mapInArrow(run, FOUND).distinct()
    return found.withColumn("place", place).where(F.col("place") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can take part."""
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("vector").cast("array<double>").alias("vector")
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.where(F.size("vector") == longest)


RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double"


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)
) -> DataFrame:
    """For each anchor's best rows of its label, the best rows of other labels in a band below their score.

    ``vectors`` has vec_id, label and vector (an array of numbers); ``is_anchor`` picks the anchors by
    these columns. A negative scores between the two percentages of its positive's score.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    asked = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = stage(asked.select("vec_id", "row.label", "row.vector"))
    n = asked.count()
    if not n:
        return spark.createDataFrame([], RESULT)
    sample = np.array([r.vector for r in hashed_sample(rows, "vec_id", SAMPLE_ROWS).select("vector").collect()])
    half = sample.shape[1] // 2
    codebooks = [fit_codebook(sample[:, :half]), fit_codebook(sample[:, half:])]

    chunks = -(-n // CHUNK_ANCHORS)
    results = []
    for chunk in range(chunks):
        here = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).orderBy("vec_id").collect()
        if not here:
            continue
        ids, labels = np.array([r.vec_id for r in here]), np.array([r.label for r in here])
        everything = np.full((len(here), 1), np.inf)
        anchors = Anchors(ids, labels, np.array([r.vector for r in here]), -everything, everything)
        matches = stage(search_rows(rows, codebooks, anchors, True, positives))
        # Windows that stay empty ask for scores above all others.
        scores = np.full((len(here), positives), np.nan)
        at = {int(i): a for a, i in enumerate(ids)}
        for m in matches.collect():
            scores[at[m.anchor], m.place - 1] = m.score
        missing = np.isnan(scores)
        anchors.low = np.where(missing, np.inf, scores * percent[0] / 100)
        anchors.high = np.where(missing, -np.inf, scores * percent[1] / 100)
        below = search_rows(rows, codebooks, anchors, False, negatives)
        results.append(
            stage(
                matches.select("anchor", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
                .join(below, ["anchor", "slot"])
                .select(
                    F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"),
                    F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
                )
            )
        )
    return functools.reduce(DataFrame.unionByName, results)
