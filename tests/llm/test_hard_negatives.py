"""Mined negatives equal a search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenworks.llm import hard_negatives as mining

SCHEMA = "vec_id long, label string, vector array<double>, slot int, score string"


def by_all_rows(rows: list[tuple], anchors: set[int], k: int = 5) -> list[tuple]:
    rows = [r for r in dict.fromkeys((i, label, tuple(v)) for i, label, v, *_ in rows)]
    out = []
    for a, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(out)


def made_up_rows(n: int) -> list[tuple]:
    """Clusters of whole-number vectors with ties, repeated rows and rows that cannot take part."""
    rng = np.random.default_rng(5)
    centers = rng.integers(-40, 60, (6, 7))
    vectors = centers[rng.integers(0, 6, n)] + rng.integers(-6, 7, (n, 7))
    rows = [(i, "abc"[int(rng.integers(3))], [float(x) for x in v], 1, "x") for i, v in enumerate(vectors)]
    return rows + rows[:9] + [(n + i, "a", rows[3][2], 1, "x") for i in range(20)]


ODD = [(9001, None, [1.0] * 7), (9002, "a", None), (9003, "a", [None] + [1.0] * 6), (9004, "b", [float("nan")] * 7), (None, "a", [1.0] * 7),
       (9005, "a", []), (9006, "a", [1.0]), (9007, "a", [float("inf")] * 7)]


@pytest.mark.parametrize("chunk,block", [(20_000, 32_768), (4, 50)])
def test_negatives_match_a_full_search(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(mining, "CHUNK_ANCHORS", chunk)
    rows = made_up_rows(400)
    odd = [(*r, 1, "x") for r in ODD]
    found = mining.mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), F.col("vec_id") % 40 == 0)
    wanted = by_all_rows(rows, set(range(0, 420, 40)))
    assert len(wanted) > 100
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_no_rows_and_no_anchors(spark):
    some = spark.createDataFrame(made_up_rows(10), SCHEMA)
    assert mining.mine_hard_negatives(some.where("false"), F.lit(True)).count() == 0
    assert mining.mine_hard_negatives(some, F.lit(False)).count() == 0


def test_cells_are_visited_by_what_they_can_hold():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 6))
    books = [mining.fit_codebook(vectors[:, :3]), mining.fit_codebook(vectors[:, 3:])]
    index = mining.CellIndex(np.arange(500), np.zeros(500), vectors, books)
    seen, before = 0, np.inf
    for bound, rows in index.visit(vectors[0]):
        assert bound <= before and (index.vectors[rows] @ vectors[0]).max() <= bound
        seen, before = seen + rows.stop - rows.start, bound
    assert seen == 500
