"""Benchmark decontamination with an FM-index over each shard of the training texts.

Texts are cut into words. For each shard, the words that occur in the benchmark become a
sequence of small numbers; every run of other words is one separator. Over this sequence
an FM-index is built: the suffixes in order, the symbol before each (the transformed
text) in a wavelet tree, and positions for a sample of the suffixes. Test phrases are
found by backward search, all at once: each step narrows the range of suffixes that start
with the phrase's last words through ranks in the wavelet tree. Occurrences are located
by walking back to the next sampled position, and the spans they cover are merged.

A phrase is a window of ``window`` consecutive words of a benchmark item; an item of
fewer words, but not none, is one phrase. Matches never cross documents.

Defined cases: a NULL text has no words; items without words match nothing; repeated
items and repeated documents are each reported; an empty benchmark leaves every document
clean; a benchmark too large for a task to hold is searched for in parts; other columns of the documents are kept.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sirenworks.llm.texts import with_fields
from sirenworks.session import stage

WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
WINDOW = 10
# Every so many positions of the sequence, the position of its suffix is kept.
SAMPLED = 8
# Words of training text in one shard.
SHARD_WORDS = 400_000
# Benchmark text that is searched for at a time; every task holds its phrases, some 50 times as much.
PART_BYTES = 4 << 20

SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
SPANS_TYPE = "array<struct<from: bigint, to: bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes with A-Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class WaveletTree:
    """Ranks of symbols: one bit of every symbol on each level, zeros moved to the front."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = ((symbols >> bit) & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start


class FMIndex:
    """An index of a sequence of symbols from 1 to ``most``; 0 separates what must not match across.

    Separators differ from each other, so suffixes are ordered by the words up to the
    next separator. Nothing is searched or walked back across one.
    """

    def __init__(self, sequence: np.ndarray, most: int) -> None:
        sequence = np.append(sequence, 0)
        n = len(sequence)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=most + 1))])
        # A suffix's rank is the first row of those it is tied with.
        rank = np.where(sequence == 0, np.cumsum(sequence == 0) - 1, self.starts[sequence])
        step, order = 1, np.argsort(rank, kind="stable")
        while True:
            # Suffixes are ordered by their first `step` symbols; ties are ordered by what follows.
            in_order = rank[order]
            tied = np.zeros(n, dtype=bool)
            same = in_order[1:] == in_order[:-1]
            tied[1:] |= same
            tied[:-1] |= same
            at = np.flatnonzero(tied)
            if not len(at):
                break
            suffixes = order[at]
            after = np.append(rank, -1)[np.minimum(suffixes + step, n)]
            by = np.lexsort((after, in_order[at]))
            order[at] = suffixes[by]
            first, then = in_order[at], after[by]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (first[1:] != first[:-1]) | (then[1:] != then[:-1])
            rank[order[at]] = np.maximum.accumulate(np.where(new, at, 0))
            step *= 2
        before = np.where(order > 0, sequence[order - 1], 0)
        self.tree = WaveletTree(before, max(1, int(most).bit_length()))
        self.before = before
        known = (order % SAMPLED == 0) | (before == 0)
        self.known, self.positions = known, np.where(known, order, -1)

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; phrases are rows, filled with 0 on the left."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.before), dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((sizes >= back) & (high > low))
            symbols = phrases[live, -back]
            low[live] = self.starts[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.starts[symbols] + self.tree.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in the given rows."""
        walked = np.zeros_like(rows)
        out = np.full(len(rows), -1, dtype=np.int64)
        live = np.arange(len(rows))
        while len(live):
            known = self.known[rows[live]]
            done = live[known]
            out[done] = self.positions[rows[done]] + walked[done]
            live = live[~known]
            symbols = self.before[rows[live]]
            rows[live] = self.starts[symbols] + self.tree.rank(symbols, rows[live])
            walked[live] += 1
        return out


def _phrases(items: list[tuple], window: int) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, list[list]]:
    """Word numbers, distinct phrases, their sizes and the items that hold each."""
    number: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set] = {}
    for item, text in items:
        numbers = [number.setdefault(w, len(number) + 1) for w in words_of(text)]
        for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
            holders.setdefault(tuple(numbers[i : i + window]), set()).update([item] if item is not None else [])
    phrases = np.zeros((len(holders), window), dtype=np.int64)
    for row, phrase in zip(phrases, holders, strict=True):
        row[window - len(phrase) :] = phrase
    return number, phrases, np.array([len(p) for p in holders], dtype=np.int64), [sorted(h, key=str) for h in holders.values()]


def _search_shard(texts: list[np.ndarray], most: int, phrases: np.ndarray, sizes: np.ndarray) -> list[tuple]:
    """For each text, given as word numbers, its merged spans of hit words and the phrases that occur in it."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    # Documents are kept apart by a separator before each.
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    words = np.zeros(starts[-1], dtype=np.int64)
    for start, text in zip(starts[:-1].tolist(), texts, strict=True):
        words[start + 1 : start + 1 + len(text)] = text
    kept = np.flatnonzero((words > 0) | np.append(words[1:] > 0, False))
    index = FMIndex(words[kept], most)
    low, high = index.search(phrases, sizes)
    counts = high - low
    which = np.repeat(np.arange(len(phrases)), np.maximum(counts, 0))
    rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(which))
    begin = kept[index.locate(rows)]
    order = np.lexsort((which, begin))
    begin, which = begin[order], which[order]
    end = np.maximum.accumulate(begin + sizes[which]) if len(begin) else begin
    text_at = np.searchsorted(starts, begin, side="right") - 1
    cuts = np.searchsorted(text_at, np.arange(len(texts) + 1))
    found = []
    for i in range(len(texts)):
        spans: list[list[int]] = []
        for a, b in zip(begin[cuts[i] : cuts[i + 1]].tolist(), end[cuts[i] : cuts[i + 1]].tolist(), strict=True):
            a, b = a - int(starts[i]) - 1, b - int(starts[i]) - 1
            if spans and a <= spans[-1][1]:
                spans[-1][1] = max(b, spans[-1][1])
            else:
                spans.append([a, b])
        found.append((spans, np.unique(which[cuts[i] : cuts[i + 1]]).tolist()))
    return found


def _pieces(text: str, window: int) -> Iterator[str]:
    """A text in pieces of about ``PART_BYTES`` that together hold each of its phrases."""
    if len(text.encode("utf-8", "replace")) <= PART_BYTES:
        yield text
        return
    words = words_of(text)
    start = end = held = 0
    while end < len(words):
        held += len(words[end]) + 1
        end += 1
        if end == len(words) or (held >= PART_BYTES and end - start >= window):
            yield b" ".join(words[start:end]).decode("utf-8", "replace")
            # The next phrase ends with the next word.
            start, held = end - window + 1, 0


def _parts(items: Iterable[Row], window: int) -> Iterator[list[tuple]]:
    """The items (item_id, text) in lists of about ``PART_BYTES`` of text."""
    part, held = [], 0
    for item in items:
        for piece in _pieces(item.text, window):
            size = len(piece.encode("utf-8", "replace"))
            if part and held + size > PART_BYTES:
                yield part
                part, held = [], 0
            part.append((None if item.item_id is None else str(item.item_id), piece))
            held += size
    yield part


def _merged(column: pa.Array) -> pa.Array:
    """Lists of spans, each in order and without overlaps."""
    out = []
    for spans in column.to_pylist():
        merged: list[dict] = []
        for span in sorted(spans or [], key=lambda s: s["from"]):
            if merged and span["from"] <= merged[-1]["to"]:
                merged[-1]["to"] = max(span["to"], merged[-1]["to"])
            else:
                merged.append(span)
        out.append({"spans": merged})
    return pa.array(out, pa.struct([("spans", SPANS)]))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add to ``docs`` what they share with ``benchmark`` (item_id, text).

    ``n_words`` counts a document's words, ``spans`` lists the merged ranges [from, to) of
    word numbers that occurring phrases cover, and ``items`` the ids, as text, of the items
    they belong to, in text order; an item without an id is searched for, but not listed.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_words", "spans", "items")
    benchmark = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= PART_BYTES:
        return _find_part(docs, next(_parts(benchmark.collect(), window)), text, window)

    # Rows are numbered before they are staged, so each keeps its number.
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()))
    texts = numbered.select(row, text)
    # Each part is searched for by itself, so that tasks hold one at a time.
    found = [
        stage(_find_part(texts, part, text, window).drop(text)) for part in _parts(benchmark.toLocalIterator(), window)
    ]
    every = functools.reduce(DataFrame.unionByName, found).groupBy(row).agg(
        F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    every = with_fields(every, lambda columns: map(_merged, columns), f"spans {SPANS_TYPE}", "_spans")
    return numbered.join(every, row).select(*docs.columns, "n_words", "spans", "items")


def _find_part(docs: DataFrame, items: list[tuple], text: str, window: int) -> DataFrame:
    """``find_benchmark`` for items (id, text) that a task can hold."""
    shared = docs.sparkSession.sparkContext.broadcast(_phrases(items, window))
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("spans", SPANS),
            ("items", pa.list_(pa.string())),
        ]
    )

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number, phrases, sizes, holders = shared.value
        for column in columns:
            out: list[dict] = []
            shard: list[np.ndarray] = []
            held = 0

            def search(shard: list[np.ndarray], out: list[dict]) -> None:
                for words, (spans, which) in zip(
                    shard, _search_shard(shard, len(number), phrases, sizes), strict=True
                ):
                    names = sorted({item for k in which for item in holders[k]})
                    out.append(
                        {"n_words": len(words), "spans": [{"from": a, "to": b} for a, b in spans], "items": names}
                    )

            for value in column:
                words = np.array([number.get(w, 0) for w in words_of(value.as_py())], dtype=np.int32)
                if shard and held + len(words) > SHARD_WORDS:
                    search(shard, out)
                    shard, held = [], 0
                shard.append(words)
                held += len(words)
            search(shard, out)
            yield pa.array(out, kind)

    return with_fields(docs, run, f"n_words bigint, spans {SPANS_TYPE}, items array<string>", text)


def hit_words() -> Column:
    """How many words of a document its ``spans`` cover."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["to"] - s["from"])
