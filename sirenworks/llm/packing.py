"""Packing: all documents' token ids, one after another, cut into sequences of one length.

The ids of all documents form one long row of tokens. The first pass encodes the documents,
counts along each partition and adds up the partitions' totals: that gives every document its
global offset. The second pass cuts the row into fixed windows. Each task cuts the windows that
lie wholly in its rows; a window that reaches over the edge of a task's rows leaves boundary
records, which are put together by window. So only the corpus's last sequence needs padding, and
nothing but boundary records is shuffled.

Documents lie in the order in which they are stored. Defined cases: a NULL text is an empty one
and holds only the end id; repeated rows are documents of their own; ids may be NULL; an empty
table gives no sequence; a text longer than a window spans as many as it needs; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenworks.llm.texts import slices
from sirenworks.llm.token_store import encoder
from sirenworks.session import stage

WINDOW_TOKENS = 1024
ID_BYTES = 4

ENCODED = "doc_id bigint, part int, place bigint, n_tokens bigint, ids binary"
PIECE = "struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>"
WINDOWS = f"sequence_id bigint, offset bigint, ids binary, pieces array<{PIECE}>"
PIECE_TYPE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])


def encode_in_place(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids, with the number of ids before it in its partition as ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part, before = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=to_ids.kind).tobytes()
        for batch in slices(batches):
            ids = [x + end for x in to_ids.encode([t or "" for t in batch.column(1).to_pylist()])]
            sizes = np.array([len(x) // to_ids.kind.itemsize for x in ids], dtype=np.int64)
            places = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            columns = [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(places), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "part", "place", "n_tokens", "ids"])

    return docs.mapInArrow(run, ENCODED)


def cut_windows(placed: DataFrame, window: int) -> DataFrame:
    """Windows of the rows (start, doc_id, n_tokens, ids) of each task, whole or in part.

    A record holds the ids from ``offset`` of its sequence on, and the pieces of documents among them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, pieces = None, [], []  # where the open record's next token stands, and what it holds

        def record() -> dict:
            first = at - sum(p["length"] for p in pieces)
            return {"sequence_id": first // window, "offset": first % window, "ids": b"".join(ids), "pieces": list(pieces)}

        for batch in slices(batches):
            done = []
            for start, doc, size, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if pieces and start != at:
                    done.append(record())
                    ids, pieces = [], []
                at, taken, wide = start, 0, np.frombuffer(raw, dtype=f"<u{len(raw) // size}").astype("<u4").tobytes()
                while taken < size:
                    length = min(window - at % window, size - taken)
                    ids.append(wide[taken * ID_BYTES : (taken + length) * ID_BYTES])
                    pieces.append({"doc_id": doc, "start": taken, "length": length, "doc_tokens": size, "offset": at % window})
                    taken, at = taken + length, at + length
                    if at % window == 0:
                        done.append(record())
                        ids, pieces = [], []
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=WINDOW_SCHEMA)
        if pieces:
            yield pa.RecordBatch.from_pylist([record()], schema=WINDOW_SCHEMA)

    return placed.select("start", "doc_id", "n_tokens", "ids").mapInArrow(run, WINDOWS)


WINDOW_SCHEMA = pa.schema(
    [("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(PIECE_TYPE))]
)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS, end_id: int = 0) -> DataFrame:
    """(sequence_id, ids, pieces): the corpus of ``docs`` (doc_id, text) in sequences of ``window`` tokens.

    ``ids`` holds little-endian unsigned 32-bit integers. ``pieces`` says which tokens of which
    documents follow each other in the sequence. Only the last sequence may be shorter than the
    window; ``padded_ids`` fills it up. ``tokenizer_path`` is a tokenizers file that every node can open.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stage(encode_in_place(texts, tokenizer_path, end_id))
    # One row for each partition of the first pass.
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = encoded.join(F.broadcast(totals.select("part", before.alias("before"))), "part").withColumn(
        "start", F.col("before") + F.col("place")
    )
    records = stage(cut_windows(placed, window))
    is_whole = F.length("ids") == window * ID_BYTES
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces")))
    joined = (
        records.where(~is_whole)
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
            F.flatten("parts.pieces").alias("pieces"),
        )
    )
    return records.where(is_whole).select("sequence_id", "ids", "pieces").unionByName(joined)


def padded_ids(window: int = WINDOW_TOKENS, pad_id: int = 0) -> Column:
    """A sequence's ids filled up to the window with ``pad_id``."""
    missing = F.lit(window) - (F.length("ids") / ID_BYTES).cast("int")
    return F.concat("ids", F.expr(f"unhex(repeat('{pad_id.to_bytes(ID_BYTES, 'little').hex()}', {window}))").substr(F.lit(1), missing * ID_BYTES))
