"""Token-id store: every document as a separately compressed array of token ids.

The store is a folder with two Parquet tables:

* ``dictionary``: one row with the shared zstandard dictionary and its SHA-256.
* ``blocks``: one row per block of about a megabyte. Documents lie in ascending id
  order. A block holds the dictionary's hash, the offset index (``doc_ids``,
  ``sizes`` in tokens, ``offsets`` in bytes) and the compressed arrays one after
  another in ``body``, so a reader opens one document without its neighbours.

The dictionary is trained on the serialized id arrays of a bounded sample of documents,
which lets short documents compress well by themselves. Ids are stored as little-endian
unsigned 16-bit integers, or 32-bit ones for vocabularies beyond 65,536.

Defined cases: a NULL text is an empty one and holds only the end id; a NULL document id
sorts first; repeated ids keep all their rows, next to each other; an empty table makes
an empty store; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sirenworks.llm.texts import hashed_sample, slices

# White space for Python's patterns, but not for a tokenizer's.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACED = re.compile(r" \s")
# A text cut where a byte-level tokenizer cuts it, but for pieces of letters and digits, which it cuts further.
PIECES = re.compile(r"'[^\W_]+| ?[^\W_]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s").findall
# Stands where a text is cut, and is in no text that is: a separator.
CUT = SEPARATORS[0]
# Where a byte-level tokenizer always cuts, besides in front of a space: after letters, and between a single line break and letters.
CUTS = (r"(\pL)([\t-\r!-@\[-`{-~])", r"([!-~]\n)(\pL)")
# Pieces met before a Python worker forgets those that it has not met since as many others.
REMEMBERED_PIECES = 150_000
# Characters of text that are encoded together, so that words they share are looked up once.
ENCODED_CHARACTERS = 1 << 21
SAMPLE_DOCUMENTS = 1000
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 1 << 20
LEVEL = 3

ENCODED = "doc_id bigint, part int, n_tokens int, body binary"
BLOCKS = (
    "part int, first_token bigint, n_tokens bigint, first_id bigint, last_id bigint, dictionary_sha256 string, "
    "doc_ids array<bigint>, sizes array<int>, offsets array<bigint>, body binary"
)
DOCUMENTS = "doc_id bigint, part int, start bigint, n_tokens bigint, ids binary"


def byte_letters() -> dict[int, str]:
    """The characters that stand for bytes in a byte-level vocabulary: visible ones for themselves, others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


class Encoder:
    """Encodes texts with a tokenizer file and remembers the ids of pieces it has met.

    A byte-level tokenizer cuts a text in front of every single space between words, and between
    letters and other marks, and encodes the pieces on their own. So each distinct piece goes
    through the tokenizer once, together with the other new ones, and a text is put together
    from its pieces. Pieces that have not come up for long are forgotten, so memory does not
    grow with the vocabulary of the texts. Texts with runs of white space or with one of the
    tokenizer's added tokens, and tokenizers of other kinds, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        largest = max(vocabulary.values(), default=0)
        self.kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        splitter, model = settings.get("pre_tokenizer") or {}, settings["model"]
        plain = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
        marked = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        self.letters = byte_letters()
        self.by_piece = (
            plain and splitter.get("use_regex", True) and not settings.get("normalizer")
            and not marked and vocabulary.keys() >= set(self.letters.values())
        )
        self.unusual = [*SEPARATORS, *(t["content"] for t in settings.get("added_tokens") or [])]
        self.uncut = Tokenizer(self.tokenizer.model)  # takes pieces as they are
        self.sizes = np.zeros(largest + 1, dtype=np.int64)  # of each token in bytes
        self.sizes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}

    def _needs_context(self, text: str) -> bool:
        return text.endswith(" ") or SPACED.search(text) is not None or any(u in text for u in self.unusual)

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.kind).tobytes() for x in found]

    def _named(self, piece: str) -> str:
        """A piece in the vocabulary's letters, one for each byte."""
        if piece.isascii():  # letters stand for themselves, but the space in front does not
            return piece.replace(" ", self.letters[ord(" ")])
        return piece.encode().decode("latin-1").translate(self.letters)

    def _letters(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of letters, which need no cutting, with or without a space in front."""
        names = [self._named(p) for p in pieces]
        (found,) = self.uncut.encode_batch_fast([names], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype=self.kind)
        # Tokens and pieces cover the same bytes, so a piece ends where one of its tokens does.
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(n) for n in names])) + 1
        cuts, raw = [0, *(ends * self.kind.itemsize).tolist()], ids.tobytes()
        return [raw[a:b] for a, b in itertools.pairwise(cuts)]

    def _text(self, text: str) -> bytes:
        """The ids of a text of several pieces."""
        out = []
        for piece in PIECES(text):
            if piece not in self.pieces:
                letters = piece.strip(" ").isalpha()
                (self.pieces[piece],) = self._letters([piece]) if letters else self._whole([piece])
            out.append(self.pieces[piece])
        return b"".join(out)

    def _by_piece(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces, self.older_pieces = {}, self.pieces
        marked = pc.replace_substring(pa.array(texts, pa.large_string()), " ", f"{CUT} ")
        for pattern in CUTS:
            marked = pc.replace_substring_regex(marked, pattern, rf"\1{CUT}\2")
        lists = pc.split_pattern(marked, CUT)
        found = lists.flatten().dictionary_encode()
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, new = list(map(self.pieces.get, pieces)), []
        for i in [i for i, x in enumerate(ids) if x is None]:
            piece = pieces[i]
            known = self.older_pieces.get(piece)
            if known is None and piece.lstrip(" ").isalpha():
                new.append(i)
                continue
            ids[i] = self.pieces[piece] = self._text(piece) if known is None else known
        for i, x in zip(new, self._letters([pieces[i] for i in new]), strict=True):
            ids[i] = self.pieces[pieces[i]] = x
        ordered = pa.array(ids, pa.large_binary()).take(found.indices)
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ordered), pa.scalar(b"", ordered.type)).to_pylist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text."""
        if not self.by_piece:
            return self._whole(texts)
        out: list[bytes] = [b""] * len(texts)
        whole = [i for i, t in enumerate(texts) if self._needs_context(t)]
        for i, ids in zip(whole, self._whole([texts[i] for i in whole]), strict=True):
            out[i] = ids
        rest = sorted(set(range(len(texts))).difference(whole))
        ends = list(itertools.accumulate(len(texts[i]) for i in rest))
        for _, group in itertools.groupby(zip(rest, ends, strict=True), lambda x: x[1] // ENCODED_CHARACTERS):
            some = [i for i, _ in group]
            for i, ids in zip(some, self._by_piece([texts[i] for i in some]), strict=True):
                out[i] = ids
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python process."""
    return Encoder(path)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for serialized id arrays.

    Too few samples to train on serve as raw content themselves; no samples give an empty one.
    """
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _codec_dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def encode_documents(
    docs: DataFrame, tokenizer_path: str, dictionary: bytes, end_id: int, bounds: list[int]
) -> DataFrame:
    """(doc_id, part, n_tokens, body): each document's compressed ids and the id range it falls in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(tokenizer_path)
        end = np.array([end_id], dtype=to_ids.kind).tobytes()
        with_dictionary = _codec_dictionary(dictionary)
        if with_dictionary:
            with_dictionary.precompute_compress(level=LEVEL)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=with_dictionary).compress
        for batch in slices(batches):
            ids = [x + end for x in to_ids.encode([t or "" for t in batch.column(1).to_pylist()])]
            keys = batch.column(0).to_pylist()
            parts = [0 if k is None else int(np.searchsorted(bounds, k, side="left")) for k in keys]
            sizes = [len(x) // to_ids.kind.itemsize for x in ids]
            columns = [pa.array(keys, pa.int64()), pa.array(parts, pa.int32()), pa.array(sizes, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([compress(x) for x in ids], pa.binary())], ["doc_id", "part", "n_tokens", "body"]
            )

    return docs.mapInArrow(run, ENCODED)


def _blocks(encoded: DataFrame, dictionary_hash: str, block_bytes: int) -> DataFrame:
    """Blocks of consecutive documents; the rows come sorted within each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            keys, sizes, bodies = zip(*held, strict=True)
            real = [k for k in keys if k is not None]
            row = {
                "part": part, "first_token": first, "n_tokens": sum(sizes), "first_id": min(real, default=None),
                "last_id": max(real, default=None), "dictionary_sha256": dictionary_hash, "doc_ids": list(keys),
                "sizes": list(sizes), "offsets": [0, *np.cumsum([len(b) for b in bodies]).tolist()],
                "body": b"".join(bodies),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in slices(batches):
            for key, its_part, n, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (its_part != part or size + len(body) > block_bytes):
                    yield block()
                    first = first + sum(x[1] for x in held) if its_part == part else 0
                    held, size = [], 0
                part = its_part
                held.append((key, n, body))
                size += len(body)
        if held:
            yield block()

    return encoded.mapInArrow(run, BLOCKS)


BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("first_id", pa.int64()),
        ("last_id", pa.int64()), ("dictionary_sha256", pa.string()), ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int64())), ("body", pa.binary()),
    ]
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    sample_documents: int = SAMPLE_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending id order.

    ``tokenizer_path`` is a tokenizers file that every node can open. The dictionary is
    trained on ``sample_documents`` documents chosen by hashed id. Only compressed
    arrays are shuffled, to ranges of ids with about as many documents each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = [r.text or "" for r in hashed_sample(docs, "doc_id", sample_documents).select("text").collect()]
    serialized = encoder(tokenizer_path).encode(sample)
    dictionary = train_dictionary([x for x in serialized if x])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame(
        [(digest, bytearray(dictionary), encoder(tokenizer_path).kind.itemsize)],
        "sha256 string, dictionary binary, id_bytes int",
    ).coalesce(1).write.parquet(f"{path}/dictionary")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    bounds = sorted({int(x) for x in cuts})
    encoded = encode_documents(docs, tokenizer_path, dictionary, end_id, bounds)
    ordered = encoded.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions(
        "part", "doc_id", "n_tokens", "body"
    )
    _blocks(ordered.select("doc_id", "part", "n_tokens", "body"), digest, block_bytes).write.parquet(f"{path}/blocks")


def _opened(blocks: DataFrame, dictionary: bytes, id_bytes: int, wanted: list[int] | None = None) -> DataFrame:
    chosen = None if wanted is None else frozenset(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_codec_dictionary(dictionary)).decompress
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            starts = row["first_token"] + np.cumsum([0, *row["sizes"]])
            keep = [i for i, k in enumerate(row["doc_ids"]) if chosen is None or k in chosen]
            for at in range(0, len(keep), 512):
                some = keep[at : at + 512]
                ids = [decompress(row["body"][row["offsets"][i] : row["offsets"][i + 1]]) for i in some]
                wide = [np.frombuffer(x, dtype=f"<u{id_bytes}").astype("<u4").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_ids"][i] for i in some], pa.int64()),
                        pa.array([row["part"]] * len(some), pa.int32()),
                        pa.array(starts[some], pa.int64()),
                        pa.array([row["sizes"][i] for i in some], pa.int64()),
                        pa.array(wide, pa.binary()),
                    ],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )

    columns = ["part", "first_token", "doc_ids", "sizes", "offsets", "body"]
    return blocks.select(columns).mapInArrow(run, DOCUMENTS)


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a store's documents, all or those with the given ids.

    ``start`` counts the ids of all documents before it, ``ids`` holds little-endian unsigned
    32-bit integers. With ``doc_ids``, only blocks whose id range holds one are read, and
    only the wanted documents are decompressed.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each range of ids: as many as the store has parts.
    totals = sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    offsets = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(totals, before, strict=False)], "part int, _before bigint"
    )
    if doc_ids is not None:
        held = [(F.col("first_id") <= i) & (F.col("last_id") >= i) for i in doc_ids]
        blocks = blocks.where(functools.reduce(lambda a, b: a | b, held, F.lit(False)))
    found = _opened(blocks, bytes(dictionary.dictionary), dictionary.id_bytes, doc_ids)
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids"
    )
