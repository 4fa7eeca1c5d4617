"""Packed sequences hold every document's ids once and in order."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from sirenworks.llm import packing, token_store
from tests.llm.test_operators import make_docs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_sequences_hold_every_id_once(spark):
    docs = make_docs(spark).repartition(7)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = sorted((str(r.doc_id), tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    packed = packing.pack_documents(docs, TOKENIZER, window=64).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in packed] == list(range(len(packed)))
    assert all(len(r.ids) == 64 * 4 for r in packed[:-1])
    found, at = [], 0
    for row in packed:
        ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for p in row.pieces:
            assert p.offset == offset and p.start == at % p.doc_tokens
            if p.start == 0:
                found.append((str(p.doc_id), []))
            found[-1][1].extend(ids[offset : offset + p.length])
            offset += p.length
            at = (p.start + p.length) % p.doc_tokens
        assert offset == len(ids)
    assert sorted(found) == wanted


def test_padding_fills_the_last_sequence(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    (row,) = packing.pack_documents(docs, TOKENIZER, window=16).select("ids", packing.padded_ids(16, 7).alias("full")).collect()
    full = np.frombuffer(row.full, "<u4").tolist()
    assert len(full) == 16 and full[len(row.ids) // 4 :] == [7] * (16 - len(row.ids) // 4)


def test_nothing_gives_no_sequence(spark):
    assert packing.pack_documents(make_docs(spark).where("false"), TOKENIZER).count() == 0


def test_texts_put_together_from_words_equal_the_plain_encoding():
    rng = random.Random(1)
    parts = ["a", "B", "é", "ß", "1", "²", ",", ".", "'", "s", " ", "  ", "\n", "\t", "!", "_", "漢", "\u0301", "\u00a0", "\x1c", "<|endoftext|>", "'re"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    plain = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    found = token_store.Encoder(TOKENIZER).encode(texts)
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [x.ids for x in plain]


def test_an_encoder_forgets_words_that_do_not_come_up_again():
    def texts(n: int) -> list[str]:
        # Made-up words, other ones for every n.
        letters = "abcdefghijklmnopqrst"
        return [" ".join(letters[n] + "".join(letters[i // 20**k % 20] for k in range(4)) for i in range(a, a + 1000)) for a in range(0, 20_000, 1000)]

    encoder = token_store.Encoder(TOKENIZER)
    first = encoder.encode(texts(0))
    tracemalloc.start()
    try:
        for n in range(1, 20):
            encoder.encode(texts(n))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 32 << 20
    assert encoder.encode(texts(0)) == first


def test_words_are_remembered_without_their_marks():
    # Made-up words, each with every mark and in front of every other word on the next line.
    words = ["".join(w) for w in itertools.product("abcde", repeat=3)]
    texts = [" ".join(f"{w}{mark}\n{v.title()}" for v in words) for w in words for mark in ".,!"]
    encoder = token_store.Encoder(TOKENIZER)
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 1 << 20


def test_lines_and_marks_are_cut_as_the_tokenizer_cuts_them():
    rng = random.Random(7)
    parts = ["the", "Hash", "ßen", "42", "½", ".", "'ll", " ", " ", "\n", "\r\n", "\v", "\u2028", "\u3000", "{", "ไทย", "नमस्ते", "ʰ", "\x00", "’"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    plain = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    found = token_store.Encoder(TOKENIZER).encode(texts)
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [x.ids for x in plain]
