"""Corpus operators against brute force, exact round trips and held-out texts, over small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sirenworks.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    language_id,
    language_model,
    mixing,
    sharding,
    simhash,
    token_store,
    toxicity,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, score string, size string"
WORDS = {
    "en": "the of and house river walking under green stone morning with from this".split(),
    "de": "der die und haus fluss gehend unter gruen stein morgen mit aus dieser".split(),
}


def make_docs(spark, n: int = 120):
    """Made-up texts in two invented vocabularies, with odd rows and extra columns of clashing names."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 80)))
        rows.append((i, text, lang, f"s{i % 3}", "x", "y"))
    long = " ".join(rng.choices(WORDS["en"], k=30_000))
    odd = [None, "", "   ", "...", "double  space \n\n and tab\t", "a", long, rows[0][1], "ÄÖ ß 漢字   x"]
    rows += [(n + i, text, None, None, None, None) for i, text in enumerate(odd)]
    rows += [rows[5], rows[5], (None, "no id", "en", "s0", "x", "y")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark).persist()


def empty(docs):
    return docs.where("false")


def test_token_store_round_trip(spark, docs, scratch):
    path = f"{scratch}/tokens"
    token_store.write_token_store(docs, path, TOKENIZER, block_bytes=2000)
    stored = token_store.read_token_store(spark, path).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)

    def ids(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]

    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in stored)
    assert got == sorted((str(r.doc_id), ids(r.text)) for r in docs.collect())
    at = 0
    for row in sorted(stored, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    some = token_store.read_token_store(spark, path, [3, 77]).collect()
    assert sorted(r.doc_id for r in some) == [3, 77]


def test_token_store_of_nothing(spark, docs, scratch):
    token_store.write_token_store(empty(docs), f"{scratch}/none", TOKENIZER)
    assert token_store.read_token_store(spark, f"{scratch}/none").count() == 0


def test_language_of_held_out_texts(docs):
    dictionaries = language_id.language_dictionaries(docs.where("doc_id % 4 != 1"))
    found = language_id.identify_language(docs, dictionaries).where("doc_id % 4 = 1 AND doc_id < 120").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    rest = {r.doc_id: r for r in language_id.identify_language(docs, dictionaries).where("doc_id >= 120").collect()}
    assert all(rest[120 + i].lang_pred == "und" and not rest[120 + i].accepted for i in range(4))
    nothing = language_id.identify_language(docs, language_id.language_dictionaries(empty(docs)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, docs):
    # An invented word stands in for an insult.
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit(" grobnik"))).otherwise(F.col("text")))
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(marked, labels.where("doc_id % 5 != 0"))
    found = toxicity.score(marked, model).where("doc_id < 120 AND doc_id % 5 = 0").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in found)
    assert toxicity.fit(marked, labels.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.5}


def test_smallest_capacity_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 12))]
        shards, ends = rng.randint(1, 5), np.cumsum(sizes).tolist()

        def fits(capacity, sizes=sizes, shards=shards):
            used, left = 1, capacity
            for size in sizes:
                if size > capacity:
                    return False
                used, left = (used, left - size) if size <= left else (used + 1, capacity - size)
            return used <= shards

        best = next(c for c in range(1, 1000) if fits(c))
        assert sharding.smallest_capacity(ends, shards) == best


def test_shards_keep_equal_texts_together(docs):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    shards = {}
    for row in rows:
        shards.setdefault(row.text, set()).add(row.shard)
        assert row["size"] == len((row.text or "").encode()) + 1
        assert row.text_crc32 == zlib.crc32((row.text or "").encode())
    assert all(len(s) == 1 for s in shards.values())
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty(docs), 4).count() == 0


def test_index_finds_and_locates_like_a_scan():
    rng = np.random.default_rng(5)
    for most in (2, 7, 300):
        sequence = rng.integers(0, most + 1, 3000)
        sequence[0] = 0
        index = decontamination.FMIndex(sequence, most)
        phrases = rng.integers(1, most + 1, (40, 3))
        low, high = index.search(phrases, np.full(40, 3))
        windows = np.lib.stride_tricks.sliding_window_view(sequence, 3)
        for phrase, a, b in zip(phrases, low, high, strict=True):
            assert np.sort(index.locate(np.arange(a, b))).tolist() == np.flatnonzero((windows == phrase).all(1)).tolist()


def test_benchmark_phrases_are_found(spark, docs):
    item = "quick zebra jumps over seven lazy dwarfs while singing loud songs"
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "...")], "item_id int, text string")
    texts = [f"before {item.upper()}, after", "a Short: ITEM b", "short", None, item.replace("seven", "eight")]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark(given, benchmark).collect()}
    assert [[tuple(s) for s in found[i].spans] for i in range(5)] == [[(1, 12)], [(1, 3)], [], [], []]
    assert [found[i]["items"] for i in range(3)] == [["1"], ["2"], []]
    clean = decontamination.find_benchmark(docs, benchmark.where("false"))
    assert clean.where(F.size("spans") > 0).count() == 0


def test_benchmark_too_large_to_hold_is_searched_for_in_parts(spark, docs, monkeypatch):
    items = [(r.doc_id, r.text) for r in docs.where("doc_id % 10 = 0 AND doc_id < 120").collect()]
    benchmark = spark.createDataFrame([*items, (500, "short item")], "item_id long, text string")

    def search():
        found = decontamination.find_benchmark(docs, benchmark).select("doc_id", "lang", "n_words", "spans", "items")
        return sorted(map(repr, found.collect()))

    whole = search()
    # Less than the longest items.
    monkeypatch.setattr(decontamination, "PART_BYTES", 300)
    assert search() == whole


def test_benchmark_items_without_an_id_are_found(spark):
    benchmark = spark.createDataFrame([(None, "green river stone")], "item_id int, text string")
    given = spark.createDataFrame([(1, "a green river stone")], "doc_id int, text string")
    row = decontamination.find_benchmark(given, benchmark).first()
    assert [tuple(s) for s in row.spans] == [(1, 4)]
    assert row["items"] == []


@pytest.mark.parametrize("crowded", [2000, 2])
def test_fingerprint_links_connect_what_brute_force_links(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(4)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    parent = {v: v for v in signed}

    def groups(pairs):
        parent.update({v: v for v in signed})

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return {v: root(v) for v in signed}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_one_of_each_group_of_copies_stays(docs):
    kept = simhash.drop_near_duplicates(docs).collect()
    ids = [r.doc_id for r in kept]
    assert 0 in ids and 127 not in ids
    assert ids.count(5) == 1
    # Texts without words are one group.
    assert [i for i in ids if i in (120, 121, 122)] == [120]
    assert simhash.drop_near_duplicates(empty(docs)).count() == 0


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-9
        assert abs(sum(r.taken for r in own) - target) <= 2 * max(r["size"] for r in own)
        assert all(0 <= r.copies <= 3 for r in own)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert mixing.mix_sources(empty(docs)).count() == 0


@pytest.mark.parametrize("group", [8192, 100])
def test_linked_vectors_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(embedding_dedup, "GROUP", group)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[:50] + rng.normal(size=(50, 16)) * 0.15
    dense = base[0] + rng.normal(size=(120, 16)) * 0.05
    vectors = np.concatenate([base, near, dense, base[:5]]).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r.vec_id: r.n_links for r in found.collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= embedding_dedup.SIMILARITY) & (label[:, None] == label[None])
    true = linked.sum(axis=1) - 1
    assert all(links[i] <= n for i, n in enumerate(true.tolist()))
    assert sum(links.values()) >= 0.98 * true.sum()
    assert all(links[i] == 0 for i in [*range(1000, 1006), 2000])


def test_balls_of_overlapping_leaves_stay_apart():
    # Three groups in a row: neighbours are close enough to link, the outer two are not.
    angles = np.radians(np.repeat([0, -12, 12], 40))
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    middle, left, right = np.arange(120).reshape(3, 40)
    parts = [np.concatenate([middle, left]), np.concatenate([middle, right])]
    names, ball = embedding_dedup.named_balls(np.arange(120), vectors, parts, embedding_dedup.SIMILARITY)
    assert set(names.tolist()) == set(range(120))
    assert not set(ball[np.isin(names, left)].tolist()) & set(ball[np.isin(names, right)].tolist())


def test_language_model_counts_and_gains(docs):
    rows = language_model.score_texts(docs, docs.where("doc_id % 7 != 2").select("text")).collect()
    assert len(rows) == docs.count()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.score <= 0 and r.n_known <= r.n_tokens for r in rows)
    untrained = language_model.score_texts(docs, empty(docs).select("text")).collect()
    assert {r.n_known for r in untrained} == {0}


def test_every_kind_of_feature_learns_from_a_batch(docs):
    texts = docs.where("doc_id = 1").select("text")
    known, _ = language_model.vocabulary(language_model.count_words(texts), 1)
    weights = language_model.train(texts, known)[:-1].reshape(language_model.KINDS, -1)
    assert all(kind.any() for kind in weights)


def test_page_text_without_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use "
        "cookies</div><article><h1>Title {0}</h1><p>One &amp; <b>two</b><p>Thr\n ee {0}</article>"
        "<div class=comments><p>First!</p></div><form>Name</form><footer>&copy; x</footer>"
    )
    rows = [(i, "http://a.example/" + str(i), page.format(i), "x") for i in range(12)]
    rows += [(50, None, None, "x"), (51, "bad", "", "x"), (52, "http://b.example/", "<p>only <!-- no --> text", "x")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string"))
    texts = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    assert all(texts[i][0] == f"Title {i} One & two Thr ee {i}" for i in range(12))
    assert texts[50] == texts[51] == ("", 0)
    assert texts[52] == ("only text", 9)


def test_page_text_without_the_template_of_unnamed_elements(spark):
    # Made-up pages: the notice is missing from one of them.
    page = (
        "<body><div><a href='/'>Home</a> <a href='/x'>All news</a></div>{1}<div><p>Story {0} of the day</p>"
        "<p>It goes on for {0} lines</p></div><div>Printed by the Example Press</div></body>"
    )
    notice = "<div>This site is for sale</div>"
    rows = [(i, f"http://a.example/{i}", page.format(i, notice if i else "")) for i in range(30)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Story {i} of the day It goes on for {i} lines" for i in range(30)
    }


@pytest.mark.parametrize("wrapper", ["<div class='has-sidebar'>{}</div>", "<form id=search action=/>{}</form>"])
@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
def test_page_text_inside_a_wrapper_named_like_a_menu(wrapper, body):
    story = "<p>A long story about the river and the house</p>"
    rest = "<div class=sidebar>Other stories</div><div class=comments><article>First!</article></div>"
    page = wrapper.format(body.format(story) + (rest if "article" in body else ""))
    assert html_text.main_text(page, [], *[frozenset()] * 3) == "A long story about the river and the house"
