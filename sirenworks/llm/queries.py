"""The corpus operators over stored tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.llm import decontamination, embedding_dedup, html_text, language_id, language_model, mixing, packing, sharding, simhash, token_store, toxicity
from sirenworks.llm.texts import crc32_fold
from sirenworks.session import checkpoint_dir, stage
from sirenworks.sources.tables import read_table


def _own_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/sirenworks/{name}/{uuid.uuid4().hex}"


def encode_token_ids(docs: DataFrame) -> DataFrame:
    """Write documents to a new token store and list what it holds: offset, length and checksum."""
    spark = docs.sparkSession
    path = _own_folder(spark, "token_store")
    token_store.write_token_store(docs, path, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, written to a store and read back."""
    return encode_token_ids(read_table(spark, tables_dir, "documents"))


def predict_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    held_out = crc32_fold("doc_id", 4) == 2
    dictionaries = language_id.language_dictionaries(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return predict_languages(read_table(spark, tables_dir, "documents"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How toxic every document is, learned from the labelled ones in four folds of five."""
    held_out = crc32_fold("doc_id", 5) == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    found = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_benchmark(docs.select("doc_id", "text"), benchmark)
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def run_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    return benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """How often a mix of all sources takes each document."""
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def run_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mix_documents(read_table(spark, tables_dir, "documents"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard and its place there; shards hold about the same number of bytes."""
    placed = sharding.assign_shards(docs.select("doc_id", "text"), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there."""
    return shard_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near-duplicates."""
    marked = stage(simhash.add_fingerprints(docs.select("doc_id", "text")).select("doc_id", "fingerprint"))
    found = simhash.group_fingerprints(marked)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def run_linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among the embeddings of each label."""
    return embedding_dedup.link_vectors(read_table(spark, tables_dir, "embeddings"))


def score_language(docs: DataFrame) -> DataFrame:
    """How likely every document is under a language model learned from six folds of seven."""
    held_out = crc32_fold("doc_id", 7) == 2
    found = language_model.score_texts(docs, docs.where(~held_out).select("text"))
    return found.select("doc_id", held_out.alias("held_out"), *(c for c in found.columns if c != "doc_id"))


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model of the corpus."""
    return score_language(read_table(spark, tables_dir, "documents"))


def list_pieces(docs: DataFrame) -> DataFrame:
    """Where every part of every document lies in sequences of 1024 tokens."""
    packed = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    pieces = packed.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    first, size = (F.col("p.offset") * packing.ID_BYTES + 1).cast("int"), (F.col("p.length") * packing.ID_BYTES).cast("int")
    return pieces.select(
        "p.doc_id", "p.start", "p.length", F.crc32(F.col("ids").substr(first, size)).alias("ids_crc32"),
        "p.doc_tokens", "sequence_id", "p.offset",
    )


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of equal length."""
    return list_pieces(read_table(spark, tables_dir, "documents"))
