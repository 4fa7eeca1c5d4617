"""From raw documents to training data: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns the documents for the next one; the
last returns what the token store holds. ``run`` writes every stage's result as Parquet
to the cluster's shared folder and reads it again, so a lost executor costs one stage at most.

Defined cases: documents with a NULL or empty text, or without letters, have no recognisable language and
go in the first stage; of repeated rows and other ties one document stays; a NULL source is a source of its
own; an empty table gives an empty result; other columns are kept, whatever they are called.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenworks.llm import decontamination, language_id, mixing, queries, simhash
from sirenworks.session import release_staged, stage, staged_so_far
from sirenworks.sources.tables import read_table


# The columns that stages read. The others are handed through in one column, so that none clashes with what a stage adds.
READ = ("doc_id", "text", "lang", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(step: Stage) -> Stage:
    """Return the columns of the documents from a stage that may add some of its own."""

    @functools.wraps(step)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        read = [c for c in READ if c in docs.columns]
        others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
        found = step(spark, docs.select(*read, F.struct(*others, F.lit(0).alias("_")).alias("_others")), tables_dir)
        return found.select(*[F.col(c) if c in READ else F.col(f"_others.`{c}`").alias(c) for c in docs.columns])

    return run


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and unclear ones go."""
    found = language_id.identify_language(docs, language_id.language_dictionaries(docs))
    return found.where("accepted")


@keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


@keeps_columns
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no phrase of the benchmark."""
    found = decontamination.find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("spans") == 0)


@keeps_columns
def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.repeated(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token ids in a token store: where each lies, its length and checksum."""
    return queries.encode_token_ids(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_by_weight),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, one after another; what they stored on the way is deleted."""
    docs, before = read_table(spark, tables_dir, "documents"), staged_so_far()
    for _, step in STAGES:
        docs = stage(step(spark, docs, tables_dir))
        release_staged(spark, before, keep_last=True)
    return docs
