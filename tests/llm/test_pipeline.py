"""The corpus pipeline on small made-up documents with odd rows and columns named like those that stages add."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import make_docs

CLASHING = ("size", "score", "group", "target", "spans", "copies", "fingerprint", "accepted", "items")


def written(docs, scratch: str) -> str:
    folder = tempfile.mkdtemp(dir=scratch)
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("own"))
    docs.write.parquet(f"{folder}/documents.parquet")
    phrase = "the very phrase of a benchmark that no made up text repeats at all here"
    docs.sparkSession.createDataFrame([("b1", phrase)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_the_documents_columns(spark, scratch):
    tables = written(make_docs(spark), scratch)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, tables).checkpoint()
        assert docs.columns == columns, name
        assert docs.where(" OR ".join(f"{c} != 'own'" for c in CLASHING)).count() == 0, name
    assert docs.count() > 0


def test_run_returns_what_the_store_holds(spark, scratch):
    found = corpus_pipeline.run(spark, written(make_docs(spark), scratch))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.count() > 50 and found.where("n_tokens < 2").count() == 0


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, written(make_docs(spark).where("false"), scratch)).count() == 0
