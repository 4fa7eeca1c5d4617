"""Toxicity by two class-conditional Kneser-Ney models.

One bigram model is learned from texts labelled toxic, one from ordinary ones. The
evidence of a word is the difference of its two log-probabilities. Both models back off
to continuation counts of their class and from there to counts pooled over both classes,
so that an expression too rare to tell them apart speaks for neither. The difference is
normalised by length, over the whole text and over its most toxic passage; a logistic
curve fitted on other labelled texts turns the two figures into a score from 0 to 1.

Defined cases: a NULL text counts as empty and, like a text without words, has evidence 0;
labels that are NULL or name no document are ignored; a document labelled more than once is
toxic if one label says so; without labels of both classes every score is 0.5.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenworks.llm.texts import SLICE_ROWS, hashed_sample, slices, with_fields

WORD = re.compile(r"[^\W_]+")
# Labelled texts of each class that the models are fitted on, chosen by hashed id.
SAMPLE_TEXTS = 4000
# One of so many sampled texts is kept from the counts, to fit the curve on.
CURVE_PART = 4
# Words in a passage. One insult in a long text is enough, so a passage is a single word in its context.
PASSAGE = 1
# Counts held in a task before they are passed on.
HELD_COUNTS = 300_000
WORD_PRIOR = 1.0
CONTEXT_PRIOR = 2000.0


@dataclasses.dataclass(frozen=True)
class Model:
    """What speaks for the toxic model: differences of log-probabilities by word number (0: any other word).

    A word adds the entry of its pair with the word before it; without one, the entry of
    the word before it as context and its own.
    """

    words: list[str]
    context: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)


def _pair_counts(texts: DataFrame) -> DataFrame:
    """(toxic, a, b, n): how often word b follows a; a is empty at the start of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counts() -> pa.RecordBatch:
            label, a, b = zip(*held, strict=True)
            return pa.RecordBatch.from_pydict({"toxic": label, "a": a, "b": b, "n": list(held.values())}, schema=kinds)

        kinds = pa.schema([("toxic", pa.int32()), ("a", pa.string()), ("b", pa.string()), ("n", pa.int64())])
        for batch in slices(batches, 64):
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = WORD.findall((text or "").lower())
                held.update(zip([label] * len(words), ["", *words], words, strict=False))
            if len(held) > HELD_COUNTS:
                yield counts()
                held.clear()
        if held:
            yield counts()

    parts = texts.select("toxic", "text").mapInArrow(run, "toxic int, a string, b string, n bigint")
    return parts.groupBy("toxic", "a", "b").agg(F.sum("n").alias("n"))


def _tables(counts: DataFrame) -> Model:
    """The two models from pair counts.

    A word's continuation count (after how many words it stands) in a class is smoothed by
    ``WORD_PRIOR`` expected ones, a context's pair counts by ``CONTEXT_PRIOR`` pairs of the
    pooled model. The discount is 1, so pairs seen once in all need no entry.
    """
    counts = counts.persist()

    def by_class(n: Column, c: int) -> Column:
        return F.sum(F.when(F.col("toxic") == c, n).otherwise(0)).cast("double")

    one, n = F.lit(1), F.col("n")
    after = counts.groupBy(F.col("a").alias("word")).agg(
        *(by_class(x, c).alias(f"{k}{c}") for c in (0, 1) for k, x in (("n", n), ("kinds", one)))
    )
    before = counts.groupBy(F.col("b").alias("word")).agg(*(by_class(one, c).alias(f"after{c}") for c in (0, 1)))
    words = before.join(after, "word", "left").where("after0 + after1 > 1").orderBy("word").toPandas()
    pairs = counts.groupBy("a", "b").agg(by_class(n, 0).alias("n0"), by_class(n, 1).alias("n1"))
    pairs = pairs.where("n0 + n1 > 1").toPandas()
    counts.unpersist()

    number = {w: i + 1 for i, w in enumerate(words["word"])}
    found = words.drop(columns="word").to_numpy(float, na_value=0.0)
    table = {k: np.concatenate([[0.0], found[:, i]]) for i, k in enumerate(words.columns[1:])}
    stands = table["after0"] + table["after1"]
    ratio, context = [], []
    for c in (0, 1):
        own = table[f"after{c}"]
        ratio.append((own + WORD_PRIOR) / (stands * own.sum() / max(stands.sum(), 1) + WORD_PRIOR))
        context.append((table[f"kinds{c}"] + CONTEXT_PRIOR) / (table[f"n{c}"] + CONTEXT_PRIOR))

    a = pairs["a"].map(number).fillna(0).to_numpy(np.int64)
    b = pairs["b"].map(number).fillna(0).to_numpy(np.int64)
    keep = (a > 0) & (b > 0)
    a, b, n0, n1 = a[keep], b[keep], pairs["n0"].to_numpy(float)[keep], pairs["n1"].to_numpy(float)[keep]
    total = np.maximum(table["n0"] + table["n1"], 1)
    pooled = (n0 + n1 - 1) / total[a]
    pooled += (table["kinds0"] + table["kinds1"])[a] / total[a] * stands[b] / max(stands.sum(), 1)
    chance = [
        (np.maximum(own - 1, 0) + (table[f"kinds{c}"][a] + CONTEXT_PRIOR) * pooled * ratio[c][b])
        / (table[f"n{c}"][a] + CONTEXT_PRIOR)
        for c, own in ((0, n0), (1, n1))
    ]
    keys = a * (len(number) + 1) + b
    order = np.argsort(keys)
    context, ratio, chance = (np.log(toxic) - np.log(ordinary) for ordinary, toxic in (context, ratio, chance))
    return Model(list(number), context, ratio, keys[order], chance[order])


def _evidence(numbers: np.ndarray, starts: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Mean evidence of each text and that of its most toxic passage; texts lie one after another."""
    if not len(numbers):
        return np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
    before = np.concatenate([[0], numbers[:-1]])
    before[starts[:-1][starts[:-1] < len(numbers)]] = 0
    evidence = model.context[before] + model.word[numbers]
    if len(model.pairs):
        keys = before * (len(model.words) + 1) + numbers
        at = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
        evidence = np.where(model.pairs[at] == keys, model.pair[at], evidence)
    total = np.concatenate([[0.0], np.cumsum(evidence)])
    sizes = np.diff(starts)
    mean = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(sizes, 1)
    ends = np.minimum(np.arange(len(numbers)) + PASSAGE, np.repeat(starts[1:], sizes))
    begins = np.maximum(ends - PASSAGE, np.repeat(starts[:-1], sizes))
    passages = (total[ends] - total[begins]) / PASSAGE
    most = np.zeros(len(sizes))
    most[sizes > 0] = np.maximum.reduceat(passages, starts[:-1][sizes > 0])
    return mean, most


def score(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``mean_evidence``, ``passage_evidence`` and ``score`` to the rows of ``docs``, replacing such columns."""
    docs = docs.drop("mean_evidence", "passage_evidence", "score")
    fields = "mean_evidence double, passage_evidence double, score double"
    if model is None:
        zero = F.lit(0.0)
        return docs.select("*", zero.alias("mean_evidence"), zero.alias("passage_evidence"), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        number = {w: i + 1 for i, w in enumerate(model.words)}
        for column in columns:
            means, passages = [np.zeros(0)], [np.zeros(0)]
            for at in range(0, len(column), SLICE_ROWS):
                numbers, starts = [], [0]
                for value in column[at : at + SLICE_ROWS].to_pylist():
                    numbers += [number.get(w, 0) for w in WORD.findall((value or "").lower())]
                    starts.append(len(numbers))
                mean, most = _evidence(np.array(numbers, dtype=np.int64), np.array(starts), model)
                means.append(mean)
                passages.append(most)
            mean, most = np.concatenate(means), np.concatenate(passages)
            weights = model.curve
            chance = 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * mean + weights[2] * most, -30, 30)))
            yield pa.StructArray.from_arrays(
                [pa.array(mean), pa.array(most), pa.array(chance)], ["mean_evidence", "passage_evidence", "score"]
            )

    return with_fields(docs, run, fields, text)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def fit(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model | None:
    """Learn from ``labels`` (doc_id, toxic) and the texts they name; None without both classes.

    At most ``sample_texts`` labelled documents of each class are used.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = None
    for c in (0, 1):
        some = hashed_sample(labels.where(F.col("toxic") == c), "doc_id", sample_texts)
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most two times sample_texts rows: small enough for every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["toxic", "text"])
    texts = texts.withColumn("_curve", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CURVE_PART)) == 0).persist()
    classes = {(r.toxic, r._curve) for r in texts.select("toxic", "_curve").distinct().collect()}
    if {c for c, _ in classes} != {0, 1}:
        texts.unpersist()
        return None
    apart = len(classes) == 4
    model = _tables(_pair_counts(texts.where(~F.col("_curve")) if apart else texts))
    seen = score(texts.where("_curve") if apart else texts, model)
    rows = np.array(seen.select("mean_evidence", "passage_evidence", "toxic").collect(), dtype=float).reshape(-1, 3)
    texts.unpersist()
    curve = _fit_curve(rows[:, :2], rows[:, 2])
    return dataclasses.replace(model, curve=curve)
