"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

A token's probability is that of its class given the words before it, times that of the
token within its class. The most frequent words and the end of a text have classes of
their own, all other words share classes by their ending. The class is predicted by a
softmax over summed weights of features: the last word (n-gram), the pair of the last two
(hashed), and the words two and three places back (skips). Within a class, counts over
the whole training text decide, each raised by one, with one more place for unseen words.

Training covers all training text once, in rounds. In a round every task starts from the
common weights, makes gradient updates over its part in small batches, and the tasks'
weights are averaged by the number of tokens behind them. Scoring works on batches of
texts in numpy, with sparse lookups of feature rows.

Counts of words beyond a bounded list of frequent ones never sit in one place: they are
joined to the texts by word.

Defined cases: a NULL text is empty and holds only the end token; bytes are compared with
A-Z in lower case; repeated rows are scored, and counted, each; without training text all
tokens are unseen and classes equally likely; other columns are ignored.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenworks.llm.texts import slices
from sirenworks.session import stage

# Frequent words that every task knows, and those of them that are features of their own.
FREQUENT, OWN_FEATURES = 150_000, 4000
# Classes: the end, single frequent words, and word endings.
SINGLE, ENDINGS = 15, 48
CLASSES = 1 + SINGLE + ENDINGS
# Rows of weights for each of the four kinds of features.
ROWS = 4096
KINDS = 4
ROUNDS = 2
BATCH = 2048
# Summed weights stay within what a 32-bit exponential can hold.
MOST_LOGIT = 60
RATE = 0.15
HELD_WORDS = 500_000
# Parts in which weights travel to be averaged.
PARTS = 64


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, as UTF-8 bytes with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


class Numbers(dict):
    """Token numbers of frequent words; other words get one of the numbers for endings after them."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + zlib.crc32(word[-3:]) % ENDINGS


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """Arrays by token number: frequent words, then endings, then the end and the start of a text."""

    words: list[bytes]
    token_class: np.ndarray
    feature: np.ndarray
    # Log10 of count + 1 (0 for endings: their words are joined), and of the total of the class.
    count: np.ndarray
    class_total: np.ndarray
    train_tokens: int
    distinct: int

    @property
    def end(self) -> int:
        return len(self.words) + ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, words as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                held.update(tokens_of(text))
            if len(held) > HELD_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    return texts.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int) -> tuple[Vocabulary, int]:
    """The bounded tables of a model from word counts, and the count from which a word is frequent."""
    by_count = {r.n: r["count"] for r in counts.groupBy("n").count().collect()}
    distinct, total = sum(by_count.values()), sum(n * k for n, k in by_count.items())
    least, held = max(by_count, default=0) + 1, 0
    for n in sorted(by_count, reverse=True):
        held += by_count[n]
        if held > FREQUENT:
            break
        least = n
    rows = sorted((-r.n, bytes(r.word)) for r in counts.where(F.col("n") >= least).collect())
    words, n = [w for _, w in rows], np.array([-n for n, _ in rows] + [0] * ENDINGS + [texts, 0], dtype=float)

    ending = np.array([zlib.crc32(w[-3:]) % ENDINGS for w in words] + list(range(ENDINGS)), dtype=np.int64)
    token_class = np.concatenate([1 + SINGLE + ending, [0, 0]])
    token_class[: min(SINGLE, len(words))] = 1 + np.arange(min(SINGLE, len(words)))
    feature = np.concatenate([OWN_FEATURES + ending, [OWN_FEATURES + ENDINGS, OWN_FEATURES + ENDINGS + 1]])
    own = min(OWN_FEATURES, len(words))
    feature[:own] = np.arange(own)

    # Tokens of a class and its distinct ones, and one place for the unseen ones.
    sizes = np.bincount(token_class[:-1], n[:-1], CLASSES) + 1
    sizes += np.bincount(token_class[: len(words)], minlength=CLASSES)
    sizes[0] += texts > 0
    ending_of = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    rest = counts.where(F.col("n") < least).groupBy(ending_of.alias("ending"))
    for r in rest.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k")).collect():
        sizes[1 + SINGLE + r.ending] += r.n + r.k
    made = Vocabulary(words, token_class, feature, np.log10(n + 1), np.log10(sizes), total + texts, distinct + (texts > 0))
    return made, least


def _sequence(texts: list[list[bytes]], numbers: Numbers, end: int) -> np.ndarray:
    """Token numbers of texts one after another, each behind three starts and closed by an end."""
    found: list[int] = []
    for words in texts:
        found += (end + 1, end + 1, end + 1)
        found += map(numbers.__getitem__, words)
        found.append(end)
    return np.array(found, dtype=np.int64)


def _features(sequence: np.ndarray, at: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """The weight rows for the tokens at the given places."""
    back = feature[sequence]
    one, two, three = back[at - 1], back[at - 2], back[at - 3]
    pair = (one * 40503 + two * 9973) % ROWS
    return np.stack([one, ROWS + two, 2 * ROWS + three, 3 * ROWS + pair])


def _exponentials(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights of all classes and their exponentials; the last row of weights is always on."""
    sums = np.take(weights, rows[0], axis=0)
    for kind in rows[1:]:
        sums += np.take(weights, kind, axis=0)
    sums += weights[-1]
    np.clip(sums, -MOST_LOGIT, MOST_LOGIT, out=sums)
    return sums, np.exp(sums)


def _log_chance(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of each given class's probability."""
    sums, raised = _exponentials(weights, rows)
    return sums[np.arange(len(classes)), classes] - np.log(raised.sum(axis=1))


def _update(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step over a batch for all its features; the rate of each row of weights falls with its use."""
    slope = _exponentials(weights, rows)[1]
    slope /= slope.sum(axis=1, keepdims=True)
    slope[np.arange(len(classes)), classes] -= 1
    steps = [(np.array([len(weights) - 1]), slope.sum(axis=0, keepdims=True))]
    for kind in rows:
        order = np.argsort(kind, kind="stable")
        in_order = kind[order]
        starts = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
        steps.append((in_order[starts], np.add.reduceat(np.take(slope, order, axis=0), starts, axis=0)))
    for row, step in steps:
        squares[row] += np.einsum("ij,ij->i", step, step) / CLASSES
        weights[row] -= step * (RATE / np.sqrt(squares[row]))[:, None]


def train(texts: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Class weights after one pass over ``texts`` (text), split by hash into rounds."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(known)
    weights = np.zeros((KINDS * ROWS + 1, CLASSES), dtype=np.float32)
    length = -(-weights.size // PARTS)

    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, own, seen = shared.value, start.value.copy(), 0
            numbers = Numbers(zip(known.words, range(len(known.words)), strict=True))
            squares = np.full(len(own), 1.0, dtype=np.float32)
            for batch in slices(batches, 128):
                sequence = _sequence([tokens_of(t) for t in batch.column(0).to_pylist()], numbers, known.end)
                at = np.flatnonzero(sequence != known.end + 1)
                rows, classes = _features(sequence, at, known.feature), known.token_class[sequence[at]]
                seen += len(at)
                for i in range(0, len(at), BATCH):
                    _update(own, squares, rows[:, i : i + BATCH], classes[i : i + BATCH])
            if seen:
                flat = np.pad(own.ravel(), (0, length * PARTS - own.size)).reshape(PARTS, length)
                yield pa.RecordBatch.from_pydict(
                    {"part": list(range(PARTS)), "seen": [seen] * PARTS, "weights": [x.tobytes() for x in flat]}
                )

        def average(table: pa.Table) -> pa.Table:
            total, seen = np.zeros(length), 0
            for n, raw in zip(table["seen"].to_pylist(), table["weights"], strict=True):
                total += n * np.frombuffer(raw.as_py(), dtype=np.float32)
                seen += n
            mean = (total / seen).astype(np.float32).tobytes()
            return pa.table({"part": table["part"][:1], "weights": [mean]})

        share = texts.where(F.pmod(F.xxhash64("text", F.lit("round")), F.lit(rounds)) == turn).select("text")
        own = share.mapInArrow(run, "part bigint, seen bigint, weights binary").groupBy("part")
        parts = sorted(own.applyInArrow(average, "part bigint, weights binary").collect())
        if parts:
            flat = np.concatenate([np.frombuffer(bytes(p.weights), dtype=np.float32) for p in parts])
            weights = flat[: weights.size].reshape(weights.shape)
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each of ``docs`` (doc_id, text).

    The model learns from ``training`` (text). ``base_score`` is the log10 probability under
    word counts alone, ``score`` that of the model.
    """
    counts = stage(count_words(training))
    known, least = vocabulary(counts, training.count())
    weights = train(training, known)
    context = docs.sparkSession.sparkContext
    shared, model = context.broadcast(known), context.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value, model.value
        numbers = Numbers(zip(known.words, range(len(known.words)), strict=True))
        for batch in slices(batches, 128):
            texts = [tokens_of(t) for t in batch.column(1).to_pylist()]
            sequence = _sequence(texts, numbers, known.end)
            at = np.flatnonzero(sequence != known.end + 1)
            tokens = sequence[at]
            classes = known.token_class[tokens]
            chance = np.empty(len(at))
            for i in range(0, len(at), BATCH):
                rows = _features(sequence, at[i : i + BATCH], known.feature)
                chance[i : i + BATCH] = _log_chance(weights, rows, classes[i : i + BATCH])
            sizes = np.array([len(t) + 1 for t in texts])
            starts = np.cumsum(sizes) - sizes
            others = (tokens >= len(known.words)) & (tokens < known.end)
            cuts = np.searchsorted(np.flatnonzero(others), [*starts, len(tokens)])
            within = (np.flatnonzero(others) - np.repeat(starts, np.diff(cuts))).tolist()
            rare = [
                Counter([text[i] for i in within[a:b]]) for text, a, b in zip(texts, cuts, cuts[1:], strict=False)
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_tokens": sizes,
                    "n_known": np.add.reduceat((known.count[tokens] > 0).astype(np.int64), starts),
                    "counted": np.add.reduceat(known.count[tokens], starts),
                    "given": np.add.reduceat(chance / np.log(10) - known.class_total[classes], starts),
                    "rare": pa.array([list(r) for r in rare], pa.list_(pa.binary())),
                    "times": pa.array([list(r.values()) for r in rare], pa.list_(pa.int64())),
                }
            )

    fields = (
        "doc_id bigint, n_tokens bigint, n_known bigint, counted double, given double, "
        "rare array<binary>, times array<bigint>"
    )
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows are numbered before they are staged, so each keeps its number.
    scored = stage(docs.mapInArrow(run, fields).withColumn("row", F.monotonically_increasing_id()))
    words = scored.select("row", F.inline(F.arrays_zip("rare", "times"))).withColumnRenamed("rare", "word")
    found = words.join(counts.where(F.col("n") < least), "word").groupBy("row").agg(
        F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_counted")
    )
    counted = F.col("counted") + F.coalesce("_counted", F.lit(0.0))
    places = float(np.log10(known.train_tokens + known.distinct + 1))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(known.train_tokens).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * places).alias("base_score"),
        (counted + F.col("given")).alias("score"),
    )
