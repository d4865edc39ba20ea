"""Log-probabilities of texts by a hashed maximum-entropy language model.

A word's probability has three factors. Words are grouped into classes by how they end, and each
class into buckets by a hash of the word. One softmax gives the class from the words before, a
second one the bucket within the class. Both sum weights of hashed features: the word before
(bigram), and the one before that whatever stands between (skip). Within its bucket, a word has its
share of the training words. Weights are trained by gradient steps in all tasks at once and
averaged after every round.

Counts of all training words are kept as a table. Only the most frequent ones, of a fixed number,
are known to every task; the other words of a text are looked up by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed, stored

CLASSES = BUCKETS = 16
#: Rows of weights for the class and for the bucket within its class.
CLASS_ROWS, BUCKET_ROWS = 4096, 32_768
#: The most words whose counts every task knows.
FREQUENT_WORDS = 100_000
#: Each training document counts in one of so many rounds.
ROUNDS = 4
LEARNING_RATE, STEP_TOKENS = 0.1, 8192
#: Bytes of a text and words of a counter that a task holds at a time.
PART_BYTES, COUNTED_WORDS = 1 << 20, 200_000
END = b""
WEIGHTS = [f"w{k}" for k in range(CLASSES)]


class Frequent(NamedTuple):
    """The most frequent training words: their numbers, codes and log10(count + 0.5)."""

    number: dict[bytes, int]
    codes: np.ndarray
    logs: np.ndarray


class Model(NamedTuple):
    frequent: Frequent
    class_logs: np.ndarray  # share of each class in the training words
    bucket_logs: np.ndarray  # share of each bucket in its class
    sizes: np.ndarray  # log10 of each bucket's smoothed number of training words
    weights: np.ndarray  # rows for classes, then rows for buckets
    squares: np.ndarray  # mean of squared gradients so far, summed over steps


def code(word: bytes) -> int:
    """A hash of the word; its last eight bits are class and bucket. The end has a code of its own."""
    h = zlib.crc32(word)
    return (h >> 8) << 8 | zlib.crc32(word[-2:]) % CLASSES * BUCKETS | h % BUCKETS


def parts(text: str | None) -> Iterator[list[bytes]]:
    """The text's words with A-Z in lower case, then its end, in lists of bounded size."""
    content, at = (text or "").encode(), 0
    while len(content) - at > PART_BYTES:
        # Cut after a blank; a longer word stays whole.
        stop = at + PART_BYTES
        while stop < len(content) and not content[stop:stop + 1].isspace():
            stop += 1
        yield content[at:stop].lower().split()
        at = stop
    yield [*content[at:].lower().split(), END]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([code(w) & 255 for w in words], pa.int32()),
                                           pa.array(list(counts.values()), pa.int64())], names=["word", "leaf", "n"])

    for batch in batches:
        for text in batch.column("text"):
            for words in parts(text.as_py()):
                counts.update(words)
                if len(counts) > COUNTED_WORDS:
                    yield flushed()
                    counts.clear()
    if counts:
        yield flushed()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, its class and bucket (``leaf``) and its number ``n`` in ``docs``; ends are a word."""
    counted = docs.select("text").mapInArrow(_count_batches, "word binary, leaf int, n bigint")
    return counted.groupBy("word", "leaf").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> Frequent:
    """All words above a count that ``most`` words exceed at most."""
    level = F.floor(F.log2("n") * 8)
    above, at_least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        above += row["count"]
        if above > most:
            break
        at_least = row["level"]
    chosen = sorted(counts.where(level >= at_least).select("word", "n").collect()) if at_least is not None else []
    words = [bytes(row["word"]) for row in chosen]
    return Frequent({w: k for k, w in enumerate(words)}, np.array([code(w) for w in words], "i8"),
                    np.log10(np.array([row["n"] for row in chosen]) + 0.5))


def untrained(counts: DataFrame) -> Model:
    """The model before its first step: classes and buckets at their shares, whatever came before."""
    words, types = np.zeros(CLASSES * BUCKETS), np.zeros(CLASSES * BUCKETS)
    for row in counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).collect():
        words[row["leaf"]], types[row["leaf"]] = row["n"], row["types"]
    sizes = words + 0.5 * (types + 1)
    by_class = sizes.reshape(CLASSES, BUCKETS)
    rows = CLASS_ROWS + BUCKET_ROWS
    return Model(frequent_words(counts), np.log(by_class.sum(1) / sizes.sum()), np.log(by_class / by_class.sum(1, keepdims=True)),
                 np.log10(sizes), np.zeros((rows, CLASSES), "f4"), np.full(rows, 0.01, "f4"))


class Tokens(NamedTuple):
    """Class, bucket and feature hashes of tokens."""

    classes: np.ndarray
    buckets: np.ndarray
    features: np.ndarray

    def class_rows(self) -> np.ndarray:
        return self.features % CLASS_ROWS

    def bucket_rows(self) -> np.ndarray:
        return CLASS_ROWS + (self.features // CLASSES * CLASSES + self.classes[:, None]) % BUCKET_ROWS


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x * 2_654_435_761 & 0xFFFFFFFF) >> 9


def tokens(codes: np.ndarray) -> Tokens:
    """The tokens after the first two of ``codes``, with those before them as context."""
    words = codes >> 8
    last, before = words[1:-1], words[:-2]
    leaf = codes[2:] & 255
    return Tokens(leaf // BUCKETS, leaf % BUCKETS, np.stack([_mixed(last + 1), _mixed(before + (1 << 25))], 1))


def _chances(offset: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = offset + weights[rows[:, 0]]
    for k in range(1, rows.shape[1]):
        scores += weights[rows[:, k]]
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    scores /= (scores @ np.ones(scores.shape[1], "f4"))[:, None]
    return scores


def chances(model: Model, seen: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every class for each token, and of every bucket within the token's class."""
    return (_chances(model.class_logs.astype("f4"), model.weights, seen.class_rows()),
            _chances(model.bucket_logs.astype("f4")[seen.classes], model.weights, seen.bucket_rows()))


def step(model: Model, seen: Tokens, touched: np.ndarray) -> None:
    """One gradient step on the likelihood of ``seen``; ``touched`` counts the uses of each row."""
    for chance, rows, truth in zip(chances(model, seen), (seen.class_rows(), seen.bucket_rows()), (seen.classes, seen.buckets), strict=True):
        chance[np.arange(len(truth)), truth] -= 1
        flat = rows.ravel().astype("u2")
        order = np.argsort(flat, kind="stable")
        ordered = flat[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        slopes = np.add.reduceat(chance[order // rows.shape[1]], starts, axis=0)
        used = ordered[starts]
        model.squares[used] += (slopes * slopes).mean(1)
        model.weights[used] -= LEARNING_RATE * slopes / np.sqrt(model.squares[used])[:, None]
        touched[used] += np.diff(np.r_[starts, len(ordered)])


class Reader:
    """Turns texts into batches of codes; each run of tokens follows the two codes before it."""

    def __init__(self, frequent: Frequent) -> None:
        self.frequent = frequent

    def codes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the words, and their numbers among the frequent ones (-1: not there)."""
        number = np.fromiter(map(self.frequent.number.get, words, [-1] * len(words)), "i8", len(words))
        codes = self.frequent.codes[number] if len(self.frequent.codes) else np.zeros(len(words), "i8")
        rare = np.flatnonzero(number < 0)
        codes[rare] = [code(words[k]) for k in rare]
        return codes, number

    def runs(self, text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
        context = np.zeros(2, "i8")
        for words in parts(text):
            codes, number = self.codes(words)
            context = np.r_[context[-2:], codes]
            yield context, number, words


def gathered[T](runs: Iterable[T], size: Callable[[T], int]) -> Iterator[list[T]]:
    """Lists of runs that together have at least ``STEP_TOKENS``, save the last."""
    together, total = [], 0
    for run in runs:
        together.append(run)
        total += size(run)
        if total >= STEP_TOKENS:
            yield together
            together, total = [], 0
    if together:
        yield together


def joined_tokens(runs: Iterable[np.ndarray]) -> Tokens:
    return Tokens(*map(np.concatenate, zip(*map(tokens, runs), strict=True)))


def _trained_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    start, reader, touched = model, Reader(model.frequent), np.zeros(len(model.weights))
    model = model._replace(weights=model.weights.copy(), squares=model.squares.copy())
    runs = (codes for batch in batches for text in batch.column("text") for codes, _, _ in reader.runs(text.as_py()))
    for together in gathered(runs, len):
        seen = joined_tokens(together)
        for at in range(0, len(seen.classes), STEP_TOKENS):
            step(model, Tokens(*(x[at:at + STEP_TOKENS] for x in seen)), touched)
    rows = np.flatnonzero(touched)
    if len(rows):
        uses = touched[rows]
        change = ((model.weights - start.weights)[rows] * uses[:, None]).astype("f4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.astype("i4")), pa.array(uses), pa.array((model.squares - start.squares)[rows] * uses),
             *(pa.array(np.ascontiguousarray(column)) for column in change.T)], names=["row", "uses", "squares", *WEIGHTS])


def train(docs: DataFrame, model: Model, rounds: int = ROUNDS) -> Model:
    """Trains on every row of ``docs`` once, in ``rounds`` parts. In each, all tasks start from the same
    weights; their changes are averaged, each row by how often a task used it."""
    spark = docs.sparkSession
    schema = ", ".join(["row int, uses double, squares double", *(f"{w} float" for w in WEIGHTS)])
    for k in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).select("text")
        # Each task sends a table of weights, so a task should read far more than that.
        tasks = max(spark.sparkContext.defaultParallelism, part.rdd.getNumPartitions() // 32)
        changes = part.coalesce(tasks).mapInArrow(partial(_trained_batches, model=model), schema)
        rows = changes.groupBy("row").agg(F.sum("uses").alias("uses"), *[F.sum(c).alias(c) for c in ("squares", *WEIGHTS)]).collect()
        if rows:
            table = np.array(rows, "f8")
            at, mean = table[:, 0].astype(int), table[:, 2:] / table[:, 1:2]
            weights, squares = model.weights.copy(), model.squares.copy()
            squares[at] += mean[:, 0]
            weights[at] += mean[:, 1:]
            model = model._replace(weights=weights, squares=squares)
    return model


def _token_logs(model: Model, seen: Tokens) -> np.ndarray:
    """log10 of each token's probability, without its number among the training words."""
    of_class, of_bucket = chances(model, seen)
    every = np.arange(len(seen.classes))
    return (np.log10(of_class[every, seen.classes], dtype="f8") + np.log10(of_bucket[every, seen.buckets], dtype="f8")
            - model.sizes[seen.classes * BUCKETS + seen.buckets])


def _score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    reader, key = Reader(model.frequent), TaskContext.get().partitionId() << 40
    frequent_logs = np.r_[model.frequent.logs, 0.0]  # the last one is for rare words, whose number is -1
    for batch in batches:
        size = batch.num_rows
        n, known, logs, context = np.zeros(size, "i8"), np.zeros(size, "i8"), np.zeros(size), np.zeros(size)
        rare: list[Counter[bytes]] = [Counter() for _ in range(size)]

        def runs() -> Iterator[tuple[int, np.ndarray]]:
            for row, text in enumerate(batch.column("text")):
                for codes, number, words in reader.runs(text.as_py()):
                    rare[row].update(words[k] for k in np.flatnonzero(number < 0))
                    n[row] += len(words)
                    known[row] += (number >= 0).sum()
                    logs[row] += frequent_logs[number].sum()
                    yield row, codes

        for together in gathered(runs(), lambda run: len(run[1])):
            seen = joined_tokens(codes for _, codes in together)
            rows = np.repeat([row for row, _ in together], [len(codes) - 2 for _, codes in together])
            for at in range(0, len(rows), STEP_TOKENS):
                some = slice(at, at + STEP_TOKENS)
                context += np.bincount(rows[some], _token_logs(model, Tokens(*(x[some] for x in seen))), size)
        pairs = pa.StructArray.from_arrays([pa.array([w for words in rare for w in words], pa.binary()),
                                            pa.array([t for words in rare for t in words.values()], pa.int64())], ["word", "times"])
        ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(np.arange(key, key + size)), pa.array(n), pa.array(known), pa.array(logs), pa.array(context),
             pa.ListArray.from_arrays(ends, pairs)],
            names=["doc", "key", "n_tokens", "known", "logs", "context", "rare"])
        key += size


def scored(docs: DataFrame, learned: Column, *keep: str) -> DataFrame:
    """Log10-probabilities of each row's whole ``text``, by a model of the rows where ``learned`` holds.

    Returns the ``keep`` columns and ``n_tokens`` (words and the end), ``n_known`` (those that training
    texts have), ``train_tokens``, ``base_score`` (words at their share, whatever came before) and
    ``score``. Null and empty texts are an end alone; repeated rows are scored like any others; without
    training texts all words are equally unknown; an empty table gives no rows.
    """
    lessons = docs.where(learned)
    counts = stored(word_counts(lessons), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("types")).first()
    model = train(lessons, untrained(counts))
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), "text")
    schema = rows.select("doc").schema.simpleString()[len("struct<doc:"):-1]
    judged = stored(rows.mapInArrow(partial(_score_batches, model=model), (
        f"doc {schema}, key bigint, n_tokens bigint, known bigint, logs double, context double, "
        "rare array<struct<word: binary, times: bigint>>")), "word-scores")
    rare = judged.select("key", F.inline("rare")).join(counts.select("word", "n"), "word", "left").groupBy("key").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    everything = float(np.log10(total["n"] + 0.5 * (total["types"] + 1)))
    return judged.drop("rare").join(rare, "key", "left").select(
        "doc.*", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total["n"]).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * everything).alias("base_score"), (logs + F.col("context")).alias("score"))


def held_out() -> Column:
    """Documents from which nothing is learned: a fixed fifth by id. Those without id are learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document's text is, word by word."""
    docs = landed(spark, tables_dir, "documents")
    return scored(docs, ~held_out(), "doc_id").withColumn("held_out", held_out())
