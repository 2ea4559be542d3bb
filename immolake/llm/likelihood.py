"""Scoring documents by masked pseudo-likelihood.

A small network predicts the class of each word from the words on both of its
sides; within its class a word is as likely as its count in the corpus says.  The
most frequent words are classes of their own, the others are classed by their last
letter.  Every task trains the network on all words of the documents it reads,
each hidden in turn, and the networks are averaged by the number of words they
saw.  A document's score is the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.words import words_of
from immolake.session import materialize, run_folder

# Words that are a class of their own, and classes of the others by their last letter.
OWN_CLASS = 127
ENDINGS = 32
# Words whose counts every task holds; the counts of rarer ones are joined.
LISTED = 100_000
# Words looked at on each side, and units of the hidden layer.
SIDE = 2
HIDDEN = 24
WORDS_PER_STEP = 512
STEP_SIZE = 0.1
# Different words a task counts before it hands them on, and words scored at once.
COUNTED_AT_ONCE = 200_000
SCORED_AT_ONCE = 4096

OFFSETS = [*range(-SIDE, 0), *range(1, SIDE + 1)]


class WindowNetwork:
    """``inputs`` has a row per side position and class (the last: beyond the text), ``outputs`` one per class."""

    def __init__(self, shares: np.ndarray):
        rng = np.random.default_rng(0)
        classes = len(shares)
        self.inputs = rng.normal(0, 0.1, (len(OFFSETS) * (classes + 1), HIDDEN)).astype(np.float32)
        self.outputs = np.zeros((classes, HIDDEN), np.float32)
        self.bias = np.log(shares).astype(np.float32)
        self.classes = classes

    def hidden(self, padded: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values for the words at ``at`` of a text padded by ``SIDE``, and the input rows they come from."""
        rows = np.stack([padded[at + SIDE + o] + i * (self.classes + 1) for i, o in enumerate(OFFSETS)])
        total = self.inputs[rows[0]]
        for r in rows[1:]:
            total += self.inputs[r]
        return np.tanh(total), rows

    def log_probabilities(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the class of each word at ``at`` given its neighbours."""
        scores = self.hidden(padded, at)[0] @ self.outputs.T + self.bias
        scores -= scores.max(1, keepdims=True)
        own = scores[np.arange(len(at)), padded[at + SIDE]]
        return own - np.log(np.exp(scores, out=scores).sum(1))

    def train(self, padded: np.ndarray, at: np.ndarray, memory: dict[str, np.ndarray]) -> None:
        """One step of gradient descent, each weight slowed by the gradients it had."""
        hidden, rows = self.hidden(padded, at)
        scores = hidden @ self.outputs.T + self.bias
        wrong = np.exp(scores - scores.max(1, keepdims=True))
        wrong /= wrong.sum(1, keepdims=True)
        wrong[np.arange(len(at)), padded[at + SIDE]] -= 1
        wrong /= len(at)
        back = (wrong @ self.outputs) * (1 - hidden ** 2)
        cells = (rows[:, :, None] * HIDDEN + np.arange(HIDDEN)).ravel()
        inputs = np.bincount(cells, np.tile(back.ravel(), len(rows)), self.inputs.size).astype(np.float32).reshape(-1, HIDDEN)
        for name, slope in (("outputs", wrong.T @ hidden), ("bias", wrong.sum(0)), ("inputs", inputs)):
            memory[name] = memory.get(name, 1e-6) + slope ** 2
            setattr(self, name, getattr(self, name) - STEP_SIZE * slope / np.sqrt(memory[name]))

    def rows(self) -> np.ndarray:
        """All weights as rows of ``HIDDEN`` values."""
        spare = np.zeros(-len(self.bias) % HIDDEN, np.float32)
        return np.vstack([self.inputs, self.outputs, np.concatenate([self.bias, spare]).reshape(-1, HIDDEN)])

    def load(self, rows: np.ndarray) -> None:
        a, b = len(self.inputs), len(self.inputs) + len(self.outputs)
        self.inputs, self.outputs, self.bias = rows[:a], rows[a:b], rows[b:].ravel()[: self.classes]


class Vocabulary(dict):
    """Numbers of the listed words, from ``ENDINGS`` on; any other word has the number of its ending.

    By number: ``classes``, and ``shares``, the log of a word's share of its class
    (for words that aren't listed: without their count).
    """

    def __init__(self, listed: list[tuple[bytes, int]], endings: np.ndarray):
        """``listed`` has words and counts, the most frequent first, ``endings`` the count of all words by ending."""
        super().__init__((word, i) for i, (word, _) in enumerate(listed, ENDINGS))
        own = min(OWN_CLASS, len(listed))
        ending = np.array([self.__missing__(word) for word, _ in listed], np.int32)
        counts = np.array([n for _, n in listed], float)
        others = endings - np.bincount(ending[:own], counts[:own], ENDINGS)
        self.totals = np.maximum(1, np.concatenate([others, counts[:own]]))
        self.classes = np.concatenate([np.arange(ENDINGS + own), ending[own:]]).astype(np.int32)
        self.shares = np.log(np.concatenate([np.ones(ENDINGS), counts])) - np.log(self.totals[self.classes])

    def __missing__(self, word: bytes) -> int:
        return word[-1] % ENDINGS

    def __reduce__(self):
        return _restored, (dict(self), self.__dict__)


def _restored(numbers: dict[bytes, int], fields: dict) -> Vocabulary:
    vocabulary = Vocabulary.__new__(Vocabulary)
    vocabulary.update(numbers)
    vocabulary.__dict__.update(fields)
    return vocabulary


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all of ``text`` (binary, lower-cased)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py() or b""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield handed_on()
                    counts.clear()
        yield handed_on()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of ``(word, n)``, with as many of the most frequent words listed as ``LISTED`` allows."""
    least, listed = 1, 0
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        listed += words
        if listed > LISTED:
            least = n + 1
            break
    rows = [(bytes(r["word"]), r["n"]) for r in counts.filter(F.col("n") >= least).select("word", "n").collect()]
    endings = np.zeros(ENDINGS)
    for last, n in counts.groupBy(F.expr("substring(word, -1, 1)")).agg(F.sum("n")).collect():
        endings[last[-1] % ENDINGS] += n
    return Vocabulary(sorted(rows, key=lambda r: (-r[1], r[0])), endings)


def joined_texts(batch: pa.RecordBatch, vocabulary: Vocabulary) -> tuple:
    """The word numbers of the batch's texts, their classes as one padded text, the places of the words in it,
    the number of words of each text, and its words that aren't listed."""
    numbers, unlisted = [np.zeros(0, np.int32)], []
    for text in batch["text"]:
        words = words_of(text.as_py() or b"")
        numbers.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
        unlisted.append([words[i] for i in np.flatnonzero(numbers[-1] < ENDINGS).tolist()])
    sizes = np.array([len(n) for n in numbers[1:]], np.int64)
    numbers = np.concatenate(numbers)
    # Places are relative to the first padding, as those of a single text are.
    at = np.arange(len(numbers)) + np.repeat(2 * SIDE * np.arange(len(sizes)), sizes)
    padded = np.full(len(numbers) + 2 * SIDE * len(sizes), len(vocabulary.totals), np.int32)
    padded[at + SIDE] = vocabulary.classes[numbers]
    return numbers, padded, at, sizes, unlisted


def train_network(texts: DataFrame, vocabulary: Broadcast, shares: np.ndarray) -> WindowNetwork:
    """The average of the networks that the tasks train on their documents."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, memory, seen = WindowNetwork(shares), {}, 0
        for batch in batches:
            _, padded, at, _, _ = joined_texts(batch, vocabulary.value)
            hidden = np.random.default_rng(seen).permutation(at)
            for i in range(0, len(hidden), WORDS_PER_STEP):
                network.train(padded, hidden[i: i + WORDS_PER_STEP], memory)
            seen += len(at)
        if seen:
            rows = network.rows()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(list(rows), pa.list_(pa.float32())),
                 pa.array(np.full(len(rows), seen))], ["slot", "weights", "seen"])

    trained = texts.mapInArrow(train, "slot int, weights array<float>, seen long")
    mean = [(F.sum(F.col("weights")[i] * F.col("seen")) / F.sum("seen")).alias(f"w{i}") for i in range(HIDDEN)]
    rows = trained.groupBy("slot").agg(*mean).orderBy("slot").drop("slot").collect()
    network = WindowNetwork(shares)
    if rows:
        network.load(np.array(rows, np.float32))
    return network


def score_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_probability, mean_log_probability)``, one row per input row.

    The words' log-probabilities, each given its neighbours, are summed over the
    whole text.  NULL texts and texts without words have 0 words, a sum of 0 and a
    NULL mean.  Repeated rows count and score like any other; other columns are not
    carried along.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "words")
    texts = documents.select(F.col("doc_id").cast("long"), F.lower("text").cast("binary").alias("text"))
    counts = materialize(word_counts(texts.select("text")), f"{folder}/counts")
    vocabulary = read_vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    network = train_network(texts.select("text"), shared, vocabulary.totals / vocabulary.totals.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, padded, at, sizes, unlisted = joined_texts(batch, shared.value)
            each = np.concatenate([np.zeros(0), *(network.log_probabilities(padded, at[i: i + SCORED_AT_ONCE])
                                                  for i in range(0, len(at), SCORED_AT_ONCE))])
            each += shared.value.shares[numbers]
            ends = np.concatenate([[0.0], each.cumsum()])[np.concatenate([[0], sizes.cumsum()])]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(sizes), pa.array(np.diff(ends)), pa.array(unlisted, pa.list_(pa.binary()))],
                ["row", "doc_id", "n_words", "listed", "unlisted"])

    scored = materialize(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, "row long, doc_id long, n_words long, listed double, unlisted array<binary>"), f"{folder}/scored")
    rare = scored.select("row", F.explode("unlisted").alias("word")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log("n")).alias("rare"))
    total = F.col("listed") + F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_probability"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_probability"))
