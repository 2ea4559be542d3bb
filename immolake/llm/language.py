"""Language identification with string kernels.

Two texts are compared by the character n-grams (in UTF-8 bytes, several lengths
blended) that occur in both, whatever their counts.  Nyström landmarks, texts
spread over all languages, turn this kernel into a short feature vector, and one
ridge regression per language is solved in closed form on those features.
Predictions are matrix products over batches of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NGRAM_LENGTHS = (2, 3, 4)
# N-grams are hashed to this many slots; a text's presence vector has one float each.
SLOTS = 1 << 14
# Labelled texts per language that the model is fitted on, and landmarks among them.
TRAINING_TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 24
MAX_LANGUAGES = 250
RIDGE = 1e-3
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20


@dataclass
class LanguageModel:
    """``languages`` in order, landmark presence vectors, and weights from kernel values to scores."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def presence(text: bytes) -> np.ndarray:
    """Which hashed n-grams the whole text has, ASCII letters lower-cased and other ASCII ignored."""
    seen = np.zeros(SLOTS, bool)
    plain = text.lower().translate(_LETTERS)
    longest = max(NGRAM_LENGTHS)
    for at in range(0, max(1, len(plain)), BYTES_AT_ONCE):
        part = np.frombuffer(plain[at: at + BYTES_AT_ONCE + longest - 1], np.uint8).astype(np.uint32)
        code = part
        for n in range(2, longest + 1):
            if len(part) < n:
                break
            code = code[:-1] * np.uint32(0x01000193) + part[n - 1:]
            if n in NGRAM_LENGTHS:
                seen[(code * np.uint32(0x9E3779B1)) >> np.uint32(18)] = True
    return seen


# Digits, punctuation and white space all become a space.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each text and landmark over the geometric mean of their numbers."""
    texts, landmarks = texts.astype(np.float32), landmarks.astype(np.float32)
    sizes = np.sqrt(np.outer(texts.sum(1), landmarks.sum(1)))
    return texts @ landmarks.T / np.maximum(sizes, 1)


def fit(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nyström features."""
    languages = sorted(set(labels))
    labels = np.array(labels, object)
    chosen = np.concatenate([np.flatnonzero(labels == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])
    landmarks = features[chosen]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-6 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    mapped = kernel(features, landmarks).astype(np.float64) @ nystroem
    targets = np.stack([(labels == x).astype(float) for x in languages], 1)
    # Every language weighs the same, however many texts it has.
    weight = (1 / (targets.sum(0) * len(languages)))[targets.argmax(1)][:, None]
    centre, level = (weight * mapped).sum(0), (weight * targets).sum(0)
    centred = mapped - centre
    inner = centred.T @ (weight * centred) + RIDGE * np.eye(mapped.shape[1])
    solved = np.linalg.solve(inner, centred.T @ (weight * (targets - level)))
    return LanguageModel(languages, landmarks, (nystroem @ solved).astype(np.float32),
                         (level - centre @ solved).astype(np.float32))


def presence_vectors(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``seen``, the packed presence vector of ``text``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence(t.as_py() or b"")).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(packed, pa.binary())], [*keep, "seen"])

    picked = texts.select(*keep, F.col("text").cast("binary").alias("text"))
    schema = T.StructType([*picked.select(*keep).schema.fields, T.StructField("seen", T.BinaryType())])
    return picked.mapInArrow(of_batches, schema)


def train(labelled: DataFrame) -> LanguageModel | None:
    """A model from ``doc_id``, ``text`` and ``lang``; None when no row has a language and a letter.

    The most frequent ``MAX_LANGUAGES`` languages are learned, each from up to
    ``TRAINING_TEXTS_PER_LANGUAGE`` whole texts chosen by a hash of the id, so
    the choice is the same in every run.  Rows with a NULL language, or a text
    without a letter, are left out.  Only presence vectors reach the driver.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.xxhash64(F.col("doc_id").cast("string")).alias("pick"), "text")
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).select("lang")
    first = Window.partitionBy("lang").orderBy("pick")
    picks = (known.select("lang", "pick").join(F.broadcast(frequent), "lang")
             .withColumn("place", F.row_number().over(first))
             .filter(F.col("place") <= TRAINING_TEXTS_PER_LANGUAGE).select("lang", "pick").distinct())
    # A repeated id brings its texts in together; one of them is enough.
    rows = (presence_vectors(known.join(F.broadcast(picks), ["lang", "pick"]), ["lang", "pick"])
            .groupBy("lang", "pick").agg(F.min("seen").alias("seen")).orderBy("lang", "pick").collect())
    if not rows:
        return None
    features = np.stack([np.unpackbits(np.frombuffer(r["seen"], np.uint8)) for r in rows])
    return fit(features.astype(bool), [r["lang"] for r in rows])


def predict(documents: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all by default), ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    A NULL text, one without a letter, or a missing model gives ``und`` and 0.
    """
    names = [c for c in keep or documents.columns if c not in ("lang_pred", "score")]
    schema = T.StructType([*documents.select(*names).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    has_letter = F.col("text").rlike(r"\p{L}")
    judged = documents.select(*names, F.when(has_letter, F.col("text").cast("binary")).alias("_raw"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                best, score = classify([t.as_py() for t in part["_raw"]], model)
                columns = [part[c] for c in names] + [pa.array(best, pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    return judged.mapInArrow(of_batches, schema)


def classify(texts: list[bytes | None], model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """Language and share of the positive regression scores for each text; ``und`` and 0 for None."""
    best, score = ["und"] * len(texts), np.zeros(len(texts))
    judged = [i for i, t in enumerate(texts) if t is not None]
    if model is None or not judged:
        return best, score
    seen = np.stack([presence(texts[i]) for i in judged])
    values = np.maximum(kernel(seen, model.landmarks) @ model.weights + model.bias, 1e-9).astype(float)
    for i, row in zip(judged, values / values.sum(1, keepdims=True)):
        best[i], score[i] = model.languages[row.argmax()], row.max()
    return best, score
