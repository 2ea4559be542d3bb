"""Finding benchmark items in training documents, also when they were edited.

Every word trigram of an item is a seed: one that is left unchanged joins a
document's passage to the item, however often it or its neighbours occur in the
corpus.  Passages that hold too few of the item's words are passed over, which loses
none that could score enough, and Smith-Waterman alignment of the words scores the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.words import words_of

SEED_WORDS = 3
# Alignment scores of words; an exact copy of an item scores its number of words.
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
MIN_SCORE = 0.5
# Benchmark words that are matched in one pass over the documents (and sent to every task).
WORDS_PER_PASS = 2_000_000


class ItemIndex:
    """Items as word numbers, and their trigrams as sorted codes."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.numbers: dict[bytes, int] = {}
        self.ids = [i for i, _ in items]
        self.words = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(t)],
                               np.int64) for _, t in items]
        per_item = [self.grams(w) for w in self.words]
        self.codes = np.unique(np.concatenate([np.zeros(0, np.int64), *per_item]))
        item_grams = [np.searchsorted(self.codes, g) for g in per_item]
        # Items too short for a seed, found where they are a whole text.
        self.short: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for item, words in zip(self.ids, self.words):
            if 0 < len(words) < SEED_WORDS:
                self.short[tuple(words.tolist())].append(item)
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, grams in enumerate(item_grams):
            for offset, gram in enumerate(grams.tolist()):
                self.seeds[gram].append((item, offset))

    def grams(self, words: np.ndarray) -> np.ndarray:
        """A code for each run of ``SEED_WORDS`` words; negative when one of them is in no item."""
        base, n = len(self.numbers) + 1, len(words) - SEED_WORDS + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        code, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(SEED_WORDS):
            code = code * base + words[i: i + n]
            known &= words[i: i + n] > 0
        return np.where(known, code, -1)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A document's words as numbers (0: in no item), and where which item trigram starts."""
        found = words_of(text)
        words = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int64, len(found))
        grams = self.grams(words)
        at = np.flatnonzero(grams >= 0)
        place = np.minimum(np.searchsorted(self.codes, grams[at]), len(self.codes) - 1)
        hit = self.codes[place] == grams[at] if len(at) else np.zeros(0, bool)
        return words, at[hit], place[hit]

    def matches(self, text: bytes, min_score: float) -> list[tuple[int, float, int, int]]:
        """``(item_id, score, first word, last word)`` of each item found in a lower-cased text, its best passage."""
        words, at, grams = self.read(text)
        if len(words) < SEED_WORDS:
            return [(item, 1.0, 0, len(words) - 1) for item in self.short.get(tuple(words.tolist()), ())]
        starts = defaultdict(set)
        for place, gram in zip(at.tolist(), grams.tolist()):
            for item, offset in self.seeds[gram]:
                starts[item].add(place - offset)
        found = []
        for item, places in starts.items():
            length = len(self.words[item])
            places = np.array(sorted(places))
            best = (0.0, 0, 0)
            for near in np.split(places, np.flatnonzero(np.diff(places) > length) + 1):
                low, high = max(0, near[0] - length // 2), near[-1] + length + length // 2
                best = max(best, align(self.words[item], words[low:high], int(low), min_score * length))
            if best[0] >= min_score * length:
                found.append((self.ids[item], best[0] / length, best[1], best[2]))
        return found


def align(item: np.ndarray, passage: np.ndarray, offset: int = 0, least: float = 0) -> tuple[float, int, int]:
    """Best local alignment: its score, and the passage's first and last aligned word (plus ``offset``).

    Passages that share too few words to reach ``least`` are not aligned.
    """
    if np.isin(item, passage).sum() * MATCH < least:
        return 0.0, 0, 0
    step = -GAP * np.arange(len(passage) + 1)
    score, first = np.zeros(len(passage) + 1), np.arange(len(passage) + 1)
    columns = np.arange(len(passage) + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = np.concatenate([[0.0], score[:-1] + np.where(passage == word, MATCH, MISMATCH)])
        upper = np.maximum(np.maximum(diagonal, score + GAP), 0)
        begun = np.where(upper == 0, columns, np.where(diagonal >= score + GAP, np.r_[0, first[:-1]], first))
        # A run of gaps along the passage: the best start so far less its length.
        lifted = upper + step
        running = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == running, columns, 0))
        score, first = running - step, begun[source]
        last = int(score.argmax())
        if score[last] > best[0]:
            best = (float(score[last]), offset + int(first[last]), offset + last - 1)
    return best


def _lowered(text: str) -> Column:
    return F.lower(text).cast("binary")


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size; rows without an id or a text are left out."""
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", _lowered("text").alias("text"))
    words = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    blocks = int(words // WORDS_PER_PASS) + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        if rows:
            yield ItemIndex(sorted((r["item_id"], r["text"]) for r in rows))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Leaked items: ``(doc_id, item_id, score, first_word, last_word)``, one row per document and item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  ``score`` is the best alignment's share of an exact copy's;
    pairs below ``min_score`` are not returned.  Words are numbered from 0.
    NULL and empty texts hold no item; items of one or two words are
    only found as whole texts; repeated documents are reported once per row.
    """
    schema = "doc_id long, item_id long, score double, first_word int, last_word int"
    found = None
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc.as_py(), *hit) for doc, text in zip(batch["doc_id"], batch["text"])
                        for hit in shared.value.matches(text.as_py() or b"", min_score)]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))],
                    ["doc_id", "item_id", "score", "first_word", "last_word"])

        lowered = documents.select(F.col("doc_id").cast("long"), _lowered("text").alias("text"))
        leaks = lowered.mapInArrow(match, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return documents.sparkSession.createDataFrame([], schema) if found is None else found


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``documents``, all columns, whose ``text`` holds no benchmark item."""
    names = documents.columns
    for index in _indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [not shared.value.matches(t.as_py() or b"", min_score) for t in batch["_lowered"]]
                yield batch.select(names).filter(pa.array(kept, pa.bool_()))

        documents = documents.withColumn("_lowered", _lowered("text")).mapInArrow(clean, documents.schema)
    return documents
