"""Quality rules on repetition: how much of a text stands in word sequences and lines that it repeats.

Words are numbered, and a window of n words has the rolling hash of the window of n - 1
words and the next word.  A longer window can only repeat where the shorter one did, so
each length looks at fewer places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"
# A text is dropped when more than this share of its characters stands in repeats of earlier sequences of so many words.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS = 50
WINDOW = 3
# Text that a task looks at in one go; a longer text is looked at alone.
PORTION = 1 << 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, dup_line_share double, dup_gram_shares array<double>")


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of text."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(total // size, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def scattered(numbers: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of them have occurred before."""
    order = np.argsort(values, kind="stable")
    same = np.diff(values[order]) == 0
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    twice = again.copy()
    twice[order[:-1][same]] = True
    return twice, again


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``width`` words from one of the ``starts``, which are all different."""
    edges = np.zeros(total + 1, np.int32)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts and shares of each text."""
    texts, n = pc.fill_null(texts, ""), len(texts)
    split = pc.ascii_split_whitespace(texts)
    words, owner = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    words, owner = words.filter(real), owner.filter(real).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    ids = words.dictionary_encode().indices.to_numpy()
    ends = np.searchsorted(owner, np.arange(n), "right")
    sizes, room = np.diff(ends, prepend=0), ends[owner] - np.arange(len(owner))

    single, salt = scattered(ids), scattered(np.arange(n) + (1 << 40))
    chars, repeat_words, shares = np.bincount(owner, lengths, n), np.zeros(n), []
    starts, rolling = np.arange(len(ids)), np.zeros(len(ids), np.uint64)
    for width in range(1, max(GRAM_LIMITS) + 1):
        fits = room[starts] >= width
        starts = starts[fits]
        rolling = rolling[fits] * MULTIPLIER + single[starts + width - 1]
        if width != WINDOW and width not in GRAM_LIMITS:
            continue
        twice, again = repeated(rolling + salt[owner[starts]])
        if width == WINDOW:
            repeat_words = np.bincount(owner[covered(starts[twice], width, len(ids))], minlength=n)
        if width in GRAM_LIMITS:
            inside = covered(starts[again], width, len(ids))
            shares.append(np.bincount(owner[inside], lengths[inside], n) / np.maximum(chars, 1))
        starts, rolling = starts[twice], rolling[twice]

    lines = pc.split_pattern(texts, "\n")
    line, line_owner = lines.flatten(), pc.list_parent_indices(lines)
    full = pc.not_equal(pc.ascii_trim_whitespace(line), "")
    line, line_owner = line.filter(full), line_owner.filter(full).to_numpy()
    key = line_owner.astype(np.int64) << 32 | line.dictionary_encode().indices.to_numpy()
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    line_chars = pc.utf8_length(line).to_numpy()
    line_share = np.bincount(line_owner[again], line_chars[again], n) / np.maximum(np.bincount(line_owner, line_chars, n), 1)

    failed = (sizes < MIN_WORDS) | (100 * repeat_words > 50 * sizes)
    grams = np.stack(shares, 1)
    return {"n_words": sizes.astype(np.int64), "word_chars": chars.astype(np.int64),
            "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
            "n_dup_lines": np.bincount(line_owner[again], minlength=n), "n_repeat_words": repeat_words.astype(np.int64),
            "base_failed": failed,
            "kept": ~failed & (line_share <= LINE_LIMIT) & (grams <= list(GRAM_LIMITS.values())).all(1),
            "dup_line_share": line_share, "dup_gram_shares": grams}


def repetition_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, the counts of each whole text and whether it is ``kept``.

    ``n_repeat_words`` counts the words in three-word windows that the text holds
    more than once.  Texts with under fifty words, or half of them repeated that way,
    are ``base_failed``; of the others those stay whose repeated sequences of five to
    ten words and repeated lines, first occurrences aside, cover no more characters than the limits allow.
    NULL and empty texts have no words and fail; every row is judged by itself.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = measure(batch["text"])
            grams = found.pop("dup_gram_shares")
            offsets = pa.array(np.arange(len(grams) + 1, dtype=np.int32) * grams.shape[1])
            columns = [batch["doc_id"], *map(pa.array, found.values()), pa.ListArray.from_arrays(offsets, pa.array(grams.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *found, "dup_gram_shares"])

    plain = documents.select("doc_id", F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(judge, f"doc_id {dict(plain.dtypes)['doc_id']}, {SCHEMA}")
