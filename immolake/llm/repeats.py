"""Removing long byte strings that occur more than once in a corpus.

Equal strings must meet in one task.  Each window of the wanted length is dealt
out by its smallest hashed k-gram, its anchor, which depends only on the window's
bytes; the windows of one anchor position form one stretch of text.  Stretches
that occur once are done, exact copies of a stretch are counted, and only distinct
stretches that share an anchor are compared: an enhanced suffix array over them is
scanned with a stack for its common-prefix intervals, and an interval whose
occurrences have different left neighbours is a maximal repeat.  An anchor that
stands in very many different stretches isn't gathered: Spark counts the hashes of
their single windows instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from immolake.session import discard, materialize, run_folder

LENGTH = 400
GRAM = 64
# Stretches whose suffixes one task sorts together.
STRETCHES_PER_GROUP = 3000
# Different stretches of one anchor that are still compared by one task.
STRETCHES_PER_ANCHOR = 10_000
# Bytes that stand for a word when passages are measured in words.
WORD_BYTES = 4
# A passage has more than fifty words.
PASSAGE_WORDS = 51
# Long texts are marked in overlapping parts of this many bytes.
PART = 1 << 23


def anchored_stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``(start, windows, anchor, digest)`` of the stretches: each window start is in exactly one."""
    found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(text) - length + 1, PART):
        part = np.frombuffer(text, np.uint8, min(PART + length - 1, len(text) - at), at)
        grams, size = part.astype(np.uint64) + np.uint64(1), 1
        while size < GRAM:
            grams = grams[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + grams[size:]
            grams ^= grams >> np.uint64(29)
            size *= 2
        # The order of grams: their hash, then their position, which the low bits also tell.
        low = np.uint64((1 << 24) - 1)
        order = (grams * np.uint64(0xBF58476D1CE4E5B9)) & ~low | np.arange(len(grams), dtype=np.uint64)
        smallest = sliding_minimum(order, length - GRAM + 1)
        first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        windows = np.diff(first, append=len(smallest))
        anchor = grams[(smallest[first] & low).astype(np.int64)]
        digest = [xxh3_64_intdigest(text[a:b]) for a, b in
                  zip((first + at).tolist(), (first + at + windows + length - 1).tolist())]
        for column, values in zip(found, (first + at, windows, anchor.view(np.int64),
                                          np.array(digest, np.uint64).view(np.int64))):
            column.append(values)
    return tuple(np.concatenate(column) for column in found)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], onward[width - 1: n])


def boundary_starts(data: np.ndarray, end: np.ndarray, neighbour: np.ndarray, length: int) -> np.ndarray:
    """Starts of repeated ``length``-byte strings whose occurrences have different left neighbours.

    If all occurrences have the same one, a longer repeat that starts further left
    covers them.  Strings are told apart by hashes here; what a collision lets
    through is sorted out by the suffix array.
    """
    names, size = data.astype(np.uint64) + np.uint64(1), 1
    while 2 * size <= length:
        names = names[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + names[size:]
        names ^= names >> np.uint64(29)
        size *= 2
    starts = np.arange(len(data) - length + 1)
    starts = starts[end[starts] - starts >= length]
    if not len(starts):
        return starts
    keys = names[starts] * np.uint64(0xD6E8FEB86659FD93) + names[starts + length - size]
    order = np.argsort(keys)
    starts, keys = starts[order], keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sides = neighbour[starts]
    differ = np.minimum.reduceat(sides, first) != np.maximum.reduceat(sides, first)
    return starts[np.repeat(differ, np.diff(first, append=len(starts)))]


def common_prefixes(suffixes: list[bytes]) -> list[int]:
    """Length of the common prefix of each suffix and the one before it; 0 for the first."""
    common = [0]
    for a, b in zip(suffixes, suffixes[1:]):
        size = min(len(a), len(b))
        if a[:size] != b[:size]:
            apart = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
            size = int(apart.argmax())
        common.append(size)
    return common


def maximal_repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where maximal repeats of ``length`` bytes or more start in the joined texts, and the longest one there.

    The stack holds the open common-prefix intervals of the suffix array, each
    with the occurrences that no longer repeat has claimed yet.  A closed interval
    whose occurrences have different left neighbours (or start a text) is a
    maximal repeat and claims them; otherwise the enclosing interval gets them.
    """
    joined = b"".join(texts)
    if len(joined) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, sizes = np.frombuffer(joined, np.uint8), np.array([len(t) for t in texts])
    end = np.repeat(sizes.cumsum(), sizes)
    begins = np.r_[True, end[1:] != end[:-1]]
    neighbour = np.where(begins, -1 - np.arange(len(data)), np.r_[0, data[:-1]])
    pairs = sorted((joined[p:end[p]], p) for p in boundary_starts(data, end, neighbour, length).tolist())
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.array([p for _, p in pairs])
    shared = [c if c >= length else 0 for c in common_prefixes([s for s, _ in pairs])] + [0]
    changes = [0, *(neighbour[starts[1:]] != neighbour[starts[:-1]]).cumsum().tolist()]
    longest = np.zeros(len(starts), np.int64)
    stack: list[tuple[int, int, list[int]]] = []  # (prefix length, first suffix, unclaimed suffixes)
    for i in range(len(starts)):
        # Suffix i joins the interval it shares with its successor; what it doesn't share is closed.
        after, first, waiting = shared[i + 1], i, [i]
        while stack and stack[-1][0] > after:
            prefix, first, unclaimed = stack.pop()
            unclaimed += waiting
            waiting = unclaimed
            if changes[i] > changes[first]:
                longest[waiting] = prefix
                waiting = []
        if after and (not stack or stack[-1][0] < after):
            stack.append((after, first, waiting))
        elif stack:
            stack[-1][2].extend(waiting)
    found = np.flatnonzero(longest)
    return starts[found], longest[found]


def covered_spans(texts: list[bytes], length: int) -> list[list[int]]:
    """For each text the ``[from, to, from, to, ...]`` that repeated strings cover."""
    starts, sizes = maximal_repeats(texts, length)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(ends, starts, side="right")
    order = np.argsort(starts)
    spans: list[list[int]] = [[] for _ in texts]
    for text, start, size in zip(owner[order].tolist(), starts[order].tolist(), sizes[order].tolist()):
        start -= int(ends[text]) - len(texts[text])
        add_span(spans[text], start, start + size)
    return spans


def add_span(spans: list[int], start: int, end: int) -> None:
    """Add to flat spans whose starts ascend, joining what touches."""
    if spans and start <= spans[-1]:
        spans[-1] = max(spans[-1], end)
    else:
        spans += [start, end]


def repeated_windows(pieces: DataFrame, length: int, folder: str) -> DataFrame:
    """``(anchor, digest, part)``: what repeated windows cover of each stretch ``(anchor, digest, piece)``.

    Every window is hashed and counted among those of its anchor.  The windows of a
    stretch all hold the anchor, so they overlap and cover one span.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [np.array([xxh3_64_intdigest(p[i: i + length]) for i in range(len(p) - length + 1)], np.uint64)
                     .view(np.int64) for p in batch["piece"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["anchor"], batch["digest"], pa.array(names, pa.list_(pa.int64()))],
                                             ["anchor", "digest", "names"])

    named = materialize(pieces.mapInArrow(name, "anchor long, digest long, names array<bigint>"), folder)
    windows = named.select("anchor", "digest", F.posexplode("names").alias("at", "name"))
    twice = windows.groupBy("anchor", "name").count().filter("count > 1")
    return windows.join(twice, ["anchor", "name"], "left_semi").groupBy("anchor", "digest").agg(
        F.array(F.min("at"), F.max("at") + F.lit(length)).alias("part"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(text_key, spans)`` for texts with repeated strings; spans are ``(at, [from, to, ...])`` relative to ``at``.

    ``texts`` has ``text_key`` (equal for equal texts), ``copy`` (which tells equal
    texts apart) and binary ``text``, one row per document.
    """
    folder = run_folder(texts.sparkSession, "repeats")
    columns = {"start": pa.int32(), "windows": pa.int16(), "anchor": pa.int64(), "digest": pa.int64()}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [anchored_stretches(t.as_py(), length) for t in batch["text"]]
            ends = pa.array(np.cumsum([0, *(len(m[0]) for m in marks)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), kind))
                     for c, kind in zip(zip(*marks), columns.values())]
            yield pa.RecordBatch.from_arrays([batch["text_key"], batch["copy"], *lists], ["text_key", "copy", *columns])

    marks = materialize(texts.filter(F.length("text") >= length).mapInArrow(
        mark, "text_key binary, copy long, start array<int>, windows array<smallint>, anchor array<bigint>, digest array<bigint>"),
        f"{folder}/marks")
    stretches = marks.select("text_key", "copy", F.inline(F.arrays_zip(*columns)))

    kinds = stretches.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "copy", "start", "windows")).alias("sample"))
    kinds = materialize(kinds, f"{folder}/kinds")
    shared = kinds.groupBy("anchor").agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("kinds")).filter(
        F.col("all") > 1).select("anchor", "kinds")
    repeated = materialize(kinds.join(shared, "anchor"), f"{folder}/repeated")

    # One pass over the texts cuts out the stretches for both ways of comparing them.
    wanted = repeated.filter("kinds > 1").select("sample.*", "anchor", "digest", "kinds").groupBy(
        "text_key", "copy").agg(F.collect_list(F.struct("start", "windows", "anchor", "digest", "kinds")).alias("wanted"))
    pieces = materialize(texts.join(wanted, ["text_key", "copy"]).select("text", F.inline("wanted")).select(
        "anchor", "digest", "kinds", F.expr(f"substring(text, start + 1, windows + {length - 1})").alias("piece")),
        f"{folder}/pieces")
    mixed = pieces.filter(F.col("kinds") <= STRETCHES_PER_ANCHOR).drop("kinds")
    crowded = pieces.filter(F.col("kinds") > STRETCHES_PER_ANCHOR).drop("kinds")
    groups = mixed.count() // STRETCHES_PER_GROUP + 1

    def compare(group: pa.Table) -> pa.Table:
        found = {(a, d): p for a, d, p in zip(*(group[c].to_pylist() for c in ("anchor", "digest", "piece")))}
        spans = covered_spans(list(found.values()), length)
        rows = [(*key, s) for key, s in zip(found, spans) if s]
        return pa.table([pa.array(c, t) for c, t in zip(
            list(zip(*rows)) or [()] * 3, (pa.int64(), pa.int64(), pa.list_(pa.int32())))], ["anchor", "digest", "part"])

    compared = mixed.withColumn("group", F.pmod("anchor", F.lit(groups))).groupBy("group").applyInArrow(
        compare, "anchor long, digest long, part array<int>")
    if not crowded.isEmpty():
        compared = compared.unionByName(repeated_windows(crowded, length, f"{folder}/windows"))
    whole = F.array(F.lit(0), F.col("sample.windows") + F.lit(length - 1))
    parts = materialize(repeated.join(compared, ["anchor", "digest"], "left").select(
        "anchor", "digest", F.when(F.col("copies") > 1, whole).otherwise(F.col("part")).alias("part")).filter(
        F.col("part").isNotNull()), f"{folder}/parts")
    found = materialize(stretches.select("text_key", "start", "anchor", "digest").join(parts, ["anchor", "digest"]).groupBy(
        "text_key").agg(F.collect_set(F.struct(F.col("start").alias("at"), "part")).alias("spans")), f"{folder}/spans")
    for done in ("marks", "kinds", "repeated", "pieces", "windows", "parts"):
        discard(texts.sparkSession, f"{folder}/{done}")
    return found


def merged(spans: list[dict]) -> list[int]:
    """Flat, joined, ascending spans from ``[{at, part}]``."""
    out: list[int] = []
    for start, end in sorted((s["at"] + s["part"][i], s["at"] + s["part"][i + 1])
                             for s in spans or () for i in range(0, len(s["part"]), 2)):
        add_span(out, start, end)
    return out


def without(text: bytes, spans: list[int]) -> bytes:
    """The text's bytes outside the spans."""
    return b"".join(text[a:b] for a, b in zip([0, *spans[1::2]], [*spans[::2], len(text)]))


def _keyed(documents: DataFrame) -> DataFrame:
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return documents.withColumn("text", raw).withColumn("text_key", F.unhex(F.sha2("text", 256))).withColumn(
        "copy", F.xxhash64("doc_id"))


def repeated_text(documents: DataFrame, length: int = LENGTH, words: int = PASSAGE_WORDS) -> DataFrame:
    """What is left of each document: ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, n_repeated_words)``.

    Every byte covered by a ``length``-byte string that also starts anywhere
    else in the corpus is removed, judged on the input.  A NULL text counts as
    empty; texts shorter than ``length`` lose nothing; a repeated row is a copy
    like any other.  ``n_repeated_words`` counts the words, whatever their length in
    bytes, in passages of at least ``words`` words that occur more than once; they
    stay unless they are removed as bytes.  Other columns are not carried along.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    spans = repeated_spans(keyed.select("text_key", "copy", "text"), length)
    passages = repeated_spans(numbered_words(keyed), words * WORD_BYTES).withColumnRenamed("spans", "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, passages in zip(batch["text"], batch["spans"], batch["passages"]):
                text, spans, passages = text.as_py(), merged(spans.as_py()), whole_words(merged(passages.as_py()))
                kept = without(text, spans)
                rows.append((len(text), len(text) - len(kept), len(spans) // 2, hashlib.sha256(kept).hexdigest(),
                             sum(passages[1::2]) - sum(passages[::2])))
            columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 5, (pa.int64(),) * 3 + (pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], [
                "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_repeated_words"])

    return keyed.join(spans, "text_key", "left").join(passages, "text_key", "left").select(
        F.col("doc_id").cast("long"), "text", "spans", "passages").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_repeated_words long")


def whole_characters(text: bytes, spans: list[int]) -> list[int]:
    """The spans without the characters that they cut in two."""
    out = []
    for start, end in zip(spans[::2], spans[1::2]):
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            out += [start, end]
    return out


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with the repeated strings cut from ``text``, whole characters only.

    All columns and rows stay; a text that was nothing but repeats is empty, a
    NULL text stays NULL.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    spans = repeated_spans(keyed.select("text_key", "copy", "text"), length)
    return _without_spans(documents, spans, whole_characters)


def _without_spans(documents: DataFrame, spans: DataFrame, in_text: Callable[[bytes, list[int]], list[int]]) -> DataFrame:
    """``documents`` without the ``(text_key, spans)``, which ``in_text`` turns into spans of whole characters."""
    names = documents.columns
    joined = documents.withColumn("_key", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))).join(
        spans.select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"], batch["_spans"]):
                text = text.as_py()
                if text is not None and spans.is_valid:
                    raw = text.encode()
                    text = without(raw, in_text(raw, merged(spans.as_py()))).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names], names)

    return joined.select(*names, "_spans").mapInArrow(cut, documents.schema)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of a UTF-8 text start; in scripts without spaces every character is one."""
    space = (data == 32) | (data >= 9) & (data <= 13)
    after = np.r_[data[1:], np.uint8(0)]
    # Kana and Chinese characters; Thai and Lao; Burmese; Khmer.
    alone = ((data >= 0xE3) & (data <= 0xE9) | (data == 0xF0) | (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
             | (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >= 0x9E) & (after <= 0x9F)))
    return np.flatnonzero(~space & (np.r_[True, space[:-1]] | alone))


def words_as_numbers(text: bytes) -> bytes:
    """The text with a hash of ``WORD_BYTES`` bytes for each word, and without what is between them."""
    data = np.frombuffer(text, np.uint8)
    starts = word_starts(data)
    if not len(starts):
        return b""
    data = data[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    factors = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    # Spaces add nothing, so it doesn't matter which ones follow a word.
    values = np.where((data == 32) | (data >= 9) & (data <= 13), 0, data.astype(np.uint64) + np.uint64(1))
    names = np.add.reduceat(values * factors[place], starts)
    names = (names ^ names >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (names >> np.uint64(32)).astype(np.uint32).tobytes()


def numbered_words(keyed: DataFrame) -> DataFrame:
    """``(text_key, copy, text)`` with a number for each word in place of the text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], batch["copy"], pa.array([words_as_numbers(t.as_py()) for t in batch["text"]], pa.binary())],
                ["text_key", "copy", "text"])

    return keyed.select("text_key", "copy", "text").mapInArrow(number, "text_key binary, copy long, text binary")


def whole_words(spans: list[int]) -> list[int]:
    """Spans over numbered words as positions of the first word covered whole and the first one after."""
    return [-(-at // WORD_BYTES) if i % 2 == 0 else at // WORD_BYTES for i, at in enumerate(spans)]


def without_repeated_passages(documents: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``documents`` without the passages of at least so many words that occur more than once.

    Every word covered by a run of ``words`` words that also starts anywhere else
    is cut from ``text``, with the space after it; spaces between words may differ.
    All columns and rows stay, a NULL text stays NULL.
    """

    def in_text(text: bytes, spans: list[int]) -> list[int]:
        starts = np.append(word_starts(np.frombuffer(text, np.uint8)), len(text))
        return [int(starts[at]) for at in whole_words(spans)]

    numbered = numbered_words(_keyed(documents.select("doc_id", "text")))
    return _without_spans(documents, repeated_spans(numbered, words * WORD_BYTES), in_text)
