"""Spelling variants: frequent words that differ by one letter, grouped under their usual form.

Every rotation of a word with an end mark begins with what follows some place in
the word and ends with what stands before it.  Two words that differ at that place
alone share all of the rotation but the differing letter, so once the rotations are
sorted they lie next to each other.  A shared rotation has at most one word for each
letter of the alphabet, and no list of pairs is needed: each word takes the number
and the most frequent of the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolake.session import materialize, run_folder

# Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 whose A-Z are lower-cased, and bytes that never belong to one.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
OUTSIDE = re.compile(rb"[^a-z\x80-\xbf\xc3]")
PART = 1 << 20
# Different words that a task counts before it hands them on.
HELD_WORDS = 200_000
END = "$"
# Longer rotations are compared by their digests.
LONG_KEY = 100


def parts(text: bytes, size: int = PART) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, never cut inside a word."""
    at = 0
    while at < len(text):
        cut = OUTSIDE.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each lower-cased run of letters occurs in all texts; only A-Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def hand_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                for part in parts((value.as_py() or b"").lower()):
                    counts.update(RUN.findall(part))
                if len(counts) > HELD_WORDS:
                    yield hand_on()
        yield hand_on()

    return documents.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """``(key, letter, counted, word, n)``: all rotations of each word, whole and without their last letter.

    A rotation without its last letter skips the one that another word may replace or
    lack (``letter``).  Leaving out any letter of a double one gives the same word, so
    only the first of them is ``counted`` as a difference in length.
    """
    length, ring = F.length("word"), F.concat("word", F.lit(END), "word")

    def key(start, size):
        whole = ring.substr(start, size)
        digest = F.concat_ws(":", F.xxhash64(whole), F.xxhash64(whole, F.lit(1)))
        return F.when(size > LONG_KEY, digest).otherwise(whole)

    whole = F.transform(F.sequence(F.lit(1), length + 1), lambda at: F.struct(
        key(at, length + 1).alias("key"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("counted")))
    skipping = F.transform(F.sequence(F.lit(2), length + 1), lambda at: F.struct(
        key(at, length).alias("key"), ring.substr(at + length, F.lit(1)).alias("letter"),
        (ring.substr(at + length, F.lit(1)) != ring.substr(at + length - 1, F.lit(1))).alias("counted")))
    return words.select("word", "n", F.explode(F.concat(whole, skipping)).alias("turned")).select("turned.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, best)``: how many other words are one letter away, and the most frequent (``-n``, ``word``)."""
    same = Window.partitionBy("key")
    ranked = same.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("minus_n"), "word")
    group = rotations(words).select(
        "*", F.first(entry).over(ranked).alias("first"), F.nth_value(entry, 2).over(ranked).alias("second"),
        F.count("letter").over(same).alias("letters"), F.count_if("counted").over(same).alias("longer"),
        F.count_if(F.col("letter").isNull()).over(same).alias("shorter")).filter(F.col("second").isNotNull())
    near = F.when(F.col("letter").isNull(), F.col("longer")).otherwise(
        F.col("letters") - 1 + F.when(F.col("counted"), F.col("shorter")).otherwise(0))
    best = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    found = group.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))
    return words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")


def last_forms(links: DataFrame, folder: str) -> DataFrame:
    """``(word, root)``: where each word's chain of forms ends; a round follows twice as many links as the one before."""
    step = 0
    links = materialize(links.select("word", F.col("form").alias("root")), f"{folder}/roots-{step}")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(onward, "root", "left")
        if joined.filter(F.col("further").isNotNull()).isEmpty():
            return links
        step += 1
        links = materialize(joined.select("word", F.coalesce("further", "root").alias("root")), f"{folder}/roots-{step}")


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                      text: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``min_length`` letters that occurs ``min_count`` times.

    Two words are near if they differ by one inserted, deleted or replaced
    letter.  A word's ``form`` is its most frequent near word (ties: the smallest)
    if that occurs at least ``ratio`` times as often, ``root`` the end of the chain of
    forms.  NULL and empty texts have no words; repeated documents count each time.
    """
    folder = run_folder(documents.sparkSession, "variants")
    counted = word_counts(documents, text).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = materialize(counted, f"{folder}/words")
    usual = F.col("best.minus_n") * -1 >= F.col("n") * ratio
    near = materialize(near_words(words).select(
        "word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), f"{folder}/near")
    roots = last_forms(near.filter(F.col("form").isNotNull()), folder)
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
