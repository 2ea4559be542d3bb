"""URL filtering against a list of canonical host/path prefixes.

A listed entry such as ``example.net/en/`` covers its host, every subdomain and
every path that starts with its path.  Each page URL is expanded into the
prefixes that could be listed; a blocked Bloom filter passes the possible hits,
and an exact hash join on the prefix text removes its false positives.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A list is broadcast only while its text and its filter stay below this size.
BROADCAST_MAX_BYTES = 64 << 20
# One filter block is a 64-bit word; a key sets up to four of its bits.
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """The host, ASCII letters lower-cased; empty for NULL or a URL without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty for NULL or a URL without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        position = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return mask


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The blocked Bloom filter of column ``key``: one row ``(block, bits)`` per non-empty block."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict per page: ``(page_id, host, path, rule, verdict)``, one row per input row.

    ``pages`` has ``page_id`` and ``url``; ``listed`` has ``rule`` (host and path
    prefix in one text, like ``example.net/en/``) and ``verdict``.  The longest
    listed entry that fits decides; without one the rule is NULL and the verdict
    is ``default``.  A NULL or malformed URL has an empty host and path and fits
    no entry.  NULL rules are ignored, a rule listed twice counts once (its
    smallest verdict), other columns of either table are not carried along.
    """
    rules = (listed.filter(F.col("rule").isNotNull()).groupBy(F.col("rule").alias("key"))
             .agg(F.min("verdict").alias("verdict")))
    slash = F.locate("/", F.col("key"))
    host_end = F.when(slash > 0, slash - 1).otherwise(F.length("key"))
    shape = rules.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("key") + 16).alias("size"),
        F.max(F.size(F.split(F.expr("substring_index(key, '/', 1)"), r"\."))).alias("labels"),
        F.collect_set(F.length("key") - host_end).alias("path_lengths")).first()

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shape["n"]:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))
    small = shape["size"] <= BROADCAST_MAX_BYTES
    hint = F.broadcast if small else (lambda df: df)

    suffixes = F.array(*[F.substring_index("host", ".", -n) for n in range(1, shape["labels"] + 1)])
    prefixes = F.filter(F.array(*[F.lit(n) for n in sorted(shape["path_lengths"])]),
                        lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(F.array_distinct(suffixes), lambda s: F.transform(
        prefixes, lambda n: F.concat(s, F.substring("path", F.lit(1), n)))))
    candidates = urls.filter(F.col("host") != "").select("host", "path", F.explode(keys).alias("key"))

    blocks = max(1, -(-shape["n"] // KEYS_PER_BLOCK))
    possible = (candidates.withColumn("block", _block(F.col("key"), blocks))
                .join(hint(bloom_blocks(rules, blocks)), "block")
                .filter(F.col("bits").bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key"))))
    hits = possible.join(hint(rules), "key")
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("key").alias("length"), F.col("key").alias("rule"), "verdict")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
