"""Finding licence texts by canonical digest.

Texts are brought to a canonical form (case, punctuation, copyright lines and
equivalent spellings no longer matter), hashed, and joined with the digests of
known licences.  Both the whole text of a document and each of its lines are
looked up, so a document that *is* a licence and a one-line notice inside a
document are both found.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.licence_texts import FULL_TEXT_DIGESTS, KNOWN_LICENCES

# Known licences are broadcast up to this many digests (about 100 bytes each).
BROADCAST_MAX_DIGESTS = 200_000

# Spellings that licence matching treats as the same word.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "merchantibility": "merchantability", "non infringement": "noninfringement", "centre": "center",
    "favour": "favor", "organisation": "organization", "modelled": "modeled", "per cent": "percent",
    "copyright holder": "copyright owner", "v2 0": "version 2 0", "v3": "version 3",
}
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright[ \t]*(?:©|\(c\)|\d{4}|by\b)|©|\(c\)[ \t]*\d{4}|all rights reserved)"
                  r"[^\n]*$")


def with_canonical_lines(texts: DataFrame) -> DataFrame:
    """``texts`` with its column ``text`` replaced by ``lines``: the lines in canonical form.

    Letters are lower-cased, words separated by one space, copyright lines
    emptied and equivalent spellings unified.
    """
    rest = [c for c in texts.columns if c != "text"]
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    texts = texts.select(*rest, plain.alias("_plain"))
    has_variant, unified = F.lit(False), F.col("_plain")
    for variant, usual in EQUIVALENT_SPELLINGS.items():
        has_variant = has_variant | F.col("_plain").contains(variant)
        unified = F.regexp_replace(unified, rf"\b{variant}\b", usual)
    texts = texts.select(*rest, F.when(has_variant, unified).otherwise(F.col("_plain")).alias("_plain"))
    return texts.select(*rest, F.transform(F.split("_plain", "\n"), lambda line: F.btrim(line)).alias("lines"))


def canonical_digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def known_licences(spark: SparkSession) -> DataFrame:
    """The library's own list: ``(licence, text, digest)``, with either the text or its canonical digest."""
    texts = [(k, t, None) for k, texts in KNOWN_LICENCES.items() for t in texts]
    digests = [(k, None, d) for k, digests in FULL_TEXT_DIGESTS.items() for d in digests]
    return spark.createDataFrame(texts + digests, "licence string, text string, digest string")


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found: ``(doc_id, part, line_no, licence, digest)``, one row per match.

    ``part`` is ``text`` when the whole document is a known licence, else
    ``line``, with the line's number from 1.  NULL or empty texts match
    nothing; repeated documents are reported once per row; of two names with
    one digest the smaller is used.  Other columns are not carried along.
    ``known`` has ``licence`` and ``text``, and may have ``digest`` for licences
    whose text isn't given.
    """
    given = F.col("digest") if "digest" in known.columns else F.lit(None).cast("string").alias("digest")
    canonical = F.nullif(_whole(F.col("lines")), F.lit(""))
    digests = (with_canonical_lines(known.select("licence", "text", given))
               .select("licence", F.coalesce(canonical_digest(canonical), "digest").alias("digest"))
               .filter(F.col("digest").isNotNull() & F.col("licence").isNotNull())
               .groupBy("digest").agg(F.min("licence").alias("licence")))
    if digests.count() <= BROADCAST_MAX_DIGESTS:
        digests = F.broadcast(digests)
    lines = with_canonical_lines(documents.select("doc_id", "text"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), F.col("lines"))).alias(
        "line_no", "canonical")).filter(F.col("canonical") != "")
    found = parts.withColumn("digest", canonical_digest(F.col("canonical"))).join(digests, "digest")
    return found.select("doc_id", F.when(F.col("line_no") == 0, "text").otherwise("line").alias("part"),
                        F.when(F.col("line_no") > 0, F.col("line_no")).alias("line_no"), "licence", "digest")
