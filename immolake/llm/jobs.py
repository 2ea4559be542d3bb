"""Runnable jobs over the text tables; each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import (
    chat, decontaminate, language, licences, likelihood, neighbours, pieces, repeats, repetition, simhash, urls,
)
from immolake.plans.inputs import read_table

# Listed sites: domains and sections that are kept out or let in.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, judged by the listed site that fits their URL best."""
    return urls.filter_urls(read_table(spark, data_dir, "pages"),
                            spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are a known licence or carry a licence notice."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"), licences.known_licences(spark))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest measures accuracy."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.train(documents.filter(~F.col("held_out")))
    return language.predict(documents, model, keep=["doc_id", "held_out"])


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether they restore it exactly."""
    return pieces.encode_and_restore(read_table(spark, data_dir, "documents"), pieces.read_vocabulary())


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark item, exactly or edited."""
    return decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeats.repeated_text(read_table(spark, data_dir, "documents"))


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document's words are from their neighbours."""
    return likelihood.score_documents(read_table(spark, data_dir, "documents"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as canonical turns, the roles recovered where they are missing."""
    return chat.canonical_turns(read_table(spark, data_dir, "conversations"))


def judge_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How repetitive every document is, and whether it stays."""
    return repetition.repetition_quality(read_table(spark, data_dir, "documents"))
