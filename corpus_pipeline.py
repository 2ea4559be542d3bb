"""From raw documents to training tokens: one written table per stage.

Each stage is ``(name, function)``; the function takes the session, the documents
that the stage before it kept and the folder of the other tables, and returns
documents with the same columns (the last one: their piece ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import decontaminate, language, pieces, repeats, simhash
from immolake.plans.inputs import read_table
from immolake.session import materialize, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in, text without a letter goes."""
    judged = language.predict(docs, language.train(docs))
    return judged.filter(F.col("lang_pred") != "und").withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of over fifty words that occur more than once; those with nothing left go."""
    cut = repeats.without_repeated_passages(docs)
    return cut.filter(F.trim("text") != "").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they restore its text."""
    return pieces.encode_and_restore(docs, pieces.read_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("piece_encoding", encode_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written to the shared folder before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
