"""Piece encoding as an exact round trip, likelihood on held-out order, and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from immolake.llm import likelihood, pieces


def test_pieces_restore_every_text(spark, sf0001):
    texts = [None, "", " ", "a ▁b  \n c", "漢字 𓀀\x00\r\n\t", "x" * 5000, "é² 12.50 ._ ,_ '",  "<s> <0x41>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit(1))
    docs = docs.unionByName(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit(1).alias("decoded")))
    vocabulary = pieces.read_vocabulary()
    back = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary)
    assert back.filter(~F.col("decoded").eqNullSafe(F.col("text"))).isEmpty() and back.count() == docs.count()
    assert pieces.encode_and_restore(docs, vocabulary).filter(~F.col("restored")).isEmpty()


def test_segmentation_has_the_best_score():
    bytes_too = tuple((bytes([b]), 0.0) for b in range(256))
    words = {" a": -2.0, "a": -1.5, "b": -1.5, "ab": -2.0, " ab": -4.5, "bab": -2.5, " ": -1.0}
    codec = pieces.PieceCodec(tuple(words.items()) + bytes_too)
    score, names = [*words.values()], [*words]

    def best(text):
        return max((words[p] + best(text[len(p):]) for p in names if text.startswith(p)), default=-99) if text else 0

    rng = random.Random(5)
    for _ in range(100):
        text = " " + "".join(rng.choices("ab ", k=rng.randint(0, 9)))
        ids = codec.segment(text)
        assert "".join(names[i] for i in ids) == text and abs(sum(score[i] for i in ids) - best(text)) < 1e-9


def test_likelihood_prefers_the_usual_order(spark):
    rng = random.Random(6)
    pairs = [("red", "wine"), ("old", "town"), ("cold", "rain"), ("deep", "blue"), ("long", "road")]
    usual = [" ".join(w for _ in range(40) for w in rng.choice(pairs)) for _ in range(3000)]
    mixed = []
    for text in usual[:50]:
        words = text.split()
        rng.shuffle(words)
        mixed.append(" ".join(words))
    rows = [*enumerate(usual), *enumerate(mixed, 5000), (6000, None), (6001, ""), (6002, "unheard")]
    scored = {r["doc_id"]: r for r in likelihood.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    mean = lambda ids: np.mean([scored[i]["mean_log_probability"] for i in ids])
    assert mean(range(3000)) > mean(range(5000, 5050)) + 0.3
    assert (scored[6000]["n_words"], scored[6000]["log_probability"], scored[6000]["mean_log_probability"]) == (0, 0, None)
    assert all(s["log_probability"] <= 1e-4 for s in scored.values())


def test_likelihood_tells_rare_words_apart(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}{'aeiou'[i % 5]}" for i in range(300) for _ in range(310 - i)]
    rng.shuffle(words)
    texts = [" ".join(words[i: i + 50]) for i in range(0, len(words), 50)]
    frame = ["w0a", "w1e", "w2i"] * 10
    known = " ".join(w for i, f in enumerate(frame) for w in (f, f"w{150 + 5 * (i % 20)}a"))
    # Made-up junk: the same text with each of its content words replaced by one that occurs nowhere else.
    junk = " ".join(w for i, f in enumerate(frame) for w in (f, f"zq{i}xa"))
    docs = spark.createDataFrame([*enumerate(texts), (9000, known), (9001, junk)], "doc_id long, text string")
    scores = {r[0]: r["mean_log_probability"] for r in likelihood.score_documents(docs).collect()}
    assert scores[9000] > scores[9001] + 1
    monkeypatch.setattr(likelihood, "LISTED", 150)
    joined = {r[0]: r["mean_log_probability"] for r in likelihood.score_documents(docs).collect()}
    assert joined.keys() == scores.keys() and all(abs(joined[i] - scores[i]) < 1e-3 for i in scores)


def test_pipeline_keeps_clean_documents_and_survives_odd_ones(spark, odd_dir):
    out = corpus_pipeline.run(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/documents.parquet").filter(F.trim("text") != "").count()
    assert 0.75 * total < out.count() <= total and out.filter(~F.col("restored")).isEmpty()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert docs.isEmpty()
