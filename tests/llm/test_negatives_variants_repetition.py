"""Hard negatives, spelling variants and repetition counts against brute force, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from immolake.llm import negatives, repetition, variants

VECTORS = "vec_id long, embedding array<double>, label int, norm string, angles string"


def all_negatives(rows, positives=5, wanted=3, low=50, high=95):
    found = []
    scaled = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    for a in (i for i in scaled if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(v, scaled[a])) for i, v in scaled.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and low * score[p] <= 100 * score[i] <= high * score[p]]
            found += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(near[:wanted])]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x * rng.choice([0.1, 1, 30]) + rng.gauss(0, 0.2) for x in rng.choice(centres)], i % 3) for i in range(500)]
    rows += [(500 + i, rows[20][1], i % 2) for i in range(60)]
    rows += [(600, [0.0] * 6, 1), (601, [0.001] * 6, 2), (610, [2.0 ** 17] * 6, 1), (611, [2.0 ** 16.9] * 6, 0)]
    odd = [(700, None, 1), (710, [None] * 6, 1), (720, [float("nan")] * 6, 1), (730, [1.0] * 6, None), (None, [1.0] * 6, 1),
           (740, [1.0] * 5, 1), (750, [float("inf")] * 6, 1), (760, [1e300] * 6, 0), (770, [], 1)]
    table = spark.createDataFrame([(*r, "a", "b") for r in [*rows, *rows[:50], *odd]], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_negatives(rows)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
    assert negatives.hard_negatives(table, F.lit(False)).isEmpty()


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(12)
    made = {"".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(300)} | {"a" * n for n in range(3, 9)}
    long = "".join(rng.choices("abc", k=150))
    made |= {long, long[:70] + long[71:], long[:149] + "z", "ÉCOLEX".lower(), "Éa" + "b" * 4}
    counts = {w: rng.choice([1, 2, 3, 10, 60, 400]) for w in made}
    words = [w.upper() if w.isascii() and i % 2 else w for w, n in counts.items() for i in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i: i + 40]) for i in range(0, len(words), 40)] + [None, "", " 123 ÷", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, 1, "f") for i, t in enumerate(texts)], "doc_id long, text string, n int, form string")
    got = {r["word"]: r for r in variants.spelling_variants(docs, min_length=3, min_count=2).collect()}
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    kept = {w: n for w, n in found.items() if n >= 2 and len(w) >= 3}
    assert got.keys() == kept.keys()
    form = {}
    for word, n in kept.items():
        others = [o for o in kept if near(word, o)]
        best = min(others, key=lambda o: (-kept[o], o), default=None)
        form[word] = best if best and kept[best] >= 5 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"]) == (n, len(others), form[word]), word
        assert got[word]["form_n"] == (kept[best] if form[word] else None)
    for word in kept:
        root = word
        while form[root]:
            root = form[root]
        assert got[word]["root"] == root
    assert any(form[f] for f in form.values() if f)
    assert variants.spelling_variants(docs.limit(0)).isEmpty()


def test_text_parts_never_cut_a_word():
    text = ("mot déjà " * 50).encode()
    cut = list(variants.parts(text, 7))
    assert b"".join(cut) == text and len(cut) > 20
    assert [w for p in cut for w in variants.RUN.findall(p)] == variants.RUN.findall(text)


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    times = Counter(grams)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    inside = {i + j for i, g in enumerate(grams) if times[g] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_repetition_counts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repetition, "PORTION", 3000)
    rng = random.Random(13)
    texts = [rng.choice(["", " ", "\n"]) + "".join(rng.choice(["a", "bé", "c#", "𓀀", "d e", "\x1c"]) + rng.choice([" ", "  ", "\n", "\t"])
                                                  for _ in range(rng.choice([0, 2, 3, 49, 50, 200]))) for _ in range(200)]
    texts += [None, "", "\n\n", "x" * 100_000, "a b c " * 30_000, " ".join(map(str, range(50_000)))]
    docs = spark.createDataFrame([(i, t, 1, True) for i, t in enumerate(texts)], "doc_id int, text string, n_words int, kept boolean")
    rows = repetition.repetition_quality(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {i: counted(t) for i, t in enumerate(texts)}
    assert repetition.repetition_quality(docs.limit(0)).isEmpty()


def test_repetition_drops_what_repeats_passages_or_lines(spark):
    rng = random.Random(14)
    plain = [f"w{rng.randint(0, 5000)}" for _ in range(300)]
    passage, line = " ".join(plain[:45]), "v" * 70
    texts = [" ".join(plain), f"{' '.join(plain)} {passage}", f"{' '.join(plain[:200])} {passage}",
             "\n".join([" ".join(plain[:60]), *[line] * 3])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in repetition.repetition_quality(docs).collect()}
    assert not any(r["base_failed"] for r in rows.values())
    assert [rows[i]["kept"] for i in range(4)] == [True, False, False, False]
    assert rows[0]["dup_gram_shares"] == [0.0] * 6 and rows[3]["dup_gram_shares"] == [0.0] * 6
