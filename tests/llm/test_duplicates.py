"""Fingerprints, repeats, benchmark leaks and neighbours against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from immolake.llm import decontaminate, neighbours, repeats, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_near_duplicates_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit(1).alias("component_id"))
    odd = spark.createDataFrame([(9001, None, 1), (9002, "", 1), (9003, " \n", 1), (9004, "one", 1), (9005, "ONE", 1)],
                                docs.schema)
    docs = docs.unionByName(odd)
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = {i: (f"{p:016x}", g) for (i, p), g in zip(prints.items(), components(prints, links).values())}
    assert {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(docs).collect()} == want


def test_one_row_of_each_near_duplicate_group_stays(spark):
    story, other = " ".join(f"word{i}" for i in range(400)), " ".join(f"other{i}" for i in range(400))
    rows = [(5, story, "a"), (3, story.upper(), "b"), (5, other, "c"), (None, story, "d"), (None, "no id", "e"),
            (7, None, "f"), (8, "", "g"), (9, "alone", "h"), (9, "alone", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["fingerprint"] for r in kept.collect()) == ["b", "c", "e", "f", "h"]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_shards_lose_no_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 400, np.uint64)
    near = base[rng.integers(0, 400, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
    nodes = np.unique(np.concatenate([base, near]))
    tree, found = simhash.grow_tree(nodes[::3], 16), []
    for _, visitors, home in simhash.deal(tree, nodes, np.ones(len(nodes), bool), 2):
        found += zip(*(x.tolist() for x in simhash.local_links(visitors, home, 2)))
    links = [(a, b) for a, b in combinations(nodes.tolist(), 2) if (a ^ b).bit_count() <= 2]
    assert links and components(nodes.tolist(), found) == components(nodes.tolist(), links)


def covered(texts, length):
    seen = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - length + 1):
            seen.setdefault(t[p:p + length], []).append((i, p))
    marks = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        for i, p in places if len(places) > 1 else ():
            marks[i][p:p + length] = b"\1" * length
    return [bytes(m) for m in marks]


def test_suffix_array_covers_what_brute_force_covers():
    rng = random.Random(1)
    for _ in range(300):
        length, letters = rng.choice([10, 20]), rng.choice([b"ab", b"abc\0", b"a"])
        texts = [bytes(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(rng.randint(1, 8))]
        texts += [texts[0], b"zz" + texts[-1][3:60] + b"q"]
        for text, spans, want in zip(texts, repeats.covered_spans(texts, length), covered(texts, length)):
            marks = bytearray(len(text))
            for a, b in zip(spans[::2], spans[1::2]):
                marks[a:b] = b"\1" * (b - a)
            assert bytes(marks) == want


@pytest.mark.parametrize("per_anchor", [repeats.STRETCHES_PER_ANCHOR, 1])
def test_repeated_text_matches_brute_force(spark, monkeypatch, per_anchor):
    monkeypatch.setattr(repeats, "STRETCHES_PER_ANCHOR", per_anchor)
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 9)))
    passage = " ".join(word() for _ in range(90))
    texts = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(30)]
    texts += [texts[0] + passage + texts[1], passage[9:] + " end", texts[2], texts[2], None, "", "é" * 600, "xy" * 500]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    docs = docs.unionByName(docs.filter("doc_id = 3"))
    raw = [(r[0], (r[1] or "").encode()) for r in docs.collect()]
    want = []
    for (i, t), marks in zip(raw, covered([t for _, t in raw], 400)):
        kept = bytes(b for b, m in zip(t, marks) if not m)
        runs = sum(a == 0 and b == 1 for a, b in zip(b"\0" + marks, marks))
        want.append((i, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    words = [t.split() for _, t in raw]
    seen = Counter(tuple(w[i: i + 51]) for w in words for i in range(len(w) - 50))
    repeated = [len({i + j for i in range(len(w) - 50) if seen[tuple(w[i: i + 51])] > 1 for j in range(51)}) for w in words]
    assert sorted(tuple(r) for r in repeats.repeated_text(docs).collect()) == sorted((*w, n) for w, n in zip(want, repeated))
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeats.repeated_text(docs.limit(0)).count() == 0


def test_passages_of_over_fifty_short_words_are_cut(spark):
    rng = random.Random(9)
    some = lambda n, size=2: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size)) for _ in range(n))
    short, fifty, one, two, chinese = some(51), some(50, 9), some(40), some(40), "".join(map(chr, rng.sample(range(0x4E00, 0x9F00), 60)))
    ends = [(some(30), some(30)) for _ in range(9)]
    middles = [short, short.replace(" ", "\n"), fifty, fifty, f"{one} {two}", one, two, chinese, chinese]
    kept = ["", "", fifty + " ", fifty + " ", f"{one} {two} ", one + " ", two + " ", "", ""]
    rows = [(i, f"{a} {m} {b}") for i, ((a, b), m) in enumerate(zip(ends, middles))] + [(20, None), (21, ""), (22, " é ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = dict(corpus_pipeline.cut_repeated_passages(spark, docs.withColumn("n_chars", F.length("text")), "").select("doc_id", "text").collect())
    assert cut == {i: f"{a} {k}{b}" for i, ((a, b), k) in enumerate(zip(ends, kept))} | {22: " é "}


def test_exact_and_edited_benchmark_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(30)] for _ in range(5)]
    edited = [w if i % 6 else word() for i, w in enumerate(items[1])]
    around = lambda middle: " ".join([word() for _ in range(50)] + middle + [word() for _ in range(50)])
    texts = [around(items[0]).upper(), around(edited), around([]), around(items[2][:5]), None, "", around(items[3]) * 2]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "a b"), (None, "x")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.benchmark_leaks(docs, tests).collect()}
    assert set(found) == {(0, 0), (1, 1), (6, 3)}
    assert found[0, 0]["score"] == 1 and (found[0, 0]["first_word"], found[0, 0]["last_word"]) == (50, 79)
    assert {r[0] for r in decontaminate.without_leaks(docs, tests).select("doc_id").collect()} == {2, 3, 4, 5}
    assert decontaminate.benchmark_leaks(docs, tests.limit(0)).count() == 0


def test_edited_items_are_found_beside_exact_copies(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(36)] for _ in range(20)]
    # Made-up leaks: exact copies of every item, and copies with every sixth word replaced.
    exact = [" ".join(i) for i in items] * 3
    edited = [" ".join(w if at % 6 else word() for at, w in enumerate(i)) for i in items]
    docs = spark.createDataFrame(list(enumerate(exact + edited)), "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(docs, tests).collect()}
    assert found == {(i, i % 20) for i in range(80)}
    assert decontaminate.without_leaks(docs, tests).isEmpty()


def test_neighbours_recall_and_scores(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(9000, None), (9050, [0.0] * 64), (9100, [float("nan")] * 64), (9150, [None] + [1.0] * 63), (9200, [1.0])]
    copies = [(10_000 + 50 * i, [1.0] + [0.0] * 63) for i in range(9)]
    table = table.unionByName(spark.createDataFrame(odd + copies, table.schema))
    rows = {r[0]: np.array(r[1], float) for r in table.collect() if r[0] < 9000 or r[0] >= 10_000}
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == {i for i in rows if i % 50 == 0}
    hits = 0
    for query, near in got.items():
        cosine = lambda i: float(rows[query] @ rows[i] / np.linalg.norm(rows[query]) / np.linalg.norm(rows[i]))
        best = sorted((i for i in rows if i != query), key=lambda i: (-round(cosine(i), 12), i))[:5]
        hits += len(set(best) & {i for i, _ in near.values()})
        assert sorted(near) == [1, 2, 3, 4, 5] and all(s == pytest.approx(cosine(i)) for i, s in near.values())
    assert hits >= 0.9 * 5 * len(got)
    assert [got[10_000][r][0] for r in range(1, 6)] == [10_050, 10_100, 10_150, 10_200, 10_250]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_multiples_are_ranked_by_exact_score(spark):
    rng = np.random.default_rng(4)
    one, other = rng.normal(size=(2, 16))
    rows = {i: (i + 1) * one for i in range(40)} | {100 + i: other + i * 1e-3 for i in range(60)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    a = rows[0]
    score = {i: (a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())) for i, b in rows.items() if i}
    assert [(r["vec_id"], r["score"]) for r in got] == sorted(score.items(), key=lambda x: (-x[1], x[0]))[:5]


def test_short_items_are_found_as_whole_texts(spark):
    tests = spark.createDataFrame([(1, "Forty-two"), (2, "Yes!"), (3, ""), (4, "?"), (5, None)], "item_id long, text string")
    texts = ["forty two.", "yes", "yes it is forty two", "two", "", None, "YES"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, tests).select("doc_id", "item_id", "score").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1.0), (1, 2, 1.0), (6, 2, 1.0)]


def test_alignment_scores_equal_plain_smith_waterman():
    rng = np.random.default_rng(8)
    for _ in range(200):
        item, passage = (rng.integers(1, 5, rng.integers(1, 12)) for _ in range(2))
        table = np.zeros((len(item) + 1, len(passage) + 1))
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                step = decontaminate.MATCH if a == b else decontaminate.MISMATCH
                table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] + decontaminate.GAP, table[i, j - 1] + decontaminate.GAP)
        assert decontaminate.align(item, passage)[0] == table.max()
