"""Learned estimates meet their held-out quality bars; grouping agrees with brute force."""

from __future__ import annotations

import csv
import re
import io
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from immolake.operators import similarity
from immolake.plans import feed_jobs, learning_jobs
from immolake.plans.inputs import clean_from_staging


@pytest.fixture(scope="module")
def sales(spark, sf001):
    df = clean_from_staging(spark, sf001).filter(F.col("transaction") == "Vente").toPandas()
    df["prix_m2"] = df["prix_m2"].astype(float)
    return df


def test_price_estimate_beats_city_median(spark, sf001, sales):
    pred = learning_jobs.price_m2_estimate(spark, sf001).toPandas()
    held = sales[sales["annonce_id"].str[-1].isin(["0", "1"])]
    train = sales[~sales["annonce_id"].str[-1].isin(["0", "1"])]
    assert set(pred["annonce_id"]) == set(held["annonce_id"])
    assert (pred["predicted_price_m2"] > 0).all()
    m = held.merge(pred, on="annonce_id")
    err = ((m["predicted_price_m2"] - m["prix_m2"]).abs() / m["prix_m2"]).median()
    base = held["ville"].map(train.groupby("ville")["prix_m2"].median()).fillna(train["prix_m2"].median())
    base_err = ((base - held["prix_m2"]).abs() / held["prix_m2"]).median()
    assert err <= 0.9 * base_err


def test_type_from_title_accuracy(spark, sf001):
    pred = learning_jobs.type_from_title(spark, sf001).toPandas()
    clean = clean_from_staging(spark, sf001).select("annonce_id", "type_bien", "titre").toPandas()
    m = pred.merge(clean, on="annonce_id")
    held = m[m["type_bien"] != "Autre"]
    assert (held["annonce_id"].str[-1] == "0").all()
    assert (held["predicted_type"] == held["type_bien"]).mean() >= 0.9
    others = clean[(clean["type_bien"] == "Autre") & clean["titre"].notna()]
    assert set(others["annonce_id"]) <= set(pred["annonce_id"])
    assert set(pred["predicted_type"]) <= set(clean.loc[clean["type_bien"] != "Autre", "type_bien"])


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, size=(260, 2))]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    expected = {n: min(groups[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in similarity.connected_components(df).collect()}
    assert got == expected


def test_near_duplicate_links_against_all_pairs(spark):
    # Made-up listings: small price and surface edits of the same flat, and unrelated ones.
    t = "Villa 4 pièces à vendre Agdal, Rabat, piscine jardin garage"
    rows = [
        ("a", "RABAT", "Agdal", "Villa", "Vente", 1_000_000.0, 200, 4, t),
        ("b", "RABAT", "Agdal", "Villa", "Vente", 1_010_000.0, 201, 4, t),
        ("c", "RABAT", "Agdal", "Villa", "Vente", 1_500_000.0, 200, 4, t),
        ("d", "RABAT", "Agdal", "Villa", None, 1_000_000.0, 200, 4, t),
        ("e", "RABAT", "Agdal", "Villa", None, 1_001_000.0, 199, 4, t + " vue"),
        ("f", "FES", "Agdal", "Villa", "Vente", 1_000_000.0, 200, 4, t),
        ("g", "RABAT", "Agdal", "Villa", "Vente", 1_000_000.0, 200, 5, t),
        ("h", "RABAT", "Agdal", "Villa", "Vente", 1_005_000.0, 200, 4, "Belle villa neuve"),
    ]
    cols = "annonce_id string, ville string, quartier string, type_bien string, transaction string, " \
           "prix_mad double, surface_m2 int, nb_chambres int, titre string"
    df = spark.createDataFrame(rows, cols)
    links = {tuple(sorted((r["src"], r["dst"]))) for r in similarity.near_duplicate_links(df).collect()}

    def words(text):
        return set(w for w in re.split(r"[^\w]+", text.lower()) if w) | {""} if text else {""}

    close = set()
    for x, y in itertools.combinations(rows, 2):
        same = x[1:5] == y[1:5] and x[7] == y[7]
        wx, wy = words(x[8]), words(y[8])
        jaccard = len(wx & wy) / len(wx | wy)
        if same and abs(x[5] - y[5]) <= 0.05 * min(x[5], y[5]) and abs(x[6] - y[6]) <= 2 and jaccard >= 0.8:
            close.add(tuple(sorted((x[0], y[0]))))
    assert links <= close
    assert ("a", "b") in links and ("d", "e") in links


def test_feed_manifest_and_declared_counts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet")
    manifest = pd.read_parquet(f"{folder}/feed_files.parquet")
    status = {r["file_name"]: (r["status"], r["lines"]) for r in feed_jobs.feed_manifest_check(spark, folder).collect()}
    counts = lines.groupby("file_name").size().to_dict()
    for name in set(manifest["file_name"]) | set(counts):
        announced, arrived = name in set(manifest["file_name"]), name in counts
        want = "ok" if announced and arrived else ("missing" if announced else "unannounced")
        assert status[name] == (want, counts.get(name, 0))
    recon = {r["file_name"]: r for r in feed_jobs.feed_file_reconciliation(spark, folder).collect()}
    for name, grp in lines.sort_values("line_no").groupby("file_name"):
        if name not in set(manifest["file_name"]):
            continue
        text = "\n".join(grp["line"]).lstrip("\ufeff")
        records = sum(1 for r in csv.reader(io.StringIO(text, newline="")) if r) - 1
        declared = manifest.loc[manifest["file_name"] == name, "declared_rows"].iloc[0]
        assert recon[name]["records"] == records
        if pd.isna(declared):
            assert recon[name]["diff"] is None and recon[name]["matches"] is None
        else:
            assert recon[name]["diff"] == records - declared


def test_links_reach_every_close_pair(spark, sf001):
    import re
    from itertools import combinations

    from immolake.operators.similarity import connected_components, near_duplicate_links
    from immolake.plans.inputs import clean_from_staging

    clean = clean_from_staging(spark, sf001).checkpoint()
    blocks = {}
    for r in clean.collect():
        words = set(re.split(r"[\W_]+", (r["titre"] or "").lower()))
        key = (r["ville"], r["quartier"], r["type_bien"], r["transaction"], r["nb_chambres"])
        blocks.setdefault(key, []).append((r["annonce_id"], float(r["prix_mad"]), r["surface_m2"], words))
    close = [(a[0], b[0]) for rows in blocks.values() for a, b in combinations(rows, 2)
             if abs(a[1] - b[1]) <= 0.05 * min(a[1], b[1]) and abs(a[2] - b[2]) <= 2
             and len(a[3] & b[3]) >= 0.8 * len(a[3] | b[3])]
    group = {r["node"]: r["component"] for r in connected_components(near_duplicate_links(clean)).collect()}
    assert close and all(group.get(a, a) == group.get(b, b) for a, b in close)
    assert len(group) == len({x for pair in close for x in pair})


def test_components_leave_only_their_result_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similarity, "run_folder", lambda *_: str(tmp_path / "components"))
    chain = spark.createDataFrame([(n, n + 1) for n in range(9)], "src long, dst long")
    assert {r["component"] for r in similarity.connected_components(chain).collect()} == {0}
    assert len(list((tmp_path / "components").iterdir())) == 1
