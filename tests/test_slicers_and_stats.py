"""Slicers, saved views, quantiles and sketches on small hand-built listings (made up for the test)."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.operators import sketches

COLS = "annonce_id string, ville string, type_bien string, transaction string, prix_mad double, surface_m2 int, date_publication date"


@pytest.fixture(scope="module")
def listings(spark):
    rows = [
        ("1", "RABAT", "Villa", "Vente", 2_000_000.0, 200, dt.date(2025, 1, 10)),
        ("2", "RABAT", "Studio", "Location", 4_000.0, 30, dt.date(2025, 2, 1)),
        ("3", "FES", "Villa", None, 900_000.0, 150, dt.date(2025, 3, 5)),
        ("4", None, "Terrain", "Vente", 300_000.0, 500, dt.date(2025, 4, 1)),
        ("5", "FES", "Studio", "Vente", 250_000.0, 35, dt.date(2024, 12, 31)),
    ]
    return spark.createDataFrame(rows, COLS)


def test_distinct_sketch_within_five_percent(spark):
    df = spark.range(0, 30000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 12000).alias("v"))
    for r in sketches.approx_distinct(df, ["g"], "v").collect():
        assert abs(r["distinct_ids"] - 4000) <= 200
        assert r["rows"] == 10000


def test_heavy_hitters(spark):
    rows = [("hot",)] * 500 + [(f"k{i}",) for i in range(9500)]
    df = spark.createDataFrame(rows, "k string")
    got = {r["k"]: r["listings"] for r in sketches.heavy_hitters(df, ["k"], 0.01).collect()}
    assert got == {"hot": 500}


def test_heavy_hitter_sketch_bounds(spark):
    rng = np.random.default_rng(11)
    # Zipf-like keys plus a NULL key, spread over many partitions.
    keys = [f"d{int(v)}" for v in rng.zipf(1.6, 60000) % 5000] + [None] * 900
    df = spark.createDataFrame([(k, "X") for k in keys], "quartier string, ville string").repartition(16)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r["quartier"]: r["listings"] for r in
           sketches.heavy_hitters_sketch(df, ["ville", "quartier"], 0.01, 0.001).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if k in got:
            assert c >= 0.009 * n
            assert c - 0.001 * n <= got[k] <= c
