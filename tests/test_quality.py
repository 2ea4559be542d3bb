"""Quality checks find injected violations and report nothing on clean input."""

from __future__ import annotations

from pyspark.sql import functions as F

from immolake.operators import quality
from immolake.schemas import CLEAN_MONEY_COLUMNS, CLEAN_TEXT_LIMITS


def _df(spark):
    rows = [("a1", "RABAT", "Agdal", 100.0), ("a2", None, "Agdal", 2e10), ("a2", "FES", None, 5.0),
            (None, "FES", "Hay", 1.234), ("x" * 51, "FES", "Hay", 9999999999.996)]
    return spark.createDataFrame(rows, "annonce_id string, ville string, quartier string, prix_mad double")


def test_unique(spark):
    r = quality.check_unique(_df(spark), ["annonce_id"]).first()
    assert (r["check"], r["column_name"], r["violations"]) == ("unique", "annonce_id", 1)


def test_not_null(spark):
    got = {r["column_name"]: r["violations"] for r in quality.check_not_null(_df(spark), ["annonce_id", "ville", "quartier"]).collect()}
    assert got == {"annonce_id": 1, "ville": 1, "quartier": 1}


def test_types(spark):
    df = _df(spark).withColumn("prix_m2", F.lit(1.0))
    limits = {"annonce_id": CLEAN_TEXT_LIMITS["annonce_id"]}
    got = {r["column_name"]: r["violations"] for r in quality.check_types(df, limits, CLEAN_MONEY_COLUMNS).collect()}
    assert got == {"annonce_id": 1, "prix_mad": 2, "prix_m2": 0}


def test_foreign_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 99)], "fact_key long, k long")
    dim = spark.createDataFrame([(10,), (11,)], "k long")
    assert quality.check_foreign_keys(fact, {"k": dim}).first()["violations"] == 1


def test_reconcile(spark):
    clean = spark.createDataFrame([("a",), ("b",), ("c",)], "annonce_id string")
    fact = spark.createDataFrame([("a",), ("b",)], "annonce_id string")
    r = quality.reconcile_counts(clean, fact).first()
    assert (r["expected"], r["actual"], r["lost"], r["ok"]) == (3, 2, 1, False)
    assert [x["annonce_id"] for x in quality.lost_ids(clean, fact).collect()] == ["c"]
