"""Listing versions and late extractions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immolake.config import rules_as_of
from immolake.operators.cleaning import clean_listings, clean_unconformed
from immolake.plans import backfill, pipelines, warehouse_jobs
from immolake.session import run_folder
from immolake.sources.warehouse import Warehouse
from immolake.sql_library import reference_sql
from tests.helpers import assert_same, duck

RULES = rules_as_of("2026-05-19")


def test_versions_match_reference(spark, sf001):
    got = warehouse_jobs.listing_history(spark, sf001).toPandas()
    assert (got["version"] > 1).any()
    assert_same(got, duck(sf001, reference_sql()["listing_history"]), list(got.columns))


def test_late_extraction_gives_the_table_of_a_full_load(spark, sf0001):
    wh = Warehouse(spark, run_folder(spark, "test-backfill"))
    staged = spark.read.parquet(f"{sf0001}/annonces_raw.parquet")
    late = F.to_date("date_extraction") == "2025-03-10"
    pipelines.run_clean(wh, RULES, staged=staged.filter(~late))
    before = wh.read("clean", "cls_annonces")
    changes = backfill.merge_late_records(wh, staged, late, RULES)
    after, full = wh.read("clean", "cls_annonces"), clean_listings(staged, RULES)
    assert after.exceptAll(full).isEmpty() and full.exceptAll(after).isEmpty()
    touched = before.exceptAll(after).select("annonce_id").union(after.exceptAll(before).select("annonce_id")).distinct()
    assert 0 < changes.count() == touched.count()
    assert backfill.merge_late_records(wh, staged, late, RULES).isEmpty()
    # A failing check leaves the table alone.
    with pytest.raises(Exception):
        backfill.merge_late_records(wh, staged.withColumn("etage", F.lit("99999999999")), late, RULES)
    assert wh.read("clean", "cls_annonces").exceptAll(full).isEmpty()


def test_late_ids_are_sent_to_the_records(spark, monkeypatch):
    """The staged records are not shuffled to find those of the late ids, whatever Spark would broadcast by itself."""
    # Made-up records: A and B arrive in time, an earlier record of A late.
    staged = spark.createDataFrame([("A", "900000", 8), ("B", "800000", 8), ("A", "950000", 1)], "annonce_id string, prix string, day int").selectExpr(
        "annonce_id", "'2025-01-01' AS date_publication", "'x' AS titre", "'Rabat' AS ville", "'Agdal' AS quartier",
        "'Villa' AS type_bien", "'Vente' AS transaction", "prix", "'90' AS surface", "'3' AS nb_chambres", "'1' AS nb_salles_bain",
        "'0' AS etage", "'2010' AS annee_construction", "make_timestamp(2025, 3, day, 4, 0, 0) AS date_extraction", "'f' AS src_file",
        "2L AS src_line")
    late, plans = F.dayofmonth("date_extraction") == 1, []

    def clean(df, rules):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return clean_unconformed(df, rules)

    wh = Warehouse(spark, run_folder(spark, "test-backfill"))
    pipelines.run_clean(wh, RULES, staged=staged.filter(~late))
    monkeypatch.setattr(backfill, "clean_unconformed", clean)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = backfill.merge_late_records(wh, staged, late, RULES).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [(r["annonce_id"], r["change"], r["old_prix_mad"], r["new_prix_mad"]) for r in changes] == [("A", "replaced", 900000, 950000)]
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
