"""Warehouse loads: checks before writes, failures that leave tables intact, audit rows,
reruns, the fact layout and the JDBC round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immolake.config import LISTING_COLUMNS, rules_as_of
from immolake.operators import quality
from immolake.plans import pipelines, warehouse_jobs
from immolake.schemas import CLEAN_COLUMNS
from immolake.session import run_folder
from immolake.sources.warehouse import Warehouse

RULES = rules_as_of("2026-05-19")


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, run_folder(spark, "test-warehouse"))


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/annonces_raw.parquet")


def test_refresh_writes_everything_and_audits(spark, wh, staged):
    audit = pipelines.refresh_warehouse(wh, RULES, staged=staged).collect()
    assert sorted(r["stage"] for r in audit) == ["clean", "warehouse"]
    assert all(r["level"] == "INFO" for r in audit)
    clean = wh.read("clean", "cls_annonces")
    fact = wh.read("bi_schema", "fact_annonces")
    assert clean.count() == fact.count() == [r for r in audit if r["stage"] == "warehouse"][0]["rows_out"]
    assert [f.name for f in clean.schema.fields] == list(CLEAN_COLUMNS)
    assert fact.select("fact_key").distinct().count() == fact.count()


def test_rerun_gives_same_keys(spark, wh, staged):
    pipelines.refresh_warehouse(wh, RULES, staged=staged)
    first = {tuple(r) for r in wh.read("bi_schema", "fact_annonces").collect()}
    pipelines.refresh_warehouse(wh, RULES, staged=staged)
    assert {tuple(r) for r in wh.read("bi_schema", "fact_annonces").collect()} == first


def test_empty_clean_aborts_untouched(spark, wh, staged):
    pipelines.refresh_warehouse(wh, RULES, staged=staged)
    before = wh.count("bi_schema", "fact_annonces")
    wh.truncate("clean", "cls_annonces")
    with pytest.raises(pipelines.EmptyInput):
        pipelines.run_warehouse(wh)
    assert wh.count("bi_schema", "fact_annonces") == before
    assert wh.audit_rows().filter("level = 'ERROR' AND stage = 'warehouse'").count() == 1


def test_null_city_fails_before_any_write(spark, wh, staged):
    pipelines.refresh_warehouse(wh, RULES, staged=staged)
    before = wh.count("bi_schema", "dim_localisation")
    # Made-up broken clean table: one listing loses its city.
    broken = wh.read("clean", "cls_annonces").withColumn(
        "ville", F.when(F.col("annonce_id") == F.lit(wh.read("clean", "cls_annonces").first()["annonce_id"]),
                        F.lit(None)).otherwise(F.col("ville"))).checkpoint(eager=True)
    wh.reload(broken, "clean", "cls_annonces")
    with pytest.raises(quality.QualityError):
        pipelines.run_warehouse(wh)
    assert wh.count("bi_schema", "dim_localisation") == before


def test_overlong_id_keeps_previous_clean_table(spark, wh, staged):
    pipelines.run_clean(wh, RULES, staged=staged)
    before = sorted(tuple(r) for r in wh.read("clean", "cls_annonces").collect())
    extra = staged.limit(1).withColumn("annonce_id", F.lit("Z" * 51)).withColumn("src_line", F.lit(10 ** 9))
    with pytest.raises(quality.QualityError):
        pipelines.run_clean(wh, RULES, staged=staged.unionByName(extra))
    assert sorted(tuple(r) for r in wh.read("clean", "cls_annonces").collect()) == before


def test_purge_only_after_success(spark, wh, staged):
    wh.append(staged, "staging", "stg_annonces")
    n = wh.count("staging", "stg_annonces")
    wh_empty = Warehouse(spark, run_folder(spark, "test-empty"))
    wh_empty.append(staged.filter("false"), "staging", "stg_annonces")
    with pytest.raises(pipelines.EmptyInput):
        pipelines.refresh_warehouse(wh_empty, RULES, purge_staging=True)
    pipelines.refresh_warehouse(wh, RULES, purge_staging=True)
    assert n > 0 and wh.count("staging", "stg_annonces") == 0


def test_fact_layout_bounds_let_date_filters_skip_files(spark, wh, staged):
    pipelines.refresh_warehouse(wh, RULES, staged=staged)
    bounds = spark.read.parquet(wh.path("bi_schema", "fact_annonces_files")).collect()
    assert sum(r["rows"] for r in bounds) == wh.count("bi_schema", "fact_annonces")
    day = dt.date(2025, 6, 1)
    picked = pipelines.read_fact_between(wh, day, dt.date(2025, 6, 30))
    expected = wh.read("bi_schema", "fact_annonces").filter(F.col("date_key").between(day, dt.date(2025, 6, 30)))
    assert sorted(r["annonce_id"] for r in picked.collect()) == sorted(r["annonce_id"] for r in expected.collect())


def test_location_filters_skip_parts_of_the_fact(spark, wh, staged):
    pipelines.refresh_warehouse(wh, RULES, staged=staged)
    # Many small files, as a large fact has.
    fact = pipelines.layout_fact(wh.read("bi_schema", "fact_annonces"), 12)
    wh.switch("bi_schema", {"fact_annonces": wh.write_version(fact, "bi_schema", "fact_annonces")})
    rarest = fact.groupBy("localisation_key").count().orderBy("count", "localisation_key").first()["localisation_key"]
    found = wh.read("bi_schema", "fact_annonces").filter(F.col("localisation_key") == rarest)
    assert len(found.collect()) == 1
    scanned = found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < scanned <= fact.count() / 4


def test_jdbc_roundtrip_equals_clean(spark, sf0001):
    back = warehouse_jobs.jdbc_layer_roundtrip(spark, sf0001)
    clean = warehouse_jobs.clean_from_staging(spark, sf0001).select(*warehouse_jobs.JDBC_COLUMNS)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in clean.schema.fields]
    assert back.subtract(clean).count() == 0 and clean.subtract(back).count() == 0


def test_bootstrap_creates_six_typed_tables(spark, wh):
    made = wh.bootstrap(register=False)
    assert len(made) == 6
    assert all(wh.count(layer, table) == 0 for layer, table in made)


def test_failed_write_keeps_the_previous_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace(spark.range(3), "staging", "stg_annonces")
    with pytest.raises(Exception):
        wh.replace(spark.range(5).select(F.raise_error(F.lit("write fails")).alias("id")), "staging", "stg_annonces")
    assert wh.read("staging", "stg_annonces").count() == 3


# Made-up deliveries: one listing per file; C is staged before B, which was announced earlier.
def _delivery(name, rooms="3"):
    header = ",".join(LISTING_COLUMNS)
    cells = {"annonce_id": name, "prix": "900000", "surface": "80", "ville": "Rabat", "nb_chambres": rooms}
    return name + ".csv", header + "\n" + ",".join(cells.get(c, "") for c in LISTING_COLUMNS) + "\n"
