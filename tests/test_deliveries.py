"""CSV files on their way through all layers, and what SQL and a second merge then see."""

from __future__ import annotations

import datetime as dt

import pytest

from immolake.config import LISTING_COLUMNS, rules_as_of
from immolake.operators.cleaning import clean_listings
from immolake.plans import pipelines
from immolake.session import run_folder
from immolake.sources.warehouse import Warehouse

RULES = rules_as_of("2026-05-19")


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, run_folder(spark, "test-deliveries"))


def _csv(rows: list[dict]) -> str:
    cells = [",".join(r.get(c, "") for c in LISTING_COLUMNS) for r in rows]
    return "\n".join([",".join(LISTING_COLUMNS), *cells]) + "\n"


# Made-up listings: valid, without a usable price, and without a city.
def _listing(name: str, city: str = "Rabat", **cells) -> dict:
    return {"annonce_id": name, "ville": city, "prix": "900000", "surface": "80", "type_bien": "Villa",
            "date_publication": "2026-01-05"} | cells


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sql_always_reads_the_latest_load(spark, wh, sf0001):
    made = wh.bootstrap()
    count = lambda name: spark.sql(f"SELECT count(*) FROM {name}").first()[0]
    assert [count(f"{layer}.{table}") for layer, table in made] == [0] * 6
    staged = spark.read.parquet(f"{sf0001}/annonces_raw.parquet")
    for rows in (staged.filter("date_extraction < '2025-06-01'"), staged):
        pipelines.refresh_warehouse(wh, RULES, staged=rows)
        wanted = clean_listings(rows, RULES).count()
        assert count("clean.cls_annonces") == count("bi_schema.fact_annonces") == wanted
        assert count("bi_schema.dim_localisation") == wh.count("bi_schema", "dim_localisation") > 0
    wh.extend(wh.read("clean", "cls_annonces").limit(1), "clean", "cls_annonces")
    assert count("clean.cls_annonces") == wanted + 1


def test_loads_that_end_together_keep_both_tables(spark, wh, monkeypatch):
    other = Warehouse(spark, wh.root)
    read, late = Warehouse._versions, []

    def versions(self, layer):
        found = read(self, layer)
        if self is wh and not late:
            late.append(True)
            other.replace(spark.range(2), layer, "second")
        return found

    version = wh.write_version(spark.range(3), "clean", "first")
    monkeypatch.setattr(Warehouse, "_versions", versions)
    wh.switch("clean", {"first": version})
    assert (wh.count("clean", "first"), wh.count("clean", "second")) == (3, 2)
