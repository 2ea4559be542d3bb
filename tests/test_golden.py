"""The 17-record golden delivery: cleaning, star schema and growth, checked row by row.

The records are made up for the test; each title says which rule the record exercises.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from immolake.config import LISTING_COLUMNS, rules_as_of
from immolake.operators import growth, quality, reports, star
from immolake.operators.cleaning import clean_listings, clean_unconformed, label_rows
from immolake.operators.measures import avg_price_per_m2
from immolake.schemas import STAGING

GOLDEN = [
    ("A01", "2024-01-15", 'comma, "quote" and case', " fès ", "hay RIAD", "APPARTEMENT", "vente", "299999", "79", "2", "1", "3", "2010"),
    ("A01", "2024-01-16", "later duplicate", "Rabat", "Agdal", "Villa", "Vente", "900000", "90", "3", "2", "1", "2015"),
    ("A02", "2024-01-31", "lower band edges", "FES", "Hay riad", "appartement", "VENTE", "300000", "80", "2.7", "1", "-1", "2010"),
    ("A03", "2024-02-01", "missing values", "Salé", "[null]", "nan", None, "1000000", "150", "abc", None, "N/A", None),
    ("A04", "2024-02-29", "band before rounding", "Rabat", "agdal", "villa", "Vente", "3000000", "150.4", "5", "3", "0", "2030"),
    ("A05", "2024-02-10", "rounding tie", "Rabat", "Agdal", "Studio", "location", "1001", "40", "1", "1", "2", "2000"),
    ("A06", "2024-04-01", "lowest valid", "Aïn Harrouda", "  ", "Studio", "Location", "1000", "10", "0", "1", "0", "2026"),
    ("A07", "2024-02-30", "impossible date", "Rabat", "Souissi", "Terrain", "Vente", "2999999.99", "5000", "99", "0", "0", "1990"),
    ("A08", "2024-04-20", "half surface", "Rabat", "Agdal", "villa", "vente", "3.5e6", "200.5", "4", "2", "0", "2030"),
    ("B01", "2024-01-05", "price too low", "Rabat", "Agdal", "Studio", "Location", "999.99", "30", "1", "1", "1", "2000"),
    ("B02", "2024-01-05", "surface too small", "Rabat", "Agdal", "Studio", "Location", "2000", "9.9", "1", "1", "1", "2000"),
    ("B03", "2024-01-05", "surface too large", "Rabat", "Agdal", "Terrain", "Vente", "500000", "5001", "0", "0", "0", "2000"),
    ("B04", "2024-01-05", "invalid first copy", "Rabat", "Agdal", "Villa", "Vente", "1 200 000", "120", "3", "2", "0", "2000"),
    ("B04", "2024-01-06", "valid second copy", "Rabat", "Agdal", "Villa", "Vente", "1200000", "120", "3", "2", "0", "2000"),
    ("B05", "2024-01-05", "Java-only number", "Rabat", "Agdal", "Studio", "Vente", "400000", "45d", "1", "1", "1", "2000"),
    (None, "2024-01-05", "empty id", "Rabat", "Agdal", "Villa", "Vente", "800000", "100", "3", "2", "0", "2000"),
    ("[null]", "2024-01-05", "sentinel id", "Rabat", "Agdal", "Villa", "Vente", "800000", "100", "3", "2", "0", "2000"),
]

EXPECTED = """
A01|2024-01-15|FES|Hay riad|Appartement|Vente|299999.00|79|2|1|3|2010|3797.46|16|Economique|Petit (< 80 m²)|2024|1|1
A02|2024-01-31|FES|Hay riad|Appartement|Vente|300000.00|80|2|1|-1|2010|3750.00|16|Moyen standing|Moyen (80-150 m²)|2024|1|1
A03|2024-02-01|SALE|Inconnu|Autre|∅|1000000.00|150|0|0|0|2020|6666.67|6|Haut standing|Moyen (80-150 m²)|2024|2|1
A04|2024-02-29|RABAT|Agdal|Villa|Vente|3000000.00|150|5|3|0|2030|19946.81|0|Luxe|Grand (> 150 m²)|2024|2|1
A05|2024-02-10|RABAT|Agdal|Studio|Location|1001.00|40|1|1|2|2000|25.02|26|Economique|Petit (< 80 m²)|2024|2|1
A06|2024-04-01|AÏN HARROUDA||Studio|Location|1000.00|10|0|1|0|2026|100.00|0|Economique|Petit (< 80 m²)|2024|4|2
A07|2026-05-19|RABAT|Souissi|Terrain|Vente|2999999.99|5000|99|0|0|1990|600.00|36|Haut standing|Grand (> 150 m²)|2026|5|2
A08|2024-04-20|RABAT|Agdal|Villa|Vente|3500000.00|201|4|2|0|2030|17456.36|0|Luxe|Grand (> 150 m²)|2024|4|2
"""


@pytest.fixture(scope="module")
def staged(spark):
    extracted = dt.datetime(2024, 6, 3, 4, 0)
    rows = [(*r, extracted, "golden.csv", i + 2) for i, r in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, STAGING)


@pytest.fixture(scope="module")
def rules():
    return rules_as_of("2026-05-19")


@pytest.fixture(scope="module")
def clean(staged, rules):
    return clean_listings(staged, rules).cache()


def _fmt(v):
    if v is None:
        return "∅"
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    return str(v)


def test_clean_rows(clean):
    got = sorted("|".join(_fmt(v) for k, v in r.asDict().items() if k != "titre") for r in clean.collect())
    assert got == sorted(EXPECTED.strip().splitlines())


def test_reasons_account_for_every_row(staged, rules):
    counts = {r["reason"]: r["count"] for r in label_rows(staged, rules).groupBy("reason").count().collect()}
    assert counts == {"kept": 8, "later_copy": 3, "missing_id": 1, "missing_surface": 1, "missing_price": 1,
                      "price_below_1000": 1, "surface_out_of_range": 2}
    assert sum(counts.values()) == len(GOLDEN)


def test_rejected_rows_stay_as_delivered(staged, rules):
    labelled = label_rows(staged, rules).drop("reason")
    assert labelled.select(staged.columns).exceptAll(staged).isEmpty() and labelled.count() == staged.count()


def test_measures_are_read_before_the_shuffle(staged, rules):
    """Neither the text of a price nor that of a surface takes part in finding first copies."""
    plan = clean_unconformed(staged, rules)._jdf.queryExecution().optimizedPlan().toString()
    after, window, _ = plan.partition("Window [")
    assert window and not re.search(r"\b(prix|surface)#", after)


def test_star_dimensions_and_fact(spark, clean):
    dates = star.dim_date(clean)
    locations = star.dim_location(clean)
    characteristics = star.dim_characteristics(clean)
    assert (dates.count(), locations.count(), characteristics.count()) == (8, 5, 7)
    fact = star.fact_listings(clean, locations, characteristics)
    assert fact.count() == 8
    assert sorted(r["fact_key"] for r in fact.collect()) == list(range(1, 9))
    assert sorted(r["localisation_key"] for r in locations.collect()) == [1, 2, 3, 4, 5]
    flat = star.star_join(fact, dates, locations, characteristics)
    assert flat.filter("transaction IS NULL").count() == 1
    report = quality.check_foreign_keys(fact, {"date_key": dates, "localisation_key": locations,
                                               "caracteristique_key": characteristics})
    assert all(r["violations"] == 0 for r in report.collect())


def test_surrogate_keys_repeat_on_rerun(spark, clean):
    first = {tuple(r) for r in star.dim_characteristics(clean).collect()}
    second = {tuple(r) for r in star.dim_characteristics(clean.repartition(3)).collect()}
    assert first == second


def test_measures(clean):
    row = clean.agg(avg_price_per_m2()).first()
    kpis = reports.market_kpis(clean).first()
    assert kpis["listings"] == 8
    assert kpis["avg_price"] == pytest.approx(1387749.99875)
    assert kpis["avg_surface"] == pytest.approx(713.75)
    assert row["avg_price_m2"] == pytest.approx(6542.79, abs=0.005)


def test_monthly_growth_and_city_slice(clean):
    got = {(r["annee"], r["mois"]): (r["listings"], r["growth"]) for r in growth.monthly_growth(clean).collect()}
    assert got == {(2024, 1): (2, 0.0), (2024, 2): (3, 0.5), (2024, 4): (2, 0.0), (2026, 5): (1, 0.0)}
    fes = {(r["annee"], r["mois"]): (r["listings"], r["growth"])
           for r in growth.monthly_growth(clean, by=["ville"]).filter("ville = 'FES'").collect()}
    assert fes == {(2024, 1): (2, 0.0), (2024, 2): (0, -1.0)}


def test_all_listing_columns_are_strings():
    assert all(STAGING[c].dataType.simpleString() == "string" for c in LISTING_COLUMNS)


def test_period_comparison_grains(clean):
    years = {r["annee"]: (r["listings"], r["prev_listings"]) for r in growth.period_comparison(clean, grain="year").collect()}
    assert years == {2024: (7, 0), 2026: (1, 0)}
    quarters = {(r["annee"], r["trimestre"]): (r["listings"], r["growth"]) for r in growth.period_comparison(clean).collect()}
    assert quarters == {(2024, 1): (5, 0.0), (2024, 2): (2, -0.6), (2026, 2): (1, 0.0)}
    months = {(r["annee"], r["mois"]): r["prev_listings"] for r in growth.period_comparison(clean, grain="month").collect()}
    assert months == {(2024, 1): 0, (2024, 2): 2, (2024, 4): 0, (2026, 5): 0}
