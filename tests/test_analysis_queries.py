"""Growth, quantile, profile and saved-view queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from immolake.plans import analysis_jobs
from immolake.sql_library import reference_sql
from tests.helpers import assert_same, duck

QUERIES = [
    "monthly_growth", "monthly_growth_by_city", "period_comparison", "yoy_price_m2_by_city_type",
    "median_price_m2_by_city", "price_m2_outliers_by_city",
    "staging_null_profile", "staging_parse_failures", "staging_duplicates", "publication_lag_profile",
    "city_spelling_variants", "clean_rejects_by_reason", "batch_quality_scorecard",
    "listing_price_changes", "saved_filter_kpis", "listing_lifetime",
    "saved_filter_monthly_growth", "active_stock_by_week", "district_price_index", "comparable_listings",
]


@pytest.mark.parametrize("name", ["staging_duplicates", "clean_rejects_by_reason", "monthly_growth_by_city",
                                  "saved_filter_kpis", "listing_price_changes", "comparable_listings"])
def test_odd_rows(spark, odd_dir, name):
    result = getattr(analysis_jobs, name)(spark, odd_dir).toPandas()
    expected = duck(odd_dir, reference_sql()[name], ("annonces_raw", "report_filters"))
    assert_same(result, expected, list(result.columns))


def test_approx_top_districts_bounds(spark, sf001):
    got = {(r["ville"], r["quartier"]): r["listings"]
           for r in analysis_jobs.approx_top_districts(spark, sf001).collect()}
    exact = duck(sf001, "WITH c AS (" + reference_sql()["clean_listings"] + ") "
                 "SELECT ville, quartier, count(*) AS n FROM c GROUP BY 1, 2")
    n = int(exact["n"].sum())
    for rec in exact.itertuples(index=False):
        key, count = (rec.ville, rec.quartier), int(rec.n)
        if count >= 0.01 * n:
            assert key in got
        if key in got:
            assert count >= 0.009 * n and abs(got[key] - count) <= 0.001 * n


def test_dashboard_shows_every_view(spark, sf001):
    pages = analysis_jobs.dashboard_pages(spark, sf001)
    views = spark.read.parquet(f"{sf001}/report_filters.parquet").count()
    assert pages.filter("visual = 'kpis'").count() == views
    assert not pages.filter("visual = 'price_matrix'").isEmpty()


# Made-up prices: A falls and is withdrawn, B is still there, C has one usable price.
def test_price_drops_before_withdrawal(spark):
    from immolake.config import rules_as_of
    from immolake.operators.market import price_drops_before_withdrawal

    rows = [("A", "2000", 1, 1), ("A", "1900", 1, 2), ("A", "x", 2, 1), ("A", "950", 3, 1), ("A", "1425", 3, 0),
            ("B", "2000", 1, 3), ("B", "1000", 9, 1), ("C", "5000", 1, 4), ("C", "nan", 2, 4), (None, "5000", 1, 5)]
    staged = spark.createDataFrame(rows, "annonce_id string, prix string, week int, src_line long").selectExpr(
        "*", "'f' AS src_file", "'vente' AS transaction", "timestamp'2026-01-01 06:00:00' + make_dt_interval(week) AS date_extraction")
    got = price_drops_before_withdrawal(staged, rules_as_of("2026-05-19")).collect()
    assert [(r["annonce_id"], r["transaction"], r["first_price"], r["last_price"]) for r in got] == [("A", "Vente", 1900, 1425)]
    assert got[0]["change"] == pytest.approx(-0.25)
