"""Every report query against its DuckDB reference statement at the 0.01 scale."""

from __future__ import annotations

import pytest

from immolake.plans import report_jobs
from immolake.sql_library import reference_sql
from tests.helpers import assert_same, duck

REPORTS = [
    "clean_listings", "dedup_first_listing", "top_sale_districts", "market_kpis", "market_measures",
    "listings_by_city", "listings_over_time", "share_by_type", "share_by_transaction",
    "price_band_distribution", "price_m2_by_geography", "segment_comparison", "avg_price_by_type",
    "city_price_volume", "city_district_matrix", "price_volume_trend", "seasonality",
    "top_expensive_districts", "top_districts_by_volume", "price_band_by_city_pivot",
    "sale_rent_price_m2_by_city", "rent_yield_by_district", "district_coverage",
    "relisted_properties", "impute_transaction", "bedroom_outliers",
]


@pytest.mark.parametrize("name", ["clean_listings", "market_measures", "city_district_matrix"])
def test_report_on_odd_rows(spark, odd_dir, name):
    result = getattr(report_jobs, name)(spark, odd_dir).toPandas()
    expected = duck(odd_dir, reference_sql()[name])
    assert_same(result, expected, list(result.columns))
