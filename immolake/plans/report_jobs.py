"""Report jobs: each reads the staged records of a data folder, cleans them and
answers one dashboard question.

The clean rows are exactly the rows of the flattened star (the star join loses
nothing), so the reports group the clean rows directly: one scan, the keep-first
shuffle, then a partially aggregated grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators import reports
from immolake.operators.cleaning import DELIVERY_ORDER, ROW_TAG, apply_null_tokens, keep_first
from immolake.plans.inputs import clean_from_staging, run_rules, staged_listings
from immolake.plans.pipelines import run_clean
from immolake.session import run_folder
from immolake.sources.warehouse import Warehouse


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean layer, checked, stored and audited: one typed, validated, enriched row per listing id."""
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    run_clean(wh, run_rules(spark), staged=staged_listings(spark, data_dir))
    return wh.read("clean", "cls_annonces")


def dedup_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered record of every listing id (NULL ids form one group)."""
    staged = staged_listings(spark, data_dir)
    ids = apply_null_tokens(staged, ["annonce_id"], run_rules(spark).null_tokens)
    firsts = keep_first(ids, ["annonce_id"], [*DELIVERY_ORDER, ROW_TAG])
    return firsts.select("annonce_id", "src_file", "src_line", "date_extraction", "prix")


def top_sale_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive districts to buy in, by mean sale price."""
    return reports.top_sale_districts(clean_from_staging(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cards: number of listings, mean price and mean surface."""
    return reports.market_kpis(clean_from_staging(spark, data_dir))


def market_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean price, mean surface and mean price per m² per transaction type."""
    return reports.market_measures(clean_from_staging(spark, data_dir))


def listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listings per city."""
    return reports.listings_by_city(clean_from_staging(spark, data_dir))


def listings_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listings per publication month."""
    return reports.listings_over_time(clean_from_staging(spark, data_dir), "month")


def share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of listings per property type."""
    return reports.share_by_type(clean_from_staging(spark, data_dir))


def share_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale versus rental split; a missing transaction is its own slice."""
    return reports.share_by_transaction(clean_from_staging(spark, data_dir))


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and mean price per price band."""
    return reports.price_band_distribution(clean_from_staging(spark, data_dir))


def price_m2_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per m² per city and district."""
    return reports.price_m2_by_geography(clean_from_staging(spark, data_dir))


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures per property type, transaction and surface band."""
    return reports.segment_comparison(clean_from_staging(spark, data_dir))


def avg_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing price per property type."""
    return reports.avg_price_by_type(clean_from_staging(spark, data_dir))


def city_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map data: mean price and listing volume per city."""
    return reports.city_price_volume(clean_from_staging(spark, data_dir))


def city_district_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price by city and district with city subtotals and a grand total."""
    return reports.city_district_matrix(clean_from_staging(spark, data_dir))


def price_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and listing count per publication month."""
    return reports.price_volume_trend(clean_from_staging(spark, data_dir), "month")


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per quarter and per month within quarter, all years pooled."""
    return reports.seasonality(clean_from_staging(spark, data_dir))


def top_expensive_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten districts with the highest mean price."""
    return reports.top_expensive_districts(clean_from_staging(spark, data_dir))


def top_districts_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten districts with the most listings."""
    return reports.top_districts_by_volume(clean_from_staging(spark, data_dir))


def price_band_by_city_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing counts with cities as rows and price bands as columns."""
    return reports.price_band_by_city_pivot(clean_from_staging(spark, data_dir))


def sale_rent_price_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per m² of sales and of rentals side by side per city."""
    return reports.sale_rent_price_m2_by_city(clean_from_staging(spark, data_dir))


def rent_yield_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross rental yield per district with both sales and rentals."""
    return reports.rent_yield_by_district(clean_from_staging(spark, data_dir))


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: districts seen and shares of unknown and blank districts."""
    return reports.district_coverage(clean_from_staging(spark, data_dir))


def relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ids identical in location, type, transaction, price, surface and bedrooms."""
    return reports.relisted_properties(clean_from_staging(spark, data_dir))


def impute_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per transaction with the opt-in imputation of a missing one as 'Inconnu'."""
    clean = clean_from_staging(spark, data_dir, impute_transaction_as="Inconnu")
    return clean.groupBy("transaction").agg(F.count(F.lit(1)).alias("listings"))


def bedroom_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings that the opt-in bedroom rule (0 to 20 bedrooms) would remove."""
    return reports.bedroom_outliers(clean_from_staging(spark, data_dir), 0, 20)
