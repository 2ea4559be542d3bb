"""Analysis jobs over the staged records: growth, quantiles, sketches, staging
profiles and saved dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators import dashboard, growth, market, profiling, quantiles, sketches, slicers
from immolake.functions import normalize_city, null_tokens
from immolake.operators.cleaning import KEPT, label_rows
from immolake.session import materialize, run_folder, shared_dir
from immolake.plans.inputs import clean_from_staging, read_table, run_rules, staged_listings



def _sales(df: DataFrame) -> DataFrame:
    return df.filter(F.col("transaction") == "Vente")


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of the listing count against the previous calendar month."""
    return growth.monthly_growth(clean_from_staging(spark, data_dir))


def monthly_growth_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month listing growth per city."""
    return growth.monthly_growth(clean_from_staging(spark, data_dir), by=["ville"])


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter against the previous calendar quarter: counts and growth."""
    return growth.period_comparison(clean_from_staging(spark, data_dir))


def yoy_price_m2_by_city_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of the mean sale price per m² per city and type."""
    return growth.yoy_price_m2(clean_from_staging(spark, data_dir), ["ville", "type_bien"])


def median_price_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median sale price per m² per city."""
    sales = _sales(clean_from_staging(spark, data_dir))
    q = quantiles.exact_quantiles(sales, ["ville"], "prix_m2", {"median_price_m2": 0.5})
    return q.select("ville", F.col("n").alias("listings"), "median_price_m2")


def price_m2_outliers_by_city(spark: SparkSession, data_dir: str, min_listings: int = 20) -> DataFrame:
    """Sale listings whose price per m² lies beyond 1.5 interquartile ranges of their city's quartiles."""
    sales = _sales(clean_from_staging(spark, data_dir))
    q = quantiles.exact_quantiles(sales, ["ville"], "prix_m2", {"q1": 0.25, "q3": 0.75})
    q = q.filter(F.col("n") >= min_listings)
    iqr = F.col("q3") - F.col("q1")
    flagged = sales.join(q, "ville").filter(
        (F.col("prix_m2") < F.col("q1") - 1.5 * iqr) | (F.col("prix_m2") > F.col("q3") + 1.5 * iqr))
    return flagged.select("annonce_id", "ville", F.col("prix_m2").cast("double").alias("prix_m2"), "q1", "q3")


def approx_price_m2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of sale price per m² per city."""
    sales = _sales(clean_from_staging(spark, data_dir))
    q = quantiles.approx_quantiles(sales, ["ville"], "prix_m2", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    return q.select("ville", F.col("n").alias("listings"), "p25", "p50", "p75", "p90")


def approx_distinct_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listing ids per normalised city, over every delivery."""
    rules = run_rules(spark)
    staged = staged_listings(spark, data_dir)
    ids = null_tokens(F.col("annonce_id"), rules.null_tokens)
    city = normalize_city(null_tokens(F.col("ville"), rules.null_tokens), rules.city_fold_from, rules.city_fold_to)
    rows = staged.select(ids.alias("annonce_id"), city.alias("ville")).filter(
        F.col("annonce_id").isNotNull() & F.col("ville").isNotNull())
    return sketches.approx_distinct(rows, ["ville"], "annonce_id", rsd=0.01)


def approx_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts holding at least 1% of listings, counted in bounded memory."""
    return sketches.heavy_hitters_sketch(clean_from_staging(spark, data_dir), ["ville", "quartier"], 0.01, 0.001)


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, token, blank and distinct values per staged column."""
    return profiling.null_profile(staged_listings(spark, data_dir))


def staging_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values the cleaning rules cannot read, per column."""
    return profiling.parse_failures(staged_listings(spark, data_dir), run_rules(spark))


def staging_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once and records delivered twice verbatim."""
    return profiling.duplicates(staged_listings(spark, data_dir).drop("row_tag"))


def publication_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction: unreadable, future and late publication dates."""
    return profiling.publication_lag(staged_listings(spark, data_dir), run_rules(spark))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings and the normalised city each becomes."""
    return profiling.city_spellings(staged_listings(spark, data_dir), run_rules(spark))


def clean_rejects_by_reason(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every staged row accounted for: kept, or the first cleaning rule it failed.

    The dropped rows are written with their reason to a quarantine table
    (``quarantine_path``, by default a new folder under the shared folder).
    """
    staged = staged_listings(spark, data_dir)
    rules = run_rules(spark)
    target = quarantine_path or run_folder(spark, "clean-rejects")
    dropped = label_rows(staged, rules).filter(F.col("reason") != KEPT).drop("row_tag")
    dropped.write.mode("overwrite").parquet(target)
    return profiling.reasons(staged, rules)


def batch_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction: staged rows, new ids, rows kept, share rejected."""
    return profiling.extraction_scorecard(staged_listings(spark, data_dir), run_rules(spark))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking-price changes between successive extractions of a listing."""
    return profiling.price_changes(staged_listings(spark, data_dir), run_rules(spark))


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures under every saved dashboard view."""
    return slicers.saved_view_kpis(clean_from_staging(spark, data_dir), read_table(spark, data_dir, "report_filters"))


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visual of the four dashboard pages under every saved slicer set, in one long table."""
    shared_dir(spark)
    clean = clean_from_staging(spark, data_dir).checkpoint(eager=True)
    return dashboard.pages(clean, read_table(spark, data_dir, "report_filters"), run_folder(spark, "dashboard"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five listings closest to each one in surface and bedrooms, of its district, type and transaction."""
    return market.comparable_listings(materialize(clean_from_staging(spark, data_dir), run_folder(spark, "comparables")))


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks between a listing's first and last weekly extraction, per city and type."""
    staged = staged_listings(spark, data_dir)
    return profiling.listing_lifetime(staged, clean_from_staging(spark, data_dir), run_rules(spark))


def saved_filter_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month listing growth under every saved dashboard view."""
    return slicers.saved_view_monthly_growth(clean_from_staging(spark, data_dir),
                                             read_table(spark, data_dir, "report_filters"))


def active_stock_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on offer, new and about to leave, per city and weekly extraction."""
    return market.active_stock(staged_listings(spark, data_dir), clean_from_staging(spark, data_dir), run_rules(spark))


def district_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median sale price per m² per district, chained into an index."""
    return market.district_price_index(clean_from_staging(spark, data_dir), run_rules(spark).as_of_date)


def price_drop_before_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking-price change of listings that are no longer scraped."""
    return market.price_drops_before_withdrawal(staged_listings(spark, data_dir), run_rules(spark))
