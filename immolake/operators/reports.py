"""Dashboard reports over listing rows (the clean layer or the flattened star).

Each report is a grouping with the measures of ``measures``.  Inputs use the
clean layer's column names; ``immolake.operators.star.star_as_listings`` maps
the flattened star to them.  Shares are computed against a one-row total that
Spark broadcasts, so no report gathers listing rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.config import PRICE_BAND_TOP, PRICE_BANDS
from immolake.operators.measures import (
    avg_price,
    avg_price_per_m2,
    avg_surface,
    mean,
    total_listings,
)

SALE = "Vente"
RENT = "Location"


def _with_share(counts: DataFrame, count_col: str = "listings") -> DataFrame:
    """Adds ``share`` = count / total; the total is a sum over the already-grouped rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("share", F.col(count_col) / total.cast("double"))


def market_kpis(listings: DataFrame) -> DataFrame:
    """One row: number of listings, mean price and mean surface."""
    return listings.agg(total_listings(), avg_price(), avg_surface())


def market_measures(listings: DataFrame) -> DataFrame:
    """The four central measures per transaction value, NULL its own group."""
    return listings.groupBy("transaction").agg(
        total_listings(), avg_price(), avg_surface(), avg_price_per_m2())


def listings_by_city(listings: DataFrame) -> DataFrame:
    return listings.groupBy("ville").agg(total_listings())


def listings_over_time(listings: DataFrame, grain: str = "month", date_col: str = "date_publication") -> DataFrame:
    """Listings per period (``day``, ``month``, ``quarter`` or ``year``), keyed by its first day."""
    period = F.date_trunc(grain, F.col(date_col)).cast("date")
    return listings.groupBy(period.alias(grain)).agg(total_listings())


def price_volume_trend(listings: DataFrame, grain: str = "month", date_col: str = "date_publication") -> DataFrame:
    """Listing count and mean price together per period."""
    period = F.date_trunc(grain, F.col(date_col)).cast("date")
    return listings.groupBy(period.alias(grain)).agg(total_listings(), avg_price())


def share_by(listings: DataFrame, column: str) -> DataFrame:
    """Count and share of listings per value of ``column``; NULL is its own slice."""
    return _with_share(listings.groupBy(column).agg(total_listings()))


def share_by_type(listings: DataFrame) -> DataFrame:
    return share_by(listings, "type_bien")


def share_by_transaction(listings: DataFrame) -> DataFrame:
    return share_by(listings, "transaction")


def price_band_distribution(listings: DataFrame) -> DataFrame:
    """Count, share and mean price per price band."""
    counts = listings.groupBy("categorie_prix").agg(total_listings(), avg_price())
    return _with_share(counts).select("categorie_prix", "listings", "share", "avg_price")


def price_m2_by_geography(listings: DataFrame, level: Sequence[str] = ("ville", "quartier")) -> DataFrame:
    """Mean price per m² by city, or by city and district."""
    return listings.groupBy(*level).agg(total_listings(), avg_price_per_m2())


def segment_comparison(listings: DataFrame,
                       segment: Sequence[str] = ("type_bien", "transaction", "categorie_surface")) -> DataFrame:
    """All four measures per market segment."""
    return listings.groupBy(*segment).agg(total_listings(), avg_price(), avg_surface(), avg_price_per_m2())


def avg_price_by_type(listings: DataFrame) -> DataFrame:
    return listings.groupBy("type_bien").agg(avg_price(), total_listings())


def city_price_volume(listings: DataFrame) -> DataFrame:
    """Map data: mean price and volume per city."""
    return listings.groupBy("ville").agg(avg_price(), total_listings())


def city_district_matrix(listings: DataFrame) -> DataFrame:
    """Mean price by city and district, with city subtotals (level 1) and a grand total (level 2)."""
    rolled = listings.rollup("ville", "quartier").agg(
        F.grouping_id().alias("_gid"), avg_price(), total_listings())
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("ville", "quartier", level.cast("int").alias("level"), "avg_price", "listings")


def seasonality(listings: DataFrame) -> DataFrame:
    """Listings per quarter (``mois`` NULL) and per month within quarter, all years pooled."""
    rolled = listings.rollup(
        F.col("annonce_trimestre").alias("trimestre"), F.col("annonce_mois").alias("mois")
    ).agg(F.grouping_id().alias("_gid"), total_listings())
    return rolled.filter(F.col("_gid") < 3).select("trimestre", "mois", "listings")


def top_districts(listings: DataFrame, k: int = 10, by: str = "avg_price") -> DataFrame:
    """The ``k`` (city, district) pairs with the highest ``by`` (``avg_price``,
    ``avg_price_m2`` or ``listings``); ties by city then district."""
    grouped = listings.groupBy("ville", "quartier").agg(avg_price(), avg_price_per_m2(), total_listings())
    # The top-k is the feature; Spark plans it as a per-partition top-k then a final merge.
    ranked = grouped.orderBy(F.col(by).desc_nulls_last(), F.col("ville").asc(), F.col("quartier").asc()).limit(k)
    return ranked


def top_expensive_districts(listings: DataFrame, k: int = 10) -> DataFrame:
    return top_districts(listings, k, "avg_price").select("ville", "quartier", "avg_price", "listings")


def top_sale_districts(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive districts to buy in: sale listings only."""
    return top_expensive_districts(listings.filter(F.col("transaction") == SALE), k)


def top_districts_by_volume(listings: DataFrame, k: int = 10) -> DataFrame:
    return top_districts(listings, k, "listings").select("ville", "quartier", "listings")


def price_band_by_city_pivot(listings: DataFrame) -> DataFrame:
    """Listing counts with cities as rows and the four price bands as columns."""
    labels = [label for _, label in PRICE_BANDS] + [PRICE_BAND_TOP]
    names = ["economique", "moyen_standing", "haut_standing", "luxe"]
    pivot = listings.groupBy("ville").pivot("categorie_prix", labels).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(name) for label, name in zip(labels, names)]
    out = pivot.select("ville", *cols)
    return out.withColumn("listings", sum((F.col(n) for n in names), F.lit(0)).cast("long"))


def sale_rent_price_m2_by_city(listings: DataFrame) -> DataFrame:
    """Mean price per m² of sales and of rentals side by side per city."""
    is_sale = F.col("transaction") == SALE
    is_rent = F.col("transaction") == RENT
    return listings.groupBy("ville").agg(
        F.count_if(is_sale).alias("sale_listings"),
        mean(F.when(is_sale, F.col("prix_m2"))).alias("sale_price_m2"),
        F.count_if(is_rent).alias("rent_listings"),
        mean(F.when(is_rent, F.col("prix_m2"))).alias("rent_price_m2"),
    )


def rent_yield_by_district(listings: DataFrame) -> DataFrame:
    """Gross rental yield per district: 12 × mean rent per m² over mean sale price per m²."""
    is_sale = F.col("transaction") == SALE
    is_rent = F.col("transaction") == RENT
    g = listings.groupBy("ville", "quartier").agg(
        F.count_if(is_sale).alias("sale_listings"),
        F.count_if(is_rent).alias("rent_listings"),
        mean(F.when(is_sale, F.col("prix_m2"))).alias("sale_price_m2"),
        mean(F.when(is_rent, F.col("prix_m2"))).alias("rent_price_m2"),
    ).filter((F.col("sale_listings") > 0) & (F.col("rent_listings") > 0))
    return g.withColumn("gross_yield", F.lit(12.0) * F.col("rent_price_m2") / F.col("sale_price_m2"))


def district_coverage(listings: DataFrame, unknown: str = "Inconnu") -> DataFrame:
    """Per city: listings, distinct districts, and shares of unknown and blank districts."""
    return listings.groupBy("ville").agg(
        total_listings(),
        F.countDistinct("quartier").alias("districts"),
        (F.count_if(F.col("quartier") == unknown) / F.count(F.lit(1))).alias("unknown_share"),
        (F.count_if(F.col("quartier") == "") / F.count(F.lit(1))).alias("blank_share"),
    )


def relisted_properties(listings: DataFrame) -> DataFrame:
    """Groups of distinct ids sharing location, type, transaction, price, surface and bedrooms."""
    keys = ["ville", "quartier", "type_bien", "transaction", "prix_mad", "surface_m2", "nb_chambres"]
    return (
        listings.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("listings"), F.min("annonce_id").alias("first_id"))
        .filter(F.col("listings") >= 2)
    )


def bedroom_outliers(listings: DataFrame, lo: int = 0, hi: int = 20) -> DataFrame:
    """Listings whose (imputed) bedroom count lies outside [lo, hi]."""
    return listings.filter(~F.col("nb_chambres").between(lo, hi)).select("annonce_id", "nb_chambres")
