"""How the market moves: stock on offer, price indices and withdrawn listings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.config import ListingRules
from immolake.functions import normalize_label, null_tokens, parse_number, utc_date
from immolake.operators.star import null_safe_on


def active_stock(staged: DataFrame, clean: DataFrame, rules: ListingRules) -> DataFrame:
    """Listings on offer per city and extraction day: ``(ville, extraction_day, active, entered, leaving)``.

    A listing is on offer from the first to the last day its id was delivered.
    """
    seen = staged.select(null_tokens(F.col("annonce_id"), rules.null_tokens).alias("annonce_id"),
                         utc_date("date_extraction").alias("day"))
    spans = seen.groupBy("annonce_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    moves = clean.select("annonce_id", "ville").join(spans, "annonce_id").groupBy("ville", "first", "last").count()
    # A few thousand rows per city at most from here on: its days, and pairs of days.
    days = F.broadcast(seen.select(F.col("day").alias("extraction_day")).distinct())
    return moves.join(days, F.col("extraction_day").between(F.col("first"), F.col("last"))).groupBy(
        "ville", "extraction_day").agg(
        F.sum("count").alias("active"),
        F.sum(F.when(F.col("first") == F.col("extraction_day"), F.col("count")).otherwise(0)).alias("entered"),
        F.sum(F.when(F.col("last") == F.col("extraction_day"), F.col("count")).otherwise(0)).alias("leaving"))


def district_price_index(clean: DataFrame, until: _dt.date) -> DataFrame:
    """Monthly median sale price per m² per district, and its index (100 in the first month).

    Months run without gaps to ``until`` or the last sale; one without sales repeats the month before.
    """
    sales = clean.filter(F.col("transaction") == "Vente").groupBy(
        "ville", "quartier", F.trunc("date_publication", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.median(F.col("prix_m2").cast("double")).alias("median_price_m2"))
    district = Window.partitionBy("ville", "quartier").orderBy("month")
    following = F.lead("month").over(district)
    end = F.coalesce(F.add_months(following, -1), F.greatest("month", F.trunc(F.lit(until).cast("date"), "month")))
    first = F.first("median_price_m2").over(district)
    runs = sales.withColumn("price_index", 100 * F.col("median_price_m2") / first).withColumn("until", end)
    filled = runs.select("ville", "quartier", F.posexplode(F.sequence("month", "until", F.expr("interval 1 month"))).alias(
        "gap", "month"), "sales", "median_price_m2", "price_index")
    return filled.select("ville", "quartier", "month", F.when(F.col("gap") == 0, F.col("sales")).otherwise(0).alias("sales"),
                         "median_price_m2", "price_index")


def price_drops_before_withdrawal(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """First and last asking price of listings that the latest extraction day no longer delivers.

    Only listings priced in two or more extractions are returned.
    """
    price = parse_number(null_tokens(F.col("prix"), rules.null_tokens))
    rows = staged.select(
        null_tokens(F.col("annonce_id"), rules.null_tokens).alias("annonce_id"), "date_extraction", "src_file", "src_line",
        F.when((price >= 1000) & (price < float("inf")), price).alias("price"),
        normalize_label(null_tokens(F.col("transaction"), rules.null_tokens)).alias("transaction")).filter(
        F.col("annonce_id").isNotNull())
    latest = staged.agg(F.max(utc_date("date_extraction"))).first()[0]
    per_extraction = rows.groupBy("annonce_id", "date_extraction").agg(F.max_by(
        F.struct("price", "transaction"), F.when(F.col("price").isNotNull(), F.struct("src_file", "src_line"))).alias("row"))
    priced = F.when(F.col("row.price").isNotNull(), F.col("date_extraction"))
    listings = per_extraction.groupBy("annonce_id").agg(
        F.max("date_extraction").alias("last_seen"), F.count(priced).alias("n"),
        F.min_by("row", priced).alias("first"), F.max_by("row", priced).alias("last"))
    return listings.filter((F.col("n") >= 2) & (utc_date("last_seen") < F.lit(latest))).select(
        "annonce_id", F.col("last.transaction").alias("transaction"), "last_seen",
        F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"),
        (F.col("last.price") / F.col("first.price") - 1).alias("change"))


def comparable_listings(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` closest other listings of each listing's district, type and transaction.

    ``(annonce_id, rank, comparable_id, surface_gap, prix_m2, comparable_prix_m2)``,
    ranked by the difference in surface, then in bedrooms, then by id.  Only the
    first ``k + 1`` ids of listings alike in all of these can be anybody's
    comparable, and they are found within as many surfaces to either side, so a
    large district is searched by surface and not listing by listing.
    """
    market = ["ville", "quartier", "type_bien", "transaction"]
    alike = Window.partitionBy(*market, "surface_m2", "nb_chambres").orderBy("annonce_id")
    first = clean.select(*market, "surface_m2", "nb_chambres", "annonce_id", "prix_m2").withColumn(
        "place", F.row_number().over(alike)).filter(F.col("place") <= k + 1)
    surfaces = first.groupBy(*market, "surface_m2").agg(
        F.collect_list(F.struct("surface_m2", "nb_chambres", "annonce_id", "prix_m2")).alias("here"))
    around = Window.partitionBy(*market).orderBy("surface_m2").rowsBetween(-k - 1, k + 1)
    near = surfaces.withColumn("near", F.flatten(F.collect_list("here").over(around)))
    near = near.withColumn("nb_chambres", F.explode(F.array_distinct(F.transform("here", lambda x: x["nb_chambres"]))))
    closest = F.slice(F.array_sort(F.transform("near", lambda x: F.struct(
        F.abs(x["surface_m2"] - F.col("surface_m2")).alias("gap"), F.abs(x["nb_chambres"] - F.col("nb_chambres")).alias("rooms"),
        x["annonce_id"].alias("id"), x["surface_m2"].alias("surface_m2"), x["prix_m2"].alias("prix_m2")))), 1, k + 1)
    keys = [*market, "surface_m2", "nb_chambres"]
    cells = near.select(*keys, closest.alias("closest")).alias("_dim")
    found = clean.alias("_facts").join(cells, null_safe_on("_facts", "_dim", keys)).select(
        "_facts.annonce_id", "_facts.surface_m2", "_facts.prix_m2", F.posexplode(F.slice(F.filter(
            "_dim.closest", lambda x: x["id"] != F.col("_facts.annonce_id")), 1, k)).alias("at", "other"))
    return found.select("annonce_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("comparable_id"),
                        (F.col("other.surface_m2") - F.col("surface_m2")).alias("surface_gap"), "prix_m2",
                        F.col("other.prix_m2").alias("comparable_prix_m2"))
