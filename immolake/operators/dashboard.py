"""The four dashboard pages under every saved view, from one pass over the listings.

All visuals are sums over the same listings in different groupings.  Spark
computes them together with grouping sets, so neither the listings of a view nor
the groups of a single visual are ever stored; what follows reads the few groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.operators import growth, slicers
from immolake.session import materialize

GROUPS = {
    "view": (),
    "city": ("ville",),
    "district": ("ville", "quartier"),
    "month": ("m",),
    "type": ("type_bien",),
    "transaction": ("transaction",),
    "band": ("categorie_prix",),
    "segment": ("type_bien", "transaction", "categorie_surface"),
}
COLUMNS = ("ville", "quartier", "m", "type_bien", "transaction", "categorie_prix", "categorie_surface")
SUMS = {"avg_price": "prix_mad", "avg_surface": "surface_m2", "avg_price_m2": "prix_m2"}


def grouped_views(listings: DataFrame, views: DataFrame) -> DataFrame:
    """Listings and means of every group of every view, ``grouping`` naming its set; ``whole`` ignores the view's period."""
    matched = slicers.with_views(listings.withColumn("m", slicers.month_index("date_publication")), views)
    inside = lambda c: F.when(F.col("in_period"), F.col(c).cast("double"))
    cells = matched.groupingSets([["filter_id", *columns] for columns in GROUPS.values()], "filter_id", *COLUMNS).agg(
        F.grouping_id().alias("left_out"), F.count_if("in_period").alias("listings"), F.count(F.lit(1)).alias("whole"),
        *[(F.sum(inside(c)) / F.count(inside(c))).alias(name) for name, c in SUMS.items()])
    grouping = F.lit(None)
    for name, columns in GROUPS.items():
        bits = sum(1 << i for i, c in enumerate(reversed(COLUMNS)) if c not in columns)
        grouping = F.when(F.col("left_out") == bits, name).otherwise(grouping)
    return cells.withColumn("grouping", grouping).drop("left_out")


def pages(listings: DataFrame, views: DataFrame, folder: str) -> DataFrame:
    """Every visual of the four pages: ``(filter_id, page, visual, row)`` with the visual's row as JSON.

    The groups are stored in ``folder``, a new one, and read by all visuals.
    """
    cells = materialize(grouped_views(listings, views), folder)
    cells = cells.withColumn("month", F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)))

    def groups(name: str, *columns: str) -> DataFrame:
        return cells.filter((F.col("grouping") == name) & (F.col("listings") > 0)).select("filter_id", *columns)

    def share(df: DataFrame) -> DataFrame:
        return df.withColumn("share", F.col("listings") / F.sum("listings").over(Window.partitionBy("filter_id")))

    def top(df: DataFrame, by: str, k: int = 10) -> DataFrame:
        w = Window.partitionBy("filter_id").orderBy(F.desc(by), "ville", "quartier")
        return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")

    districts = groups("district", "ville", "quartier", "listings", "avg_price")
    level = lambda name, number: groups(name, "ville", "quartier", F.lit(number).alias("level"), "avg_price", "listings")
    months = groups("month", "month", "listings").select(
        "filter_id", F.year("month").alias("annee"), F.quarter("month").alias("trimestre"), F.month("month").alias("mois"), "listings")
    headline = cells.filter("grouping = 'view'").select("filter_id", "listings", "avg_price", "avg_surface")
    visuals = {
        "overview.kpis": views.select("filter_id").join(headline, "filter_id", "left").fillna(0, ["listings"]),
        "overview.by_city": groups("city", "ville", "listings"),
        "overview.over_time": groups("month", "month", "listings"),
        "overview.by_type": share(groups("type", "type_bien", "listings")),
        "overview.by_transaction": share(groups("transaction", "transaction", "listings")),
        "prices.bands": share(groups("band", "categorie_prix", "listings", "avg_price")),
        "prices.m2_by_geography": groups("district", "ville", "quartier", "listings", "avg_price_m2"),
        "prices.segments": groups("segment", *GROUPS["segment"], "listings", *SUMS),
        "prices.by_type": groups("type", "type_bien", "avg_price", "listings"),
        "geography.map": groups("city", "ville", "avg_price", "listings"),
        "geography.price_matrix": level("district", 0).unionByName(level("city", 1)).unionByName(level("view", 3)),
        "geography.top_expensive": top(districts, "avg_price"),
        "geography.top_volume": top(districts, "listings"),
        "trends.price_volume": groups("month", "month", "listings", "avg_price"),
        "trends.seasonality": months.groupingSets(
            [["filter_id", "trimestre"], ["filter_id", "trimestre", "mois"]], "filter_id", "trimestre", "mois").agg(
            F.sum("listings").alias("listings")),
        "trends.quarter_comparison": growth.compare_periods(months.groupBy(
            "filter_id", (F.col("annee") * 4 + F.col("trimestre") - 1).alias("q")).agg(F.sum("listings").alias("listings")),
            ["filter_id"], 4, "trimestre"),
        "trends.monthly_growth": slicers.view_growth(
            cells.filter("grouping = 'month'").select("filter_id", "m", "listings", "whole"),
            listings.select("date_publication").distinct(), views),
    }
    out = None
    for name, visual in visuals.items():
        page, part = name.split(".")
        rows = visual.select("filter_id", F.lit(page).alias("page"), F.lit(part).alias("visual"),
                             F.to_json(F.struct(*[c for c in visual.columns if c != "filter_id"])).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
