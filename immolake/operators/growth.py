"""Time intelligence: period-over-period growth of listing counts and prices.

The previous period is always the previous *calendar* period, found by an
equi-join on a period index (``year * 12 + month - 1`` or
``year * 4 + quarter - 1``) shifted by one, not by ``lag``, which would skip
over a gap.  Counts are aggregated first, so the joins only see one row per
period (and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions import safe_divide
from immolake.operators.measures import mean


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` matching NULL to NULL, keeping the left key columns once."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    rest = [c for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in rest])


def _month_index(year: str, month: str):
    return F.col(year) * 12 + F.col(month) - 1


def _quarter_index(year: str, quarter: str):
    return F.col(year) * 4 + F.col(quarter) - 1


def _growth(listings: str = "listings", prev: str = "prev_listings"):
    """(n - prev) / prev, and 0 when the previous period is empty."""
    return safe_divide(F.col(listings) - F.col(prev), F.col(prev), 0.0)


def monthly_growth(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Month-over-month growth of the listing count, optionally per group ``by``.

    Months are those of the unsliced date dimension (months with any listing).
    Within a group, a month is reported when the group has listings in it or
    in the month before, so a month falling to none shows growth -1.
    """
    idx = _month_index("annonce_annee", "annonce_mois")
    months = listings.select(idx.alias("m")).distinct()
    counts = listings.groupBy(*by, idx.alias("m")).agg(F.count(F.lit(1)).alias("listings"))
    prev = counts.select(*by, (F.col("m") + 1).alias("m"), F.col("listings").alias("prev_listings"))
    candidates = counts.select(*by, "m").unionByName(prev.select(*by, "m")).distinct().join(months, "m")
    out = _join_on(_join_on(candidates, counts, [*by, "m"], "left"), prev, [*by, "m"], "left")
    out = out.fillna(0, ["listings", "prev_listings"])
    return out.select(
        *by,
        F.floor(F.col("m") / 12).cast("int").alias("annee"),
        (F.col("m") % 12 + 1).cast("int").alias("mois"),
        F.col("listings").cast("long"), F.col("prev_listings").cast("long"),
        _growth().alias("growth"),
    )


def period_comparison(listings: DataFrame, by: Sequence[str] = (), grain: str = "quarter") -> DataFrame:
    """Period N against the whole calendar period N-1 (``month``, ``quarter`` or ``year``),
    for periods holding listings."""
    if grain == "month":
        idx, per_year, part = _month_index("annonce_annee", "annonce_mois"), 12, "mois"
    elif grain == "quarter":
        idx, per_year, part = _quarter_index("annonce_annee", "annonce_trimestre"), 4, "trimestre"
    elif grain == "year":
        idx, per_year, part = F.col("annonce_annee"), 1, None
    else:
        raise ValueError(f"unknown grain {grain!r}")
    counts = listings.groupBy(*by, idx.alias("q")).agg(F.count(F.lit(1)).alias("listings"))
    return compare_periods(counts, by, per_year, part)


def compare_periods(counts: DataFrame, by: Sequence[str], per_year: int, part: str | None) -> DataFrame:
    """Period N against N-1 from ``listings`` per group and period index ``q``, of which a year has ``per_year``."""
    prev = counts.select(*by, (F.col("q") + 1).alias("q"), F.col("listings").alias("prev_listings"))
    out = _join_on(counts, prev, [*by, "q"], "left").fillna(0, ["prev_listings"])
    parts = [F.floor(F.col("q") / per_year).cast("int").alias("annee")]
    if part:
        parts.append((F.col("q") % per_year + 1).cast("int").alias(part))
    return out.select(*by, *parts, F.col("listings").cast("long"), F.col("prev_listings").cast("long"),
                      _growth().alias("growth"))


def yoy_price_m2(listings: DataFrame, by: Sequence[str] = ("ville", "type_bien")) -> DataFrame:
    """Year-over-year change of the mean price per m² per group, sales only."""
    sales = listings.filter(F.col("transaction") == "Vente")
    yearly = sales.groupBy(*by, F.col("annonce_annee").cast("int").alias("annee")).agg(
        F.count(F.lit(1)).alias("listings"), mean("prix_m2").alias("avg_price_m2"))
    prev = yearly.select(*by, (F.col("annee") + 1).alias("annee"), F.col("avg_price_m2").alias("prev_avg_price_m2"))
    out = _join_on(yearly, prev, [*by, "annee"], "left")
    return out.select(
        *by, "annee", "listings", "avg_price_m2", "prev_avg_price_m2",
        (F.col("avg_price_m2") / F.col("prev_avg_price_m2") - 1).alias("change"),
    )
