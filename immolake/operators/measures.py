"""The dashboard's central measures as aggregate columns, usable under any grouping.

Averages are the sum as a double divided by the count of non-NULL values, so a
decimal column gives the same double in every engine.  Over no rows the count
is 0 and the averages are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("double")) / F.count(c)


def total_listings(alias: str = "listings") -> Column:
    return F.count(F.lit(1)).alias(alias)


def avg_price(alias: str = "avg_price") -> Column:
    return mean("prix_mad").alias(alias)


def avg_surface(alias: str = "avg_surface") -> Column:
    return mean("surface_m2").alias(alias)


def avg_price_per_m2(alias: str = "avg_price_m2") -> Column:
    """Mean of the per-listing price per m², not total price over total surface."""
    return mean("prix_m2").alias(alias)
