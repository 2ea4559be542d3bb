"""Derived listing features: price per m², age, bands, calendar parts, safe division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.config import (
    PRICE_BAND_TOP,
    PRICE_BANDS,
    SURFACE_BAND_LABELS,
    SURFACE_MEDIUM_UP_TO,
    SURFACE_SMALL_BELOW,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_per_m2(price: Column | str, surface: Column | str) -> Column:
    """Price over surface to the cent, ties to even on the scaled value; 0 if surface ≤ 0."""
    p, s = _col(price), _col(surface)
    return F.when(s > 0, F.rint(p / s * 100) / 100).otherwise(F.lit(0.0))


def property_age(year_built: Column | str, reference_year: int) -> Column:
    """Years since construction at ``reference_year``, never negative."""
    return F.greatest(F.lit(0), F.lit(reference_year) - _col(year_built))


def price_band(price: Column | str,
               bands: Sequence[tuple[float, str]] = PRICE_BANDS,
               top: str = PRICE_BAND_TOP) -> Column:
    """First band whose exclusive upper bound exceeds the price, else ``top``."""
    p = _col(price)
    expr = None
    for bound, label in bands:
        expr = F.when(p < bound, label) if expr is None else expr.when(p < bound, label)
    return expr.otherwise(top)


def surface_band(surface: Column | str,
                 small_below: float = SURFACE_SMALL_BELOW,
                 medium_up_to: float = SURFACE_MEDIUM_UP_TO,
                 labels: Sequence[str] = SURFACE_BAND_LABELS) -> Column:
    """Small below ``small_below``, medium up to and including ``medium_up_to``, else large."""
    s = _col(surface)
    return F.when(s < small_below, labels[0]).when(s <= medium_up_to, labels[1]).otherwise(labels[2])


def date_parts(d: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and calendar quarter of a date."""
    d = _col(d)
    return F.year(d), F.month(d), F.quarter(d)


def safe_divide(a: Column | str, b: Column | str, fallback: float | None = 0.0) -> Column:
    """``a / b`` as a double, ``fallback`` when ``b`` is zero or NULL."""
    a, b = _col(a), _col(b)
    fb = F.lit(fallback).cast("double")
    return F.when(F.coalesce(b, F.lit(0)) == 0, fb).otherwise(a.cast("double") / b.cast("double"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
