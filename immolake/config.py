"""Rules and parameters of the listing pipeline, held in one frozen object."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The thirteen listing columns of a delivered CSV file, in the order of the export.
LISTING_COLUMNS: tuple[str, ...] = (
    "annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien",
    "transaction", "prix", "surface", "nb_chambres", "nb_salles_bain", "etage",
    "annee_construction",
)

# Whole-cell tokens that the cleaning step reads as missing (case-sensitive).
CLEAN_NULL_TOKENS: tuple[str, ...] = ("[null]", "nan")

# Whole-cell tokens that the CSV ingestion reads as missing, besides the empty cell.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Price bands: upper bounds (exclusive) and labels; prices from the last bound up are 'Luxe'.
PRICE_BANDS: tuple[tuple[float, str], ...] = (
    (300000.0, "Economique"),
    (1000000.0, "Moyen standing"),
    (3000000.0, "Haut standing"),
)
PRICE_BAND_TOP = "Luxe"

# Surface bands: below 80 m², up to and including 150 m², above.
SURFACE_SMALL_BELOW = 80.0
SURFACE_MEDIUM_UP_TO = 150.0
SURFACE_BAND_LABELS: tuple[str, str, str] = (
    "Petit (< 80 m²)", "Moyen (80-150 m²)", "Grand (> 150 m²)",
)


@dataclass(frozen=True)
class ListingRules:
    """Every constant the cleaning and feature rules depend on.

    ``as_of_date`` replaces missing or unreadable publication dates and
    ``reference_year`` is the year property ages are counted from.  Both are
    fixed once per run so that a rerun gives the same rows.
    """

    as_of_date: _dt.date = field(default_factory=_dt.date.today)
    reference_year: int = 2026
    null_tokens: tuple[str, ...] = CLEAN_NULL_TOKENS
    date_formats: tuple[str, ...] = ("yyyy-M-d",)
    min_price: float = 1000.0
    min_surface: float = 10.0
    max_surface: float = 5000.0
    default_rooms: int = 0
    default_bathrooms: int = 0
    default_floor: int = 0
    default_year_built: int = 2020
    default_district: str = "Inconnu"
    default_type: str = "Autre"
    # Accented capitals folded in city names, and what they become.
    city_fold_from: str = "ÈÉ"
    city_fold_to: str = "EE"
    # Opt-in rules the documentation promises but the original code lacks.
    bedroom_bounds: tuple[int, int] | None = None
    impute_transaction_as: str | None = None
    # Declared storage limits of the clean layer.
    id_max_length: int = 50
    money_precision: int = 12
    money_scale: int = 2


def rules_as_of(day: str | _dt.date, **overrides) -> ListingRules:
    """Rules with a fixed run date, given as ``YYYY-MM-DD`` or a date."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return ListingRules(as_of_date=day, **overrides)
