"""Column expressions used by the operators: parsing, text rules and features."""

from immolake.functions.features import (
    date_parts,
    price_band,
    price_per_m2,
    property_age,
    safe_divide,
    surface_band,
    utc_date,
)
from immolake.functions.parsing import (
    NUMBER_PATTERN,
    is_readable_date,
    parse_date,
    parse_int,
    parse_number,
)
from immolake.functions.text import (
    UNICODE_WHITESPACE,
    is_blank,
    normalize_city,
    normalize_label,
    null_tokens,
    strip_ws,
)

__all__ = [
    "NUMBER_PATTERN", "UNICODE_WHITESPACE", "date_parts", "is_blank", "is_readable_date",
    "normalize_city", "normalize_label", "null_tokens", "parse_date", "parse_int",
    "parse_number", "price_band", "price_per_m2", "property_age", "safe_divide",
    "strip_ws", "surface_band", "utc_date",
]
