"""Number and date parsing with a fixed grammar, NULL on failure.

Spark's own casts accept more than the listing rules allow (``12d``, ``0x1p3``,
``NaN``), so each parse first checks the text against an explicit grammar and
only then casts.  Everything stays a built-in expression, inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with optional sign, fraction and exponent, padded by white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A year-month-day date, month and day of one or two digits, nothing around it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """The number written in ``c`` as a double; NULL when it breaks the grammar or is not finite."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_int(c: Column | str) -> Column:
    """``parse_number`` truncated toward zero: ``2.7`` gives 2 and ``-1.5`` gives -1.

    The result is a whole-valued double; storage casts it to ``int`` after the
    type checks, so an out-of-range count is reported instead of raised midway.
    """
    x = parse_number(c)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def is_readable_date(c: Column | str, formats: Sequence[str] = ("yyyy-M-d",)) -> Column:
    """True when the whole cell is a real calendar date in one of ``formats``."""
    return parse_date(c, formats).isNotNull()


def parse_date(c: Column | str, formats: Sequence[str] = ("yyyy-M-d",)) -> Column:
    """The date written in ``c``, trying ``formats`` in order; NULL when none reads it.

    Impossible dates such as ``2024-02-30`` and values with a time part are NULL.
    """
    c = _col(c)
    attempts = [F.try_to_date(c, f) for f in formats]
    parsed = attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)
    if tuple(formats) == ("yyyy-M-d",):
        return F.when(c.rlike(DATE_PATTERN), parsed)
    return parsed
