"""Text rules: missing-value tokens, Unicode trimming and label normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that count as white space when trimming: every code point for
# which Python's str.isspace() is true.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r"                  # tab, line feed, vertical tab, form feed, carriage return
    "\x1c\x1d\x1e\x1f"                # file, group, record and unit separators
    "\x20\x85\xa0\u1680"              # space, next line, no-break space, ogham space mark
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # en quad .. hair space
    "\u2028\u2029"                    # line and paragraph separators
    "\u202f\u205f\u3000"              # narrow no-break, medium mathematical, ideographic space
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """NULL where the whole cell equals one of ``tokens`` (case-sensitive), else the cell."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; Spark's ``trim`` only removes spaces."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL cell that is empty or only white space."""
    c = _col(c)
    return c.isNotNull() & (F.length(strip_ws(c)) == 0)


def normalize_city(c: Column | str, fold_from: str = "ÈÉ", fold_to: str = "EE") -> Column:
    """Trimmed, upper-cased city with the given accented capitals folded; NULL stays NULL."""
    return F.translate(F.upper(strip_ws(c)), fold_from, fold_to)


def normalize_label(c: Column | str) -> Column:
    """Trimmed label with the first character upper-cased and the rest lower-cased.

    ``hay RIAD`` becomes ``Hay riad`` (``initcap`` would give ``Hay Riad``); an
    all-blank cell becomes the empty string and NULL stays NULL.
    """
    t = strip_ws(c)
    return F.concat(F.upper(F.substr(t, F.lit(1), F.lit(1))), F.lower(F.substr(t, F.lit(2))))
