"""Words of lower-cased UTF-8 texts, as the text models read them."""

from __future__ import annotations

# ASCII punctuation separates words like white space does.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a lower-cased UTF-8 text."""
    return text.translate(_SPACED).split()
