"""Contact keys: phone numbers reduced to a hash so parties can be matched without exposing them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from casaflux.functions.text import col_of

KEY_DIGITS = 9
"""A Spanish subscriber number without country prefix has nine digits."""


def contact_key(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the last nine ASCII digits; null with fewer than nine."""
    digits = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.when(F.length(digits) >= KEY_DIGITS,
                  F.sha2(F.substring(digits, -KEY_DIGITS, KEY_DIGITS), 256))
