"""Column expressions for cleaning, normalizing and hashing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from deedlake.schemas import SALE_COLUMNS

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; `trim` removes only ASCII spaces."""
    return btrim(text, lit(_WHITESPACE))


def standardize(text: Column | str) -> Column:
    """Normalize a name for comparison by trimming and uppercasing it."""
    return upper(trim(text))


def is_filled(text: Column | str) -> Column:
    """Return whether the text contains a non-space character. Never returns null."""
    return coalesce(trim(text) != "", lit(False))


def address_key(address: Column) -> Column:
    """Normalize an address for comparison by uppercasing it and collapsing repeated spaces."""
    single_spaced = regexp_replace(address, " {2,}", " ")
    return upper(when(address.contains("  "), single_spaced).otherwise(address))


def filing_key() -> Column:
    """Return a hash key shared by bronze rows whose sale fields are all equal.

    Each field is length-prefixed, so null differs from '' and field boundaries are unambiguous.
    With SHA-256 truncated to 128 bits, the collision probability across a trillion filings is
    below 1 in 10**14.
    """
    parts = ", ".join(
        f"string(coalesce(octet_length({c}), -1)), {c}" for c in SALE_COLUMNS
    )
    return expr(f"unhex(left(sha2(concat_ws(':', {parts}), 256), 32))").alias(
        "filing_key"
    )
