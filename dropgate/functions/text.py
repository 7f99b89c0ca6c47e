"""Column functions for handling blanks, cleaning names, and normalizing and hashing text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    sha2,
    to_json,
    trim,
    unhex,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_NON_WHITESPACE = r"(?U)\S"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only Unicode whitespace."""
    return text.isNull() | ~text.rlike(_NON_WHITESPACE)


def blank_to_null(text: Column) -> Column:
    return when(text.rlike(_NON_WHITESPACE), text)


def drop_leading_digits(text: Column) -> Column:
    """Remove leading digits, then trim spaces. Digits after a leading space are preserved."""
    return trim(ltrim(text, lit("0123456789")))


def title_case(text: Column) -> Column:
    """Capitalize the first letter of each space-separated word and lowercase the rest."""
    return initcap(text)


def clean_name(name: Column) -> Column:
    """Remove leading digits from a name, trim it and convert it to title case.

    ``12 oak INN`` becomes ``Oak Inn``, ``123`` becomes an empty string, and null stays null.
    """
    return title_case(drop_leading_digits(name))


def fill_from_column(text: Column, fallback: Column, blank: bool = False) -> Column:
    """Fill nulls in ``text`` from ``fallback``. If ``blank`` is set, fill blank strings too."""
    return coalesce(blank_to_null(text) if blank else text, fallback)


def fill_constant(text: Column, value: str, blank: bool = False) -> Column:
    return fill_from_column(text, lit(value), blank)


def cross_fill(name: Column, address: Column) -> tuple[Column, Column]:
    """Return the cleaned name and title-cased address, filling each from the other if blank."""
    filled_address = fill_from_column(title_case(address), name, blank=True)
    filled_name = fill_from_column(
        clean_name(name), drop_leading_digits(filled_address), blank=True
    )
    return filled_name, filled_address


def header_key(header: Column) -> Column:
    """Normalize a header for comparison: strip, lowercase and replace ``_`` with a space."""
    return lower(replace(strip(header), lit("_"), lit(" ")))


def comparison_key(text: Column) -> Column:
    """Normalize an address or type for comparison: trim spaces and lowercase."""
    return lower(trim(text))


def value_pattern(text: Column) -> Column:
    """Return a format mask, with ``9`` per run of digits and ``a`` per run of ASCII letters."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")


def record_digest(columns: Sequence[str]) -> Column:
    """Hash string columns to 32 bytes to reduce shuffle size. Nulls and empty strings differ."""
    return bytes_digest(to_json(array(*columns)))


def bytes_digest(value: Column) -> Column:
    """Hash a value with SHA-256, which is safe for equality checks even on adversarial input.

    The result is non-nullable, so a join on it doesn't recompute the hash for a null check.
    """
    return coalesce(unhex(sha2(value, 256)), lit(b""))
