"""Parse counts and coordinates. Unparseable text yields null so callers can choose defaults."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from dropgate.functions.text import strip

_SIGNED_DIGITS = r"(?U)\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL = (
    r"[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|(?i:infinity|inf))|(?i:nan)"
)


def has_non_digit(text: Column) -> Column:
    """Check for any character outside 0-9. Return false for nulls and empty strings."""
    return text.isNotNull() & text.rlike("[^0-9]")


def digits_to_int(text: Column, default: int | None = None) -> Column:
    """Parse an all-digit string. Return null on 32-bit overflow and ``default`` for other input."""
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("int")).otherwise(default)


def is_integer(text: Column) -> Column:
    """Check for an integer of any length, with an optional sign and surrounding whitespace."""
    return text.rlike(_SIGNED_DIGITS)


def signed_to_int(text: Column) -> Column:
    return when(is_integer(text), strip(text).try_cast("int"))


def repair_count(text: Column) -> Column:
    """Normalize count formatting: `` 3``, ``+3`` and ``3.0`` all become ``3``.

    Strings that are empty or contain only spaces and tabs become null. Any other value is returned
    unchanged.
    """
    normalized = regexp_replace(text, r"\A[ \t]*+\+?([0-9]++)(?:\.0++)?[ \t]*+\z", "$1")
    return when(text.rlike(r"[^ \t]"), normalized)


def split_lat_lon(location: Column) -> tuple[Column, Column]:
    """The first two comma-separated numbers of ``(29.95, -90.07)``, each read on its own."""
    coordinates = replace(replace(location, lit("(")), lit(")"))
    number_pattern = rf"\s*+({_DECIMAL})\s*+(?:,|\z)"
    latitude = regexp_extract(coordinates, rf"\A{number_pattern}", 1)
    longitude = regexp_extract(coordinates, rf"\A[^,]*+,{number_pattern}", 1)
    return latitude.try_cast("double"), longitude.try_cast("double")


def grid_to_int(text: Column) -> Column:
    """Parse a decimal and truncate it toward zero. Exponents and digit separators yield null.

    The fractional part is stripped as text because casting through a double could round a value
    just below an integer up to that integer.
    """
    integer_part = regexp_extract(text, r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z", 1)
    is_fraction_only = text.rlike(r"\A\s*+[+-]?\.\d++\s*+\z")
    return coalesce(integer_part.try_cast("int"), when(is_fraction_only, 0))
