"""Factories for common row validation rules."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, size

from dropgate.feeds.feed import Rule
from dropgate.functions.dates import DateFormat, parse_date_multi
from dropgate.functions.numbers import has_non_digit, is_integer
from dropgate.functions.text import is_blank


def rule_any_present(
    name: str, reason: str, columns: Sequence[str], blank: bool = False
) -> Rule:
    """Reject rows where all ``columns`` are null. With ``blank``, blank strings count as null."""
    is_missing = is_blank if blank else isnull
    return Rule(name, reason, lambda: reduce(and_, map(is_missing, map(col, columns))))


def rule_digits(name: str, reason: str, column: str) -> Rule:
    """Reject any character outside 0-9. Nulls, empty strings and digits of any length pass."""
    return Rule(name, reason, lambda: has_non_digit(col(column)), column)


def rule_integers(name: str, reason: str, columns: Sequence[str]) -> Rule:
    """Require each column to be blank or an integer, with an optional sign and padding."""

    def is_invalid(column: str) -> Column:
        return ~is_blank(col(column)) & ~is_integer(col(column))

    return Rule(name, reason, lambda: reduce(or_, map(is_invalid, columns)))


def rule_valid_date(
    name: str, reason: str, column: str, formats: Sequence[DateFormat]
) -> Rule:
    """Reject values that are neither blank nor a valid date in one of ``formats``."""

    def is_invalid() -> Column:
        return ~is_blank(col(column)) & parse_date_multi(col(column), formats).isNull()

    return Rule(name, reason, is_invalid, column)


def rule_field_count(name: str, reason: str, expected_count: int) -> Rule:
    """Reject records with too few or too many fields. Requires the ``fields`` array column."""
    return Rule(name, reason, lambda: size("fields") != expected_count)
