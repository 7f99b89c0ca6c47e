"""Expressions for parsing dates in mixed formats.

Formats are regular expressions rather than datetime patterns. They must accept one-digit fields,
literal two-digit years and trailing text, and must not depend on the session's parser policy,
locale or time zone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    unix_micros,
    when,
)

_MICROS_PER_DAY = 86_400_000_000

_START = r"\A[ \t]*+"
_DAY = r"(?<day>\d{1,2})"
_MONTH = r"(?<month>0?[1-9]|1[0-2])"
_YEAR = r"(?=0*+[1-9])(?<year>\d{1,4}+)(?!\d)"
_SIXTY = r"[0-5]?\d"
_TIME_12H = rf" (?:0?[1-9]|1[0-2]):{_SIXTY}:{_SIXTY} (?i:[AP]M)"
_TIME_24H = rf" (?:[01]?\d|2[0-3]):{_SIXTY}(?!\d)"


@dataclass(frozen=True)
class DateFormat:
    """A named date format, defined by an anchored regex with day, month and year groups."""

    name: str
    pattern: str

    def parse(self, text: Column) -> Column:
        """Parse a date, returning null if the format doesn't match or the date is invalid."""
        # The cast accepts years of four to seven digits, so three leading zeros work for any year.
        iso_date = regexp_replace(
            text, self.pattern + "(?s:.*)", "000${year}-${month}-${day}"
        )
        return when(text.rlike(self.pattern), iso_date.try_cast("date"))


def _build_date_pattern(first_field: str, second_field: str) -> str:
    return rf"{_START}{first_field}(?<separator>[/-]){second_field}\k<separator>{_YEAR}"


DAY_FIRST = DateFormat("day_first", _build_date_pattern(_DAY, _MONTH))
MONTH_FIRST = DateFormat("month_first", _build_date_pattern(_MONTH, _DAY))
MONTH_FIRST_12H = DateFormat("month_first_12h", MONTH_FIRST.pattern + _TIME_12H)
MONTH_FIRST_24H = DateFormat("month_first_24h", MONTH_FIRST.pattern + _TIME_24H)
EXACT_DAY_FIRST = DateFormat(
    "dd/MM/yyyy", r"\A(?<day>\d\d)/(?<month>0[1-9]|1[0-2])/(?!0000)(?<year>\d{4})\z"
)
FOLDER_DATE = DateFormat(
    "ddMMyyyy", r"\A(?<day>\d\d)(?<month>\d\d)(?!0000)(?<year>\d{4})\z"
)


def parse_date_multi(text: Column, formats: Sequence[DateFormat]) -> Column:
    """Parse with the first format that yields a valid date, or return null if none does."""
    return coalesce(*[date_format.parse(text) for date_format in formats])


def deciding_format(text: Column, formats: Sequence[DateFormat]) -> Column:
    """Return the name of the format that ``parse_date_multi`` uses, or null if none matches."""
    return coalesce(*[when(fmt.parse(text).isNotNull(), fmt.name) for fmt in formats])


def default_date(parsed: Column, sentinel: date) -> Column:
    return coalesce(parsed, lit(sentinel))


def starts_like_date(text: Column) -> Column:
    """Check for an ``a/b/year`` or ``a-b-year`` prefix without validating the date."""
    return text.rlike(_START + r"\d{1,2}([/-])\d{1,2}\1\d{1,4}+(?!\d)")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
