"""Object key helpers for storage zones, date folders, base names and lineage ids."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
)

from dropgate.functions.dates import FOLDER_DATE

# Zone prefixes under the storage root. Each zone contains one ddMMyyyy folder per batch date.
INPUT_PREFIX = "input/"
VALIDATED_PREFIX = "validated-files/"
PASS_PREFIX = "validated-files/pass/"
FAIL_PREFIX = "validated-files/fail/"

CSV_SUFFIX = ".csv"


def base_name(key: Column) -> Column:
    return substring_index(key, "/", -1)


def is_csv(key: Column) -> Column:
    """Check for a ``.csv`` suffix. The check is case-sensitive, so ``.CSV`` does not match."""
    return key.endswith(CSV_SUFFIX)


def date_folder(day: Column) -> Column:
    return date_format(day, "ddMMyyyy")


def folder_name(day: date) -> str:
    return f"{day.day:02}{day.month:02}{day.year:04}"


def input_folder(day: date) -> str:
    """Return the landing prefix where senders upload files for ``day``."""
    return f"{INPUT_PREFIX}{folder_name(day)}/"


def parse_batch_date(key: Column) -> Column:
    """Parse a key's batch date, or return null if it is not under a valid landing date folder."""
    return FOLDER_DATE.parse(regexp_extract(key, rf"\A{INPUT_PREFIX}(\d{{8}})/", 1))


def parse_zone_date(key: Column, prefix: str) -> Column:
    """Parse the date of a key under ``prefix``; null unless it is directly in a date folder."""
    relative_key = substr(key, lit(len(prefix) + 1))
    return FOLDER_DATE.parse(regexp_extract(relative_key, r"\A(\d{8})/[^/]*\z", 1))


def key_depth(key: Column) -> Column:
    """Count the slashes in the key."""
    return length(key) - length(replace(key, lit("/")))


def prefix_at_depth(key: Column, depth: Column) -> Column:
    """Return the prefix through the ``depth``-th slash. The key must be at least that deep."""
    return concat(call_function("substring_index", key, lit("/"), depth), lit("/"))


def source_lineage(file_name: Column) -> Column:
    """Return the lineage id for a file's rows: its base name without the trailing ``.csv``."""
    return regexp_replace(file_name, r"\.csv\z", "")


def lineage_timestamp(file_name: Column, run_at: datetime) -> Column:
    """Return the lineage id with the run timestamp appended to distinguish reruns."""
    return concat(source_lineage(file_name), lit(f"_{run_at:%Y%m%d%H%M%S}"))
