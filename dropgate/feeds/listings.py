"""The lodging-permit feed, with lenient and strict presets.

``LISTINGS_FEED`` is lenient: it rejects only rows that lack both name and address or have invalid
limits, and replaces other unparseable values with defaults. ``build_strict_feed`` creates the
strict preset, which treats whitespace as missing, accepts a single date format, and fills a missing
name from the address and vice versa.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from dropgate.feeds.feed import Feed, Output
from dropgate.feeds.rules import (
    rule_any_present,
    rule_digits,
    rule_integers,
    rule_valid_date,
)
from dropgate.functions import dates, keys, numbers, text

# Expected input columns. A listing needs a value in at least one of the mandatory columns.
HEADERS = (
    "Name",
    "Address",
    "Type",
    "Bedroom Limit",
    "Guest Limit",
    "Expiration Date",
    "Location",
    "X",
    "Y",
)
MANDATORY_HEADERS = ("Name", "Address")

# Defaults for missing or unparseable values.
DEFAULT_TYPE = "Default Value - B&B"
DEFAULT_LIMIT = 0
DEFAULT_EXPIRATION = date(2050, 12, 30)
DEFAULT_LATITUDE = 29.95
DEFAULT_LONGITUDE = -90.07
DEFAULT_EASTING = 3650000
DEFAULT_NORTHING = 500000

# Reject reasons reported to senders.
MISSING_MANDATORY = "Missing mandatory fields"
INVALID_BEDROOM_LIMIT = "Invalid Bedroom Limit"
INVALID_GUEST_LIMIT = "Invalid Guest Limit"
INVALID_LIMITS = "Invalid Bedroom/Guest Limit"
INVALID_EXPIRATION = "Invalid Expiration Date"

# In order of precedence. All accept slashes or dashes; day-first also accepts any time suffix.
EXPIRATION_FORMATS = (dates.MONTH_FIRST_12H, dates.DAY_FIRST, dates.MONTH_FIRST_24H)
STRICT_EXPIRATION_FORMATS = (dates.EXACT_DAY_FIRST,)

LIMIT_COLUMNS = ("bedroom_limit", "guest_limit")


def with_address_key(raw_df: DataFrame) -> DataFrame:
    """Keep rows with an address and add ``address_key``, a listing's approximate natural key."""
    address = col("address")
    return raw_df.filter(trim(address) != "").withColumn(
        "address_key", text.comparison_key(address)
    )


def stated_limit(column: str) -> Column:
    """Parse a limit without a default. Like the ``parse_`` helpers, return null if invalid."""
    return numbers.digits_to_int(col(column))


def parse_expiration() -> Column:
    return dates.parse_date_multi(col("expiration_date"), EXPIRATION_FORMATS)


def parse_latitude() -> Column:
    return numbers.split_lat_lon(col("location"))[0]


def parse_longitude() -> Column:
    return numbers.split_lat_lon(col("location"))[1]


def parse_easting() -> Column:
    return numbers.grid_to_int(col("x"))


def parse_northing() -> Column:
    return numbers.grid_to_int(col("y"))


def _or_default(value: Column, default: float) -> Column:
    return coalesce(value, lit(default))


_COORDINATE_OUTPUTS = (
    Output(
        "Loc_Latitude",
        "double",
        lambda: _or_default(parse_latitude(), DEFAULT_LATITUDE),
    ),
    Output(
        "Loc_Longitude",
        "double",
        lambda: _or_default(parse_longitude(), DEFAULT_LONGITUDE),
    ),
    Output("GIS_Easting", "int", lambda: _or_default(parse_easting(), DEFAULT_EASTING)),
    Output(
        "GIS_Northing", "int", lambda: _or_default(parse_northing(), DEFAULT_NORTHING)
    ),
)


def _name() -> Column:
    return text.clean_name(col("name"))


def _parse_limit(column: str) -> Column:
    return numbers.digits_to_int(col(column), DEFAULT_LIMIT)


LISTINGS_FEED = Feed(
    headers=HEADERS,
    mandatory=MANDATORY_HEADERS,
    rules=(
        rule_any_present("missing_mandatory", MISSING_MANDATORY, ("name", "address")),
        rule_digits("bad_bedroom", INVALID_BEDROOM_LIMIT, "bedroom_limit"),
        rule_digits("bad_guest", INVALID_GUEST_LIMIT, "guest_limit"),
    ),
    outputs=(
        Output("Name", "string", _name),
        Output(
            "Address", "string", lambda: text.fill_from_column(col("address"), _name())
        ),
        Output("Type", "string", lambda: text.fill_constant(col("type"), DEFAULT_TYPE)),
        Output("Bedroom Limit", "int", lambda: _parse_limit("bedroom_limit")),
        Output("Guest Limit", "int", lambda: _parse_limit("guest_limit")),
        Output(
            "Expiration Date",
            "date",
            lambda: dates.default_date(parse_expiration(), DEFAULT_EXPIRATION),
        ),
        *_COORDINATE_OUTPUTS,
        Output(
            "Data_Lineage_ID", "string", lambda: keys.source_lineage(col("file_name"))
        ),
    ),
)

STRICT_RULES = (
    rule_any_present(
        "missing_mandatory", MISSING_MANDATORY, ("name", "address"), blank=True
    ),
    rule_integers("bad_limits", INVALID_LIMITS, LIMIT_COLUMNS),
    rule_valid_date(
        "bad_date", INVALID_EXPIRATION, "expiration_date", STRICT_EXPIRATION_FORMATS
    ),
)


def build_strict_feed(run_at: datetime) -> Feed:
    """Build the strict preset. ``run_at`` is included in every row's lineage id."""

    def fill_name_and_address() -> tuple[Column, Column]:
        return text.cross_fill(col("name"), col("address"))

    def clean_type() -> Column:
        return text.fill_constant(
            text.title_case(col("type")), DEFAULT_TYPE, blank=True
        )

    def clean_limit(column: str) -> Column:
        return _or_default(numbers.signed_to_int(col(column)), DEFAULT_LIMIT)

    def clean_expiration() -> Column:
        parsed = dates.parse_date_multi(
            col("expiration_date"), STRICT_EXPIRATION_FORMATS
        )
        return dates.default_date(parsed, DEFAULT_EXPIRATION)

    def build_lineage_id() -> Column:
        return keys.lineage_timestamp(col("file_name"), run_at)

    return Feed(
        headers=HEADERS,
        mandatory=MANDATORY_HEADERS,
        rules=STRICT_RULES,
        outputs=(
            Output("Name", "string", lambda: fill_name_and_address()[0]),
            Output("Address", "string", lambda: fill_name_and_address()[1]),
            Output("Type", "string", clean_type),
            Output("Bedroom Limit", "int", lambda: clean_limit("bedroom_limit")),
            Output("Guest Limit", "int", lambda: clean_limit("guest_limit")),
            Output("Expiration Date", "date", clean_expiration),
            *_COORDINATE_OUTPUTS,
            Output("Data_Lineage_ID", "string", build_lineage_id),
        ),
    )
