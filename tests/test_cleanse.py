"""Test validation and cleansing against hand-computed expected values."""

import math
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, lit, lpad, unhex

from dropgate.feeds.accounts import ACCOUNTS_FEED
from dropgate.feeds.listings import EXPIRATION_FORMATS, LISTINGS_FEED, build_strict_feed
from dropgate.functions.dates import deciding_format, parse_date_multi
from dropgate.functions.numbers import grid_to_int, repair_count, split_lat_lon
from dropgate.functions.text import WHITE_SPACE, is_blank, record_digest, strip
from dropgate.operators.cleanse import (
    SchemaMismatchError,
    cleanse_batch,
    has_rows,
    get_row_outcomes,
)
from tests.support.tables import make_dataframe, make_listings

DESIGNED_FEED = build_strict_feed(datetime(2026, 2, 13, 2, tzinfo=UTC))
FAR_FUTURE = date(2050, 12, 30)
MISSING_MANDATORY = {"reject_reason": "Missing mandatory fields"}
BAD_BEDROOM = {"reject_reason": "Invalid Bedroom Limit"}
BAD_GUEST = {"reject_reason": "Invalid Guest Limit"}
BAD_LIMITS = {"reject_reason": "Invalid Bedroom/Guest Limit"}
BAD_DATE = {"reject_reason": "Invalid Expiration Date"}
UNCHANGED = None

# (overrides to the valid listing, expected with LISTINGS_FEED, expected with DESIGNED_FEED)
ROW_CASES = [
    (
        {},
        {"name": "Oak Inn", "address": "1 elm st", "type": "hotel"},
        {"address": "1 Elm St"},
    ),
    (
        {},
        {"data_lineage_id": "good"},
        {"data_lineage_id": "good_20260213020000", "type": "Hotel"},
    ),
    ({"file_name": "a.csv +%20.csv"}, {"data_lineage_id": "a.csv +%20"}, {}),
    ({"name": "12 oak INN"}, {"name": "Oak Inn"}, UNCHANGED),
    ({"name": " 12 oak"}, {"name": "12 Oak"}, UNCHANGED),
    ({"name": "1st street"}, {"name": "St Street"}, UNCHANGED),
    ({"name": "o'neil-smith b&b"}, {"name": "O'neil-smith B&b"}, UNCHANGED),
    ({"name": "\tÉTÉ  été "}, {"name": "\tété  Été"}, UNCHANGED),
    ({"name": None}, {"name": None}, {"name": "Elm St"}),
    ({"name": "123"}, {"name": ""}, {"name": "Elm St"}),
    ({"name": "12 oak", "address": None}, {"address": "Oak"}, {"address": "12 oak"}),
    (
        {"name": None, "address": None, "bedroom_limit": "two"},
        MISSING_MANDATORY,
        UNCHANGED,
    ),
    ({"name": " ", "address": None}, {"name": "", "address": ""}, MISSING_MANDATORY),
    ({"type": None}, {"type": "Default Value - B&B"}, UNCHANGED),
    ({"type": " "}, {"type": " "}, {"type": "Default Value - B&B"}),
    ({"bedroom_limit": "two", "guest_limit": "4.5"}, BAD_BEDROOM, BAD_LIMITS),
    ({"bedroom_limit": "-1"}, BAD_BEDROOM, {"bedroom_limit": -1}),
    ({"bedroom_limit": "２"}, BAD_BEDROOM, BAD_LIMITS),
    ({"guest_limit": " 3"}, BAD_GUEST, {"guest_limit": 3}),
    ({"guest_limit": "3\n"}, BAD_GUEST, {"guest_limit": 3}),
    (
        {"bedroom_limit": "007", "guest_limit": None},
        {"bedroom_limit": 7, "guest_limit": 0},
        UNCHANGED,
    ),
    ({"bedroom_limit": ""}, {"bedroom_limit": 0}, UNCHANGED),
    ({"bedroom_limit": "99999999999"}, {"bedroom_limit": None}, {"bedroom_limit": 0}),
    ({}, {"expiration_date": date(2025, 12, 25)}, UNCHANGED),
    ({"expiration_date": " "}, {"expiration_date": FAR_FUTURE}, UNCHANGED),
    ({"expiration_date": "soon"}, {"expiration_date": FAR_FUTURE}, BAD_DATE),
    ({"expiration_date": "3/4/2025"}, {"expiration_date": date(2025, 4, 3)}, BAD_DATE),
    (
        {"location": "unknown"},
        {"loc_latitude": 29.95, "loc_longitude": -90.07},
        UNCHANGED,
    ),
    (
        {"location": "(29.5)"},
        {"loc_latitude": 29.5, "loc_longitude": -90.07},
        UNCHANGED,
    ),
    (
        {"x": "3681234.96", "y": "1e3"},
        {"gis_easting": 3681234, "gis_northing": 500000},
        UNCHANGED,
    ),
    ({"x": None, "y": "-7.9"}, {"gis_easting": 3650000, "gis_northing": -7}, UNCHANGED),
]

DATE_CASES = {
    "03/04/2025 12:00:00 AM": (date(2025, 3, 4), "month_first_12h"),
    "3-4-2025 1:15:0 pm sharp": (date(2025, 3, 4), "month_first_12h"),
    "03/04/2025": (date(2025, 4, 3), "day_first"),
    " \t3-4-2025": (date(2025, 4, 3), "day_first"),
    "03/04/2025 10:30": (date(2025, 4, 3), "day_first"),
    "03/04/2025 13:00:00 PM": (date(2025, 4, 3), "day_first"),
    "25/12/2025 01:00:00 PM": (date(2025, 12, 25), "day_first"),
    "29/02/2024 (renewal)": (date(2024, 2, 29), "day_first"),
    "03/04/25": (date(25, 4, 3), "day_first"),
    "12/25/2025 10:30": (date(2025, 12, 25), "month_first_24h"),
    "12-25-2025 0:5:99": (date(2025, 12, 25), "month_first_24h"),
    **dict.fromkeys(
        ["12/25/2025", "12/25/2025 24:00", "12/25/2025 10:301"], (None, None)
    ),
    **dict.fromkeys(
        ["31/02/2025", "29/02/2100", "01/01/0000", "1/1/20255"], (None, None)
    ),
    **dict.fromkeys(
        ["2025-04-03", "03/04-2025", "\n03/04/2025", "soon", "", None], (None, None)
    ),
}


def evaluate(spark, texts, *builders):
    """Map each input string to its results. Each builder takes the text column and returns a Column."""
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    results = df.select("text", *[build(col("text")) for build in builders]).collect()
    return {
        text: tuple(values) if values[1:] else values[0] for text, *values in results
    }


@pytest.mark.parametrize(
    "feed", [LISTINGS_FEED, DESIGNED_FEED], ids=["shipped", "designed"]
)
def test_row_outcomes_match_expected_values(spark, feed):
    outcomes_df = get_row_outcomes(
        make_listings(spark, *[overrides for overrides, _, _ in ROW_CASES]), feed
    )
    for (overrides, default, strict), row in zip(
        ROW_CASES, sorted(outcomes_df.collect()), strict=True
    ):
        values = default if feed is LISTINGS_FEED or strict is UNCHANGED else strict
        expected = {"reject_reason": None, **values}
        assert {name: row[name] for name in expected} == expected, overrides


def test_date_formats_are_tried_in_order(spark):
    parsers = [parse_date_multi, deciding_format]
    builders = [
        lambda text, parse=parse: parse(text, EXPIRATION_FORMATS) for parse in parsers
    ]
    assert evaluate(spark, DATE_CASES, *builders) == DATE_CASES


def test_latitude_and_longitude_are_parsed_independently(spark):
    cases = {
        "(29.9, -90.1)": (29.9, -90.1),
        "\t2.99e1 ,\n-.5,7": (29.9, -0.5),
        "(, -90.)": (None, -90.0),
        "(29,9, -90,1)": (29.0, 9.0),
        "(1e, -Infinity)": (None, -math.inf),
        "POINT (-90.1 29.9)": (None, None),
        None: (None, None),
    }
    builders = [lambda text, i=i: split_lat_lon(text)[i] for i in (0, 1)]
    assert evaluate(spark, cases, *builders) == cases
    assert math.isnan(evaluate(spark, ["(NaN, 1)"], builders[0])["(NaN, 1)"])


def test_grid_values_are_truncated_without_floating_point(spark):
    cases = {
        "2147483647.99999999999": 2147483647,
        "-2147483648.5": -2147483648,
        " +7. ": 7,
    }
    cases |= {"-.9": 0, "0" * 40 + "5": 5}
    cases |= dict.fromkeys(["2147483648", "1e3", "3,680", ".", "-", "1 2", ""])
    assert evaluate(spark, cases, grid_to_int) == cases


def test_repair_count_only_fixes_formatting(spark):
    cases = {" 3\t": "3", "+3": "3", "3.00": "3", " \t": None, None: None}
    cases |= {text: text for text in ["-1", "4.5", "3.", " two ", "3\n", "++3"]}
    assert evaluate(spark, cases, repair_count) == cases


def test_is_blank_and_strip_use_same_whitespace_characters(spark):
    code_points_df = spark.range(0x3100).select(col("id").cast("int").alias("code"))
    text = decode(unhex(lpad(F.hex("code"), 4, "0")), "UTF-16BE")
    blank = code_points_df.filter(is_blank(text)).collect()
    stripped = code_points_df.filter(strip(text) == "").collect()
    assert sorted(row.code for row in blank) == sorted(map(ord, WHITE_SPACE))
    assert sorted(stripped) == sorted(blank)


def test_record_digest_avoids_concatenation_collisions(spark):
    records = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
    ]
    df = make_dataframe(spark, "one string, other string", records)
    assert df.select(record_digest(df.columns)).distinct().count() == len(records)


cells = st.none() | st.text() | st.text("0123456789 ./-:,()+eAPM\n")


@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(LISTINGS_FEED.columns, cells)), min_size=30
    )
)
def test_arbitrary_rows_are_either_passed_or_rejected_without_error(spark, overrides):
    for feed in (LISTINGS_FEED, DESIGNED_FEED):
        output_dfs = cleanse_batch(make_listings(spark, *overrides), feed)
        ids = [row.row_id for df in output_dfs for row in df.collect()]
        assert sorted(ids) == list(range(len(overrides)))


def test_columns_are_matched_by_normalized_name_in_any_order(spark):
    raw_df = make_listings(spark, {})
    renamed_df = raw_df.select(*reversed(raw_df.columns)).withColumnsRenamed(
        {"name": "\N{ZERO WIDTH NO-BREAK SPACE}NAME ", "guest_limit": "Guest Limit"}
    )
    passed_df, rejected_df = cleanse_batch(renamed_df, LISTINGS_FEED)
    assert passed_df.select("name", "guest_limit").collect() == [("Oak Inn", 4)]
    assert not has_rows(rejected_df)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("y"),
        lambda df: df.withColumn("owner", lit("x")),
        lambda df: df.withColumnRenamed("guest_limit", "GuestLimit"),
        lambda df: df.select("*", col("name").alias(" Name")),
    ],
)
def test_mismatched_columns_raise_schema_error(spark, spoil):
    with pytest.raises(SchemaMismatchError):
        cleanse_batch(spoil(make_listings(spark, {})), LISTINGS_FEED)


def test_accounts_feed_applies_its_own_rules_and_defaults(spark):
    records = [
        ("7 ada", None, None),
        (None, None, "5"),
        ("x", "Retail", "-5"),
        (None, "", "12"),
    ]
    raw_df = make_dataframe(
        spark, "NAME string, Segment string, balance string", records
    )
    assert get_row_outcomes(raw_df, ACCOUNTS_FEED).collect() == [
        (None, "Ada", "Unknown", 0),
        ("Missing mandatory fields", None, None, None),
        ("Invalid Balance", None, None, None),
        (None, None, "", 12),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"mandatory": ("Owner",)},
        {"headers": ("Name", "NAME", "Segment")},
        {"headers": ("Name", "Segment", "File Name")},
        {"headers": ("Name", "Segment", "No. of rooms")},
        {"outputs": ()},
    ],
)
def test_invalid_feed_config_raises_on_construction(change):
    with pytest.raises(ValueError):
        replace(ACCOUNTS_FEED, **change)
