"""Data quality audits for issues masked by cleaning: defaults, misparsed dates, bad coordinates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dropgate.feeds import listings
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.functions import dates
from dropgate.functions.arrays import evaluate_once
from dropgate.operators.duplicates import FILE_KEY_COLUMNS
from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize


class BoundingBox(NamedTuple):
    """A geographic bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


# Region around the default coordinates that is expected to contain all listings.
SERVICE_AREA = BoundingBox(25, 35, -95, -85)
_WORLD_BOUNDS = BoundingBox(-90, 90, -180, 180)


def default_fill_audit(raw_df: DataFrame) -> DataFrame:
    """Count default-filled values by cause for each sender and published column.

    ``n_missing`` counts valid rows with a null source value, and ``n_unreadable`` counts those whose
    source value could not be parsed. An explicit value equal to the default counts as neither.
    """
    column_sources = {
        "address": ("address", col("address")),
        "type": ("type", col("type")),
        **{
            name: (name, listings.stated_limit(name)) for name in listings.LIMIT_COLUMNS
        },
        "expiration_date": ("expiration_date", listings.parse_expiration()),
        "loc_latitude": ("location", listings.parse_latitude()),
        "loc_longitude": ("location", listings.parse_longitude()),
        "gis_easting": ("x", listings.parse_easting()),
        "gis_northing": ("y", listings.parse_northing()),
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(source)).alias("n_missing"),
            (count(source) - count(parsed_value)).alias("n_unreadable"),
        )
        for name, (source, parsed_value) in column_sources.items()
    ]
    stats_df = (
        raw_df.filter(LISTINGS_FEED.is_valid())
        .groupBy("file_name")
        .agg(array(*column_stats).alias("all"))
    )
    default_share = (col("n_missing") + col("n_unreadable")) / col("n_rows")
    return stats_df.select("file_name", inline("all")).withColumn(
        "default_share", default_share
    )


def _parse_both_date_orders(raw_df: DataFrame) -> DataFrame:
    """Keep rows whose expiration starts with a date and parse it both day-first and month-first."""
    date_text = col("expiration_date")
    return raw_df.filter(dates.starts_like_date(date_text)).withColumns(
        {
            "by_day": dates.DAY_FIRST.parse(date_text),
            "by_month": dates.MONTH_FIRST.parse(date_text),
            "has_12h_clock": date_text.rlike(dates.MONTH_FIRST_12H.pattern),
        }
    )


def ambiguous_dates(raw_df: DataFrame) -> DataFrame:
    """Infer each file's date order from its unambiguous dates and count likely misparsed dates.

    A date like 25/12 is valid in only one order, whereas 03/04 is ambiguous. The fixed formats parse
    ambiguous dates month-first when followed by a 12-hour time and day-first otherwise.
    ``n_misread`` counts the dates for which this conflicts with the file's ``likely_order``.
    """
    by_day = col("by_day")
    by_month = col("by_month")
    is_ambiguous = by_day != by_month
    grouped_by_file = _parse_both_date_orders(raw_df).groupBy(*FILE_KEY_COLUMNS)
    counts_df = grouped_by_file.agg(
        count_if(by_day.isNotNull() & by_month.isNull()).alias("n_day_only"),
        count_if(by_day.isNull() & by_month.isNotNull()).alias("n_month_only"),
        count_if(is_ambiguous).alias("n_ambiguous"),
        count_if(is_ambiguous & col("has_12h_clock")).alias("n_read_month_first"),
    )
    margin = col("n_day_only") - col("n_month_only")
    n_month_first = col("n_read_month_first")
    likely_order = (
        when(margin > 0, "day_first")
        .when(margin < 0, "month_first")
        .otherwise("unknown")
    )
    n_misparsed = when(margin > 0, n_month_first).when(
        margin < 0, col("n_ambiguous") - n_month_first
    )
    date_orders_df = counts_df.withColumns(
        {"likely_order": likely_order, "n_misread": n_misparsed.otherwise(0)}
    )
    return date_orders_df.drop("n_read_month_first")


def date_corrections(raw_df: DataFrame) -> DataFrame:
    """Return published rows whose date changes when parsed in the file's inferred date order.

    This covers dates with day and month swapped, and month-first dates without a time, which the
    fixed formats fail to parse and which are published as the default.
    """
    files_df = ambiguous_dates(raw_df).filter(col("likely_order") != "unknown")
    n_rows = col("n_day_only") + col("n_month_only") + col("n_ambiguous")
    files_df = materialize(
        files_df.select(*FILE_KEY_COLUMNS, "likely_order", n_rows.alias("n_rows")),
        "date-orders",
    )
    valid_df = raw_df.filter(LISTINGS_FEED.is_valid()).select(
        "row_id", *FILE_KEY_COLUMNS, "expiration_date"
    )
    parsed_df = _parse_both_date_orders(
        join_salted(valid_df, files_df, FILE_KEY_COLUMNS, "row_id", sizes=files_df)
    )
    is_day_first = col("likely_order") == "day_first"
    corrected_date = when(is_day_first, col("by_day")).otherwise(col("by_month"))
    published_date = dates.default_date(
        listings.parse_expiration(), listings.DEFAULT_EXPIRATION
    )
    date_pair = struct(
        published_date.alias("published_date"), corrected_date.alias("corrected_date")
    )
    comparison_df = parsed_df.select(
        "row_id",
        *FILE_KEY_COLUMNS,
        col("expiration_date").alias("as_sent"),
        inline(array(date_pair)),
    )
    return comparison_df.filter(col("published_date") != col("corrected_date"))


def coordinate_audit(raw_df: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return published rows with implausible coordinates, along with the likely cause.

    Cleaning has no range check. ``problem`` is the first match among: ``half_default`` if only one
    coordinate was parsed, ``swapped`` if swapping latitude and longitude puts the point in ``area``,
    ``out_of_range`` if it exceeds the world bounds, and ``far`` otherwise. Rows where both
    coordinates were defaulted are covered by ``default_fill_audit`` instead.
    """
    coordinates = array(listings.parse_latitude(), listings.parse_longitude())
    parsed_df = raw_df.filter(LISTINGS_FEED.is_valid()).withColumn(
        "position", evaluate_once(coordinates)
    )
    latitude = col("position")[0]
    longitude = col("position")[1]
    problem = (
        when(latitude.isNull() != longitude.isNull(), "half_default")
        .when(latitude.isNull() | area.contains(latitude, longitude), None)
        .when(area.contains(longitude, latitude), "swapped")
        .when(~_WORLD_BOUNDS.contains(latitude, longitude), "out_of_range")
        .otherwise("far")
    )
    return parsed_df.select(
        "row_id",
        *FILE_KEY_COLUMNS,
        coalesce(latitude, lit(listings.DEFAULT_LATITUDE)).alias("loc_latitude"),
        coalesce(longitude, lit(listings.DEFAULT_LONGITUDE)).alias("loc_longitude"),
        problem.alias("problem"),
    ).filter(isnotnull("problem"))
