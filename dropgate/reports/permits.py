"""Reports on permit expiration, active capacity and conflicting limits between senders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from dropgate.feeds import listings
from dropgate.feeds.listings import LIMIT_COLUMNS, LISTINGS_FEED
from dropgate.functions.text import comparison_key
from dropgate.operators.duplicates import FILE_KEY_COLUMNS
from dropgate.reports.deliveries import (
    get_latest_delivery_rows,
    get_latest_batch_date,
    with_neighboring_dates,
)


def _sum_limit(limit: Column) -> Column:
    return F.sum(coalesce(limit, lit(0)))


def permit_expiry(raw_df: DataFrame) -> DataFrame:
    """Bucket each sender's current permits by time to expiration; unparseable dates are ``unknown``.

    Aggregating per file first avoids a row-level join when selecting each sender's latest file.
    """
    permits_df = raw_df.select(
        *FILE_KEY_COLUMNS,
        LISTINGS_FEED.is_valid().alias("is_valid"),
        listings.parse_expiration().alias("expiration"),
        listings.stated_limit("guest_limit").alias("guests"),
        get_latest_batch_date(raw_df).alias("today"),
    )
    days_left = datediff("expiration", "today")
    status = (
        when(days_left < 0, "expired")
        .when(days_left <= 30, "within_30_days")
        .when(days_left > 30, "later")
        .otherwise("unknown")
    )
    file_stats_df = permits_df.groupBy(
        *FILE_KEY_COLUMNS, "is_valid", status.alias("status")
    ).agg(
        count("*").alias("n_listings"),
        _sum_limit(col("guests")).alias("total_guests"),
        F.min("expiration").alias("earliest_expiration"),
    )
    with_latest_df = file_stats_df.withColumn(
        "latest", F.max("batch_date").over(Window.partitionBy("file_name"))
    )
    current_df = with_latest_df.filter(
        col("is_valid") & (col("batch_date") == col("latest"))
    )
    return current_df.drop("batch_date", "is_valid", "latest")


def sender_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the addresses that senders currently list with different bedroom or guest limits.

    Uses the last valid row per address in each sender's latest file. Limits are compared
    numerically, and missing limits are ignored.
    """
    valid_df = listings.with_address_key(
        get_latest_delivery_rows(raw_df).filter(LISTINGS_FEED.is_valid())
    )
    sender_limits_df = valid_df.groupBy("address_key", "file_name").agg(
        *[
            max_by(listings.stated_limit(name), "row_id").alias(name)
            for name in LIMIT_COLUMNS
        ]
    )
    limit_ranges_df = sender_limits_df.groupBy("address_key").agg(
        count("*").alias("n_senders"),
        F.min("bedroom_limit").alias("min_bedrooms"),
        F.max("bedroom_limit").alias("max_bedrooms"),
        F.min("guest_limit").alias("min_guests"),
        F.max("guest_limit").alias("max_guests"),
    )
    return limit_ranges_df.filter(
        (col("min_bedrooms") < col("max_bedrooms"))
        | (col("min_guests") < col("max_guests"))
    )


def daily_capacity(raw_df: DataFrame) -> DataFrame:
    """Return the daily count of active listings and their bedroom and guest capacity, by type.

    A listing is active from its batch date until it expires or the sender's next file arrives.
    Each interval emits a positive delta on its first day and a negative delta after its last.
    A running sum gives the daily totals without exploding each listing into one row per day.
    """
    cleaned_df = raw_df.filter(LISTINGS_FEED.is_valid()).select(
        *FILE_KEY_COLUMNS,
        *LISTINGS_FEED.cleaned("type", *LIMIT_COLUMNS, "expiration_date"),
        get_latest_batch_date(raw_df).alias("today"),
    )
    cohorts_df = cleaned_df.groupBy(
        *FILE_KEY_COLUMNS,
        comparison_key(col("type")).alias("type_key"),
        least("expiration_date", "today").alias("last_day"),
    ).agg(
        count("*").alias("n_listings"),
        _sum_limit(col("bedroom_limit")).alias("total_bedrooms"),
        _sum_limit(col("guest_limit")).alias("total_guests"),
    )
    measures = ["n_listings", "total_bedrooms", "total_guests"]
    start = col("batch_date")
    end = least(date_add("last_day", 1), "next_date")
    boundary_events = array(
        struct(start.alias("day"), lit(1).alias("sign")),
        struct(end.alias("day"), lit(-1).alias("sign")),
    )
    intervals_df = with_neighboring_dates(cohorts_df, raw_df, "type_key")
    deltas_df = (
        intervals_df.select(
            "type_key", *measures, inline(when(start < end, boundary_events))
        )
        .groupBy("type_key", "day")
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in measures])
    )
    type_window = Window.partitionBy("type_key").orderBy("day")
    running_totals_df = deltas_df.withColumns(
        {
            "until": date_sub(lead("day").over(type_window), 1),
            **{name: F.sum(name).over(type_window) for name in measures},
        }
    )
    exploded_day = explode(sequence("day", "until")).alias("day")
    return running_totals_df.filter(col("n_listings") > 0).select(
        exploded_day, "type_key", *measures
    )
