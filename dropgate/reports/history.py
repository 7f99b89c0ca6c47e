"""Change tracking for listings across snapshots. Listings are identified by address."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from dropgate.feeds.listings import LIMIT_COLUMNS, LISTINGS_FEED, with_address_key
from dropgate.operators.skew import join_salted
from dropgate.reports.deliveries import get_latest_batch_date, with_neighboring_dates

HISTORY_SCHEMA = (
    "file_name string, address_key string, version int, valid_from date, valid_to date, "
    "type string, bedroom_limit int, guest_limit int, expiration_date date, n_observations bigint"
)

# The address comes first because sorts are fastest with a high-cardinality leading key.
_LISTING_KEY_COLUMNS = ["address_key", "file_name"]


def _get_listing_window() -> WindowSpec:
    return Window.partitionBy(*_LISTING_KEY_COLUMNS).orderBy("batch_date")


def _get_listing_snapshots(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by file and address, keeping the last row's ``columns`` as a ``state`` struct."""
    state = max_by(struct(*columns), "row_id").alias("state")
    return with_address_key(df).groupBy(*_LISTING_KEY_COLUMNS, "batch_date").agg(state)


def listing_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sender's listings, tracking type, limits and expiration.

    The last valid row per file and address is used. A version is effective from ``valid_from`` until
    ``valid_to`` (exclusive), which is the next version's start date or null for the current version.

    Absence from a file does not close a version, and reverting to earlier values creates a new one.
    """
    tracked_columns = LISTINGS_FEED.cleaned("type", *LIMIT_COLUMNS, "expiration_date")
    listing_window = _get_listing_window()
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    snapshots_df = _get_listing_snapshots(
        raw_df.filter(LISTINGS_FEED.is_valid()), *tracked_columns
    ).withColumns(
        {
            "is_change": ~col("state").eqNullSafe(lag("state").over(listing_window)),
            "position": row_number().over(listing_window),
            "past_end": count("*").over(unbounded_window) + 1,
        }
    )
    next_position = coalesce(lead("position").over(listing_window), "past_end")
    return snapshots_df.filter("is_change").select(
        "file_name",
        "address_key",
        row_number().over(listing_window).alias("version"),
        col("batch_date").alias("valid_from"),
        lead("batch_date").over(listing_window).alias("valid_to"),
        "state.*",
        (next_position - col("position")).alias("n_observations"),
    )


def delivery_changes(raw_df: DataFrame) -> DataFrame:
    """Return the listings added, removed or changed in each file since the sender's previous file.

    Compares raw values from the last row per file and address, whether or not that row is valid.
    A sender's first file produces no changes.

    A window over each listing detects all three change types, avoiding a snapshot self-join.
    """
    tracked_columns = [name for name in LISTINGS_FEED.columns if name != "address"]
    snapshots_df = with_neighboring_dates(
        _get_listing_snapshots(raw_df, *tracked_columns), raw_df, "address_key"
    )
    listing_window = _get_listing_window()
    batch_date = col("batch_date")
    previous_date = col("previous_date")
    next_date = col("next_date")
    flagged_df = snapshots_df.withColumns(
        {
            "was_listed": lag(batch_date)
            .over(listing_window)
            .eqNullSafe(previous_date),
            "stays_listed": lead(batch_date).over(listing_window).eqNullSafe(next_date),
            "old_state": lag("state").over(listing_window),
        }
    )
    state = col("state")
    old_state = col("old_state")
    column_diffs = [
        when(~state[name].eqNullSafe(old_state[name]), name) for name in tracked_columns
    ]
    changed_columns = array_compact(array(*column_diffs))

    def build_change(
        change_type: str, change_date: Column, since: Column, columns: Column
    ) -> Column:
        return struct(
            change_date.alias("day"),
            since.alias("since"),
            lit(change_type).alias("change"),
            columns.alias("in"),
        )

    upsert_event = when(
        ~col("was_listed"), build_change("added", batch_date, previous_date, array())
    ).when(
        state != old_state,
        build_change("changed", batch_date, previous_date, changed_columns),
    )
    delete_event = when(
        ~col("stays_listed"), build_change("removed", next_date, batch_date, array())
    )
    changes_df = flagged_df.select(
        *_LISTING_KEY_COLUMNS, inline(array(upsert_event, delete_event))
    )
    return changes_df.filter(isnotnull("change")).select(
        "file_name",
        col("day").alias("batch_date"),
        "address_key",
        col("since").alias("previous_date"),
        "change",
        col("in").alias("changed_columns"),
    )


def reject_resolution(raw_df: DataFrame) -> DataFrame:
    """Match each rejected row to the next valid row for the same sender and address.

    The fix is the first such row in a later batch. ``days_open`` is measured to the fix date, or to
    the latest batch date if unresolved. Rejects without an address can't be matched and are excluded.
    """
    keyed_df = with_address_key(raw_df).withColumn("is_valid", LISTINGS_FEED.is_valid())
    join_keys = [*_LISTING_KEY_COLUMNS, "batch_date"]
    daily_df = keyed_df.groupBy(*join_keys).agg(
        F.min(when(col("is_valid"), col("row_id"))).alias("first_valid"),
        bool_and("is_valid").alias("all_valid"),
    )
    fix = when(isnotnull("first_valid"), struct("first_valid", "batch_date"))
    # Sort descending to use a single-pass preceding frame; a following frame is rescanned per row.
    later_days_window = Window.partitionBy(*_LISTING_KEY_COLUMNS).orderBy(
        desc("batch_date")
    )
    next_fix = last(fix, True).over(
        later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fixes_df = (
        daily_df.withColumn("fix", next_fix)
        .filter(~col("all_valid"))
        .select(*join_keys, "fix")
    )
    rejected_df = keyed_df.filter(~col("is_valid")).select("row_id", *join_keys)
    fixed_date = col("fix.batch_date")
    return join_salted(rejected_df, fixes_df, join_keys, "row_id").select(
        "row_id",
        "file_name",
        "batch_date",
        "address_key",
        col("fix.first_valid").alias("fixed_row_id"),
        fixed_date.alias("fixed_date"),
        datediff(
            coalesce(fixed_date, get_latest_batch_date(raw_df)), "batch_date"
        ).alias("days_open"),
    )


def fill_from_history(raw_df: DataFrame) -> DataFrame:
    """Return valid rows with a null type or limit, forward-filled before defaults are applied.

    Each null takes the latest value that any sender provided for the address on an earlier day.
    ``n_filled`` counts the values filled this way.
    """
    columns = ["type", *LIMIT_COLUMNS]
    has_null = array_contains(array(*map(isnull, columns)), True)
    valid_df = with_address_key(raw_df.filter(LISTINGS_FEED.is_valid()))
    join_keys = ["address_key", "batch_date"]
    latest_values = [
        max_by(name, when(isnotnull(name), col("row_id"))) for name in columns
    ]
    daily_df = valid_df.groupBy(*join_keys).agg(
        bool_or(has_null).alias("has_gap"),
        *[value.alias(name) for value, name in zip(latest_values, columns)],
    )
    history_window = Window.partitionBy("address_key").orderBy("batch_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    last_known = struct(
        *[last(name, True).over(history_window).alias(name) for name in columns]
    )
    history_df = (
        daily_df.withColumn("known", last_known)
        .filter("has_gap")
        .select(*join_keys, "known")
    )
    incomplete_df = valid_df.filter(has_null).select("row_id", *join_keys, *columns)
    fill_flags = [
        (isnull(name) & isnotnull(f"known.{name}")).cast("int") for name in columns
    ]
    filled_df = join_salted(incomplete_df, history_df, join_keys, "row_id").withColumns(
        {
            "n_filled": sum(fill_flags),
            **{name: coalesce(name, f"known.{name}") for name in columns},
        }
    )
    return filled_df.select(
        "row_id", "address_key", *LISTINGS_FEED.cleaned(*columns), "n_filled"
    )
