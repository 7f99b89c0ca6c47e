"""Landing zone inventory, based only on object keys and timestamps."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from dropgate.functions import keys
from dropgate.functions.dates import utc_date


def file_inventory(objects: DataFrame) -> DataFrame:
    """Add file metadata and drop folder markers. Misplaced files have a null ``batch_date``.

    ``objects`` must have either ``body`` or ``size_bytes``. A listing with ``size_bytes`` avoids
    opening any files.
    """
    key = col("object_key")
    size = (
        col("size_bytes") if "size_bytes" in objects.columns else octet_length("body")
    )
    return objects.filter(~key.endswith("/")).withColumns(
        {
            "file_name": keys.base_name(key),
            "batch_date": keys.parse_batch_date(key),
            "size_bytes": size.cast("bigint"),
            "is_csv": keys.is_csv(key),
            "is_nested": keys.key_depth(key) > 2,
        }
    )


def list_batch_files(objects: DataFrame) -> DataFrame:
    """Return the inventory of files that belong to a daily batch."""
    input_objects_df = objects.filter(col("object_key").startswith(keys.INPUT_PREFIX))
    return file_inventory(input_objects_df).filter(col("batch_date").isNotNull())


def select_batch(objects: DataFrame, *batch_dates: date) -> DataFrame:
    """Select objects in the ``batch_dates`` folders. Prefix filters are pushed down to the scan."""
    predicates = [
        col("object_key").startswith(keys.input_folder(day)) for day in batch_dates
    ]
    # Combine predicates pairwise to keep the expression tree shallow, even for years of dates.
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return objects.filter(predicates[0] if predicates else lit(False))


def get_latest_batch_date(objects: DataFrame) -> date | None:
    """Return the latest batch date that has a file. Only object keys are read."""
    return list_batch_files(objects).agg(F.max("batch_date")).first()[0]


def diff_inventory(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return files in date folders that are ``new``, ``rewritten`` or ``removed`` in ``current_df``.

    ``object_key`` must be unique in both inputs. Only keys and ``modified_at`` are compared, so no
    file is opened, and a rewrite that preserves the timestamp is not detected.
    """

    def select_timestamps(objects: DataFrame, alias: str) -> DataFrame:
        key = col("object_key")
        batch_date = keys.parse_batch_date(key).alias("batch_date")
        timestamps_df = objects.select(
            key, batch_date, struct("modified_at").alias(alias)
        )
        return timestamps_df.filter(~key.endswith("/") & isnotnull("batch_date"))

    join_keys = ["object_key", "batch_date"]
    joined_df = select_timestamps(previous_df, "known").join(
        select_timestamps(current_df, "found"), join_keys, "full"
    )
    change_type = when(isnull("known"), "new").when(isnull("found"), "removed")
    return joined_df.filter(~col("known").eqNullSafe(col("found"))).select(
        *join_keys,
        change_type.otherwise("rewritten").alias("change"),
        col("known.modified_at").alias("known_modified_at"),
        "found.modified_at",
    )


def replay_change_log(changes_df: DataFrame) -> DataFrame:
    """Reconstruct the state of the landing zone from a log of uploads and deletions.

    The latest change per key, by timestamp and then ``version_id``, is found with partial
    aggregation before the shuffle, so keys with many changes don't cause skew.
    """
    latest_change = max_by(
        struct("modified_at", "body"), struct("modified_at", "version_id")
    )
    objects = (
        changes_df.groupBy("object_key")
        .agg(latest_change.alias("last"))
        .select("object_key", "last.*")
    )
    return objects.filter(isnotnull("body"))


def filter_on_time_changes(changes_df: DataFrame) -> DataFrame:
    """Keep changes made by the end of their batch date (UTC), i.e. those seen by that day's run."""
    return changes_df.filter(
        utc_date(col("modified_at")) <= keys.parse_batch_date(col("object_key"))
    )
