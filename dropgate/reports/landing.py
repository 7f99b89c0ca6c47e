"""Landing zone diagnostics: header issues, key collisions, and duplicate, late or rejected files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import csv_text
from dropgate.functions.arrays import duplicates_of_sorted
from dropgate.functions.dates import utc_date
from dropgate.functions.keys import base_name
from dropgate.functions.text import bytes_digest, header_key
from dropgate.operators import gate
from dropgate.operators.inventory import file_inventory
from dropgate.operators.ordered import with_previous, with_running_total
from dropgate.operators.records import parse_data_records, normalize_expected_headers
from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize


def header_diagnosis(objects: DataFrame, feed: Feed) -> DataFrame:
    """List the missing, unexpected and duplicate columns of each file rejected for its header.

    Names are reported in normalized form: trimmed, lowercased and with underscores replaced by
    spaces. An empty first line is treated as a header with no columns.
    """
    rejected_df = gate.validate_files(objects, feed).filter(
        col("reason") == gate.BAD_HEADER
    )
    actual = col("names")
    expected = lit(sorted(normalize_expected_headers(feed.headers)))
    return rejected_df.withColumn("names", sort_array("header")).select(
        "object_key",
        size(actual).alias("n_columns"),
        array_except(expected, actual).alias("missing"),
        array_except(actual, expected).alias("unexpected"),
        duplicates_of_sorted(actual).alias("repeated"),
    )


def header_drift(objects: DataFrame, feed: Feed) -> DataFrame:
    """Detect schema drift: deliveries in which a sender changed or reordered its columns.

    Files with the same base name are ordered by batch date and object key, and each is compared with
    the previous one. Case, padding, quoting and byte-order marks are ignored.
    """
    has_header = gate.is_accepted() | col("reason").isin(
        gate.BAD_HEADER, gate.NO_CONTENT
    )
    files_df = gate.validate_files(objects, feed).filter(has_header)
    headers_df = files_df.select("object_key", "file_name", "batch_date", "header")
    headers_df = materialize(headers_df, "layouts")
    lagged_df = with_previous(
        headers_df,
        ["file_name"],
        ["batch_date", "object_key"],
        ["object_key", "header"],
    )
    header = col("header")
    previous_header = col("previous.header")
    has_same_columns = sort_array(header) == sort_array(previous_header)
    return lagged_df.filter(header != previous_header).select(
        "object_key",
        "file_name",
        col("previous.object_key").alias("previous_key"),
        when(has_same_columns, "reordered").otherwise("changed").alias("change"),
        header.alias("layout"),
        previous_header.alias("previous_layout"),
    )


def route_collisions(objects: DataFrame, feed: Feed) -> DataFrame:
    """Return the destination keys shared by multiple files after subfolders are flattened.

    If ``n_bodies`` exceeds one, copying in key order would lose data. File contents are read once,
    and a preliminary count ensures object keys are collected only for colliding destinations.
    """
    digest = bytes_digest(col("body")).alias("digest")
    routes_df = gate.validate_files(objects, feed).select(
        "dest_key", "object_key", digest
    )
    routes_df = materialize(routes_df, "routes")
    colliding_keys_df = routes_df.groupBy("dest_key").count().filter(col("count") > 1)
    grouped_by_digest = routes_df.join(
        colliding_keys_df, "dest_key", "left_semi"
    ).groupBy("dest_key", "digest")
    keys_by_digest_df = grouped_by_digest.agg(
        collect_list("object_key").alias("object_keys")
    )
    collisions_df = keys_by_digest_df.groupBy("dest_key").agg(
        F.sum(size("object_keys")).alias("n_files"),
        sort_array(flatten(collect_list("object_keys"))).alias("object_keys"),
        count("*").alias("n_bodies"),
    )
    return collisions_df.withColumn("surviving_key", array_max("object_keys"))


def resent_files(objects: DataFrame) -> DataFrame:
    """Return files that are byte-for-byte duplicates of an earlier upload.

    Loading them would duplicate rows. The original is the earliest upload in any folder and counts
    toward ``n_copies``. Empty files are ignored. Digests are shuffled instead of file contents.
    """
    uploads_df = file_inventory(objects).filter(col("size_bytes") > 0)
    digest = bytes_digest(col("body")).alias("digest")
    files_df = uploads_df.select("object_key", "modified_at", "size_bytes", digest)
    files_df = materialize(files_df, "digests")
    originals_df = files_df.groupBy("digest").agg(
        F.min(struct("modified_at", "object_key"))["object_key"].alias("original_key"),
        count("*").alias("n_copies"),
    )
    duplicates_df = join_salted(
        files_df, originals_df.filter(col("n_copies") > 1), ["digest"], "object_key"
    )
    object_key = col("object_key")
    original_key = col("original_key")
    return duplicates_df.filter(object_key != original_key).select(
        object_key,
        original_key,
        "size_bytes",
        "n_copies",
        (base_name(object_key) == base_name(original_key)).alias("same_name"),
    )


def ragged_files(objects: DataFrame, feed: Feed) -> DataFrame:
    """Return accepted files with repeated headers or records that ingestion pads or truncates.

    None of these issues rejects a row. ``n_values_lost`` counts the non-empty fields beyond the last
    column, which are dropped from all outputs. The usual cause is an unquoted comma.
    """
    records_df = parse_data_records(gate.get_accepted_files(objects, feed), feed)
    n_expected = len(feed.headers)
    n_fields = size("fields")
    dropped_values = array_remove(F.slice("fields", n_expected + 1, n_fields), "")
    # Run the full header check only if the first declared column contains its own name.
    first_value = header_key(get("fields", col("positions")[0]))
    is_header = (
        first_value == normalize_expected_headers(feed.headers)[0]
    ) & gate.check_header(transform("fields", header_key), feed)
    file_stats_df = records_df.groupBy("object_key", "batch_date").agg(
        count("*").alias("n_records"),
        count_if(n_fields < n_expected).alias("n_short"),
        count_if(n_fields > n_expected).alias("n_long"),
        F.sum(size(dropped_values)).alias("n_values_lost"),
        count_if(is_header).alias("n_repeated_headers"),
    )
    return file_stats_df.filter(greatest("n_short", "n_long", "n_repeated_headers") > 0)


def late_files(objects: DataFrame, feed: Feed) -> DataFrame:
    """Summarize late-arriving files per batch date and flag the dates that need a rebuild.

    A file is late if it arrived after its folder's date in UTC, so a same-day run would have missed
    it. Only late files that pass validation affect that date's outputs.
    """
    days_late = datediff(utc_date(col("modified_at")), "batch_date")
    is_late_accepted = (days_late > 0) & gate.is_accepted()
    n_late_records = when(
        is_late_accepted, csv_text.count_data_records(col("text"))
    ).otherwise(0)
    grouped_by_date = gate.validate_files(objects, feed).groupBy("batch_date")
    return grouped_by_date.agg(
        count("*").alias("n_files"),
        count_if(days_late > 0).alias("n_late"),
        count_if(is_late_accepted).alias("n_late_accepted"),
        F.sum(n_late_records).alias("n_late_records"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        bool_or(is_late_accepted).alias("needs_rebuild"),
    )


def refused_senders(validation_df: DataFrame) -> DataFrame:
    """Return the top rejection reason and rejection streaks for each sender with a rejected file.

    Files with the same running count of accepted files belong to one streak. ``validation_df`` is
    scanned several times, so pass a materialized ledger.
    """
    is_accepted = gate.is_accepted()
    order_columns = ["batch_date", "modified_at", "object_key"]
    files_df = with_running_total(
        validation_df,
        ["file_name"],
        order_columns,
        is_accepted.cast("bigint"),
        "n_passed",
    )
    streaks_df = files_df.groupBy("file_name", "n_passed").agg(
        count("reason").alias("length")
    )
    streak_stats_df = streaks_df.groupBy("file_name").agg(
        F.max("length").alias("longest_streak"),
        max_by("length", "n_passed").alias("current_streak"),
    )
    reason_counts_df = validation_df.groupBy("file_name", "reason").agg(
        count("*").alias("n"), F.max("batch_date").alias("last_date")
    )

    def when_rejected(value: Column) -> Column:
        return when(isnotnull("reason"), value)

    sender_stats_df = reason_counts_df.groupBy("file_name").agg(
        F.sum("n").alias("n_files"),
        F.sum(when_rejected(col("n"))).alias("n_refused"),
        F.min(when_rejected(struct(-col("n"), "reason")))["reason"].alias("top_reason"),
        F.max(when(isnull("reason"), col("last_date"))).alias("last_pass_date"),
    )
    rejected_df = sender_stats_df.filter(col("n_refused") > 0).join(
        streak_stats_df, "file_name"
    )
    summary_columns = [
        "n_files",
        "n_refused",
        "top_reason",
        "longest_streak",
        "current_streak",
    ]
    return rejected_df.select("file_name", *summary_columns, "last_pass_date")
