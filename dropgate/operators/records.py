"""Parse CSV files into records, using each file's own header.

A file held in a table is a single value, so one task must find its record boundaries; a file in
storage is read as ``Pieces``. Field splitting and later steps cost ten times as much, so they run
on blocks of records shuffled once as plain text. This distributes a huge file across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    transform,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import csv_text
from dropgate.functions.arrays import evaluate_once
from dropgate.functions.text import header_key
from dropgate.operators.inventory import list_batch_files
from dropgate.sources.landing import Pieces

RECORDS_PER_BLOCK = 2_000


def get_readable_files(objects: DataFrame) -> DataFrame:
    """Return the batch files that have a CSV extension and are valid UTF-8, with their ``text``."""
    files = list_batch_files(objects).filter("is_csv")
    decoded = files.withColumn("text", evaluate_once(csv_text.decode_utf8(col("body"))))
    return decoded.filter(col("text").isNotNull())


def parse_header_names(text: Column) -> Column:
    """Parse the column names from a file's first record, normalized for comparison."""
    return transform(csv_text.split_fields(csv_text.record_at(text, 0)), header_key)


def normalize_expected_headers(headers: tuple[str, ...]) -> list[str]:
    """Normalize the expected headers to match the output of ``parse_header_names``."""
    return [header.strip().lower().replace("_", " ") for header in headers]


def get_header_positions(header: Column, headers: tuple[str, ...]) -> Column:
    """Return the zero-based index of each expected column in a file's header, or -1 if missing."""
    return transform(
        lit(normalize_expected_headers(headers)),
        lambda name: (array_position(header, name) - 1).cast("int"),
    )


def repartition_text_blocks(
    files: DataFrame, together: str = "object_key"
) -> DataFrame:
    """Explode ``text`` into ``block_number`` and ``block``; a file without text gets one null row.

    Small files with the same value in the ``together`` column are colocated, size permitting.
    """
    blocks = posexplode_outer(csv_text.split_blocks(col("text"), RECORDS_PER_BLOCK))
    blocks_df = files.select("*", blocks.alias("block_number", "block")).drop("text")
    return blocks_df.hint("rebalance", together, "block_number")


def explode_records(files: DataFrame, together: str = "object_key") -> DataFrame:
    """Explode ``text`` into one row per non-empty record, with ``fields`` and ``block_number``."""
    records = transform(csv_text.split_csv_records(col("block")), csv_text.split_fields)
    return (
        repartition_text_blocks(files, together)
        .withColumn("fields", explode(records))
        .drop("block")
    )


def csv_records(objects: DataFrame | Pieces) -> DataFrame:
    """Return all records of each readable file, with its header once, unpadded and untruncated."""
    splits, text = Pieces.of(objects), col("text")
    if splits.is_cut:
        text = when(col("repeats_header"), csv_text.skip_header(text)).otherwise(text)
    records = explode_records(
        get_readable_files(splits.rows).select("object_key", text.alias("text"))
    )
    return records.select("object_key", "fields", size("fields").alias("n_fields"))


def parse_data_records(
    files: DataFrame, feed: Feed, *passthrough_cols: str, together: str = "object_key"
) -> DataFrame:
    """Parse data records from files with ``text`` and ``header``, adding column ``positions``."""
    data = files.select(
        "object_key",
        "batch_date",
        "file_name",
        *passthrough_cols,
        get_header_positions(col("header"), feed.headers).alias("positions"),
        csv_text.skip_header(col("text")).alias("text"),
    )
    return explode_records(data, together)


def with_named_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's raw columns. Empty fields and fields missing from a short record are null."""
    values = {
        name: nullif(get("fields", col("positions")[index]), lit(""))
        for index, name in enumerate(feed.columns)
    }
    return records.withColumns(values)


def scan_csv_files(files: DataFrame, feed: Feed, by_day: bool = False) -> DataFrame:
    """Read accepted files into one table of string values, matching columns by name.

    With ``by_day`` the shuffle also clusters by batch date, so a partitioned write needs no other.
    """
    records = parse_data_records(
        files, feed, together="batch_date" if by_day else "object_key"
    )
    return with_named_values(records, feed).select(
        "object_key", "batch_date", "file_name", *feed.columns
    )
