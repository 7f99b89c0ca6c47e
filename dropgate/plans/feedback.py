"""Sender report of each rejected record's source file position, which the reject output omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    replace,
    shiftleft,
    shiftright,
    size,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import csv_text
from dropgate.operators import cleanse, gate, records
from dropgate.operators.ordered import with_running_total
from dropgate.sources.folders import read_parquet_folders, replace_parquet_table
from dropgate.sources.scratch import staged

REPORT_SCHEMA = (
    "object_key string, record_no bigint, line_no bigint, file_name string, reject_reason string, "
    "field_no int, bad_value string, batch_date date"
)
# A single running total packs the record count in its high bits and the line feed count in its low
# bits. Each file is a single column value under 2 GB, so neither counter can overflow.
_COUNTER_BITS = 32


def locate_rejects(objects_df: DataFrame, path: str, feed: Feed) -> DataFrame:
    """Overwrite the report at ``path`` with one row per rejected record in the accepted files.

    ``record_no`` counts data records and ``line_no`` counts line feeds; both are 1-based per file.
    If the failed rule applies to one column, ``field_no`` is its position in the file's header and
    ``bad_value`` is the raw value. The report is partitioned by date and sorted by file name.
    """
    with staged(
        _validate_records(gate.get_accepted_files(objects_df, feed), feed), "records"
    ) as validated_df:
        order_by = ["block_number", "at"]
        running_totals_df = with_running_total(
            validated_df, ["object_key"], order_by, col("advance"), "reached"
        )
    previous_total = col("reached") - col("advance")
    rejected_df = running_totals_df.filter(isnotnull("reject_reason")).withColumns(
        {
            "record_no": shiftright(previous_total, _COUNTER_BITS),
            "line_no": previous_total % 2**_COUNTER_BITS + 1,
        }
    )
    columns = [column.split()[0] for column in REPORT_SCHEMA.split(",")]
    replace_parquet_table(
        rejected_df.select(*columns), path, sorted_by=["file_name", "record_no"]
    )
    report_df = read_parquet_folders(objects_df.sparkSession, path, REPORT_SCHEMA)
    return report_df.select(*columns[:3], "batch_date", *columns[3:-1])


def _validate_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return all records, including headers and blank lines, with their counter increments."""
    positions = records.get_header_positions(col("header"), feed.headers).alias(
        "positions"
    )
    blocks_df = records.repartition_text_blocks(
        files_df.select("object_key", "batch_date", "file_name", positions, "text")
    )
    raw_records_df = blocks_df.select(
        "*", posexplode(csv_text.split_blocks(col("block"), 1)).alias("at", "line")
    )
    parsed_df = raw_records_df.withColumn(
        "fields", csv_text.split_fields(csv_text.record_at(col("line"), 0))
    )
    tagged_df = cleanse.tag_rejects(
        records.with_named_values(parsed_df, feed), feed.rules
    )

    is_record = size("fields") > 0
    is_data = is_record & ((col("block_number") > 0) | (col("at") > 0))
    n_line_feeds = octet_length("line") - octet_length(replace("line", lit("\n")))
    position = when(is_data, _get_invalid_field_position(feed))
    return tagged_df.select(
        *("object_key", "batch_date", "file_name", "block_number", "at"),
        (shiftleft(is_record.cast("bigint"), _COUNTER_BITS) + n_line_feeds).alias(
            "advance"
        ),
        when(is_data, col("reject_reason")).alias("reject_reason"),
        (position + 1).alias("field_no"),
        get("fields", position).alias("bad_value"),
    )


def _get_invalid_field_position(feed: Feed) -> Column:
    position_exprs = [
        when(
            col("reject_reason") == rule.reason,
            col("positions")[feed.columns.index(rule.column)],
        )
        for rule in feed.rules
        if rule.column
    ]
    return coalesce(*position_exprs, lit(None).cast("int"))
