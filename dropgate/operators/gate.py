"""File validation gate: accept or reject whole files before any of their rows are processed.

A verdict depends only on the file itself, so validation is a projection that needs no shuffle,
works unchanged on streams, and keeps one bad file from affecting another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import csv_text, keys
from dropgate.functions.arrays import evaluate_once
from dropgate.functions.text import is_blank
from dropgate.operators.cleanse import has_rows
from dropgate.operators.inventory import list_batch_files
from dropgate.operators.records import (
    normalize_expected_headers,
    parse_header_names,
    get_header_positions,
    repartition_text_blocks,
)
from dropgate.sources.scratch import materialize

PASS = "Pass"
FAIL = "Fail"

# File rejection reasons, in the order the checks run.
BAD_FORMAT = "Invalid file format"
BAD_ENCODING = "Invalid encoding"
NO_DATA = "Empty file or no data rows"
BAD_HEADER = "Header mismatch"
NO_CONTENT = "Missing mandatory fields"
_CHECK_ORDER = (BAD_FORMAT, BAD_ENCODING, NO_DATA, BAD_HEADER, NO_CONTENT)

# Daily batch rejection reasons.
NO_FILES = "No input files"
NONE_PASSED = "No files passed validation"

LEDGER_SCHEMA = (
    "object_key string, file_name string, modified_at timestamp, status string, reason string, "
    "dest_key string, batch_date date"
)
LEDGER_COLUMNS = tuple(column.split()[0] for column in LEDGER_SCHEMA.split(","))


def is_accepted() -> Column:
    return col("status") == PASS


def to_status(passed: Column) -> Column:
    return when(passed, PASS).otherwise(FAIL)


def check_extension(key: Column) -> Column:
    return keys.is_csv(key)


def check_encoding(text: Column) -> Column:
    return text.isNotNull()


def check_min_rows(text: Column) -> Column:
    """Check for a header and at least one more record, which may be an empty line."""
    return csv_text.has_records(text, 2)


def check_header(header: Column, feed: Feed) -> Column:
    """Check that the header has each expected name exactly once, in any order, and no others."""
    return sort_array(header) == lit(sorted(normalize_expected_headers(feed.headers)))


def check_mandatory_content(text: Column, positions: Column) -> Column:
    """Check that at least one data record is usable.

    The first record usually is, in which case the check short-circuits without parsing the rest.
    """
    data_records = csv_text.split_csv_records(csv_text.skip_header(text))
    return _is_usable(csv_text.record_at(text, 1), positions) | exists(
        data_records, lambda record: _is_usable(record, positions)
    )


def _is_usable(record: Column, positions: Column) -> Column:
    """Check that the record has all mandatory fields and that at least one is non-blank."""

    def has_mandatory_content(fields: Column) -> Column:
        has_content = exists(
            positions, lambda position: ~is_blank(get(fields, position))
        )
        return (size(fields) > array_max(positions)) & has_content

    return exists(array(csv_text.split_fields(record)), has_mandatory_content)


def with_header(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``header`` parsed from ``text`` and the positions of its ``mandatory`` columns."""
    parsed_df = files_df.withColumn("header", parse_header_names(col("text")))
    return parsed_df.withColumn(
        "mandatory", get_header_positions(col("header"), feed.mandatory)
    )


def get_content_failure_reason(feed: Feed) -> Column:
    """Return the first failing check's reason, or null. Requires the ``with_header`` columns."""
    text = col("text")
    return (
        when(~check_encoding(text), BAD_ENCODING)
        .when(~check_min_rows(text), NO_DATA)
        .when(~check_header(col("header"), feed), BAD_HEADER)
        .when(~check_mandatory_content(text, col("mandatory")), NO_CONTENT)
    )


def _decode_files(objects: DataFrame, feed: Feed) -> DataFrame:
    decoded_df = list_batch_files(objects).withColumn(
        "text", csv_text.decode_utf8(col("body"))
    )
    return with_header(decoded_df, feed)


def validate_files(objects: DataFrame, feed: Feed) -> DataFrame:
    """Validate batch files, adding ``status``, ``reason``, ``dest_key``, ``text`` and ``header``."""
    has_csv_extension = check_extension(col("object_key"))
    reason = when(has_csv_extension, get_content_failure_reason(feed)).otherwise(
        BAD_FORMAT
    )
    validated_df = _decode_files(objects, feed).withColumn(
        "reason", evaluate_once(reason)
    )
    return route_files(
        validated_df.withColumn("status", to_status(col("reason").isNull()))
    )


def get_accepted_files(objects: DataFrame, feed: Feed) -> DataFrame:
    return validate_files(objects, feed).filter(is_accepted())


def build_ledger_rows(objects: DataFrame, feed: Feed) -> DataFrame:
    """Return the file verdicts without the file content."""
    return validate_files(objects, feed).select(*LEDGER_COLUMNS)


def build_ledger_rows_with_content(
    objects: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Return ledger rows with ``header`` and ``text``, null where no records will be parsed.

    Content is kept for chunks with no usable record, as they may still belong to an accepted file.
    """
    needs_content = is_accepted() | (col("reason") == NO_CONTENT)
    content_columns = [
        when(needs_content, col(name)).alias(name) for name in ("header", "text")
    ]
    return validate_files(objects, feed).select(
        *passthrough_columns, *content_columns, *LEDGER_COLUMNS
    )


def merge_chunk_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Merge chunk-level ledger rows into one per file, using the chunk that passed the most checks.

    ``has_blank_piece`` flags files in which at least one chunk has no usable record.
    """
    failed_check_index = array_position(lit(list(_CHECK_ORDER)), col("reason"))
    verdict_rank = coalesce(failed_check_index, lit(len(_CHECK_ORDER) + 1))
    files_df = verdicts_df.groupBy("object_key").agg(
        max_by(struct(*LEDGER_COLUMNS), verdict_rank).alias("verdict"),
        bool_or(col("reason").eqNullSafe(NO_CONTENT)).alias("has_blank_piece"),
    )
    return files_df.select("verdict.*", "has_blank_piece")


def get_accepted_chunks(chunks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the validated chunks that belong to accepted files.

    ``files_df`` is the output of ``merge_chunk_verdicts``. A join is needed only in the rare case
    that a chunk fails validation on its own but its file is accepted.
    """
    accepted_df = chunks_df.filter(is_accepted())
    mixed_files_df = files_df.filter(is_accepted() & col("has_blank_piece")).select(
        "object_key"
    )
    if not has_rows(mixed_files_df):
        return accepted_df
    blank_chunks_df = chunks_df.filter(col("reason") == NO_CONTENT)
    mixed_files_df = materialize(mixed_files_df, "disputed-files")
    return accepted_df.unionByName(
        blank_chunks_df.join(mixed_files_df, "object_key", "left_semi")
    )


def route_files(verdicts_df: DataFrame) -> DataFrame:
    """Add ``dest_key``, built from the pass or fail prefix, the date folder and the base name."""
    prefix = when(is_accepted(), keys.PASS_PREFIX).otherwise(keys.FAIL_PREFIX)
    folder = keys.date_folder(col("batch_date"))
    return verdicts_df.withColumn(
        "dest_key", concat(prefix, folder, lit("/"), "file_name")
    )


def file_check_matrix(objects: DataFrame, feed: Feed) -> DataFrame:
    """Run every check on every file, so that a sender can fix all errors at once.

    ``n_usable`` counts the records that pass the content check. It is null unless the header
    contains each mandatory column exactly once.
    """
    header = col("header")

    def appears_once(name: Column) -> Column:
        return size(header) - size(array_remove(header, name)) == 1

    has_mandatory_headers = forall(
        lit(normalize_expected_headers(feed.mandatory)), appears_once
    )
    files_df = _decode_files(objects, feed).select(
        "object_key",
        check_extension(col("object_key")).alias("extension_ok"),
        check_encoding(col("text")).alias("encoding_ok"),
        check_header(header, feed).alias("header_ok"),
        when(has_mandatory_headers, col("mandatory")).alias("mandatory"),
        "text",
    )

    def is_usable_data(record: Column, index: Column) -> Column:
        is_header = (col("block_number") == 0) & (index == 0)
        return ~is_header & _is_usable(record, col("mandatory"))

    records = csv_text.split_csv_records(coalesce("block", lit("")), keep_empty=True)
    n_usable = when(isnotnull("mandatory"), size(F.filter("records", is_usable_data)))
    blocks_df = repartition_text_blocks(files_df).withColumn("records", records)
    counts_df = blocks_df.groupBy(
        "object_key", "extension_ok", "encoding_ok", "header_ok"
    ).agg(
        F.sum(when(col("encoding_ok"), size("records"))).alias("n_records"),
        F.sum(n_usable).alias("n_usable"),
    )
    return counts_df.select(
        "object_key",
        "extension_ok",
        "encoding_ok",
        "n_records",
        (col("n_records") >= 2).alias("min_rows_ok"),
        "header_ok",
        "n_usable",
    )


def build_batch_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return whether the job can run, and on which files, for each day in the ledger's date range.

    ``files`` is the day's manifest, with one entry per accepted file. Jobs in this library read
    accepted files from the verdicts instead, so they never need to collect a day's file names.
    ``verdicts_df`` is read twice, so pass a materialized ledger.
    """
    accepted_name = when(is_accepted(), col("file_name"))
    manifests_df = verdicts_df.groupBy("batch_date").agg(
        sort_array(collect_list(accepted_name)).alias("files")
    )
    date_range_df = verdicts_df.agg(
        sequence(F.min("batch_date"), F.max("batch_date")).alias("days")
    )
    calendar_df = date_range_df.select(explode("days").alias("batch_date"))
    passed = isnotnull("files") & (size("files") > 0)
    return calendar_df.join(manifests_df, "batch_date", "left").select(
        "batch_date",
        keys.date_folder(col("batch_date")).alias("date_folder"),
        to_status(passed).alias("status"),
        when(isnull("files"), NO_FILES).when(~passed, NONE_PASSED).alias("reason"),
        when(passed, keys.PASS_PREFIX)
        .otherwise(keys.FAIL_PREFIX)
        .alias("validated_prefix"),
        coalesce("files", array()).alias("files"),
    )


def count_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return total and accepted file counts and arrival times for each day that has files."""
    return verdicts_df.groupBy("batch_date").agg(
        to_status(bool_or(is_accepted())).alias("status"),
        count("*").alias("n_files"),
        count_if(is_accepted()).alias("n_accepted"),
        F.min(when(is_accepted(), col("modified_at"))).alias("first_accepted_at"),
        F.max("modified_at").alias("last_arrival_at"),
    )
