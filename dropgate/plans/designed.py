"""Strict intake that validates individual records and writes separate outputs per source file.

No file-level gate runs first. Rejection checks apply in this order: duplicate records, header
mismatch (rejects every record in the file), wrong field count, and the feed's validation rules.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    struct,
    substr,
    to_json,
    when,
)

from dropgate.feeds.feed import Feed, Rule, first_reject_reason
from dropgate.feeds.rules import rule_field_count
from dropgate.functions import keys
from dropgate.operators import cleanse, gate, records
from dropgate.operators.duplicates import (
    DUPLICATE,
    deduplicate_records,
    deduplicate_by_digest,
)
from dropgate.sources import outputs
from dropgate.sources.catalog import register_table
from dropgate.sources.folders import format_csv_line
from dropgate.sources.landing import Pieces
from dropgate.sources.named_files import write_named_files
from dropgate.sources.parallel import run_concurrently
from dropgate.sources.scratch import materialize, staged
from dropgate.sources.versions import DayTable, DayVersions

SCHEMA_MISMATCH = "Schema mismatch"
INCOMPLETE_RECORD = "Incomplete record - missing fields"

OUTPUT_SUFFIXES = {"pass": "_pass.csv", "reject": "_fail.csv"}


def cleanse_distinct(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate raw rows per file, keeping the first, and return the cleaned valid rows."""
    normalized_df = cleanse.require_schema(cleanse.normalize_headers(raw_df), feed)
    deduplicated_df = deduplicate_records(normalized_df, feed.columns).drop("n_copies")
    return cleanse.cleanse_batch(deduplicated_df, feed).passed


def compute_run_status(
    raw_df: DataFrame, columns: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Validate and deduplicate raw rows, then summarize them with ``aggregate_daily_status``."""
    tagged_df = deduplicate_by_digest(
        raw_df, columns, reject_reason=first_reject_reason(rules)
    )
    n_pass = isnull("reject_reason").cast("int")
    return aggregate_daily_status(
        tagged_df.withColumns({"n_records": col("n_copies"), "n_pass": n_pass})
    )


def aggregate_daily_status(counts_df: DataFrame) -> DataFrame:
    """Sum ``n_records`` and ``n_pass`` per day. A day passes only if at least one row passes."""
    n_rows = F.sum("n_records")
    n_pass = F.sum("n_pass")
    return counts_df.groupBy("batch_date").agg(
        gate.to_status(n_pass > 0).alias("status"),
        n_rows.alias("n_rows"),
        n_pass.alias("n_pass"),
        (n_rows - n_pass).alias("n_reject"),
    )


def reject_schema_mismatch() -> Rule:
    return Rule("bad_header", SCHEMA_MISMATCH, lambda: ~col("header_ok"))


def validate_records(objects_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file and distinct record, with ``n_copies`` and its ``reject_reason``."""
    return validate_text_records(records.get_readable_files(objects_df), feed)


def validate_text_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Like ``validate_records``, for files with ``text``, ``batch_date`` and ``file_name``."""
    files_df = gate.with_header(files_df, feed)
    files_df = files_df.withColumn("header_ok", gate.check_header(col("header"), feed))
    parsed_df = records.parse_data_records(files_df, feed, "header_ok")
    deduplicated_df = parsed_df.groupBy(parsed_df.drop("block_number").columns).agg(
        count("*").alias("n_copies"), F.min("block_number").alias("block_number")
    )
    rules = [
        reject_schema_mismatch(),
        rule_field_count("ragged", INCOMPLETE_RECORD, len(feed.headers)),
        *feed.rules,
    ]
    tagged_df = cleanse.tag_rejects(
        records.with_named_values(deduplicated_df, feed), rules
    )
    return tagged_df.drop("header_ok")


def expand_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected record: every duplicate, plus the first occurrence if invalid.

    Duplicates are exploded one block at a time. To avoid skew, records whose duplicates span more
    than one block are first repartitioned across all tasks; other records are not shuffled again.
    """
    block_size = records.RECORDS_PER_BLOCK
    first_index = when(isnull("reject_reason"), 1).otherwise(0)
    last_index = col("n_copies") - 1
    block_starts = when(
        first_index <= last_index, sequence(first_index, last_index, lit(block_size))
    )
    blocks_df = validated_df.withColumn("start", explode(block_starts))
    is_skewed = col("n_copies") > block_size
    n_partitions = validated_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = blocks_df.filter(is_skewed).repartition(
        n_partitions, "object_key", "start"
    )
    copy_indices = sequence("start", least(col("start") + block_size - 1, last_index))
    exploded_df = (
        blocks_df.filter(~is_skewed)
        .unionByName(repartitioned_df)
        .withColumn("copy", explode(copy_indices))
    )
    is_first_occurrence = col("copy") == 0
    return exploded_df.withColumns(
        {
            "reject_reason": when(is_first_occurrence, col("reject_reason")).otherwise(
                DUPLICATE
            ),
            "block_number": col("block_number") + floor(col("start") / block_size),
        }
    ).drop("n_copies", "start", "copy")


def run_designed_intake(
    files: DataFrame | Pieces,
    root: str,
    feed: Feed,
    table: str,
    days: Iterable[date] = (),
) -> DataFrame:
    """Write pass and fail outputs per readable file, register the pass table and return a report.

    Everything is written to a new version (see ``sources.versions``): the CSV outputs under
    ``pass`` and ``reject``, mirroring the input folder layout, and the typed valid rows under
    ``table``. The affected days switch to the new version only after all writes complete, so an
    interrupted run leaves them unchanged. The report has one row per readable file.

    Args:
        days: Days to overwrite even if they have no readable file.
    """
    objects_df = Pieces.of(files).rows
    spark = objects_df.sparkSession
    versions = DayVersions(objects_df.sparkSession, root)
    version = versions.new_version()
    pass_table = DayTable("table", outputs.pass_schema(feed), "date_folder")
    relative_path = substr("object_key", lit(len(keys.INPUT_PREFIX) + 1))
    dest_keys = {
        output_type: build_output_key(f"{output_type}/", relative_path, output_type)
        for output_type in OUTPUT_SUFFIXES
    }

    def write_files(validated_df: DataFrame) -> DataFrame:
        report_df = materialize(
            _count_by_file(records.get_readable_files(objects_df), validated_df),
            "report",
        )
        write_per_source(validated_df, report_df, version, feed, dest_keys)
        return report_df

    def write_table(validated_df: DataFrame) -> None:
        partition_col = keys.date_folder(col("batch_date")).alias(pass_table.by)
        passed_df = cleanse.split_rows(validated_df).passed.select(
            "cleaned.*", partition_col
        )
        writer = passed_df.hint("rebalance", pass_table.by).write.partitionBy(
            pass_table.by
        )
        writer.parquet(f"{version}/{pass_table.path}")

    with staged(
        with_cleaned(validate_records(objects_df, feed), feed), "judged-records"
    ) as validated_df:
        report_df, _ = run_concurrently(
            spark,
            [lambda: write_files(validated_df), lambda: write_table(validated_df)],
        )
    written_days = [
        row.batch_date for row in report_df.select("batch_date").distinct().collect()
    ]
    versions.switch(version, [*written_days, *days])
    register_table(table, versions, pass_table)
    return report_df


def with_cleaned(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``cleaned`` struct to valid records for storage; keep raw values only in ``fields``."""
    cleaned = when(isnull("reject_reason"), struct(*feed.cleaned()))
    return validated_df.withColumn("cleaned", cleaned).drop(*feed.columns)


def write_per_source(
    validated_df: DataFrame,
    sources_df: DataFrame,
    root: str,
    feed: Feed,
    dest_keys: Mapping[str, Column],
) -> None:
    """Write a pass and a reject CSV per row of ``sources_df``, each with one header at any size.

    A rejected record may not match the feed's schema, so the full record is also written as JSON.

    Args:
        validated_df: The source files' records, as returned by ``with_cleaned``.
        dest_keys: Maps ``pass`` and ``reject`` to an output key expression based on ``object_key``.
    """
    passed_df = cleanse.split_rows(validated_df).passed.select(
        "object_key", "block_number", "cleaned.*"
    )
    rejected_df = records.with_named_values(
        expand_rejected_records(validated_df.drop("cleaned")), feed
    )
    outputs_by_type = {
        "pass": (passed_df, outputs.pass_headers(feed)),
        "reject": (
            rejected_df.withColumn("whole_record", to_json("fields")),
            {**outputs.reject_headers(feed), "whole_record": "Whole Record"},
        ),
    }

    def build_csv_lines(
        df: DataFrame, output_type: str, position: Column, values: Iterable
    ) -> DataFrame:
        line = concat(format_csv_line(values), lit("\n"))
        lines_df = df.select(dest_keys[output_type], position.cast("bigint"), line)
        return lines_df.toDF("dest_key", "position", "line")

    line_dfs = []
    for output_type, (df, headers) in outputs_by_type.items():
        output_headers = title_case_headers(headers)
        line_dfs.append(
            build_csv_lines(
                sources_df, output_type, lit(-1), map(lit, output_headers.values())
            )
        )
        line_dfs.append(
            build_csv_lines(df, output_type, col("block_number"), output_headers)
        )
    write_named_files(reduce(DataFrame.union, line_dfs), root)


def title_case_headers(headers: Mapping[str, str]) -> dict[str, str]:
    """Title-case every header except the reject reason: ``GIS_Easting`` becomes ``Gis Easting``."""
    return {
        name: (
            header
            if header == outputs.REASON_HEADER
            else header.replace("_", " ").title()
        )
        for name, header in headers.items()
    }


def build_output_key(prefix: str, path: Column, output_type: str) -> Column:
    """Return ``path`` under ``prefix``, with ``_pass`` or ``_fail`` before the file extension."""
    return concat(
        lit(prefix), keys.source_lineage(path), lit(OUTPUT_SUFFIXES[output_type])
    )


def _count_by_file(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    file_columns = ["object_key", "batch_date", "file_name"]
    # Add a zero-count placeholder row so files without records still appear in the report.
    placeholders_df = files_df.select(*file_columns, lit(0).alias("n_copies"))
    combined_df = validated_df.unionByName(placeholders_df, allowMissingColumns=True)
    is_record = col("n_copies") > 0
    n_records = F.sum("n_copies")
    n_pass = count_if(is_record & isnull("reject_reason"))
    return combined_df.groupBy(*file_columns).agg(
        build_output_key("", col("file_name"), "pass").alias("pass_name"),
        build_output_key("", col("file_name"), "reject").alias("fail_name"),
        n_records.alias("n_records"),
        n_pass.alias("n_pass"),
        (n_records - n_pass).alias("n_reject"),
        (n_records - count_if(is_record)).alias("n_duplicate"),
    )
