"""Standalone cleansing job for folders already populated by the gate.

The job does not rerun the gate. It reads every CSV file directly in the folder, whether or not it
is in the manifest, unless the gate has since rejected that file. No other folder is listed. Each
date's rows overwrite two date-named folders, which takes one small Spark job per folder.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
)

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.functions import csv_text, keys
from dropgate.functions.dates import FOLDER_DATE
from dropgate.operators import cleanse, gate
from dropgate.operators.manifests import compare_names, parse_manifest
from dropgate.operators.records import scan_csv_files
from dropgate.plans.routing import RouteLog
from dropgate.sources import outputs
from dropgate.sources.folders import CSV_READ_OPTIONS, replace_csv_folder
from dropgate.sources.hadoop import exists, verbatim
from dropgate.sources.landing import read_listed
from dropgate.sources.objects import list_objects
from dropgate.sources.parallel import run_concurrently
from dropgate.sources.scratch import materialize, staged

log = logging.getLogger(__name__)

# The job's two zones under a storage root. Each holds one ddMMyyyy folder per date.
OUTPUT_PREFIX = "glue-job/output/"
REJECT_PREFIX = "glue-job/reject/"

NO_CSV_FILES = "No CSV files found in validated folder."

FOLDER_OUTCOME_SCHEMA = (
    "batch_date date, status string, reason string, n_files bigint, n_missing bigint, "
    "n_extra bigint, n_pass bigint, n_reject bigint"
)


@dataclass(frozen=True)
class FolderOutcome:
    """Result of processing one folder. Missing and extra counts are relative to its manifest."""

    batch_date: date
    status: str
    reason: str | None
    n_files: int = 0
    n_missing: int = 0
    n_extra: int = 0
    n_pass: int = 0
    n_reject: int = 0


def run_folder_job(
    spark: SparkSession,
    root: str,
    prefix: str,
    date_folder: str,
    manifest: str | DataFrame,
    feed: Feed = LISTINGS_FEED,
) -> FolderOutcome:
    """Ingest ``<root>/<prefix><date_folder>``.

    Args:
        manifest: Expected file names, as a comma-separated string or rows of the gate's manifest.
    """
    day = date(int(date_folder[4:]), int(date_folder[2:4]), int(date_folder[:2]))
    if keys.folder_name(day) != date_folder:
        raise ValueError(f"A date folder is named ddMMyyyy, got {date_folder!r}")
    if isinstance(manifest, str):
        manifest_columns = {"batch_date": lit(day), "files": lit(manifest)}
        manifest = parse_manifest(spark.range(1).withColumns(manifest_columns))
    return run_folder_jobs(spark, root, prefix, [day], manifest, feed)[0]


def run_folder_jobs(
    spark: SparkSession,
    root: str,
    prefix: str,
    days: Sequence[date],
    expected_df: DataFrame,
    feed: Feed = LISTINGS_FEED,
) -> list[FolderOutcome]:
    """Ingest several days' folders in one batch; a failed day does not block the others.

    A day fails without writing anything if its folder has no CSV files or any file's header does
    not match the feed. Mismatches against the ``file_name`` values in ``expected_df`` for that
    ``batch_date`` are only counted and logged. A day with only superseded copies left also fails,
    and its outputs are cleared.
    """
    if not days:
        return []
    listing_df = list_zone(spark, root, prefix, days)
    batch_date_col = keys.parse_zone_date(col("object_key"), prefix)
    superseded_days = {
        row[0]
        for row in listing_df.filter("is_superseded")
        .select(batch_date_col)
        .distinct()
        .collect()
    }
    with staged(
        _read_current_files(listing_df, root, prefix, feed), "stored-files"
    ) as files_df:
        stats_by_day = _check_folders(files_df, expected_df, days)
        valid_days = [
            day
            for day in days
            if day in stats_by_day and not stats_by_day[day].n_misheaded
        ]
        days_to_write = [*valid_days, *(superseded_days - stats_by_day.keys())]
        row_counts = _write_days(
            files_df.filter(col("batch_date").isin(valid_days)),
            days_to_write,
            root,
            feed,
        )

    def build_outcome(day: date) -> FolderOutcome:
        if day not in stats_by_day:
            return FolderOutcome(day, gate.FAIL, NO_CSV_FILES)
        stats = stats_by_day[day]
        if stats.n_missing or stats.n_extra:
            log.warning(
                "Manifest of %s: %d missing, %d extra",
                day,
                stats.n_missing,
                stats.n_extra,
            )
        verdict = (
            (gate.FAIL, gate.BAD_HEADER) if stats.n_misheaded else (gate.PASS, None)
        )
        file_counts = stats.n_files, stats.n_missing, stats.n_extra
        return FolderOutcome(day, *verdict, *file_counts, *row_counts.get(day, ()))

    return [build_outcome(day) for day in days]


def read_output(
    spark: SparkSession, root: str, feed: Feed = LISTINGS_FEED
) -> DataFrame:
    """Read the cleaned rows for all dates, with their ``batch_date``."""
    path = f"{root}/{OUTPUT_PREFIX}"
    reader = spark.read.schema(outputs.pass_schema(feed)).options(**CSV_READ_OPTIONS)
    df = reader.csv(f"{verbatim(path)}*" if exists(spark, path) else [])
    date_folder = regexp_extract("_metadata.file_path", r"/(\d{8})/[^/]*\z", 1)
    return df.select(FOLDER_DATE.parse(date_folder).alias("batch_date"), "*")


def list_zone(
    spark: SparkSession, root: str, prefix: str, days: Sequence[date]
) -> DataFrame:
    """List the CSV files directly in a zone's folders for ``days``, or for all days if empty.

    ``is_superseded`` flags copies whose source file has since been routed to the other zone.
    """
    folders = [f"{prefix}{keys.folder_name(day)}/" for day in days] or [prefix]
    key = col("object_key")
    listing_df = list_objects(spark, root, *folders)
    files_df = listing_df.filter(
        keys.is_csv(key) & keys.parse_zone_date(key, prefix).isNotNull()
    )
    superseded_df = RouteLog(spark, root).superseded(days or None).select("dest_key")
    joined_df = files_df.join(superseded_df, key == col("dest_key"), "left")
    is_superseded = isnotnull("dest_key").alias("is_superseded")
    return materialize(joined_df.select(*files_df.columns, is_superseded), "zone-files")


def parse_zone_files(objects_df: DataFrame, prefix: str) -> DataFrame:
    """Parse a zone's objects into ``object_key``, ``batch_date``, ``file_name`` and ``text``."""
    key = col("object_key")
    return objects_df.select(
        key,
        keys.parse_zone_date(key, prefix).alias("batch_date"),
        keys.base_name(key).alias("file_name"),
        csv_text.decode_utf8(col("body")).alias("text"),
    )


def _read_current_files(
    listing_df: DataFrame, root: str, prefix: str, feed: Feed
) -> DataFrame:
    files_df = parse_zone_files(
        read_listed(listing_df.filter("NOT is_superseded"), root).rows, prefix
    )
    return gate.with_header(files_df, feed).withColumn(
        "header_ok", coalesce(gate.check_header(col("header"), feed), lit(False))
    )


def _check_folders(
    files_df: DataFrame, expected_df: DataFrame, days: Sequence[date]
) -> dict:
    """Count present, missing, extra and invalid-header files for each day that has files."""
    comparison_df = compare_names(
        expected_df.filter(col("batch_date").isin(list(days))), files_df, ["batch_date"]
    )
    invalid_headers_df = files_df.filter("NOT header_ok").select(
        "batch_date", "header_ok"
    )
    grouped_by_day = comparison_df.unionByName(
        invalid_headers_df, allowMissingColumns=True
    ).groupBy("batch_date")
    counts_df = grouped_by_day.agg(
        count_if("is_actual").alias("n_files"),
        count_if(~col("is_actual")).alias("n_missing"),
        count_if(~col("is_expected")).alias("n_extra"),
        count("header_ok").alias("n_misheaded"),
    )
    return {row.batch_date: row for row in counts_df.filter("n_files > 0").collect()}


def _write_days(
    files_df: DataFrame, days: Sequence[date], root: str, feed: Feed
) -> dict:
    """Write each day's output and reject folders and return its passed and rejected row counts."""

    def write_day(
        df: DataFrame, headers: Mapping[str, str], zone_prefix: str, day: date
    ) -> None:
        output_columns = [df[name].alias(header) for name, header in headers.items()]
        day_df = df.filter(col("batch_date") == day).select(*output_columns)
        replace_csv_folder(day_df, f"{root}/{zone_prefix}{keys.folder_name(day)}")

    validated_df = cleanse.pack_cleanse_results(
        scan_csv_files(files_df, feed, by_day=len(days) > 1), feed
    )
    with staged(validated_df, "rows", partition_by=["batch_date"]) as staged_df:
        passed_df, rejected_df = cleanse.unpack_cleanse_results(staged_df)
        output_specs = [
            (passed_df, outputs.pass_headers(feed), OUTPUT_PREFIX),
            (rejected_df, outputs.reject_headers(feed), REJECT_PREFIX),
        ]
        run_concurrently(
            staged_df.sparkSession,
            [partial(write_day, *spec, day) for day in days for spec in output_specs],
        )
        counts_df = staged_df.groupBy("batch_date").agg(
            count_if(isnull("reject_reason")), count("reject_reason")
        )
        return {day: tuple(counts) for day, *counts in counts_df.collect()}
