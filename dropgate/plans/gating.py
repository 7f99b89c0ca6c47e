"""Standalone gate step that writes the ledger, the job's manifest, and the pass and fail zones.

The root holds ``ledger``, ``manifest`` and ``verdicts``, all partitioned by day, and the zones
``validated-files/pass`` and ``validated-files/fail`` with their ``routes``. Input files are never
moved or deleted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, octet_length, sha2

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.functions import keys
from dropgate.operators import gate
from dropgate.plans.routing import RouteLog
from dropgate.sources.folders import read_parquet_folders, replace_parquet_folders
from dropgate.sources.landing import Pieces, read_objects
from dropgate.sources.objects import copy_objects, put_objects
from dropgate.sources.parallel import run_concurrently
from dropgate.sources.scratch import materialize
from dropgate.sources.tables import records_to_dataframe

MANIFEST_SCHEMA = (
    "object_key string, date_folder string, validated_prefix string, file_name string, "
    "batch_date date"
)
DAY_VERDICT_SCHEMA = (
    "status string, reason string, n_files bigint, n_accepted bigint, batch_date date"
)


@dataclass(frozen=True)
class DayVerdict:
    """The gate's validation result for one day."""

    batch_date: date
    status: str
    reason: str | None
    n_files: int = 0
    n_accepted: int = 0

    @classmethod
    def of(cls, day: date, n_files: int = 0, n_accepted: int = 0) -> "DayVerdict":
        if n_accepted:
            return cls(day, gate.PASS, None, n_files, n_accepted)
        return cls(
            day, gate.FAIL, gate.NONE_PASSED if n_files else gate.NO_FILES, n_files
        )


def build_file_ledger(
    objects: DataFrame | Pieces, feed: Feed = LISTINGS_FEED
) -> DataFrame:
    """Build and materialize one ledger row per file."""
    pieces = Pieces.of(objects)
    verdicts_df = gate.build_ledger_rows(pieces.rows, feed)
    return materialize(
        gate.merge_chunk_verdicts(verdicts_df) if pieces.is_cut else verdicts_df,
        "verdicts",
    )


def compute_day_verdicts(
    verdicts_df: DataFrame, days: Iterable[date] = ()
) -> list[DayVerdict]:
    """Return a verdict for every day that has files or is listed in ``days``."""
    counts_df = gate.count_verdicts(verdicts_df).select(
        "batch_date", "n_files", "n_accepted"
    )
    counts_by_day = {
        **dict.fromkeys(days, ()),
        **{day: counts for day, *counts in counts_df.collect()},
    }
    return [DayVerdict.of(day, *counts_by_day[day]) for day in sorted(counts_by_day)]


def write_gate_results(
    verdicts_df: DataFrame, day_verdicts: Sequence[DayVerdict], root: str
) -> None:
    """Overwrite the ledger, manifest and verdicts for the days from ``compute_day_verdicts``."""
    spark = verdicts_df.sparkSession
    empty_days = [verdict.batch_date for verdict in day_verdicts if not verdict.n_files]
    day_verdicts_df = records_to_dataframe(spark, day_verdicts, DAY_VERDICT_SCHEMA)
    steps = [
        lambda: write_ledger(verdicts_df, root, empty_days),
        lambda: write_manifest(verdicts_df, day_verdicts, root),
        lambda: replace_parquet_folders(day_verdicts_df, f"{root}/verdicts"),
    ]
    run_concurrently(spark, steps)


def read_day_verdicts(spark: SparkSession, root: str) -> DataFrame:
    df = read_parquet_folders(spark, f"{root}/verdicts", DAY_VERDICT_SCHEMA)
    return df.select("batch_date", "status", "reason", "n_files", "n_accepted")


def write_ledger(
    verdicts_df: DataFrame, root: str, empty_days: Iterable[date] = ()
) -> None:
    """Overwrite the ledger partitions present in ``verdicts_df`` and clear ``empty_days``."""
    ledger_df = verdicts_df.select(*gate.LEDGER_COLUMNS).hint("rebalance", "batch_date")
    replace_parquet_folders(ledger_df, f"{root}/ledger", emptied=empty_days)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_folders(spark, f"{root}/ledger", gate.LEDGER_SCHEMA)


def build_manifest_rows(verdicts_df: DataFrame) -> DataFrame:
    """Return one row per accepted file with its pass zone location. File names are unchanged."""
    return verdicts_df.filter(gate.is_accepted()).select(
        "object_key",
        "batch_date",
        keys.date_folder(col("batch_date")).alias("date_folder"),
        lit(keys.PASS_PREFIX).alias("validated_prefix"),
        "file_name",
    )


def write_manifest(
    verdicts_df: DataFrame, day_verdicts: Sequence[DayVerdict], root: str
) -> None:
    """Overwrite the manifest for each day in ``day_verdicts``, clearing it if no file passed."""
    failed_days = [
        verdict.batch_date for verdict in day_verdicts if not verdict.n_accepted
    ]
    manifest_df = build_manifest_rows(verdicts_df).hint("rebalance", "batch_date")
    replace_parquet_folders(manifest_df, f"{root}/manifest", emptied=failed_days)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    df = read_parquet_folders(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    return df.select(
        "object_key", "batch_date", "date_folder", "validated_prefix", "file_name"
    )


def resolve_zone_routes(verdicts_df: DataFrame) -> DataFrame:
    """Select the file to store per ``dest_key``: the greatest key among its ``n_sources`` files."""
    return verdicts_df.groupBy("dest_key", "batch_date", "status").agg(
        F.max("object_key").alias("object_key"), count("*").alias("n_sources")
    )


def copy_to_zones(verdicts_df: DataFrame, root: str) -> None:
    """Copy the files under ``root`` to their zones. Each file is written atomically.

    Recording the routes supersedes any earlier copies of these files in the other zone.
    """
    copy_objects(resolve_zone_routes(verdicts_df), root)
    RouteLog(verdicts_df.sparkSession, root).record(verdicts_df)


def store_in_zones(
    objects_df: DataFrame, verdicts_df: DataFrame, root: str
) -> DataFrame:
    """Like ``copy_to_zones``, for files held as DataFrame rows. Return their resolved routes."""
    routes_df = materialize(resolve_zone_routes(verdicts_df), "routes")
    put_objects(objects_df.join(routes_df, "object_key"), root)
    RouteLog(verdicts_df.sparkSession, root).record(verdicts_df)
    return routes_df


def read_zone_contents(
    spark: SparkSession, root: str, routes_df: DataFrame
) -> DataFrame:
    """Return the zone files for these routes, with sizes and digests of the stored bytes."""
    stored_df = read_objects(spark, root, keys.VALIDATED_PREFIX).select(
        col("object_key").alias("dest_key"),
        octet_length("body").cast("bigint").alias("size_bytes"),
        sha2("body", 256).alias("sha256"),
    )
    return stored_df.join(routes_df, "dest_key").select(
        "dest_key",
        lower("status").alias("zone"),
        "batch_date",
        col("object_key").alias("source_key"),
        "n_sources",
        "size_bytes",
        "sha256",
    )


def run_gate(
    objects: DataFrame | Pieces,
    root: str,
    feed: Feed = LISTINGS_FEED,
    days: Iterable[date] = (),
) -> list[DayVerdict]:
    """Validate the files under ``root``, copy them to their zones, then publish the manifest.

    Args:
        days: Days that get a verdict even if they have no files.
    """
    verdicts_df = build_file_ledger(objects, feed)
    day_verdicts = compute_day_verdicts(verdicts_df, days)
    copy_to_zones(verdicts_df, root)
    write_gate_results(verdicts_df, day_verdicts, root)
    return day_verdicts
