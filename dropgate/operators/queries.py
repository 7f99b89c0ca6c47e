"""Individual ingestion steps, run on the tables in ``data_dir`` to inspect a stage in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from dropgate.feeds.listings import EXPIRATION_FORMATS, LISTINGS_FEED
from dropgate.functions.dates import deciding_format
from dropgate.functions.keys import source_lineage
from dropgate.operators import duplicates, gate, inventory, records
from dropgate.sources.scratch import materialize
from dropgate.sources.tables import drop_files, drop_versions, raw_listings


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the landing zone; files without a batch date are never ingested."""
    files = inventory.file_inventory(drop_files(spark, data_dir))
    return files.select(
        "object_key", "file_name", "batch_date", "size_bytes", "is_csv", "is_nested"
    )


def outdated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, modified or deleted since the end of their folder's batch date."""
    # Only the presence of a body matters here, so blank it to avoid shuffling file contents.
    empty_body = when(isnotnull("body"), lit(b""))
    changes = drop_versions(spark, data_dir).withColumn("body", empty_body)
    on_time_snapshot = inventory.replay_change_log(
        inventory.filter_on_time_changes(changes)
    )
    return inventory.diff_inventory(
        on_time_snapshot, inventory.replay_change_log(changes)
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing zone files into variable-length records with their actual field counts."""
    return records.csv_records(drop_files(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted files into one raw table, tagging each row with its source lineage."""
    raw_df = records.scan_csv_files(
        gate.get_accepted_files(drop_files(spark, data_dir), LISTINGS_FEED),
        LISTINGS_FEED,
    )
    lineage = source_lineage(col("file_name")).alias("data_lineage_id")
    return raw_df.select("object_key", "batch_date", lineage, *LISTINGS_FEED.columns)


def file_check_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every validation check on every file, not just the first failure."""
    return gate.file_check_matrix(drop_files(spark, data_dir), LISTINGS_FEED)


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per batch date whether the job can run and on which files, or why it is blocked."""
    ledger = materialize(
        gate.build_ledger_rows(drop_files(spark, data_dir), LISTINGS_FEED), "verdicts"
    )
    return gate.build_batch_verdicts(ledger)


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize names and fill in missing addresses and types."""
    return raw_listings(spark, data_dir).select(
        "row_id", *LISTINGS_FEED.cleaned("name", "address", "type")
    )


def parse_expiration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's expiration date and report which format was used."""
    matched_format = deciding_format(col("expiration_date"), EXPIRATION_FORMATS)
    return raw_listings(spark, data_dir).select(
        "row_id",
        *LISTINGS_FEED.cleaned("expiration_date"),
        coalesce(matched_format, lit("default")).alias("reading"),
    )


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's latitude, longitude and grid coordinates, each with its own default."""
    coordinates = LISTINGS_FEED.cleaned(
        "loc_latitude", "loc_longitude", "gis_easting", "gis_northing"
    )
    return raw_listings(spark, data_dir).select("row_id", *coordinates)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate records that deduplication would remove from each file."""
    return duplicates.reject_duplicates(
        raw_listings(spark, data_dir), LISTINGS_FEED.columns
    )
