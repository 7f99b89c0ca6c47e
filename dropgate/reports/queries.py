"""Report entry points for the tables in ``data_dir``. See the underlying functions for details."""

from pyspark.sql import DataFrame, SparkSession

from dropgate.feeds.listings import LIMIT_COLUMNS, LISTINGS_FEED
from dropgate.operators.gate import build_ledger_rows
from dropgate.reports import (
    audits,
    history,
    landing,
    permits,
    places,
    profiles,
    rejects,
    senders,
    storage,
)
from dropgate.sources.commits import CommitLog
from dropgate.sources.scratch import materialize, new_scratch_path
from dropgate.sources.tables import (
    drop_files,
    drop_versions,
    job_runs,
    raw_listings,
    zone_objects,
)


def header_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each rejected header failed validation."""
    return landing.header_diagnosis(drop_files(spark, data_dir), LISTINGS_FEED)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each sender's headers."""
    return landing.header_drift(drop_files(spark, data_dir), LISTINGS_FEED)


def route_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that would overwrite each other in the pass or fail zone."""
    return landing.route_collisions(drop_files(spark, data_dir), LISTINGS_FEED)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are exact duplicates of an earlier upload."""
    return landing.resent_files(drop_files(spark, data_dir))


def ragged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted files whose records are silently padded or truncated."""
    return landing.ragged_files(drop_files(spark, data_dir), LISTINGS_FEED)


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files and records that arrived after their folder's date."""
    return landing.late_files(drop_files(spark, data_dir), LISTINGS_FEED)


def refused_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose files repeatedly fail validation."""
    ledger_df = materialize(
        build_ledger_rows(drop_files(spark, data_dir), LISTINGS_FEED), "verdicts"
    )
    return landing.refused_senders(ledger_df)


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's manifest with the files present when it started."""
    return storage.manifest_reconciliation(
        job_runs(spark, data_dir), zone_objects(spark, data_dir)
    )


def manifest_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that appear only in manifests or only in storage."""
    return storage.manifest_differences(
        job_runs(spark, data_dir), zone_objects(spark, data_dir)
    )


def stale_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with accepted files that no run has processed yet."""
    return storage.stale_folders(
        job_runs(spark, data_dir), zone_objects(spark, data_dir)
    )


def stale_zone_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copies whose zone no longer matches the file's latest validation result."""
    return storage.stale_zone_copies(drop_versions(spark, data_dir), LISTINGS_FEED)


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored files with those loaded into the raw table."""
    return storage.load_completeness(
        zone_objects(spark, data_dir), raw_listings(spark, data_dir)
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which validation rules are violated together."""
    return rejects.rule_violations(raw_listings(spark, data_dir))


def file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, rejected and duplicate rows per file."""
    return rejects.file_scorecard(raw_listings(spark, data_dir))


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's reject rate with the prior week's."""
    return rejects.reject_trend(raw_listings(spark, data_dir))


def top_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent invalid limit values per sender and reject reason."""
    return rejects.top_rejected_values(raw_listings(spark, data_dir))


def reject_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of up to 20 rejected rows per day and reason."""
    return rejects.reject_review_sample(raw_listings(spark, data_dir), seed=seed)


def preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's row outcomes under the current and strict presets."""
    return rejects.preset_comparison(raw_listings(spark, data_dir))


def default_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published values that were silently filled with defaults."""
    return audits.default_fill_audit(raw_listings(spark, data_dir))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates in each file that are likely parsed with day and month swapped."""
    return audits.ambiguous_dates(raw_listings(spark, data_dir))


def date_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published expiration dates that parse differently in their file's inferred format."""
    return audits.date_corrections(raw_listings(spark, data_dir))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid published coordinates."""
    return audits.coordinate_audit(raw_listings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the nine raw columns."""
    return profiles.column_profile(raw_listings(spark, data_dir), LISTINGS_FEED.columns)


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the patterns of limits, dates and coordinates to find unsupported formats."""
    parsed_columns = [*LIMIT_COLUMNS, "expiration_date", "location", "x", "y"]
    return profiles.value_patterns(raw_listings(spark, data_dir), parsed_columns)


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent names, addresses and locations."""
    return profiles.frequent_values(
        raw_listings(spark, data_dir), ["name", "address", "location"]
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of limits and grid coordinates."""
    return profiles.approx_value_quantiles(raw_listings(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and total distinct address counts from stored daily sketches."""
    path = new_scratch_path(spark, "address-summaries")
    profiles.write_address_summaries(raw_listings(spark, data_dir), path)
    return profiles.approx_distinct_addresses(spark, path)


def overdue_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag senders that are overdue relative to their usual delivery cadence."""
    return senders.overdue_senders(raw_listings(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's row count with those of the sender's recent files."""
    return senders.volume_anomalies(raw_listings(spark, data_dir))


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose null rate changed sharply since the sender's previous file."""
    return senders.null_rate_drift(raw_listings(spark, data_dir), LISTINGS_FEED.columns)


def similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate files."""
    return senders.similar_files(raw_listings(spark, data_dir), LISTINGS_FEED.columns)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's version history to the history table and return the stored rows."""
    table = CommitLog(
        spark, new_scratch_path(spark, "listing-history"), history.HISTORY_SCHEMA
    )
    return table.commit(history.listing_history(raw_listings(spark, data_dir)))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full snapshots into a change feed of inserts, deletes and updates."""
    return history.delivery_changes(raw_listings(spark, data_dir))


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejects the sender has since fixed and which remain unresolved."""
    return history.reject_resolution(raw_listings(spark, data_dir))


def fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing types and limits with the last known values for the address."""
    return history.fill_from_history(raw_listings(spark, data_dir))


def permit_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed permits that have expired or will expire soon."""
    return permits.permit_expiry(raw_listings(spark, data_dir))


def sender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose limits differ between senders."""
    return permits.sender_conflicts(raw_listings(spark, data_dir))


def daily_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active lodging capacity per day and type."""
    return permits.daily_capacity(raw_listings(spark, data_dir))


def listing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing density on the coordinate grid."""
    return places.listing_density(raw_listings(spark, data_dir))


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate addresses with nearby coordinates."""
    return places.similar_addresses(raw_listings(spark, data_dir))


def property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster address variants into properties by shared coordinates."""
    return places.property_clusters(raw_listings(spark, data_dir))
