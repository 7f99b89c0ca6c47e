"""Entry points that run the batch jobs on the tables in ``data_dir``.

Each run writes to a new folder in the cluster's shared scratch directory. To choose the output
path, call the underlying job directly.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dropgate.feeds.listings import (
    STRICT_RULES,
    LIMIT_COLUMNS,
    LISTINGS_FEED,
    build_strict_feed,
)
from dropgate.functions.dates import FOLDER_DATE
from dropgate.models.columns import infer_columns
from dropgate.operators.cleanse import pack_cleanse_results, cleanse_batch
from dropgate.operators.gate import is_accepted
from dropgate.operators.inventory import (
    get_latest_batch_date,
    replay_change_log,
    filter_on_time_changes,
)
from dropgate.plans import (
    archive,
    feedback,
    gating,
    intake,
    publishing,
    recovery,
    registry,
    replay,
)
from dropgate.plans import designed as strict
from dropgate.plans.cleansing import CleanseJob
from dropgate.plans.hand_back import read_output_totals, write_outputs
from dropgate.plans.published_intake import PublishedIntake, PublishOutcome
from dropgate.sources.catalog import generate_table_name
from dropgate.sources.commits import CommitLog
from dropgate.sources.outputs import CsvOutputs, TableOutputs
from dropgate.sources.scratch import materialize, new_scratch_path, staged
from dropgate.sources.tables import (
    drop_files,
    drop_versions,
    job_runs,
    raw_listings,
    records_to_dataframe,
    zone_objects,
)
from dropgate.sources.versions import Snapshot

# Default run timestamp. Jobs never read the system clock, so reruns are deterministic.
RUN_AT = datetime(2026, 2, 13, 2, tzinfo=UTC)


def file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger and return each input file's validation result and destination."""
    ledger = gating.build_file_ledger(drop_files(spark, data_dir))
    gating.write_ledger(ledger, new_scratch_path(spark, "gate"))
    return ledger.select("object_key", "batch_date", "status", "reason", "dest_key")


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the manifest of accepted files and their locations."""
    ledger = gating.build_file_ledger(drop_files(spark, data_dir))
    root = new_scratch_path(spark, "gate")
    gating.write_manifest(ledger, gating.compute_day_verdicts(ledger), root)
    return gating.read_manifest(spark, root)


def fill_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each input file to the pass or fail zone and return the contents of both zones."""
    objects = drop_files(spark, data_dir)
    root = new_scratch_path(spark, "zones")
    routes = gating.store_in_zones(objects, gating.build_file_ledger(objects), root)
    return gating.read_zone_contents(spark, root, routes)


def daily_intake(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Ingest ``day`` (default: the latest day with a file) and return the pass output."""
    objects = drop_files(spark, data_dir)
    root = new_scratch_path(spark, "daily-intake")
    if day := day or get_latest_batch_date(objects):
        intake.run_daily_intake(objects, root, day)
    return intake.get_intake_outputs(root).read_pass(spark)


def intake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all date folders in one run and return each day's outcome."""
    outcomes = intake.run_intake(
        drop_files(spark, data_dir), new_scratch_path(spark, "backfill")
    )
    return records_to_dataframe(spark, outcomes, intake.OUTCOME_SCHEMA).drop("reason")


def published_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, audit and publish all date folders, and return the catalog table of valid rows."""
    job = PublishedIntake(
        spark, new_scratch_path(spark, "site"), generate_table_name("listings")
    )
    job.run(drop_files(spark, data_dir))
    return spark.table(job.table)


def restated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows added or removed by late-arriving uploads and deletions."""
    job, initial_snapshot, _ = _publish_with_late_changes(spark, data_dir, max_loss=1)
    return job.versions.snapshot().changes_since(initial_snapshot, job.passed)


def guarded_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publish outcome for each day with late changes, allowing at most 25% row loss."""
    job, _, outcomes = _publish_with_late_changes(spark, data_dir, max_loss=0.25)
    schema = "batch_date date, n_pass_before bigint, n_pass bigint, held string"
    published_counts = (
        spark.table(job.table)
        .groupBy("date_folder")
        .agg(count("*").alias("n_published"))
    )
    batch_date = FOLDER_DATE.parse(col("date_folder")).alias("batch_date")
    outcomes_df = records_to_dataframe(spark, outcomes, schema)
    return outcomes_df.join(
        published_counts.select(batch_date, "n_published"), "batch_date", "left"
    ).fillna(0)


def _publish_with_late_changes(
    spark: SparkSession, data_dir: str, max_loss: float
) -> tuple[PublishedIntake, Snapshot, list[PublishOutcome]]:
    """Publish each folder as of the end of its batch date, then apply late-arriving changes."""
    changes = drop_versions(spark, data_dir)
    root = new_scratch_path(spark, "site")
    job = PublishedIntake(
        spark, root, generate_table_name("listings"), max_loss=max_loss
    )
    job.run(replay_change_log(filter_on_time_changes(changes)))
    initial_snapshot = job.versions.snapshot()
    with staged(replay_change_log(changes), "landing-zone") as objects:
        return job, initial_snapshot, job.catch_up(objects=objects)


def cleanse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's pass and reject folders and return the cleaned valid rows."""
    results = materialize(
        pack_cleanse_results(raw_listings(spark, data_dir), LISTINGS_FEED), "rows"
    )
    job = CleanseJob(
        results, CsvOutputs(new_scratch_path(spark, "cleansed"), LISTINGS_FEED)
    )
    job.run()
    return job.sides.passed.drop("file_name", "landed_at")


def replay_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged runs and summarize the outputs by site and date folder."""
    inputs = [
        read_table(spark, data_dir)
        for read_table in (job_runs, zone_objects, raw_listings)
    ]
    return replay.replay_job_runs(
        *inputs, new_scratch_path(spark, "sites"), LISTINGS_FEED
    )


def locate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line and field of each rejected record in the accepted files."""
    path = new_scratch_path(spark, "located-rejects")
    return feedback.locate_rejects(drop_files(spark, data_dir), path, LISTINGS_FEED)


def remapped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from files with invalid headers by inferring columns from their values."""
    objects = drop_files(spark, data_dir)
    predictions = infer_columns(objects, LISTINGS_FEED, with_held_out=False)
    return recovery.remap_refused_files(
        objects, predictions, new_scratch_path(spark, "remap"), LISTINGS_FEED
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's reject folder and return the invalid rows with their raw values."""
    raw = raw_listings(spark, data_dir)
    CleanseJob(
        raw, CsvOutputs(new_scratch_path(spark, "quarantine"), LISTINGS_FEED)
    ).write_rejects()
    return cleanse_batch(raw, LISTINGS_FEED).rejected.drop("file_name", "landed_at")


def designed_cleanse(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the valid rows, cleaned and deduplicated with the strict preset."""
    cleaned = strict.cleanse_distinct(
        raw_listings(spark, data_dir), build_strict_feed(run_at)
    )
    value_columns = [
        name for name in cleaned.columns if name not in ("row_id", "file_name")
    ]
    return cleaned.select("row_id", *value_columns)


def designed_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's status under the strict preset, which fails days with no valid rows."""
    return strict.compute_run_status(
        raw_listings(spark, data_dir), LISTINGS_FEED.columns, STRICT_RULES
    )


def designed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by the strict preset and return the committed rows."""
    validated = strict.validate_records(
        drop_files(spark, data_dir), build_strict_feed(RUN_AT)
    )
    schema = "object_key string, fields array<string>, reject_reason string"
    quarantine = CommitLog(spark, new_scratch_path(spark, "designed-rejects"), schema)
    rejected = strict.expand_rejected_records(validated)
    return quarantine.commit(rejected.select("object_key", "fields", "reject_reason"))


def designed_intake(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the strict intake and return each input file's output names and record counts."""
    report = strict.run_designed_intake(
        drop_files(spark, data_dir),
        new_scratch_path(spark, "designed-intake"),
        build_strict_feed(run_at),
        generate_table_name("designed_listings"),
    )
    count_columns = ["n_records", "n_pass", "n_reject", "n_duplicate"]
    return report.select(
        "object_key", "batch_date", "pass_name", "fail_name", *count_columns
    )


def named_outputs(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write both sender outputs for each accepted file and read their totals back from storage."""
    objects = drop_files(spark, data_dir)
    root = new_scratch_path(spark, "named-outputs")
    routes = gating.resolve_zone_routes(
        gating.build_file_ledger(objects).filter(is_accepted())
    )
    routed_files = objects.join(routes, "object_key").select("dest_key", "body")
    sources = routes.select("dest_key").toDF("object_key")
    feed = build_strict_feed(run_at)
    write_outputs(routed_files.toDF("object_key", "body"), sources, root, feed)
    totals = read_output_totals(spark, root, feed, "guest_limit")
    return totals.withColumnRenamed("total", "total_guests")


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listings table and query its capacity by day and type with SQL."""
    table_name = generate_table_name("listings")
    tables = TableOutputs(new_scratch_path(spark, "published"), LISTINGS_FEED)
    publishing.publish_table(raw_listings(spark, data_dir), tables, table_name)
    return publishing.query_capacity_by_day_and_type(spark, table_name)


def lineage_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw published rows whose file is in no run manifest and return per-day counts."""
    tables = TableOutputs(new_scratch_path(spark, "recall"), LISTINGS_FEED)
    CleanseJob(raw_listings(spark, data_dir), tables).write_pass()
    return publishing.withdraw_unlisted_files(tables, job_runs(spark, data_dir))


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair limit column formatting in quarantined rows and return each row's new result."""
    tables = TableOutputs(new_scratch_path(spark, "replay"), LISTINGS_FEED)
    CleanseJob(raw_listings(spark, data_dir), tables).run()
    return recovery.replay_rejects(spark, tables, LIMIT_COLUMNS)


def recode_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode files rejected for their encoding and return their new validation results."""
    path = new_scratch_path(spark, "recoded")
    return recovery.recode_refused_files(
        drop_files(spark, data_dir), path, LISTINGS_FEED
    )


def compact_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily CSV outputs into a monthly archive and return its control totals."""
    root = new_scratch_path(spark, "compaction")
    daily_outputs = CsvOutputs(f"{root}/daily", LISTINGS_FEED)
    CleanseJob(raw_listings(spark, data_dir), daily_outputs).write_pass()
    return archive.summarize_months(
        archive.compact_outputs(spark, daily_outputs, f"{root}/archive")
    )


def registry_upsert(
    spark: SparkSession, data_dir: str, n_increments: int = 3
) -> DataFrame:
    """Upsert all rows into the address registry in arrival order and return the registry."""
    address_registry = registry.Registry(spark, new_scratch_path(spark, "registry"))
    for increment in registry.split_by_arrival_time(
        raw_listings(spark, data_dir), n_increments
    ):
        address_registry.merge(increment)
    return address_registry.read()
