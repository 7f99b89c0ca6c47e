"""Queries that replay the tables in ``data_dir`` through each streaming job over several runs."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from dropgate.sources import tables
from dropgate.sources.catalog import generate_table_name
from dropgate.sources.scratch import new_scratch_path
from dropgate.streaming.files import BatchStatus, IncrementalIntake
from dropgate.streaming.resubmissions import ResubmissionIntake
from dropgate.streaming.rows import NewRecords, RejectRate, StreamCleanse
from dropgate.streaming.running import StreamJob, replay
from dropgate.streaming.storage import ManifestMatch, UploadBursts

Job = TypeVar("Job", bound=StreamJob)


def _run_replay(
    job_type: type[Job],
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    **options: str,
) -> Job:
    root = new_scratch_path(spark, job_type.__name__)
    job = job_type(spark, root, **options)
    inputs = [
        (tables.read_table(spark, data_dir, name), tables.SCHEMAS[name])
        for name in table_names
    ]
    replay(job.writer, inputs, f"{root}/replay")
    return job


def incremental_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files and return the pass output's row and guest totals per day and source."""
    job = _run_replay(IncrementalIntake, spark, data_dir, "drop_files")
    by_source = job.outputs.read_pass(spark).groupBy("batch_date", "data_lineage_id")
    return by_source.agg(
        count("*").alias("n_pass"),
        F.sum(coalesce("guest_limit", lit(0))).alias("total_guests"),
    )


def resubmission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's verdict and published row counts after all uploads and deletions."""
    table = generate_table_name("current_listings")
    job = _run_replay(ResubmissionIntake, spark, data_dir, "drop_versions", table=table)
    return job.outcomes("guest_limit").withColumnRenamed("total", "total_guests")


def stream_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's status, updated incrementally as its files arrive."""
    return _run_replay(BatchStatus, spark, data_dir, "drop_files").status()


def stream_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass table produced by the streaming cleanse job."""
    job = _run_replay(StreamCleanse, spark, data_dir, "raw_listings")
    return job.passed.everything().drop("file_name")


def stream_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records deduplicated per sender."""
    return _run_replay(NewRecords, spark, data_dir, "raw_listings").records()


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reject rate per 24-hour sliding window of arrival time."""
    return _run_replay(RejectRate, spark, data_dir, "raw_listings").windows()


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload bursts of each site's accepted files."""
    return _run_replay(UploadBursts, spark, data_dir, "zone_objects").bursts()


def stream_manifest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manifest entry as present at the start of its run, late or missing."""
    job = _run_replay(ManifestMatch, spark, data_dir, "job_runs", "zone_objects")
    job.close()
    return job.outcomes()
