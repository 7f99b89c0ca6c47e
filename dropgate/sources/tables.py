"""Schemas and readers for the ingestion tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "drop_files": "object_key string, modified_at timestamp, body binary",
    "drop_versions": "version_id bigint, object_key string, modified_at timestamp, body binary",
    "raw_listings": (
        "row_id bigint, batch_date date, file_name string, landed_at timestamp, name string, "
        "address string, type string, bedroom_limit string, guest_limit string, "
        "expiration_date string, location string, x string, y string"
    ),
    "zone_objects": "object_key string, bucket string, size_bytes bigint, modified_at timestamp",
    "job_runs": (
        "run_id bigint, bucket string, validated_prefix string, date_folder string, "
        "files string, started_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column fails the job."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def records_to_dataframe(
    spark: SparkSession, records: Sequence, schema: str
) -> DataFrame:
    """Convert a few dataclass records to a DataFrame via Arrow, which needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, records)), arrow_schema)
    )


def drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone table: one row per stored object, with its contents."""
    return read_table(spark, data_dir, "drop_files")


def drop_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone change log: one row per upload, or deletion if ``body`` is null."""
    return read_table(spark, data_dir, "drop_versions")


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from accepted files. Each sender uses a single ``file_name``."""
    return read_table(spark, data_dir, "raw_listings")


def zone_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object listing of the pass and fail zones, with one bucket per site."""
    return read_table(spark, data_dir, "zone_objects")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job run log, with each run's input folder and the file list passed to it."""
    return read_table(spark, data_dir, "job_runs")
