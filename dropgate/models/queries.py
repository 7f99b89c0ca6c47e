"""Queries that train and apply the models on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.models import columns, grid, imputation, unusual
from dropgate.sources.tables import drop_files, raw_listings


def impute_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the type for rows that would otherwise get the constant default."""
    return imputation.impute_type(raw_listings(spark, data_dir))


def impute_guest_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the guest limit for rows that would otherwise default to 0."""
    return imputation.impute_guest_limit(raw_listings(spark, data_dir))


def impute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the grid position from latitude and longitude for rows that would get the default."""
    return grid.impute_grid(raw_listings(spark, data_dir))


def infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a column name for each position in files rejected for a header mismatch."""
    return columns.infer_columns(drop_files(spark, data_dir), LISTINGS_FEED)


def unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's files by how far they deviate from their sender's baseline."""
    return unusual.score_file_anomalies(raw_listings(spark, data_dir))
