"""Compact the many small daily CSV outputs into a typed Parquet archive partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    size,
    trunc,
)

from dropgate.sources.folders import read_parquet_folders, replace_parquet_folders
from dropgate.sources.outputs import CsvOutputs, pass_schema


class RowCountMismatchError(RuntimeError):
    """Raised when the archive's row counts don't match those of its source outputs."""


def compact_outputs(
    spark: SparkSession, daily_outputs: CsvOutputs, path: str, month: date | None = None
) -> DataFrame:
    """Overwrite monthly partitions at ``path`` from the daily pass outputs, or only one ``month``.

    Rebalancing produces files of the session's advisory partition size, however large a month is.
    The daily outputs are retained. Returns the archive after reconciling row counts against them.
    """
    pass_df = daily_outputs.read_pass(spark).withColumn(
        "month", trunc("batch_date", "month")
    )
    if month:
        pass_df = pass_df.filter(col("month") == month.replace(day=1))
    source_counts = _count_rows_by_month(pass_df)
    replace_parquet_folders(pass_df.hint("rebalance", "month"), path, by="month")

    schema = f"batch_date date, {pass_schema(daily_outputs.feed)}, month date"
    archive = read_parquet_folders(spark, path, schema)
    archive_counts = _count_rows_by_month(
        archive.filter(col("month").isin(list(source_counts)))
    )
    if archive_counts != source_counts:
        raise RowCountMismatchError(
            f"Rows per month were {source_counts} in the daily outputs and are {archive_counts} now"
        )
    return archive


def summarize_months(archive: DataFrame) -> DataFrame:
    """Compute monthly control totals for listings, chosen to detect values altered in transit."""
    name = col("name")
    return archive.groupBy("month").agg(
        count("*").alias("n_rows"),
        size(collect_set("batch_date")).cast("bigint").alias("n_days"),
        count_if(name.isNull()).alias("n_null_names"),
        count_if(name == "").alias("n_empty_names"),
        F.sum(coalesce(length(name), lit(0))).alias("name_chars"),
        F.sum(coalesce("guest_limit", lit(0))).alias("total_guests"),
        F.min("expiration_date").alias("earliest_expiration"),
        F.max("expiration_date").alias("latest_expiration"),
    )


def _count_rows_by_month(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("month").count().collect())
