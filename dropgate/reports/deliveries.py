"""Helpers for per-sender delivery history. A sender delivers full snapshots under one file name."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, struct

from dropgate.operators.duplicates import FILE_KEY_COLUMNS
from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize


def get_sender_window() -> WindowSpec:
    """Return a per-sender window ordered by batch date, for tables with one row per file."""
    return Window.partitionBy("file_name").orderBy("batch_date")


def get_latest_batch_date(raw_df: DataFrame) -> Column:
    """Return the latest batch date as a scalar subquery. Reports use it as their as-of date."""
    return raw_df.agg(F.max("batch_date").alias("today")).scalar()


def count_rows_by_file(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy(*FILE_KEY_COLUMNS).agg(count("*").alias("n_rows"))


def with_neighboring_dates(
    df: DataFrame, raw_df: DataFrame, salt_column: str
) -> DataFrame:
    """Add the sender's previous and next delivery dates as ``previous_date`` and ``next_date``."""
    files_df = count_rows_by_file(raw_df).withColumns(
        {
            "previous_date": lag("batch_date").over(get_sender_window()),
            "next_date": lead("batch_date").over(get_sender_window()),
        }
    )
    files_df = materialize(files_df, "deliveries")
    return join_salted(
        df, files_df.drop("n_rows"), FILE_KEY_COLUMNS, salt_column, sizes=files_df
    )


def get_latest_delivery_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows of each sender's latest file."""
    latest_file = F.max(struct("batch_date", "n_rows")).alias("file")
    latest_df = count_rows_by_file(raw_df).groupBy("file_name").agg(latest_file)
    files_df = materialize(latest_df.select("file_name", "file.*"), "latest-files")
    return join_salted(
        raw_df,
        files_df.select(*FILE_KEY_COLUMNS),
        FILE_KEY_COLUMNS,
        "row_id",
        "left_semi",
        sizes=files_df,
    )
