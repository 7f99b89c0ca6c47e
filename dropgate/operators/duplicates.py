"""Deduplication of records within a file.

Duplicates are counted with an aggregation rather than numbered with a window function: partial
aggregation reduces even a billion duplicates to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dropgate.functions.text import record_digest
from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize

DUPLICATE = "Duplicate record"

# The columns that identify a file in a table of raw rows.
FILE_KEY_COLUMNS = ("batch_date", "file_name")


def deduplicate_records(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file and distinct record, with ``n_copies`` and the lowest ``row_id``."""
    return raw.groupBy(*FILE_KEY_COLUMNS, *columns).agg(
        F.min("row_id").alias("row_id"), count("*").alias("n_copies")
    )


def deduplicate_by_digest(
    raw: DataFrame, columns: Sequence[str], **derived_columns: Column
) -> DataFrame:
    """Like ``deduplicate_records``, but shuffle a digest and derived columns, not full records."""
    hashed_df = raw.withColumns({"digest": record_digest(columns), **derived_columns})
    return hashed_df.groupBy("digest", *FILE_KEY_COLUMNS, *derived_columns).agg(
        count("*").alias("n_copies")
    )


def reject_duplicates(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all duplicates except each group's lowest ``row_id``, given in ``kept_row_id``."""
    dedup_keys = ["digest", *FILE_KEY_COLUMNS]
    hashed_df = raw.select(
        "row_id", *FILE_KEY_COLUMNS, record_digest(columns).alias("digest")
    )
    groups_df = hashed_df.groupBy(*dedup_keys).agg(
        F.min("row_id").alias("kept_row_id"), count("*").alias("n_rows")
    )
    duplicate_groups_df = materialize(
        groups_df.filter(col("n_rows") > 1), "repeated-records"
    )
    duplicates_df = join_salted(
        hashed_df,
        duplicate_groups_df,
        dedup_keys,
        spread_by="row_id",
        sizes=duplicate_groups_df,
    )
    return duplicates_df.filter(col("row_id") != col("kept_row_id")).select(
        "row_id",
        *FILE_KEY_COLUMNS,
        "kept_row_id",
        col("n_rows").alias("n_copies"),
        lit(DUPLICATE).alias("reject_reason"),
    )
