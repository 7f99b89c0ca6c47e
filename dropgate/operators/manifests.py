"""Reconciliation of the file names listed in a manifest against the files actually present."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    split,
    transform,
    when,
)

from dropgate.functions.text import strip


def split_manifest_names(manifest: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-blank names."""
    return array_distinct(array_remove(transform(split(manifest, ","), strip), ""))


def parse_manifest(runs_df: DataFrame, column: str = "files") -> DataFrame:
    """Explode the manifest column into one row per listed ``file_name``, then drop it."""
    return runs_df.withColumn(
        "file_name", explode(split_manifest_names(col(column)))
    ).drop(column)


def compare_names(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag each distinct key and ``file_name`` in either input with ``is_expected``/``is_actual``.

    Uses a union and a single aggregation instead of two anti-joins plus deduplication.
    """
    expected_names_df = expected_df.select(
        *keys, "file_name", lit(True).alias("announced")
    )
    actual_names_df = actual_df.select(
        *keys, "file_name", lit(False).alias("announced")
    )
    return (
        expected_names_df.unionByName(actual_names_df)
        .groupBy(*keys, "file_name")
        .agg(
            bool_or("announced").alias("is_expected"),
            bool_or(~col("announced")).alias("is_actual"),
        )
    )


def diff_manifest(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return unmatched names. ``side`` is ``missing`` (expected only) or ``extra`` (actual only)."""
    unmatched_df = compare_names(expected_df, actual_df, keys).filter(
        col("is_expected") != col("is_actual")
    )
    side = when(col("is_expected"), "missing").otherwise("extra")
    return unmatched_df.select(*keys, "file_name", side.alias("side"))


def summarize_manifest(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return expected and actual file counts per key, with sorted ``missing`` and ``extra`` names.

    Null names are not counted, but they keep a key with no file names in the result.
    """
    is_expected = col("is_expected")
    is_actual = col("is_actual")

    def file_name_if(condition: Column) -> Column:
        return when(condition, col("file_name"))

    return (
        compare_names(expected_df, actual_df, keys)
        .groupBy(*keys)
        .agg(
            count(file_name_if(is_expected)).alias("expected_count"),
            count(file_name_if(is_actual)).alias("actual_count"),
            sort_array(collect_list(file_name_if(~is_actual))).alias("missing"),
            sort_array(collect_list(file_name_if(~is_expected))).alias("extra"),
        )
    )
