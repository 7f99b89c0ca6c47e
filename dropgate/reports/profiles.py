"""Data profiling for raw columns, using exact aggregates or bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from dropgate.feeds import listings
from dropgate.functions.text import is_blank, value_pattern
from dropgate.sources.folders import read_parquet_folders, replace_parquet_folders

# 2^15 HyperLogLog registers give a standard error of 0.6% in 32 KB.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Number of intermediate groups that combine per-task frequency sketches before the final merge.
_MERGE_GROUPS = 256


def _unpivot_columns(
    raw_df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    return raw_df.unpivot(list(id_columns), list(columns), "column_name", "value")


def column_profile(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank and distinct counts, length range and mode in one scan.

    All statistics are exact. Blank means empty or whitespace-only, lengths are in code points, and
    ties for the mode resolve to the smallest value.
    """
    counts_df = (
        _unpivot_columns(raw_df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    # Add a zero-count row per column so every column is reported even when the input is empty.
    placeholders_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("n")
    )
    value, frequency = col("value"), col("n")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("fewest"), value))
    )
    return (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(value.isNotNull() & is_blank(value)).alias("n_blank"),
            count(value).alias("n_distinct"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["fewest"], lit(0)).alias("top_count"),
        )
    )


def value_patterns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's format patterns, with counts and the minimum value as an example.

    ``03/04/2025 10:30 PM`` has the pattern ``9/9/9 9:9 a``. A frequent pattern that no parser
    handles indicates a format worth supporting.
    """
    values_df = _unpivot_columns(raw_df, columns, "file_name").filter(
        isnotnull("value")
    )
    sender_patterns_df = values_df.groupBy(
        "column_name", value_pattern(col("value")).alias("pattern"), "file_name"
    ).agg(count("*").alias("n_rows"), F.min("value").alias("example"))
    return sender_patterns_df.groupBy("column_name", "pattern").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_senders"),
        F.min("example").alias("example"),
    )


def frequent_values(
    raw_df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find likely placeholders: values that make up at least ``min_share`` of their column.

    Only sketches are shuffled, never the distinct values. The count error is below ``min_share / 4``
    of the column's values, so values slightly under the threshold may also be returned.
    """
    max_items_tracked = lit(ceil(12 / min_share))
    values_df = _unpivot_columns(raw_df, columns).filter(isnotnull("value"))
    salted_df = values_df.withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    )
    sketches_df = salted_df.groupBy("column_name", "merge_group").agg(
        call_function("approx_top_k_accumulate", col("value"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n_values"),
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_values").alias("n_values"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_share))
    )
    estimates_df = merged_df.select(
        "column_name", "n_values", inline(top_k).alias("value", "estimate")
    )
    return estimates_df.filter(
        col("estimate") >= 0.8 * min_share * col("n_values")
    ).select(
        "column_name", "value", col("estimate").alias("estimated_count"), "n_values"
    )


def approx_value_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate the daily 1st, 50th and 99th percentiles of reported limits and grid coordinates.

    Useful for choosing plausible ranges and detecting drift. Invalid rows and defaults are excluded.
    Each estimate is an actual value from that day, with a rank error of at most 0.1%.
    """
    measures = {
        **{name: listings.stated_limit(name) for name in listings.LIMIT_COLUMNS},
        "gis_easting": listings.parse_easting(),
        "gis_northing": listings.parse_northing(),
    }
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    parsed_df = raw_df.filter(listings.LISTINGS_FEED.is_valid()).withColumns(measures)
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            percentile_approx(name, list(quantiles.values()), _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        for name in measures
    ]
    daily_df = parsed_df.groupBy("batch_date").agg(array(*summaries).alias("measures"))
    stats_df = daily_df.select("batch_date", inline("measures")).filter(
        col("n_values") > 0
    )
    quantile_columns = {name: col("at")[index] for index, name in enumerate(quantiles)}
    return stats_df.withColumns(quantile_columns).drop("at")


def write_address_summaries(raw_df: DataFrame, path: str) -> None:
    """Overwrite the summary partition for each date in ``raw_df`` without reprocessing other dates."""
    grouped_by_date = listings.with_address_key(raw_df).groupBy("batch_date")
    summaries_df = grouped_by_date.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("address_key", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    replace_parquet_folders(summaries_df, path)


def approx_distinct_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct address counts from stored summaries.

    The 7-day window covers the batch date and the six days before it. Estimates are within about 2%.
    The windows process only one sketch per day.
    """
    summaries_df = read_parquet_folders(
        spark, path, "n_rows bigint, sketch binary, batch_date date"
    )
    date_window = Window.orderBy(unix_date("batch_date"))

    def estimate_distinct_since(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(start, 0))
        )

    return summaries_df.select(
        "batch_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        estimate_distinct_since(-6).alias("distinct_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("distinct_total"),
    )
