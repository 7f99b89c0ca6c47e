"""Reports comparing each sender's files with its own history and with other senders' files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dropgate.functions.arrays import median_of_sorted
from dropgate.functions.text import record_digest
from dropgate.operators.duplicates import FILE_KEY_COLUMNS
from dropgate.operators.similar_sets import find_similar_set_pairs
from dropgate.reports.deliveries import (
    count_rows_by_file,
    get_latest_batch_date,
    get_sender_window,
)


def overdue_senders(raw_df: DataFrame, gap_multiplier: float = 2) -> DataFrame:
    """Compute each sender's delivery cadence and flag overdue senders.

    A sender is overdue when inactive for more than ``gap_multiplier`` times its median gap in days
    between deliveries. Inactivity is measured up to the table's latest batch date. A sender with a
    single delivery has no gaps and is never overdue.
    """
    senders_df = raw_df.groupBy("file_name").agg(
        sort_array(collect_set("batch_date")).alias("days")
    )
    days = col("days")
    next_days = F.slice(days, 2, size(days))
    gaps = sort_array(transform(next_days, lambda day, i: datediff(day, days[i])))
    cadence_df = senders_df.withColumn("gaps", gaps).select(
        "file_name",
        size(days).cast("bigint").alias("n_deliveries"),
        array_max(days).alias("last_date"),
        median_of_sorted(col("gaps")).alias("median_gap"),
        array_max("gaps").alias("longest_gap"),
        datediff(get_latest_batch_date(raw_df), array_max(days)).alias("days_silent"),
    )
    is_overdue = col("days_silent") > gap_multiplier * col("median_gap")
    return cadence_df.withColumn("overdue", coalesce(is_overdue, lit(False)))


def volume_anomalies(
    raw_df: DataFrame, lookback: int = 5, min_history: int = 3
) -> DataFrame:
    """Flag files whose row count suggests truncated or duplicated data.

    ``usual_rows`` is the median row count of the sender's previous ``lookback`` files. A file is
    ``low`` below 0.5 times that baseline and ``high`` above 1.5 times. Files with fewer than
    ``min_history`` prior files are excluded.
    """
    recent_counts = collect_list("n_rows").over(
        get_sender_window().rowsBetween(-lookback, -1)
    )
    file_counts_df = count_rows_by_file(raw_df).withColumn(
        "recent", sort_array(recent_counts)
    )
    baseline_df = file_counts_df.filter(size("recent") >= min_history).select(
        *FILE_KEY_COLUMNS, "n_rows", median_of_sorted(col("recent")).alias("usual_rows")
    )
    n_rows = col("n_rows")
    usual_rows = col("usual_rows")
    flag = when(n_rows < 0.5 * usual_rows, "low").when(
        n_rows > 1.5 * usual_rows, "high"
    )
    return baseline_df.withColumn("flag", flag.otherwise("normal"))


def null_rate_drift(
    raw_df: DataFrame, columns: Sequence[str], min_rows: int = 10
) -> DataFrame:
    """Find columns whose null rate changed by at least 0.5 since the sender's previous file.

    Default values would mask this drift in the published rows. Blank strings don't count as null.
    A pair of files is skipped if either has fewer than ``min_rows`` rows.
    """
    null_counts_df = raw_df.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("n_rows"),
        array(*[count_if(isnull(name)) for name in columns]).alias("nulls"),
    )
    previous = lag(struct("batch_date", "n_rows", "nulls")).over(get_sender_window())
    n_rows = col("n_rows")
    prev_n_rows = col("previous.n_rows")
    pairs_df = null_counts_df.withColumn("previous", previous).filter(
        (n_rows >= min_rows) & (prev_n_rows >= min_rows)
    )
    exploded_df = pairs_df.select(
        "*", posexplode(lit(list(columns))).alias("at", "column_name")
    )
    n_nulls = col("nulls")[col("at")]
    prev_n_nulls = col("previous.nulls")[col("at")]

    def multiply_exact(left: Column, right: Column) -> Column:
        return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")

    # Cross-multiply so that floating-point error can't hide a change of exactly 0.5.
    scaled_delta = F.abs(
        multiply_exact(n_nulls, prev_n_rows) - multiply_exact(prev_n_nulls, n_rows)
    )
    return exploded_df.filter(
        2 * scaled_delta >= multiply_exact(n_rows, prev_n_rows)
    ).select(
        *FILE_KEY_COLUMNS,
        "column_name",
        col("previous.batch_date").alias("previous_date"),
        (n_nulls / n_rows).alias("null_share"),
        (prev_n_nulls / prev_n_rows).alias("previous_share"),
    )


def similar_files(
    raw_df: DataFrame, columns: Sequence[str], min_similarity: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate files, regardless of sender.

    Files are compared by the Jaccard similarity of their distinct records. File ``a`` is the
    earlier one, with ties broken by ascending name. Identical files are always matched; otherwise
    the false negative rate is under 1% at a similarity of 0.8, and 0.1% at 0.85.
    """
    digests_df = raw_df.select(
        struct(*FILE_KEY_COLUMNS).alias("set_id"),
        record_digest(columns).alias("digest"),
    )
    return find_similar_set_pairs(digests_df, min_similarity).select(
        *[
            col(f"id_{side}")[name].alias(f"{name}_{side}")
            for side in "ab"
            for name in FILE_KEY_COLUMNS
        ],
        "similarity",
        col("size_a").alias("n_records_a"),
        col("size_b").alias("n_records_b"),
    )
