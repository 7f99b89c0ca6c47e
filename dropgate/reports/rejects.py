"""Reports on rejected rows by reason and sender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from dropgate.feeds import listings
from dropgate.feeds.feed import first_reject_reason
from dropgate.feeds.listings import STRICT_RULES, LISTINGS_FEED
from dropgate.operators.cleanse import build_outcome_counts, split_rows, tag_rejects
from dropgate.operators.duplicates import (
    DUPLICATE,
    FILE_KEY_COLUMNS,
    deduplicate_by_digest,
)
from dropgate.operators.gate import PASS
from dropgate.operators.ordered import with_rank_by_count
from dropgate.sources.scratch import materialize


def rule_violations(raw_df: DataFrame) -> DataFrame:
    """Count rows and files per day and combination of violated rules.

    Each rule gets its own flag, so a sender sees every violation, not just the first reject reason.
    Rows with no violations are included, so each day's counts sum to its raw row count.
    """
    flags = {rule.name: rule.broken() for rule in LISTINGS_FEED.rules}
    file_counts_df = (
        raw_df.withColumns(flags).groupBy(*FILE_KEY_COLUMNS, *flags).count()
    )
    return file_counts_df.groupBy("batch_date", *flags).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_files")
    )


def file_scorecard(raw_df: DataFrame) -> DataFrame:
    """Count valid rows, rejects by reason and duplicates per file, with a daily rank by rejects.

    A row is counted under the first rule it violates. ``n_repeats`` counts exact duplicates beyond
    the first occurrence, valid or not. Files with the same reject count share a rank.
    """
    deduped_df = deduplicate_by_digest(
        raw_df, LISTINGS_FEED.columns, reject_reason=LISTINGS_FEED.reject_reason()
    )
    n_copies = col("n_copies")
    file_counts_df = deduped_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.sum(n_copies).alias("n_rows"),
        *build_outcome_counts(LISTINGS_FEED, n_copies),
        F.sum(n_copies - 1).alias("n_repeats"),
    )
    n_reject = col("n_rows") - col("n_pass")
    scored_df = file_counts_df.withColumns(
        {"reject_rate": n_reject / col("n_rows"), "n_reject": n_reject}
    )
    scored_df = materialize(scored_df, "scorecards")
    ranked_df = with_rank_by_count(
        scored_df, ["batch_date"], "n_reject", "file_name", "rank_in_day"
    )
    return ranked_df.drop("n_reject")


def reject_trend(raw_df: DataFrame) -> DataFrame:
    """Return each day's reject rate, the rate over the prior seven days, and the worst file.

    ``prior_week_rate`` is computed over all rows in those calendar days and is null if there are
    none. ``worst_file`` has the most rejects, with ties broken by ascending name. The unpartitioned
    window processes only one row per day.
    """
    file_counts_df = raw_df.groupBy(*FILE_KEY_COLUMNS).agg(
        count("*").alias("n_rows"),
        count(LISTINGS_FEED.reject_reason()).alias("n_reject"),
    )
    n_reject = col("n_reject")
    worst_file = F.min(when(n_reject > 0, struct(-n_reject, "file_name")))["file_name"]
    daily_df = file_counts_df.groupBy("batch_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n_reject).alias("n_reject"),
        worst_file.alias("worst_file"),
    )
    prior_week_window = Window.orderBy(unix_date("batch_date")).rangeBetween(-7, -1)
    prior_rate = F.sum(n_reject).over(prior_week_window) / F.sum("n_rows").over(
        prior_week_window
    )
    return daily_df.select(
        "batch_date",
        "n_rows",
        "n_reject",
        (n_reject / col("n_rows")).alias("reject_rate"),
        prior_rate.alias("prior_week_rate"),
        "worst_file",
    )


def top_rejected_values(raw_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequently rejected limit values per sender and reject reason.

    Values are compared without trimming, since whitespace is often the cause. Ties are broken by
    ascending value. The first and last dates show whether a value is still being sent.
    """
    reason = col("reject_reason")
    bad_value = when(
        reason == listings.INVALID_BEDROOM_LIMIT, col("bedroom_limit")
    ).when(reason == listings.INVALID_GUEST_LIMIT, col("guest_limit"))
    rejected_df = tag_rejects(raw_df, LISTINGS_FEED.rules).filter(
        reason.isin(listings.INVALID_BEDROOM_LIMIT, listings.INVALID_GUEST_LIMIT)
    )
    value_counts_df = rejected_df.groupBy(
        "file_name", reason, bad_value.alias("bad_value")
    ).agg(
        count("*").alias("n_rows"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
    )
    ranked_df = _top_n_per_group(
        value_counts_df,
        ["file_name", "reject_reason"],
        [desc("n_rows"), asc("bad_value")],
        top_n,
    )
    return ranked_df.select(
        "file_name",
        "reject_reason",
        "position",
        "bad_value",
        "n_rows",
        "first_date",
        "last_date",
    )


def reject_review_sample(raw_df: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` rejected rows per day and reason for manual review.

    Sampling uses a seeded hash of the row ID, so it is independent of row order and partitioning.
    """
    stratum_keys = ["batch_date", "reject_reason"]
    rejected_df = split_rows(tag_rejects(raw_df, LISTINGS_FEED.rules)).rejected
    sample_hash = xxhash64(lit(seed).cast("bigint"), "row_id")
    sample_df = _top_n_per_group(
        rejected_df, stratum_keys, [sample_hash, col("row_id")], size
    )
    stratum_sizes_df = rejected_df.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return sample_df.join(stratum_sizes_df, stratum_keys).select(
        "row_id", *stratum_keys, "stratum_size", "file_name", *LISTINGS_FEED.columns
    )


def preset_comparison(raw_df: DataFrame) -> DataFrame:
    """Count each sender's rows by their outcomes under the current and strict presets.

    Returns one row per sender and outcome pair, where an outcome is ``Pass`` or a reject reason.
    The strict preset rejects all but one occurrence of a record within a file as duplicates,
    regardless of any other violations.
    """
    deduped_df = deduplicate_by_digest(
        raw_df,
        LISTINGS_FEED.columns,
        shipped_outcome=coalesce(LISTINGS_FEED.reject_reason(), lit(PASS)),
        first_copy=coalesce(first_reject_reason(STRICT_RULES), lit(PASS)),
    )
    outcomes = array(
        struct(col("first_copy").alias("designed_outcome"), lit(1).alias("n")),
        struct(
            lit(DUPLICATE).alias("designed_outcome"), (col("n_copies") - 1).alias("n")
        ),
    )
    outcomes_df = deduped_df.select(
        "file_name", "shipped_outcome", inline(outcomes)
    ).filter(col("n") > 0)
    return outcomes_df.groupBy("file_name", "shipped_outcome", "designed_outcome").agg(
        F.sum("n").alias("n_rows")
    )


def _top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered by ``position``.

    Spark applies limits of up to 1,000 within each task first, which avoids shuffling whole groups.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)
