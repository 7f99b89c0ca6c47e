"""Anomaly detection for files that pass validation but differ from typical deliveries.

Each file is profiled with a dozen signals. A signal's baseline is its median over the sender's
files, or over all files if the sender has little history. The tolerance is also learned: it
combines the typical deviation across the table with the sampling noise for a file of that size, so
one outlier in a three-row file doesn't outrank an empty column in a file with thousands of rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    median,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from dropgate.feeds import listings
from dropgate.functions.text import is_blank
from dropgate.operators.duplicates import FILE_KEY_COLUMNS, deduplicate_by_digest
from dropgate.operators.ordered import with_running_total
from dropgate.reports.audits import SERVICE_AREA
from dropgate.sources.scratch import materialize

# Minimum number of deliveries before a sender's own history is used as its baseline.
MIN_HISTORY = 4

_ROW_COUNT_SIGNAL = "rows"
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Lower bound on a signal's spread, so a tiny change in a very large file isn't flagged.
_MIN_SPREAD = 0.05


def score_file_anomalies(raw: DataFrame, threshold: float = 4) -> DataFrame:
    """Return each file's anomaly ``score``, in standard deviations, and ``rank_in_day`` by score.

    ``signal`` is the most anomalous signal. Its ``observed`` and ``expected`` values are row counts
    or fractions of rows. ``is_unusual`` is true if the score is at least ``threshold``.
    """
    signals_df = materialize(_with_baseline(_compute_signals(raw)), "file-signals")
    is_row_count = col("signal") == _ROW_COUNT_SIGNAL

    def stabilize_variance(column: str) -> Column:
        """Transform the column so that sampling noise depends only on the row count."""
        return when(is_row_count, log(column)).otherwise(2 * asin(sqrt(column)))

    deviations_df = signals_df.withColumn(
        "deviation",
        F.abs(stabilize_variance("observed") - stabilize_variance("expected")),
    )
    spreads_df = deviations_df.groupBy("signal", "has_history").agg(
        (_MAD_TO_STDDEV * percentile_approx("deviation", 0.5)).alias("spread")
    )
    # Score a truncated file using its expected row count, if the sender has enough history.
    sampling_variance = 1 / when(
        is_row_count & col("has_history"), col("expected")
    ).otherwise(col("n_rows"))
    score = col("deviation") / sqrt(
        greatest("spread", lit(_MIN_SPREAD)) ** 2 + sampling_variance
    )
    # Safe to broadcast: at most two rows per signal.
    scored_df = deviations_df.join(broadcast(spreads_df), ["signal", "has_history"])
    top_signal = F.max(
        struct(score.alias("score"), "signal", "observed", "expected")
    ).alias("worst")
    files_df = (
        scored_df.groupBy(*FILE_KEY_COLUMNS, "n_rows")
        .agg(top_signal)
        .select(*FILE_KEY_COLUMNS, "n_rows", "worst.*")
    )
    files_df = materialize(
        files_df.withColumn("descending", -col("score")), "file-scores"
    )
    ranked_df = with_running_total(
        files_df, ["batch_date"], ["descending", "file_name"], lit(1), "rank_in_day"
    )
    return ranked_df.withColumn("is_unusual", col("score") >= threshold).drop(
        "descending"
    )


def _compute_signals(raw: DataFrame) -> DataFrame:
    """Return one row per file and signal, with the ``observed`` value."""
    bedrooms, guests = map(listings.stated_limit, listings.LIMIT_COLUMNS)
    easting = listings.parse_easting()
    northing = listings.parse_northing()
    in_service_area = SERVICE_AREA.contains(
        listings.parse_latitude(), listings.parse_longitude()
    )
    quality_flags = {
        "rejected": ~listings.LISTINGS_FEED.is_valid(),
        **{f"no_{name}": is_blank(col(name)) for name in ("name", "address", "type")},
        "no_bedroom_limit": bedrooms.isNull(),
        "no_guest_limit": guests.isNull(),
        "fewer_guests_than_bedrooms": guests < bedrooms,
        "no_expiration_date": listings.parse_expiration().isNull(),
        "no_nearby_location": ~coalesce(in_service_area, lit(False)),
        "no_grid_position": easting.isNull() | northing.isNull(),
    }
    deduplicated_df = deduplicate_by_digest(
        raw, listings.LISTINGS_FEED.columns, **quality_flags
    )
    n_copies = col("n_copies")
    signal_counts = {
        name: F.sum(when(col(name), n_copies).otherwise(0)) for name in quality_flags
    }
    signal_counts["repeated"] = F.sum(n_copies - 1)
    profiles_df = deduplicated_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.sum(n_copies).alias("n_rows"),
        F.sum(n_copies).cast("double").alias(_ROW_COUNT_SIGNAL),
        *[
            (total / F.sum(n_copies)).alias(name)
            for name, total in signal_counts.items()
        ],
    )
    return profiles_df.unpivot(
        [*FILE_KEY_COLUMNS, "n_rows"],
        [_ROW_COUNT_SIGNAL, *signal_counts],
        "signal",
        "observed",
    )


def _with_baseline(signals_df: DataFrame) -> DataFrame:
    signals_df = materialize(signals_df, "file-profiles")
    global_medians_df = signals_df.groupBy("signal").agg(
        percentile_approx("observed", 0.5).alias("overall")
    )
    sender_window = Window.partitionBy("file_name", "signal")
    has_history = count("*").over(sender_window) >= MIN_HISTORY
    expected = when(has_history, median("observed").over(sender_window)).otherwise(
        col("overall")
    )
    # Safe to broadcast: one row per signal.
    joined_df = signals_df.join(broadcast(global_medians_df), "signal")
    return joined_df.withColumns(
        {"has_history": has_history, "expected": expected}
    ).drop("overall")
