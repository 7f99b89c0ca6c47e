"""Imputation of missing listing types and guest limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    nullif,
    percentile,
    regexp_extract_all,
    trim,
    try_divide,
    try_element_at,
    when,
)

from dropgate.feeds.listings import (
    LISTINGS_FEED,
    parse_easting,
    stated_limit,
    parse_northing,
)
from dropgate.functions.text import comparison_key
from dropgate.models.classifier import token
from dropgate.models.open_classifier import predict_labels
from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize

# Limits above this value are treated as typos and are not used as labels.
MAX_LIMIT = 500
# Minimum number of rows in a (type, bedroom count) group for its median to be used.
MIN_SUPPORT = 20

_NEIGHBORHOOD_SIZE = 20_000


def is_held_out() -> Column:
    """Flag about 20% of rows as holdout, splitting by address so no listing is in both sets."""
    return coalesce(length(trim("address")) % 5 == 0, lit(False))


def _is_training() -> Column:
    return isnotnull("label") & ~col("held_out")


def _normalize_reported_type() -> Column:
    return nullif(comparison_key(col("type")), lit(""))


def _parse_plausible_limit(column: str) -> Column:
    limit = stated_limit(column)
    return when(limit.between(1, MAX_LIMIT), limit)


def _prepare_labeled_rows(raw: DataFrame, label: Column) -> DataFrame:
    valid_df = raw.filter(LISTINGS_FEED.is_valid())
    return valid_df.withColumns({"held_out": is_held_out(), "label": label})


def _with_features(df: DataFrame) -> DataFrame:
    """Add the limit and ``neighborhood`` features used alongside ``name`` to predict the type."""
    grid_cell = [
        floor(coord / _NEIGHBORHOOD_SIZE)
        for coord in (parse_easting(), parse_northing())
    ]
    return df.withColumns(
        {
            "bedrooms": _parse_plausible_limit("bedroom_limit"),
            "guests": _parse_plausible_limit("guest_limit"),
            "neighborhood": token("place", *grid_cell),
        }
    )


def _with_tokens(features_df: DataFrame) -> DataFrame:
    bedrooms = col("bedrooms")
    guests = col("guests")
    words = regexp_extract_all(lower(coalesce("name", lit(""))), lit(r"[\p{L}&]+"), 0)
    size_bucket = floor(2 * log2(bedrooms))
    feature_tokens = array(
        token("last word", try_element_at("words", lit(-1))),
        token("size", size_bucket),
        token("crowding", size_bucket, floor(4 * log2(guests / bedrooms))),
        when(bedrooms.isNull(), token("guests", floor(2 * log2(guests)))),
        "neighborhood",
    )
    tokens = concat(array_compact(feature_tokens), "words")
    return features_df.withColumn("words", words).withColumn("tokens", tokens)


def impute_type(raw: DataFrame) -> DataFrame:
    """Predict the type of held-out and untyped rows from their name, limits and neighborhood.

    ``label`` is the reported type in lower case, so held-out rows can be evaluated. The prediction
    is null only if there is no training data.
    """
    labeled_df = _prepare_labeled_rows(raw, _normalize_reported_type())
    train_df = labeled_df.filter(_is_training())
    inference_df = labeled_df.filter(~_is_training())
    # Deduplicate so a listing repeated in every snapshot has the same weight as one sent once.
    features_df = _with_features(train_df).select(
        "name", "label", "bedrooms", "guests", "neighborhood"
    )
    train_tokens_df = _with_tokens(features_df.distinct())
    inference_tokens_df = _with_tokens(_with_features(inference_df)).select(
        "row_id", "held_out", "label", "tokens"
    )
    return predict_labels(train_tokens_df, inference_tokens_df, "predicted_type")


def impute_guest_limit(raw: DataFrame) -> DataFrame:
    """Predict the guest limit for held-out rows and rows with a missing or implausible limit.

    Uses the median of rows with the same type and bedroom count. Small groups fall back to the
    bedroom count times the type's guests per bedroom, and then to the type's median. Medians
    minimize the absolute error and are robust to outliers caused by data entry errors.
    """
    labeled_df = _prepare_labeled_rows(raw, _parse_plausible_limit("guest_limit"))
    bedrooms = coalesce(_parse_plausible_limit("bedroom_limit"), lit(0))
    listing_type = coalesce(_normalize_reported_type(), lit(""))
    labeled_df = labeled_df.withColumns({"kind": listing_type, "bedrooms": bedrooms})
    counts_df = (
        labeled_df.filter(_is_training()).groupBy("kind", "bedrooms", "label").count()
    )
    counts_df = materialize(counts_df, "guest-tally")

    def weighted_median(value: Column, weight: Column) -> Column:
        return percentile(value, 0.5, weight)

    count = col("count")
    label = col("label")
    bedrooms = col("bedrooms")
    group_medians_df = counts_df.groupBy("kind", "bedrooms").agg(
        when(F.sum(count) >= MIN_SUPPORT, weighted_median(label, count)).alias(
            "cell_median"
        )
    )
    type_medians_df = counts_df.groupBy("kind").agg(
        weighted_median(try_divide(label, bedrooms), count * bedrooms).alias(
            "per_bedroom"
        ),
        weighted_median(label, count).alias("kind_median"),
    )
    global_per_bedroom = counts_df.agg(
        weighted_median(try_divide(label, bedrooms), count * bedrooms)
    ).scalar()
    estimate = coalesce(
        "cell_median",
        when(bedrooms > 0, bedrooms * coalesce("per_bedroom", global_per_bedroom)),
        "kind_median",
        counts_df.agg(weighted_median(label, count)).scalar(),
    )
    inference_df = labeled_df.filter(~_is_training()).select(
        "row_id", "held_out", "label", "kind", "bedrooms"
    )
    type_sizes_df = inference_df.groupBy("kind").agg(F.count("*").alias("n_rows"))
    group_joined_df = join_salted(
        inference_df, group_medians_df, ["kind", "bedrooms"], "row_id", how="left"
    )
    type_joined_df = join_salted(
        group_joined_df,
        type_medians_df,
        ["kind"],
        "row_id",
        "left",
        sizes=type_sizes_df,
    )
    estimates_df = type_joined_df.withColumn("guests", estimate)
    guests = col("guests")
    clamped_guests = (
        when(guests < 1, 1).when(guests > MAX_LIMIT, MAX_LIMIT).otherwise(guests)
    )
    return estimates_df.select(
        "row_id", "held_out", "label", clamped_guests.alias("predicted_guests")
    )
