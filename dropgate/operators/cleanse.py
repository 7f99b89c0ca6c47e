"""Validate raw rows, quarantine invalid ones and clean the rest, all without a shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from dropgate.feeds import Feed
from dropgate.feeds.feed import (
    PROVENANCE_COLUMNS,
    Rule,
    column_name,
    first_reject_reason,
)


class SchemaMismatchError(ValueError):
    """Raised when a table's data columns don't match those declared by the feed."""


class ValidationSplit(NamedTuple):
    """Passed and rejected rows. Every input row is in exactly one of the two DataFrames."""

    passed: DataFrame
    rejected: DataFrame


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Normalize column names, e.g. `` Guest Limit`` and ``GUEST_LIMIT`` to ``guest_limit``."""
    return raw.toDF(*map(column_name, raw.columns))


def require_schema(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raise unless the data columns match the feed's, then reorder them with provenance first."""
    actual_columns = [name for name in raw.columns if name not in PROVENANCE_COLUMNS]
    if sorted(actual_columns) != sorted(feed.columns):
        raise SchemaMismatchError(
            f"Expected the columns {feed.columns}, found {actual_columns}"
        )
    return raw.select(*_get_provenance_columns(raw), *feed.columns)


def tag_rejects(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reject_reason`` from the first failing rule, or null if all rules pass."""
    return df.withColumn("reject_reason", first_reject_reason(rules))


def validate(raw: DataFrame, feed: Feed) -> DataFrame:
    """Validate the schema, then tag each row with its ``reject_reason``."""
    return tag_rejects(require_schema(normalize_headers(raw), feed), feed.rules)


def split_rows(tagged_df: DataFrame) -> ValidationSplit:
    reason = col("reject_reason")
    return ValidationSplit(
        tagged_df.filter(reason.isNull()), tagged_df.filter(reason.isNotNull())
    )


def project_pass(valid_df: DataFrame, feed: Feed) -> DataFrame:
    return valid_df.select(*_get_provenance_columns(valid_df), *feed.cleaned())


def project_rejects(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    return rejected_df.select(
        *_get_provenance_columns(rejected_df), *feed.columns, "reject_reason"
    )


def cleanse_batch(raw: DataFrame, feed: Feed) -> ValidationSplit:
    """Return the cleaned valid rows, and the rejected rows with their raw values and reason."""
    valid_df, rejected_df = split_rows(validate(raw, feed))
    return ValidationSplit(
        project_pass(valid_df, feed), project_rejects(rejected_df, feed)
    )


def pack_cleanse_results(raw: DataFrame, feed: Feed) -> DataFrame:
    """Pack each row into a struct for storage: ``cleaned`` if valid, otherwise ``as_sent``."""
    tagged_df = validate(raw, feed)
    is_valid = isnull("reject_reason")
    return tagged_df.select(
        *_get_provenance_columns(tagged_df),
        "reject_reason",
        when(is_valid, struct(*feed.cleaned())).alias("cleaned"),
        when(~is_valid, struct(*feed.columns)).alias("as_sent"),
    )


def unpack_cleanse_results(packed_df: DataFrame) -> ValidationSplit:
    """Convert the output of ``pack_cleanse_results`` to the format ``cleanse_batch`` returns."""
    valid_df, rejected_df = split_rows(packed_df)
    return ValidationSplit(
        valid_df.select(*_get_provenance_columns(packed_df), "cleaned.*"),
        rejected_df.select(
            *_get_provenance_columns(packed_df), "as_sent.*", "reject_reason"
        ),
    )


def get_row_outcomes(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return every row in one DataFrame, with its reject reason or, if valid, cleaned values."""
    tagged_df = validate(raw, feed)
    return tagged_df.select(
        *_get_provenance_columns(tagged_df),
        "reject_reason",
        *clean_columns_if_valid(feed),
    )


def clean_columns_if_valid(feed: Feed, *names: str) -> list[Column]:
    """Return the ``Feed.cleaned`` columns, set to null for rows with a ``reject_reason``."""
    names = names or tuple(output.name for output in feed.outputs)
    named_exprs = zip(names, feed.cleaned(*names))
    return [
        when(isnull("reject_reason"), expr).alias(name) for name, expr in named_exprs
    ]


def build_outcome_counts(feed: Feed, weight: Column) -> list[Column]:
    """Build weighted counts of tagged rows: ``n_pass``, and ``n_<name>`` by first failing rule."""
    reasons = {"pass": None, **{rule.name: rule.reason for rule in feed.rules}}
    reject_reason = col("reject_reason")
    return [
        F.sum(when(reject_reason.eqNullSafe(reason), weight).otherwise(0)).alias(
            f"n_{name}"
        )
        for name, reason in reasons.items()
    ]


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` is non-empty, stopping at the first row instead of counting."""
    return not df.isEmpty()


def _get_provenance_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in PROVENANCE_COLUMNS]
