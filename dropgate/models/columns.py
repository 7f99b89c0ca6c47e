"""Infer column names from field values, for files with an unreliable header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import csv_text
from dropgate.functions.numbers import digits_to_int
from dropgate.functions.text import value_pattern
from dropgate.models.classifier import TokenClassifier, token
from dropgate.operators import gate
from dropgate.operators.records import explode_records, get_header_positions

UNKNOWN = "unknown"


def infer_columns(
    objects: DataFrame, feed: Feed, with_held_out: bool = True
) -> DataFrame:
    """Predict the column at each position of bad-header files and held-out accepted files.

    The classifier is trained on values from accepted files. Each value in a target file is
    classified, and each position is assigned by plurality vote. Neither header text nor position is
    a feature. Held-out files are excluded from training regardless of ``with_held_out``.
    """
    validated_files = gate.validate_files(objects, feed)
    is_target = ~gate.is_accepted() | (col("size_bytes") % 5 == 0)
    files = validated_files.filter(
        gate.is_accepted() | (col("reason") == gate.BAD_HEADER)
    )
    held_out = gate.is_accepted().alias("held_out")
    target_files = files.filter(is_target if with_held_out else ~gate.is_accepted())
    targets = target_files.select("object_key", held_out, "text")
    first_record = csv_text.record_at(csv_text.skip_empty_lines(col("text")), 0)
    positions = targets.select(
        "object_key",
        "held_out",
        posexplode(csv_text.split_fields(first_record)).alias("at", "_"),
    )

    classifier = _fit_column_classifier(files.filter(~is_target), feed)
    features = _featurize_fields(targets.drop("held_out"))
    votes = classifier.predict(
        features.groupBy("object_key", "at", "tokens").count(), "vote"
    )
    vote_counts = votes.groupBy("object_key", "at", "vote").agg(
        F.sum("count").alias("count")
    )
    predictions = vote_counts.groupBy("object_key", "at").agg(
        F.min(struct(-col("count"), "vote"))["vote"].alias("winner")
    )
    return positions.join(predictions, ["object_key", "at"], "left").select(
        "object_key",
        (col("at") + 1).alias("position"),
        "held_out",
        coalesce("winner", lit(UNKNOWN)).alias("predicted_column"),
    )


def _fit_column_classifier(accepted_files: DataFrame, feed: Feed) -> TokenClassifier:
    positions = get_header_positions(col("header"), feed.headers).alias("positions")
    features = _featurize_fields(accepted_files.select("object_key", positions, "text"))
    column_index = array_position("positions", col("at")).cast("int") - 1
    labelled = features.select(
        get(lit(feed.columns), column_index).alias("label"), "tokens"
    )
    examples = labelled.groupBy("label", "tokens").agg(count("*").alias("weight"))
    return TokenClassifier.fit(examples, feed.columns, fallback=UNKNOWN)


def _featurize_fields(files: DataFrame) -> DataFrame:
    """Return one row per non-empty field after the header, with its index ``at`` and ``tokens``."""
    records = explode_records(
        files.withColumn("text", csv_text.skip_header(col("text")))
    )
    small_ints = array_compact(transform("fields", _parse_small_int))
    with_small_ints = records.withColumn(
        "counts", F.slice(sort_array(small_ints), 1, 2)
    )
    values = with_small_ints.select("*", posexplode("fields").alias("at", "value"))
    featurized = values.filter(col("value") != "").withColumn(
        "tokens", _build_value_tokens(col("value"))
    )
    return featurized.drop("block_number", "fields", "counts", "value")


def _parse_small_int(value: Column) -> Column:
    return when(octet_length(value) <= 3, digits_to_int(value))


def _build_value_tokens(value: Column) -> Column:
    """Build tokens: a small integer's value and rank, else pattern and last word or magnitude.

    The rank within the record separates bedrooms from guests: both are small, but bedrooms are fewer.
    """
    number = _parse_small_int(value)
    is_tie = get("counts", 0).eqNullSafe(get("counts", 1))
    rank = when(is_tie | (size("counts") < 2), 0).otherwise(
        array_position("counts", number)
    )
    n_leading_digits = length(value) - length(ltrim(value, lit("0123456789")))
    last_word = lower(substring_index(trim(value), " ", -1))
    shape = token("shape", value_pattern(value))
    return (
        when(number.isNotNull(), array(token("number", number), token("rank", rank)))
        .when(last_word.rlike(r"\A\p{L}"), array(shape, token("last word", last_word)))
        .otherwise(array(shape, token("leading digits", n_leading_digits)))
    )
