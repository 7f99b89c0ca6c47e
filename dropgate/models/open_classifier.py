"""Naive Bayes for any number of classes, stored as a table of counts and scored with a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    isnull,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dropgate.operators.skew import join_salted, join_tiled
from dropgate.sources.scratch import materialize

_SMOOTHING = 0.1
# Log scores are rounded to this unit and summed as integers, so order can't affect predictions.
_SCORE_PRECISION = 1e-9


def predict_labels(
    train_df: DataFrame, inference_df: DataFrame, output_col: str
) -> DataFrame:
    """Replace ``tokens`` in ``inference_df`` with the most likely ``label``, as ``output_col``.

    Each row is scored against the labels in ``train_df`` that share a token with it, falling back
    to the most frequent label if none do. Ties go to the smallest label. The prediction is null
    if ``train_df`` is empty.
    """
    tokens = explode(array_append(array_distinct("tokens"), lit(None))).alias("token")
    counts_df = materialize(
        train_df.select("label", tokens).groupBy("label", "token").count(), "counts"
    )
    # Each example has one null sentinel token, so counting sentinels gives the number of examples.
    is_sentinel = isnull("token")
    label_stats_df = counts_df.groupBy("label").agg(
        F.sum(when(is_sentinel, col("count"))).alias("n_examples"),
        F.sum(when(~is_sentinel, col("count")).otherwise(0)).alias("n_tokens"),
    )
    label_stats_df = materialize(label_stats_df, "labels")
    vocab_size = counts_df.agg(count_distinct("token") + 1).scalar()
    most_frequent_label = label_stats_df.agg(
        F.min(struct(-col("n_examples"), "label"))["label"]
    ).scalar()

    def fixed_point_log(value: Column) -> Column:
        return F.round(log(value) / _SCORE_PRECISION).cast("bigint")

    weights_df = join_salted(
        counts_df.filter(~is_sentinel), label_stats_df, ["label"], spread_by="token"
    ).select(
        "token",
        "label",
        fixed_point_log(col("n_examples")).alias("prior"),
        fixed_point_log(_SMOOTHING / (col("n_tokens") + _SMOOTHING * vocab_size)).alias(
            "per_token"
        ),
        fixed_point_log(1 + col("count") / _SMOOTHING).alias("if_seen"),
    )
    sorted_tokens = sort_array(array_distinct("tokens"))
    keyed_df = materialize(
        inference_df.withColumn("tokens", sorted_tokens).withColumn(
            "case", xxhash64("tokens")
        ),
        "cases",
    )
    exploded_df = (
        keyed_df.select("case", "tokens")
        .distinct()
        .select("case", size("tokens").alias("size"), explode("tokens").alias("token"))
    )
    scores_df = (
        join_tiled(exploded_df, materialize(weights_df, "weights"), ["token"])
        .groupBy("case", "label")
        .agg(
            (
                F.max(col("prior") + col("size") * col("per_token")) + F.sum("if_seen")
            ).alias("score")
        )
    )
    best_labels_df = scores_df.groupBy("case").agg(
        F.min(struct(-col("score"), "label"))["label"].alias(output_col)
    )
    predictions_df = join_salted(
        keyed_df.drop("tokens"),
        best_labels_df,
        ["case"],
        inference_df.columns[0],
        how="left",
    )
    return predictions_df.withColumn(
        output_col, coalesce(output_col, most_frequent_label)
    ).drop("case")
