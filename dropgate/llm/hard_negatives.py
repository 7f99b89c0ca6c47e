"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores close to one of its positives.
Each positive needs the top negatives in a score window below its own score, and an anchor's windows
overlap. Their upper bounds split the score range into disjoint slots, so each negative is stored
once and every shard emits only the top k per slot. A window's result is obtained by merging its
slot with all lower slots and filtering by its lower bound.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    floor,
    posexplode,
    sort_array,
    struct,
)

from dropgate.llm import vectors as shared
from dropgate.llm.documents import stored
from dropgate.llm.vectors import SearchResults, SearchFunction

# Number of anchors scored against a shard at a time, which bounds the score matrix in memory.
_BLOCK_ANCHORS = 64


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Attributes:
        n_positives: Number of top-scoring rows with the anchor's label to use as positives,
            excluding the anchor itself.
        n_negatives: Maximum number of negatives per positive.
        window_percent: Minimum and maximum score of a negative, as a percentage of the positive's
            score. Rows above the window are likely mislabelled, and rows below it are too easy.
        scale: Quantization factor. A component x becomes floor(scale * x), so that all scores are
            exact integers.
    """

    n_positives: int = 5
    n_negatives: int = 10
    window_percent: tuple[int, int] = (30, 90)
    scale: int = 256


def mine_hard_negatives(
    corpus: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    shard_rows: int | None = None,
) -> DataFrame:
    """Mine triplets per anchor from rows with ``vec_id``, ``embedding`` and an integer ``label``.

    Rows are ranked by descending inner product with the anchor, with ties broken by smaller id.
    Rows and anchors are skipped if their id, label or vector is null, or any component is null or
    non-finite. An anchor is compared only with vectors of the same dimension and a different id.
    Duplicate rows count as separate positives and negatives. Anchors are deduplicated by id,
    keeping the minimum by label and vector. A positive with a score below zero has an empty window,
    and an empty window or input produces no rows. A positive's score that overflows 64 bits raises
    an error. Other columns are ignored, regardless of their names.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    candidates = stored(_filter_labelled_vectors(corpus), "labelled")
    min_anchor = F.min(struct("label", "embedding")).alias("anchor")
    unique_anchors = (
        _filter_labelled_vectors(anchors)
        .groupBy("vec_id")
        .agg(min_anchor)
        .select("vec_id", "anchor.*")
    )
    unique_anchors = stored(unique_anchors, "anchors")

    positives = stored(
        _find_positives(candidates, unique_anchors, config, shard_rows), "positives"
    )
    windows = positives.groupBy(col("query_id").alias("vec_id")).agg(
        sort_array(collect_set("upper")).alias("limits"), F.min("lower").alias("lowest")
    )
    slots = _top_negatives_by_slot(
        candidates, unique_anchors.join(windows, "vec_id"), config, shard_rows
    )
    return _merge_suffixes(positives, slots, config.n_negatives)


def _filter_labelled_vectors(df: DataFrame) -> DataFrame:
    return shared.filter_finite_vectors(df, col("label").cast("long")).filter(
        "label IS NOT NULL"
    )


class _Shard:
    """The candidate vectors held in memory by one task, sorted by id."""

    def __init__(self, table: pa.Table, config: MiningConfig) -> None:
        self._ids = table["vec_id"].to_numpy()
        self._labels = table["label"].to_numpy()
        self._vectors = shared.quantize_embeddings(table, config.scale)
        self._mining = config

    def positives(self, anchors: pa.RecordBatch) -> SearchResults:
        for anchor, scores in self._scored(anchors):
            indices = np.flatnonzero(
                (self._labels == anchor["label"]) & self._others(anchor)
            )
            top_k = indices[
                shared.top_k_indices(scores[indices], self._mining.n_positives)
            ]
            yield np.full(len(top_k), anchor["vec_id"]), self._ids[top_k], scores[top_k]

    def negatives(self, anchors: pa.RecordBatch) -> SearchResults:
        """Yield the top-k negatives per anchor and slot, identifying slots by upper bound."""
        for anchor, scores in self._scored(anchors):
            upper_bounds = np.array(anchor["limits"])
            in_range = (
                (anchor["lowest"] <= scores)
                & (scores <= upper_bounds[-1])
                & self._others(anchor)
            )
            indices = np.flatnonzero(in_range & (self._labels != anchor["label"]))
            slots = np.searchsorted(upper_bounds, scores[indices])
            for slot, upper in enumerate(upper_bounds):
                slot_rows = indices[slots == slot]
                top_k = slot_rows[
                    shared.top_k_indices(scores[slot_rows], self._mining.n_negatives)
                ]
                anchor_ids, uppers = (
                    np.full(len(top_k), v) for v in (anchor["vec_id"], upper)
                )
                yield anchor_ids, self._ids[top_k], scores[top_k], uppers

    def _scored(self, anchors: pa.RecordBatch) -> zip:
        scores = shared.inner_products(
            shared.quantize_embeddings(anchors, self._mining.scale), self._vectors
        )
        return zip(anchors.drop_columns("embedding").to_pylist(), scores)

    def _others(self, anchor: dict) -> np.ndarray:
        return self._ids != anchor["vec_id"]


def _find_positives(
    candidates: DataFrame,
    anchors: DataFrame,
    config: MiningConfig,
    shard_rows: int | None,
) -> DataFrame:
    """Return each anchor's positives with the ``lower`` and ``upper`` bounds of their window.

    Positives with an empty window are dropped.
    """

    def load_shard(shard: pa.Table) -> SearchFunction:
        return _Shard(shard, config).positives

    def percent_of_score(percent: int) -> Column:
        return col("positive_score").cast("decimal(19)") * percent / 100

    schema = "query_id long, vec_id long, score long"
    shard_results = shared.search_shards(
        anchors, candidates, load_shard, schema, shard_rows, _BLOCK_ANCHORS
    )
    top_positives = shared.merge_shard_top_k(shard_results, config.n_positives).select(
        "query_id",
        col("vec_id").alias("positive_id"),
        shared.checked_score("score").alias("positive_score"),
    )
    min_score, max_score = map(percent_of_score, config.window_percent)
    bounds = {
        "lower": ceil(min_score).cast("long"),
        "upper": floor(max_score).cast("long"),
    }
    return top_positives.withColumns(bounds).filter("lower <= upper")


def _top_negatives_by_slot(
    candidates: DataFrame,
    anchors: DataFrame,
    config: MiningConfig,
    shard_rows: int | None,
) -> DataFrame:
    """Collect the top negatives per anchor and slot across shards in the sorted array ``best``."""

    def load_shard(shard: pa.Table) -> SearchFunction:
        return _Shard(shard, config).negatives

    schema = "query_id long, vec_id long, score long, upper long"
    shard_results = shared.search_shards(
        anchors, candidates, load_shard, schema, shard_rows, _BLOCK_ANCHORS
    )
    top_negatives = shared.merge_shard_top_k(shard_results, config.n_negatives, "upper")
    sorted_negatives = sort_array(collect_list(struct("rank", "vec_id", "score")))
    return top_negatives.groupBy("query_id", "upper").agg(
        sorted_negatives.alias("best")
    )


def _merge_suffixes(positives: DataFrame, slots: DataFrame, k: int) -> DataFrame:
    """Build triplets from the top ``k`` negatives in each positive's score window.

    Slots are disjoint, so concatenating them in descending order keeps the negatives sorted.
    """
    anchor_window = Window.partitionBy("query_id").orderBy(desc("upper"))
    suffix_window = anchor_window.rangeBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    merged = positives.unionByName(slots, allowMissingColumns=True).withColumn(
        "merged", F.slice(flatten(collect_list("best").over(suffix_window)), 1, k)
    )
    negatives_in_range = F.filter(
        "merged", lambda negative: negative.score >= col("lower")
    )
    triplets = merged.filter("positive_id IS NOT NULL").select(
        "*", posexplode(negatives_in_range).alias("place", "negative")
    )
    return triplets.select(
        col("query_id").alias("anchor_id"),
        "positive_id",
        (col("place") + 1).alias("rank"),
        col("negative.vec_id").alias("negative_id"),
        "positive_score",
        col("negative.score").alias("negative_score"),
    )
