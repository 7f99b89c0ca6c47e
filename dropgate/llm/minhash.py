"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. Each LSH bucket key combines two
half-band hashes. A half-band hash unique to one set can't be part of a shared key, so these hashes
are counted before they are combined, and most documents produce no key at all.

Buckets are never expanded into all pairs. Each set is first compared with its bucket's pivot, which
connects a cluster of near-duplicates in linear time, and only sets still in different components
are then compared pairwise. If such a bucket is large, e.g. when thousands of documents share a
passage, its sets are re-bucketed by their rarest shingles. This prefix filtering loses no matches
(Xiao et al., "PPJoin", 2008).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from dropgate.llm.batches import Batches, split_batches_by_text_size, map_batches
from dropgate.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    stored,
    materialize_job_result,
)
from dropgate.llm.linking import merge_components, with_component
from dropgate.llm.shingle_sets import PARITY_WORDS, TensoredBands, parity, shingle_set
from dropgate.operators.components import component_labels
from dropgate.operators.skew import join_salted, join_tiled

# Buckets with more sets than this are re-bucketed. Affects performance only, not results.
_LARGE_BUCKET_THRESHOLD = 16
_BATCH_BYTES = 2**21
_INT64_LIST_TYPE = pa.list_(pa.int64())
_MEMBER_COLUMNS = ["bucket", "node", "size", "reach", "group"]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``min_percent``.

    There are no false positives. The false negative rate per pair is ``bands.miss_rate``: 2 in
    100,000 at exactly 80% similarity. Texts are never truncated. A text that is null or has no
    words yields an empty shingle set and matches nothing.

    Every input row produces one output row, including duplicate rows, and rows that share an id are
    clustered by their own texts. A null id stays null, is never kept and is never chosen as a
    component's id. Empty input returns no rows. Extra columns are ignored regardless of name.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must lie in (0, 100], not {min_percent}")
    texts = docs.select(*document_key(), col("doc_id").cast("long"), "text")

    def label_documents() -> DataFrame:
        signatures = stored(
            _compute_signatures(texts, shingle_words, bands), "summaries"
        )
        sets = (
            signatures.filter("size > 0")
            .groupBy("node", "size", "halves", "parity")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("n_rows"),
                *[first(name).alias(name) for name in DOCUMENT_KEY_COLUMNS],
            )
        )
        sets = stored(sets, "sets")
        component_ids = _assign_component_ids(
            sets, _find_components(texts, sets, shingle_words, min_percent)
        )
        doc_nodes = signatures.select("doc_id", "size", "node")
        labeled_docs = join_salted(
            doc_nodes.filter("size > 0"), component_ids, ["node"], "doc_id", sizes=sets
        )
        empty_docs = doc_nodes.filter("size = 0").withColumn(
            "component_id", col("doc_id")
        )
        return labeled_docs.unionByName(empty_docs).select(
            "doc_id",
            col("size").alias("n_shingles"),
            "component_id",
            coalesce(col("doc_id") == col("component_id"), lit(False)).alias("kept"),
        )

    return materialize_job_result(docs.sparkSession, label_documents, "near-duplicates")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: TensoredBands
) -> DataFrame:
    """Replace ``text`` with its shingle set's hash (``node``), ``size``, ``halves`` and ``parity``."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            sets = _shingle_batch(batch, shingle_words)
            columns = {
                **{name: batch[name] for name in (*DOCUMENT_KEY_COLUMNS, "doc_id")},
                "node": np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(
                    np.int64
                ),
                "size": np.fromiter(map(len, sets), np.int64),
                "halves": pa.array(map(bands.halves, sets), _INT64_LIST_TYPE),
                "parity": pa.array(map(parity, sets), _INT64_LIST_TYPE),
            }
            yield pa.record_batch(columns)

    schema = "node long, size long, halves array<long>, parity array<long>"
    return map_batches(
        texts,
        compute_batch_signatures,
        f"order_id long, digest long, doc_id long, {schema}",
    )


def _load_shingles(texts: DataFrame, sets: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``node`` and ``shingles`` for each set, recomputed from one representative document."""

    def compute_batch_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            shingle_arrays = [
                shingles.view(np.int64)
                for shingles in _shingle_batch(batch, shingle_words)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(shingle_arrays, _INT64_LIST_TYPE),
                }
            )

    representatives = texts.join(
        sets.select(*DOCUMENT_KEY_COLUMNS, "node").hint("shuffle_hash"),
        DOCUMENT_KEY_COLUMNS,
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return map_batches(
        representatives.select("node", "text"),
        compute_batch_shingles,
        "node long, shingles array<long>",
    )


def _shingle_batch(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return [shingle_set(text, shingle_words) for text in texts]


def _find_components(
    texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each set that matches at least one other set."""
    members = _bucket_members(sets)
    candidates = sets.join(members.select("node").distinct(), "node", "left_semi").drop(
        "halves"
    )
    candidates = stored(candidates, "candidates")
    contents = stored(_load_shingles(texts, candidates, shingle_words), "contents")
    verify = partial(_verified, sets=candidates, contents=contents, percent=percent)

    non_pivots = members.filter("node != pivot")
    pivot_pairs = non_pivots.select("node", col("pivot").alias("other")).distinct()
    components = component_labels(verify(stored(pivot_pairs, "stars")))

    labeled_members = stored(
        with_component(non_pivots.drop("pivot"), components), "followers"
    )
    buckets = labeled_members.groupBy("bucket").agg(
        count("*").alias("n_rows"), (F.min("group") < F.max("group")).alias("is_open")
    )
    buckets = stored(buckets.filter("is_open"), "open-buckets")
    if not (max_bucket_size := buckets.agg(F.max("n_rows")).first()[0]):
        return components
    unresolved = stored(
        join_salted(labeled_members, buckets, ["bucket"], "node", sizes=buckets),
        "waiting",
    )
    is_large_bucket = col("n_rows") > _LARGE_BUCKET_THRESHOLD
    members_to_pair = (
        unresolved.filter(~is_large_bucket)
        .withColumn("reach", col("size"))
        .select(*_MEMBER_COLUMNS)
    )
    if max_bucket_size > _LARGE_BUCKET_THRESHOLD:
        large_bucket_sets = (
            unresolved.filter(is_large_bucket)
            .select("node", "size", "group")
            .distinct()
        )
        members_to_pair = members_to_pair.union(
            _bucket_by_rarest_shingles(
                contents.join(large_bucket_sets, "node"), percent
            )
        )
    return merge_components(
        components, _pairs_across_groups(members_to_pair, percent), verify
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``pivot`` for LSH buckets with more than one set.

    The pivot is the set whose shared half-band hashes have the highest total frequency, which makes
    it central to its cluster.
    """
    halves = sets.select("node", "size", explode("halves").alias("half"))
    counts = halves.groupBy("half").agg(count("*").alias("n_rows"))
    counts = stored(counts.filter("n_rows > 1"), "halves")
    half = col("half")
    is_right = col("half").bitwiseAND(1) == 1
    halves_with_counts = join_salted(halves, counts, ["half"], "node", sizes=counts)
    shared_halves = halves_with_counts.groupBy("node", "size").agg(
        collect_list(when(~is_right, half)).alias("lefts"),
        collect_list(when(is_right, half)).alias("rights"),
        (-F.sum("n_rows")).alias("remoteness"),
    )
    entries = (
        stored(shared_halves, "shared-halves")
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select(xxhash64("left", "right").alias("bucket"), "node", "size", "remoteness")
    )
    pivot = F.min(struct("remoteness", "size", "node"))["node"].alias("pivot")
    buckets = entries.groupBy("bucket").agg(pivot, count("*").alias("n_rows"))
    buckets = stored(buckets.filter("n_rows > 1"), "buckets")
    members = join_salted(entries, buckets, ["bucket"], "node", sizes=buckets)
    return stored(members.select("bucket", "node", "size", "pivot"), "members")


def _meets_similarity_threshold(
    overlap: Column, size: str, other_size: str, percent: int
) -> Column:
    """Return whether two sets of these sizes sharing ``overlap`` shingles meet the Jaccard threshold."""
    return overlap * (100 + percent) >= percent * (col(size) + col(other_size))


def _bucket_by_rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each set by enough of its rarest shingles that similar sets always share a bucket.

    This is prefix filtering, with one bucket per shingle. Each set ranks its non-unique shingles in
    the same global order, most frequent first. The overlap of two sets is at most the rank
    (``reach``) of their rarest shared shingle in either set.
    """
    shingles = sets.withColumn("bucket", explode("shingles")).drop("shingles")
    counts = shingles.groupBy("bucket").agg(count("*").alias("n_rows"))
    counts = stored(counts.filter("n_rows > 1"), "shingles")
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("n_rows"), "bucket")
    )
    shingles_with_counts = join_salted(
        shingles, counts.hint("shuffle_hash"), ["bucket"], "node", sizes=counts
    )
    ranked = shingles_with_counts.withColumn("reach", rank.cast("long"))
    rarest = ranked.filter(col("reach") * 100 >= col("size") * percent)
    return stored(rarest.select(*_MEMBER_COLUMNS), "rarest")


def _pairs_across_groups(members: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (``node``, ``other``) in the same bucket but different components.

    Pairs whose overlap bound (``reach``) can't meet the threshold are pruned. The smaller set of a
    pair is the indexed side and the larger is the probe side. Probes are first joined to
    per-component bounds, so a set's own component and those it can't match cost only one row each.
    """
    indexed_sets = members.filter(
        _meets_similarity_threshold(col("reach"), "size", "size", percent)
    )
    indexed_sets = indexed_sets.toDF(
        "bucket", "other", "other_size", "other_reach", "other_group"
    )
    component_bounds = indexed_sets.groupBy("bucket", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    can_match = (col("other_size") <= col("size")) & _meets_similarity_threshold(
        least("reach", "other_reach"), "size", "other_size", percent
    )
    probes = (
        join_tiled(members, component_bounds, ["bucket"])
        .filter("group != other_group")
        .filter(can_match)
    )
    probes = stored(probes.select(*_MEMBER_COLUMNS, "other_group"), "visits")
    pairs = join_tiled(probes, indexed_sets, ["bucket", "other_group"]).filter(
        can_match
    )
    return (
        pairs.filter("other_size < size OR other < node")
        .select("node", "other")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, contents: DataFrame, percent: int
) -> DataFrame:
    """Filter the materialized ``pairs`` to those that meet the Jaccard threshold.

    Full shingle sets are joined only for pairs that pass the parity prefilter.
    """

    def join_both_sides(pairs_df: DataFrame, attributes: DataFrame) -> DataFrame:
        other_attributes = attributes.toDF(
            "other", *[f"other_{name}" for name in attributes.columns[1:]]
        )
        key_counts = pairs_df.groupBy("other").agg(count("*").alias("n_rows"))
        return join_salted(
            pairs_df.join(attributes, "node"),
            other_attributes,
            ["other"],
            "node",
            sizes=key_counts,
        )

    hamming_terms = [
        f"bit_count(parity[{n}] ^ other_parity[{n}])" for n in range(PARITY_WORDS)
    ]
    max_overlap = expr(f"(size + other_size - {' - '.join(hamming_terms)}) DIV 2")
    prefiltered = join_both_sides(pairs, sets.select("node", "size", "parity")).filter(
        _meets_similarity_threshold(max_overlap, "size", "other_size", percent)
    )
    pairs_with_shingles = join_both_sides(
        stored(prefiltered.drop("parity", "other_parity"), "plausible"), contents
    )
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
    return pairs_with_shingles.filter(
        _meets_similarity_threshold(overlap, "size", "other_size", percent)
    ).select(*pairs.columns)


def _assign_component_ids(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (the component's smallest document id) for every set."""
    first_ids = sets.select("node", "first_id")
    matched_sets = stored(first_ids.join(components, "node"), "linked")
    component_ids = matched_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_sets = join_salted(
        matched_sets, component_ids, ["component"], "node"
    ).select("node", "component_id")
    return labeled_sets.union(first_ids.join(components, "node", "left_anti"))
