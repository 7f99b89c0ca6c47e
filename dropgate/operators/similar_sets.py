"""A set similarity self-join that avoids comparing all pairs.

Identical sets are deduplicated first, so a thousand resends cost as much as one. MinHash LSH then
generates candidate pairs, and theta sketches score them: exactly for sets of up to 4,096 members,
and to within about 0.01 for larger ones, at a cost per pair that doesn't grow with set size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_xor,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from dropgate.operators.skew import join_salted, join_tiled
from dropgate.sources.scratch import materialize, staged

# A pair with similarity s becomes a candidate with probability 1 - (1 - s^6)^15: 99.9% at 0.85,
# 99% at 0.8 and 1% at 0.3.
NUM_BANDS = 15
HASHES_PER_BAND = 6

_SKETCH_BITS = 12
# Large enough for two full sketches, so that union and intersection use the same sample.
_UNION_BITS = _SKETCH_BITS + 2


def find_similar_set_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return set pairs with Jaccard similarity at least ``min_similarity``, which should be >= 0.8.

    ``members`` has an orderable ``set_id`` and a binary ``digest`` per member; duplicates are fine.
    Returns ``id_a`` (the smaller ID), ``id_b``, ``similarity`` and exact ``size_a`` and ``size_b``.
    """
    sets = _summarize_sets(members)
    contents = materialize(
        sets.groupBy("content").agg(
            first("bands").alias("bands"),
            F.min("sketch").alias("sketch"),
            first("size").alias("size"),
            count("*").alias("n_sets"),
        ),
        "set-contents",
    )
    identical_pairs = contents.filter(col("n_sets") > 1).select(
        col("content").alias("content_a"),
        col("content").alias("content_b"),
        lit(1.0).alias("similarity"),
    )
    candidates = materialize(
        _find_candidate_pairs(contents, min_similarity), "candidates"
    )
    similar_pairs = _compute_jaccard_similarity(candidates, contents).filter(
        col("similarity") >= min_similarity
    )
    pairs = materialize(similar_pairs.unionByName(identical_pairs), "content-pairs")
    return _expand_to_set_pairs(pairs, sets)


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, ``content`` fingerprint, LSH ``bands`` and theta ``sketch``.

    Bands and sketches ignore duplicates, so they are computed from rows clustered by set. A
    ``distinct`` would scatter those rows, turning each into a wide partial aggregate.
    """
    hash_cols = [xxhash64(lit(name), "digest").alias(name) for name in ("high", "low")]

    def hash_band(index: int) -> Column:
        seeds = range(index * HASHES_PER_BAND, (index + 1) * HASHES_PER_BAND)
        return xxhash64(*[F.min(xxhash64(lit(seed), "high")) for seed in seeds])

    members_by_set = members.select("set_id", *hash_cols).hint("rebalance", "set_id")
    with staged(members_by_set, "set-members") as hashed_members:
        distinct_members = hashed_members.distinct()
        sizes = distinct_members.groupBy("set_id").agg(
            count("*").alias("size"),
            array(bit_xor("high"), bit_xor("low"), count("*")).alias("content"),
        )
        # Aggregate separately from the sketch, which would disable codegen for the MinHashes.
        bands = hashed_members.groupBy("set_id").agg(
            array(*map(hash_band, range(NUM_BANDS))).alias("bands")
        )
        sketch = theta_sketch_agg("low", lit(_SKETCH_BITS)).alias("sketch")
        sketches = hashed_members.groupBy("set_id").agg(sketch)
        return materialize(
            sizes.join(bands, "set_id").join(sketches, "set_id"), "set-summaries"
        )


def _find_candidate_pairs(contents: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs that share a band and pass the size filter, only for their first shared band."""
    # A tiny set misses the threshold even against a superset with one extra member. Excluding these
    # stops a member common to all sets from filling an LSH bucket with unrelated sets.
    eligible = contents.filter(col("size") / (col("size") + 1) >= min_similarity)
    banded = eligible.select("*", posexplode("bands").alias("at", "band"))
    earlier_bands = F.slice("bands", 1, col("at")).alias("earlier")
    join_sides = [
        banded.select("band", struct("content", "size", earlier_bands).alias(side))
        for side in "ab"
    ]
    size_ratio = least("a.size", "b.size") / greatest("a.size", "b.size")
    return (
        join_tiled(*join_sides, ["band"])
        .filter((col("a.content") < col("b.content")) & (size_ratio >= min_similarity))
        .filter(~arrays_overlap("a.earlier", "b.earlier"))
        .select(
            col("a.content").alias("content_a"), col("b.content").alias("content_b")
        )
    )


def _compute_jaccard_similarity(
    candidates: DataFrame, contents: DataFrame
) -> DataFrame:
    pairs = candidates
    for side, other_side in ("ab", "ba"):
        join_key = f"content_{side}"
        sketches = contents.select(
            col("content").alias(join_key), col("sketch").alias(side)
        )
        key_counts = candidates.groupBy(join_key).agg(count("*").alias("n_rows"))
        pairs = join_salted(
            pairs,
            sketches,
            [join_key],
            spread_by=f"content_{other_side}",
            sizes=key_counts,
        )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", lit(_UNION_BITS)))
    return pairs.select(
        "content_a", "content_b", (intersection_size / union_size).alias("similarity")
    )


def _expand_to_set_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of content fingerprints into the pairs of sets with those fingerprints."""
    for suffix in "ab":
        sets_by_content = sets.select(
            col("content").alias(f"content_{suffix}"),
            struct("set_id", "size").alias(suffix),
        )
        pairs = join_tiled(pairs, sets_by_content, [f"content_{suffix}"])
    unique_pairs = pairs.filter(
        (col("content_a") != col("content_b")) | (col("a") < col("b"))
    )
    set_a = least("a", "b")
    set_b = greatest("a", "b")
    return unique_pairs.select(
        set_a["set_id"].alias("id_a"),
        set_b["set_id"].alias("id_b"),
        "similarity",
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
    )
