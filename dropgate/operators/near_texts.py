"""An exact spatial and fuzzy-text self-join of points.

Points are bucketed into grid cells twice as wide as the radius, so each point probes four cells.
In a sparse cell a probe is compared with every point in the cell. In a dense cell, such as a
placeholder position shared by millions, it is compared only with points that share a signature.
Two texts within the edit distance limit always share one, so there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from dropgate.functions.arrays import evaluate_once
from dropgate.operators.skew import join_salted, join_tiled
from dropgate.sources.scratch import materialize

# A cell with more probes than this is considered dense.
QUIET_VISITS = 128
# Texts up to this length use deletion signatures (selective but numerous); longer ones use q-grams.
SHORT_TEXT_LENGTH = 40

_QGRAM_SIZE = 4
_CHEAP_TEXT_LENGTH = 200
_CELL_COLUMNS = ["cell_x", "cell_y"]
_POINT_COLUMNS = ["text", "x", "y"]


def find_near_text_pairs(points: DataFrame, radius: int, max_edits: int) -> DataFrame:
    """Return all pairs of points within ``radius`` whose texts differ by at most ``max_edits``.

    ``points`` has a unique ``text`` and integers ``x`` and ``y``. Returns ``text_a`` (the text that
    sorts first), ``text_b``, ``edit_distance`` and ``distance``.
    """
    probes = _explode_to_neighbor_cells(materialize(points, "points"), radius)
    cells = probes.groupBy(*_CELL_COLUMNS).agg(
        count("*").alias("n_rows"), bool_or("is_home").alias("is_inhabited")
    )
    cells = materialize(
        cells.filter(col("is_inhabited") & (col("n_rows") > 1)), "cells"
    )
    probes = join_salted(probes, cells, _CELL_COLUMNS, spread_by="text", sizes=cells)

    is_dense = col("n_rows") > QUIET_VISITS
    text = col("text")
    match_all_signature = array(lit(0).cast("bigint"))
    is_short = length(text) <= SHORT_TEXT_LENGTH + max_edits
    signatures = when(~is_dense, match_all_signature).when(
        is_short, _generate_deletion_variants(text, max_edits)
    )
    keyed_probes = _with_blocking_key(
        probes.withColumn("signature", explode(signatures))
    )
    candidates = _select_join_side(keyed_probes, "a").join(
        _select_join_side(keyed_probes.filter("is_home"), "b"), "meeting"
    )

    long_texts = probes.filter(
        is_dense & (length(text) > SHORT_TEXT_LENGTH - max_edits)
    )
    # Once materialized, the generated ID is a stable and compact surrogate key for a probe.
    long_texts = materialize(
        long_texts.withColumn("visit", monotonically_increasing_id()), "long"
    )
    if not long_texts.isEmpty():
        qgram_probes = materialize(
            _with_blocking_key(_build_qgram_signatures(long_texts, max_edits)), "grams"
        )
        qgram_candidates = join_tiled(
            _select_join_side(qgram_probes, "a"),
            _select_join_side(qgram_probes.filter("is_home"), "b"),
            ["meeting"],
        )
        candidates = candidates.unionByName(qgram_candidates)

    dx, dy = (col(f"{axis}_a").cast("double") - col(f"{axis}_b") for axis in "xy")
    squared_distance = dx * dx + dy * dy
    nearby_pairs = candidates.filter(
        (squared_distance <= radius * radius) & (col("text_a") < col("text_b"))
    )
    edit_distance = levenshtein("text_a", "text_b", max_edits)
    # Most texts are compared before the shuffle, so only matches are shuffled. Very long texts are
    # expensive to compare, so defer them until pairs are deduplicated and spread across all tasks.
    length_a = length("text_a")
    length_b = length("text_b")
    passes_prefilter = when(
        length_a <= _CHEAP_TEXT_LENGTH, edit_distance >= 0
    ).otherwise(F.abs(length_a - length_b) <= max_edits)
    distance = sqrt(squared_distance).alias("distance")
    pairs = (
        nearby_pairs.filter(passes_prefilter)
        .select("text_a", "text_b", distance)
        .distinct()
    )
    scored_pairs = pairs.withColumn("edit_distance", evaluate_once(edit_distance))
    return scored_pairs.filter(col("edit_distance") >= 0).select(
        "text_a", "text_b", "edit_distance", "distance"
    )


def _with_blocking_key(signed: DataFrame) -> DataFrame:
    return signed.select(
        xxhash64(*_CELL_COLUMNS, "signature").alias("meeting"),
        "is_home",
        *_POINT_COLUMNS,
    )


def _select_join_side(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(
        "meeting", *[col(name).alias(f"{name}_{suffix}") for name in _POINT_COLUMNS]
    )


def _explode_to_neighbor_cells(points: DataFrame, radius: int) -> DataFrame:
    def get_cell_index(axis: str, offset: int) -> Column:
        return floor((col(axis).cast("bigint") + offset) / (2 * radius))

    def explode_cell_indices(axis: str) -> Column:
        return explode(
            array(get_cell_index(axis, -radius), get_cell_index(axis, radius))
        )

    probes = points.withColumn("cell_x", explode_cell_indices("x")).withColumn(
        "cell_y", explode_cell_indices("y")
    )
    is_own_cell = (col("cell_x") == get_cell_index("x", 0)) & (
        col("cell_y") == get_cell_index("y", 0)
    )
    return probes.withColumn("is_home", is_own_cell)


def _build_qgram_signatures(probes: DataFrame, max_edits: int) -> DataFrame:
    """Build each probe's signatures from the q-grams of its text that are rarest in its cell.

    This is prefix filtering: an edit changes at most q q-grams, so a matching text retains at least
    one of any ``max_edits * q + 1``. Both texts sort their q-grams in the same order, so their
    prefixes overlap. A suffix common to all texts is therefore never used as a signature.
    """
    q = max(1, min(_QGRAM_SIZE, (SHORT_TEXT_LENGTH - max_edits) // (max_edits + 1)))
    text = col("text")
    start_positions = sequence(lit(1), length(text) - q + 1)
    qgrams = transform(
        start_positions, lambda pos: xxhash64(*_CELL_COLUMNS, substr(text, pos, lit(q)))
    )
    probe_qgrams = materialize(
        probes.select("visit", explode(array_distinct(qgrams)).alias("gram")), "held"
    )
    qgram_counts = materialize(
        probe_qgrams.groupBy("gram").agg(count("*").alias("n_rows")), "gram-counts"
    )
    qgrams_by_frequency = sort_array(collect_list(struct("n_rows", "gram")))
    rarest_qgrams = (
        join_salted(
            probe_qgrams, qgram_counts, ["gram"], spread_by="visit", sizes=qgram_counts
        )
        .groupBy("visit")
        .agg(F.slice(qgrams_by_frequency, 1, max_edits * q + 1).alias("rarest"))
    )
    shared_qgrams = F.filter("rarest", lambda qgram: qgram.n_rows > 1)["gram"]
    return probes.join(rarest_qgrams, "visit").withColumn(
        "signature", explode(shared_qgrams)
    )


def _generate_deletion_variants(text: Column, max_edits: int) -> Column:
    """Hash every variant with up to ``max_edits`` characters deleted. Matching texts share one."""

    def delete_one_char(variant: Column) -> Column:
        # The position past the end deletes nothing, which keeps the variant itself.
        positions = sequence(lit(1), length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, lit(1)))

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return transform(variants, lambda variant: xxhash64(variant))
