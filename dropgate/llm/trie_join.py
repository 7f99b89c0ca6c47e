"""Match 64-bit fingerprints within a Hamming distance using a self-join of their binary trie.

The trie is traversed in pairs of nodes at the same depth. Each mismatched bit counts as one error,
and a pair that exceeds the error budget is pruned along with its descendants. If k bits differ, one
half of the fingerprint contains at most k // 2 of them, so the trie is built twice, once with each
half as the prefix, and the smaller budget applies to that half. This loses no matches and prunes
most pairs in the dense upper levels.

Spark traverses the upper levels: each node pair is a group, and a fingerprint is replicated to
every pair that includes its node. Pairs are expanded until they fit in a task, regardless of skew.
Each task traverses the remaining levels and returns a spanning forest rather than every edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from dropgate.llm.batches import map_groups
from dropgate.llm.documents import stored

FINGERPRINT_BITS = 64
_HALF_BITS = FINGERPRINT_BITS // 2
# Trie levels per Spark iteration, and the maximum number of node pairs a task expands at once.
_STRIDE = 5
_PAIRS_PER_STEP = 1 << 16
_NODE_PAIR_COLUMNS = ["turned", "depth", "low", "high"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 100_000
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all matching pairs.

    Args:
        fingerprints: A single-column DataFrame of distinct fingerprints.
        max_task_rows: Node pairs with more fingerprints than this are split further.
    """
    fingerprint = col(fingerprints.columns[0])
    rotations = array(fingerprint, _swap_halves(fingerprint))
    roots = fingerprints.select(
        posexplode(rotations).alias("turned", "path")
    ).withColumns(
        {"depth": lit(0), "low": lit(0).cast("long"), "high": lit(0).cast("long")}
    )
    pairs, depth, final_pairs = roots, 0, None
    while True:
        pairs = _expand_node_pairs(pairs, depth, max_distance)
        depth = min(depth + _STRIDE, FINGERPRINT_BITS)
        sizes = pairs.groupBy(*_NODE_PAIR_COLUMNS).count()
        oversized_pairs = stored(
            sizes.filter(col("count") > max(max_task_rows, 2)), "crowded"
        )
        if oversized_pairs.isEmpty():
            final_pairs = (
                pairs if final_pairs is None else final_pairs.unionByName(pairs)
            )
            break
        small_pairs = pairs.join(oversized_pairs, _NODE_PAIR_COLUMNS, "left_anti")
        final_pairs = (
            small_pairs if final_pairs is None else final_pairs.unionByName(small_pairs)
        )
        pairs = stored(
            pairs.join(oversized_pairs, _NODE_PAIR_COLUMNS, "left_semi"), "pairs"
        )

    def join_subtrees(pair: pa.Table) -> pa.Table:
        swapped, depth, low, high = (
            pair[name][0].as_py() for name in _NODE_PAIR_COLUMNS
        )
        paths = np.sort(pair["path"].to_numpy().view(np.uint64))
        endpoints = [
            _unswap_halves(paths[indices], swapped)
            for indices in _build_spanning_forest(
                paths, depth, low ^ high, max_distance
            )
        ]
        return pa.table(
            {"one": endpoints[0].view(np.int64), "other": endpoints[1].view(np.int64)}
        )

    return map_groups(
        final_pairs, _NODE_PAIR_COLUMNS, join_subtrees, "one long, other long"
    )


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum number of mismatched bits allowed for a node pair at ``depth``."""
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _swap_halves(value: Column) -> Column:
    return shiftleft(value, _HALF_BITS).bitwiseOR(shiftrightunsigned(value, _HALF_BITS))


def _unswap_halves(paths: np.ndarray, swapped: int) -> np.ndarray:
    return (paths << _HALF_BITS) | (paths >> _HALF_BITS) if swapped else paths


def _expand_node_pairs(pairs: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to the pairs of its descendant node within the error budget.

    Nodes are identified by their bit prefix, and ``low`` is the smaller prefix of a pair.
    """
    stride = min(_STRIDE, FINGERPRINT_BITS - depth)
    budget = _error_budget(depth + stride, max_distance)
    flip_masks = [mask for mask in range(1 << stride) if mask.bit_count() <= budget]
    prefix = shiftrightunsigned("path", FINGERPRINT_BITS - depth - stride)
    error_mask = shiftleft(col("low").bitwiseXOR(col("high")), stride).bitwiseOR(
        col("flip")
    )
    other_prefix = prefix.bitwiseXOR(error_mask)
    return (
        pairs.withColumn("flip", explode(lit(flip_masks)))
        .filter(bit_count(error_mask) <= budget)
        .select(
            "turned",
            "path",
            lit(depth + stride).alias("depth"),
            least(prefix, other_prefix).alias("low"),
            greatest(prefix, other_prefix).alias("high"),
        )
    )


def _build_spanning_forest(
    paths: np.ndarray, depth: int, error_mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root fingerprint to its component's root, as ``paths`` indices."""
    n = len(paths)
    prefixes = paths >> (FINGERPRINT_BITS - depth)
    split = int(np.searchsorted(prefixes, prefixes[0], "right"))
    initial_pair = (0, split, split, n) if error_mask else (0, n, 0, n)
    roots = np.arange(n)
    if initial_pair[2] < n:
        errors = (error_mask % 2**FINGERPRINT_BITS).bit_count()
        for left, right in _iter_matching_pairs(
            paths, depth, np.array([[*initial_pair, errors]]).T, max_distance
        ):
            roots = _union_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(n))
    return non_roots, roots[non_roots]


def _iter_matching_pairs(
    paths: np.ndarray, depth: int, initial_pair: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching index pairs under a node pair. A node is a range of the sorted ``paths``.

    Each node pair is an array column: left start, left end, right start, right end, error count.
    """
    stack = [(depth, initial_pair)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += [(depth, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        # Two single-fingerprint nodes don't branch further, so compare their fingerprints directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _get_child_pairs(
                paths,
                depth,
                pairs[:, ~is_leaf_pair],
                _error_budget(depth + 1, max_distance),
            )
            stack.append((depth + 1, children))


def _get_child_pairs(
    paths: np.ndarray, depth: int, pairs: np.ndarray, budget: int
) -> np.ndarray:
    left_start, left_end, right_start, right_end, errors = pairs
    shift = FINGERPRINT_BITS - 1 - depth
    left_split, right_split = (
        np.searchsorted(paths, ((paths[start] >> shift) | np.uint64(1)) << shift)
        for start in (left_start, right_start)
    )
    # When a node is paired with itself, its two cross pairs are symmetric, so prune one.
    mirrored_errors = np.where(
        left_start == right_start, FINGERPRINT_BITS + 1, errors + 1
    )
    children = np.hstack(
        [
            [left_start, left_split, right_start, right_split, errors],
            [left_split, left_end, right_split, right_end, errors],
            [left_start, left_split, right_split, right_end, errors + 1],
            [left_split, left_end, right_start, right_split, mirrored_errors],
        ]
    )
    is_candidate = (
        (children[4] <= budget)
        & (children[0] < children[1])
        & (children[2] < children[3])
    )
    return children[:, is_candidate]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges into ``roots``, which maps each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
