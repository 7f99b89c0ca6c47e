"""Exact top-k by inner product with the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of the rows sorted by that component. Lists are only scanned sequentially,
from both ends because query weights can be positive or negative. An unread component lies between
its list's two scan frontiers, which gives lower and upper bounds on every row's score. A query
terminates once no row outside its top k can still qualify; only those k rows are scored exactly.

Each shard's lists are sorted once, and all queries in a block share a single scan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dropgate.llm import vectors as shared
from dropgate.llm.documents import stored
from dropgate.llm.vectors import SearchResults, SearchFunction

# Fraction of each list scanned at each check of the score bounds.
CHECKPOINTS = (1 / 32, 1 / 8, 1 / 2, 7 / 8, 31 / 32, 1)
# Compute bounds for this many queries at a time so they stay in the CPU cache.
_QUERIES_PER_STEP = 32


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 1024,
    shard_rows: int | None = None,
    block_queries: int = 1024,
) -> DataFrame:
    """Find each query's top ``k`` rows by inner product, quantizing components to floor(scale * x).

    A query is compared only with vectors of the same length, excluding rows with its own id. Ties
    are broken by the smaller id. Duplicate rows are separate candidates, and queries with the same
    id share one result list. A row or query is skipped if its id or vector is null, or a component
    is null or non-finite. Zero and very large vectors are included; 64-bit overflow is an error
    only if the score is in a query's top k. Empty input returns no rows. Other columns are ignored,
    regardless of name.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """

    def build_shard_searcher(shard: pa.Table) -> SearchFunction:
        ids = shard["vec_id"].to_numpy()
        sorted_lists = SortedLists(shared.quantize_embeddings(shard, scale))

        def search_block(block: pa.RecordBatch) -> SearchResults:
            query_ids = block["vec_id"].to_numpy()
            weights = shared.quantize_embeddings(block, scale)
            for query_idx, rows, scores, _ in sorted_lists.aggregate(
                weights, k, query_ids[:, None] == ids
            ):
                yield np.full(len(rows), query_ids[query_idx]), ids[rows], scores

        return search_block

    valid_vectors = stored(shared.filter_finite_vectors(vectors), "vectors")
    valid_queries = shared.filter_finite_vectors(queries)
    schema = "query_id long, vec_id long, score long"
    shard_results = shared.search_shards(
        valid_queries,
        valid_vectors,
        build_shard_searcher,
        schema,
        shard_rows,
        block_queries,
    )
    return shared.merge_shard_top_k(shard_results, k).withColumn(
        "score", shared.checked_score("score")
    )


class SortedLists:
    """Indexes integer-valued vectors with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rows = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)

    def aggregate(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """Yield each query's index, top-k rows, their scores, and the fraction of the lists read.

        Args:
            excluded: Boolean mask of shape (queries, rows), true where a row is not a candidate.
        """
        weights = queries.astype(float)
        active_queries = np.arange(len(queries))
        with np.errstate(over="ignore"):
            may_lose_precision = (
                np.abs(weights) @ np.abs(self._values[:, [0, -1]])
            ).max() >= 2.0**50
        for fraction_read, midpoint, radius in self._read():
            # Bounds are doubles, exact except for very large values. Widen them in that case.
            if may_lose_precision:
                radius += (np.abs(midpoint) + radius) * len(midpoint) * 2.0**-50
            unfinished = []
            for chunk in np.array_split(
                active_queries, -(-len(active_queries) // _QUERIES_PER_STEP) or 1
            ):
                masks = _candidate_mask(
                    weights[chunk],
                    midpoint,
                    radius,
                    excluded[chunk],
                    k,
                    may_lose_precision,
                )
                for query_idx, is_candidate in zip(chunk, masks):
                    if np.count_nonzero(is_candidate) > k and fraction_read < 1:
                        unfinished.append(query_idx)
                        continue
                    rows = np.flatnonzero(is_candidate)
                    [scores] = shared.inner_products(
                        queries[[query_idx]], self._vectors[rows]
                    )
                    top_k = shared.top_k_indices(scores, k)
                    yield query_idx, rows[top_k], scores[top_k], fraction_read
            active_queries = np.array(unfinished, int)
            if not unfinished:
                return

    def _read(self) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Yield the fraction read and every component's bounds at each checkpoint.

        Bounds are given as midpoint and radius matrices, each with one row per list and one column
        per vector.
        """
        (n_lists, n_rows), depth = self._rows.shape, 0
        list_indices = np.arange(n_lists)[:, None]
        seen_values = np.zeros(self._rows.shape)
        seen = np.zeros(self._rows.shape, bool)
        for fraction_read in CHECKPOINTS:
            next_depth = int(np.ceil(fraction_read * n_rows / 2))
            for entries in (
                slice(depth, next_depth),
                slice(n_rows - next_depth, n_rows - depth),
            ):
                seen_values[list_indices, self._rows[:, entries]] = self._values[
                    :, entries
                ]
                seen[list_indices, self._rows[:, entries]] = True
            depth = next_depth
            low = self._values[:, depth - 1, None]
            high = self._values[:, n_rows - depth, None]
            midpoint = np.where(seen, seen_values, (low + high) / 2)
            yield fraction_read, midpoint, np.where(seen, 0, (high - low) / 2)


@np.errstate(over="ignore", invalid="ignore")
def _candidate_mask(
    weights: np.ndarray,
    midpoint: np.ndarray,
    radius: np.ndarray,
    excluded: np.ndarray,
    k: int,
    may_lose_precision: bool,
) -> np.ndarray:
    """Return a per-query mask of rows whose upper bound reaches the k-th highest lower bound."""
    estimate = weights @ midpoint
    margin = np.abs(weights) @ radius
    lower = estimate - margin
    np.copyto(
        lower,
        -np.inf,
        where=excluded | ~np.isfinite(lower) if may_lose_precision else excluded,
    )
    kth = max(lower.shape[1] - k, 0)
    lower.partition(kth, axis=1)
    estimate += margin
    return ~((estimate < lower[:, kth, None]) | excluded)
