"""Shared vector search utilities: input filtering, exact scoring and sharded search."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    try_element_at,
    when,
    xxhash64,
)

from dropgate.llm.batches import Batches, map_batches

# One tuple per query, with one array per result column.
SearchResults = Iterable[tuple[np.ndarray, ...]]
SearchFunction = Callable[[pa.RecordBatch], SearchResults]

# Vector components per shard: 32 MB as doubles, of which an index holds a few copies.
SHARD_VALUES = 2**22
# A table that would fit in one shard is still split into several for parallelism.
_FEWEST_SHARDS, _ROWS_WORTH_A_SHARD = 8, 4096
_OVERFLOW_SENTINEL = 2**63 - 1


def filter_finite_vectors(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and only finite components."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding", *extra_columns)


def to_matrix(rows: pa.Table | pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    lists = (
        rows[column].combine_chunks() if isinstance(rows, pa.Table) else rows[column]
    )
    return lists.flatten().to_numpy().reshape(len(rows), len(lists[0]))


def quantize_embeddings(rows: pa.Table | pa.RecordBatch, scale: int) -> np.ndarray:
    """Quantize each component x to floor(scale * x), which is exactly representable as a double."""
    return np.floor(to_matrix(rows).astype(float) * scale)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued vectors, with one row per query.

    Results that overflow a long are clamped to +/- the maximum long, which ``checked_score`` detects.
    """
    left = np.asarray(queries, float)
    right = np.asarray(vectors, float).T
    with np.errstate(over="ignore", invalid="ignore"):
        is_exact = np.abs(left) @ np.abs(right) < 2.0**53
        products = np.where(is_exact, left @ right, 0).astype(np.int64)
    for query_idx, vector_idx in zip(*np.nonzero(~is_exact)):
        product = sum(
            int(a) * int(b) for a, b in zip(queries[query_idx], vectors[vector_idx])
        )
        products[query_idx, vector_idx] = max(
            -_OVERFLOW_SENTINEL, min(_OVERFLOW_SENTINEL, product)
        )
    return products


def checked_score(score_column: str) -> Column:
    """Return a score computed by ``inner_products``, raising an error if it overflowed."""
    overflow_error = raise_error(
        "An inner product that is part of the result exceeds 64 bits"
    )
    return when(F.abs(score_column) == _OVERFLOW_SENTINEL, overflow_error).otherwise(
        col(score_column)
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by lower index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else scores
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    build_index: Callable[[pa.Table], SearchFunction],
    schema: str,
    rows_per_shard: int | None,
    query_batch_size: int,
) -> DataFrame:
    """Load each shard of ``vectors`` in a task and search it with all ``queries`` of its dimension.

    Each vector is shuffled once, and each query once per shard. Vectors are hash-partitioned by id,
    so duplicate embeddings don't cause skew. Vectors of different dimensions are never compared.

    Args:
        build_index: Takes a shard sorted by id, builds its index, and returns a function that
            searches it with a batch of queries. The results must have the columns of ``schema``.
        rows_per_shard: Target shard size. Derived from ``SHARD_VALUES`` by default.
    """
    names = [column.split()[0] for column in schema.split(",")]

    def search_partition(batches: Batches) -> Batches:
        for _, runs in groupby(_runs(batches, "turn"), lambda run: run[0] // 2):
            shard_batches, search_fn = [], None
            for sort_key, batch in runs:
                if sort_key % 2 == 0:
                    shard_batches.append(batch)
                elif shard_batches:
                    search_fn = search_fn or build_index(
                        pa.Table.from_batches(shard_batches)
                    )
                    for start in range(0, len(batch), query_batch_size):
                        if results := list(
                            search_fn(batch.slice(start, query_batch_size))
                        ):
                            yield pa.record_batch(
                                list(map(np.concatenate, zip(*results))), names
                            )

    dim, n_rows = size("embedding"), count("*")
    target_rows = (
        lit(rows_per_shard)
        if rows_per_shard
        else SHARD_VALUES / greatest("length", lit(16))
    )
    min_shards = least(lit(_FEWEST_SHARDS), ceil(n_rows / _ROWS_WORTH_A_SHARD))
    shards_by_dim = vectors.groupBy(dim.alias("length")).agg(
        greatest(ceil(n_rows / target_rows), min_shards)
    )
    # Safe to collect: n distinct dimensions require about n * n / 2 components in the input.
    shard_counts = shards_by_dim.collect() or [(0, 1)]
    map_args = [lit(value).cast("long") for pair in shard_counts for value in pair]
    n_shards = try_element_at(create_map(*map_args), dim.cast("long"))

    sharded_vectors = vectors.withColumn("shard", pmod(xxhash64("vec_id"), n_shards))
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    base_sort_key = 2 * (shiftleft(dim.cast("long"), 31) + col("shard"))
    combined = sharded_vectors.withColumn("turn", base_sort_key).unionByName(
        replicated_queries.withColumn("turn", base_sort_key + 1),
        allowMissingColumns=True,
    )
    # Shards are small but compute-heavy, so AQE must not coalesce the partitions.
    repartitioned = combined.repartition(
        2 * sum(n for _, n in shard_counts), shiftright("turn", 1)
    )
    return map_batches(
        repartitioned.sortWithinPartitions("turn", "vec_id"), search_partition, schema
    )


def merge_shard_top_k(candidates: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    """Merge rows of ``query_id``, ``vec_id`` and ``score`` into each query's top k by ``rank``."""
    window = Window.partitionBy("query_id", *extra_keys).orderBy(
        desc("score"), "vec_id"
    )
    rank = row_number().over(window).alias("rank")
    return candidates.select("query_id", *extra_keys, rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _runs(batches: Batches, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever ``column`` changes, yielding each value with its slice."""
    for batch in batches:
        values, starts = np.unique(batch[column].to_numpy(), return_index=True)
        for value, start, end in zip(values, starts, [*starts[1:], len(batch)]):
            yield value, batch.slice(start, end - start)
