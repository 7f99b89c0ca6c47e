"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when both sides of a join come directly from
a shuffle, which isn't the case when one side is an aggregate on the join key. These joins count
rows per key first and salt only the hot keys. Without hot keys they fall back to regular joins.
"""

import json
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A key is hot above this many rows or, in a many-to-many join, above this many pairs.
ROWS_PER_SALT = 200_000
# Maximum number of rows that either side contributes to one tile of a many-to-many join.
TILE_SIDE = 1_000

# These cap the data collected and broadcast, and the row replication factor. A key outside the
# top 4,096 accounts for under 0.025% of the work and is joined without salting.
_MAX_HOT_KEYS = 4_096
_MAX_SALT_BUCKETS = 16_384


class _HotKey(NamedTuple):
    key_hash: int
    left_parts: int
    right_parts: int


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting hot keys by ``spread_by``.

    Args:
        how: Any join type that doesn't return unmatched lookup rows.
        sizes: Precomputed ``n_rows`` per key, if available; this avoids counting ``df``.
            Sizes affect only load balancing, never the result.
    """
    if sizes is None:
        key_counts = df.groupBy(_hash_join_key(on)).agg(count("*").alias("n_rows"))
    else:
        key_counts = sizes.select(_hash_join_key(on), "n_rows")
    hot_keys = [
        _HotKey(key.key_hash, _count_salt_buckets(key.n_rows, ROWS_PER_SALT), 1)
        for key in _collect_hot_keys(key_counts, col("n_rows"))
    ]
    return _salt_and_join(df, lookup, on, how, hot_keys, [spread_by], on)


def join_tiled(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_side: int | None = None
) -> DataFrame:
    """Run a many-to-many inner join, splitting each hot key's pairs into tiles for separate tasks.

    Rows are assigned to tiles by hashing all their columns, so pass only the columns you need.

    Args:
        tile_side: Makes tiles smaller than ``TILE_SIDE``, for pairs that are expensive to compare.
    """
    tile_side = min(tile_side or TILE_SIDE, TILE_SIDE)
    left_keys = left.select(_hash_join_key(on), lit(True).alias("is_left"))
    right_keys = right.select(_hash_join_key(on), lit(False).alias("is_left"))
    key_counts = (
        left_keys.unionByName(right_keys)
        .groupBy("key_hash")
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
    )
    n_left = col("n_left").cast("double")
    n_right = col("n_right")
    hot_keys = [
        _HotKey(
            key.key_hash,
            _count_salt_buckets(key.n_left, tile_side),
            _count_salt_buckets(key.n_right, tile_side),
        )
        for key in _collect_hot_keys(
            key_counts, greatest(n_left * n_right, n_left, n_right)
        )
    ]
    return _salt_and_join(
        left, right, on, "inner", hot_keys, left.columns, right.columns
    )


def _hash_join_key(on: Sequence[str]) -> Column:
    """Hash the join key to a fixed-size value; a collision only salts one extra key."""
    return xxhash64(*on).alias("key_hash")


def _collect_hot_keys(key_counts: DataFrame, cost: Column) -> list:
    return (
        key_counts.filter(cost > ROWS_PER_SALT)
        .orderBy(cost.desc())
        .limit(_MAX_HOT_KEYS)
        .collect()
    )


def _count_salt_buckets(n_rows: int, rows_per_bucket: int) -> int:
    return max(1, min(_MAX_SALT_BUCKETS, ceil(n_rows / rows_per_bucket)))


def _salt_and_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: Sequence[_HotKey],
    left_salt_by: Sequence[str],
    right_salt_by: Sequence[str],
) -> DataFrame:
    """Hash each row to one salt bucket, replicate it across the other side's buckets, and join."""
    if not hot_keys:
        return left.join(right, list(on), how)
    unique_hot_keys = list({key.key_hash: key for key in hot_keys}.values())
    # Build this small table from a literal to avoid starting a Python worker.
    schema = "array<struct<_hash bigint, _left int, _right int>>"
    hot_key_records = [
        dict(zip(("_hash", "_left", "_right"), key)) for key in unique_hot_keys
    ]
    single_row_df = left.sparkSession.range(1, numPartitions=1)
    bucket_counts = single_row_df.select(
        inline(from_json(lit(json.dumps(hot_key_records)), schema))
    )

    def add_salt_columns(
        df: DataFrame, salt_by: Sequence[str], side: str, other_side: str
    ) -> DataFrame:
        joined = df.withColumn("_hash", _hash_join_key(on)).join(
            broadcast(bucket_counts), "_hash", "left"
        )
        n_buckets = coalesce(side, lit(1))
        n_other_buckets = coalesce(other_side, lit(1))
        return joined.select(
            *df.columns,
            pmod(xxhash64(*salt_by), n_buckets).cast("int").alias(f"{side}_part"),
            explode(sequence(lit(0), n_other_buckets - 1)).alias(f"{other_side}_part"),
        )

    salted_left = add_salt_columns(left, left_salt_by, "_left", "_right")
    salted_right = add_salt_columns(right, right_salt_by, "_right", "_left")
    salt_cols = ["_left_part", "_right_part"]
    return salted_left.join(salted_right, [*on, *salt_cols], how).drop(*salt_cols)
