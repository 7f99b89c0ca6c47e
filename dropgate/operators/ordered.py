"""Window functions over groups that may be too large for one task.

A regular window sends a whole group to one task. Here the rows are split into range partitions of
similar size, the window runs within each partition, and a second window over one summary row per
partition carries values across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    max_by,
    spark_partition_id,
    struct,
)

from dropgate.operators.skew import join_salted
from dropgate.sources.scratch import materialize

_RANGE_ID_COLUMN = "_range"
_CARRYOVER_COLUMN = "_carried"


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the previous row's ``columns``, null for a group's first row.

    ``order_by`` must be unique within each group, and ``keys`` must not be null.
    """
    partitioned = _materialize_range_partitions(df, keys, order_by)
    value = struct(*columns)
    cross_range_window = Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    carryover = (
        partitioned.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(max_by(value, struct(*order_by)).alias(_CARRYOVER_COLUMN))
        .withColumn(_CARRYOVER_COLUMN, lag(_CARRYOVER_COLUMN).over(cross_range_window))
    )
    within_range_window = Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(*order_by)
    previous = coalesce(lag(value).over(within_range_window), _CARRYOVER_COLUMN)
    joined = partitioned.join(carryover, [*keys, _RANGE_ID_COLUMN])
    return joined.withColumn("previous", previous).drop(
        _RANGE_ID_COLUMN, _CARRYOVER_COLUMN
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value`` per group, including the current row.

    ``order_by`` must be unique within each group, and ``keys`` must not be null.
    """
    partitioned = _materialize_range_partitions(df, keys, order_by)
    cross_range_window = Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    carryover = (
        partitioned.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(F.sum(value).alias(_CARRYOVER_COLUMN))
        .withColumn(
            _CARRYOVER_COLUMN,
            F.sum(_CARRYOVER_COLUMN).over(cross_range_window) - col(_CARRYOVER_COLUMN),
        )
    )
    within_range_window = Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(*order_by)
    total = F.sum(value).over(
        within_range_window.rowsBetween(Window.unboundedPreceding, 0)
    ) + col(_CARRYOVER_COLUMN)
    joined = partitioned.join(carryover, [*keys, _RANGE_ID_COLUMN])
    return joined.withColumn(output_col, total).drop(
        _RANGE_ID_COLUMN, _CARRYOVER_COLUMN
    )


def with_rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, spread_by: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the rank per group by descending ``count_col``, with gaps after ties.

    Only distinct counts are ranked; counts summing to n have under 2 * sqrt(n) distinct values.
    ``df`` is scanned twice, so it should be cheap to read.
    """
    histogram = df.groupBy(*keys, count_col).agg(count("*").alias("n_rows"))
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy(*keys).orderBy(desc(count_col))
    )
    ranks = histogram.select(
        *keys, count_col, (cumulative_rows - col("n_rows") + 1).alias(output_col)
    )
    return join_salted(df, ranks, [*keys, count_col], spread_by, sizes=histogram)


def _materialize_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and materialize it so all readers see the same sampled boundaries."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )
    return materialize(partitioned, "ranges")
