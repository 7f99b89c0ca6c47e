"""Repartitioning for partitioned writes.

A task writes one file to every partition folder it has rows for. Unclustered rows therefore produce
tasks * folders small files, while hash partitioning by folder sends a skewed day to a single task.
Range partitioning by folder and row hash avoids both problems.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# About 100 MB of CSV.
ROWS_PER_FILE = 1_000_000
# Small writes use idle cores only if each extra task gets at least this many rows, or a folder.
_MIN_ROWS_PER_TASK = 20_000
# Up to this factor, more files or fewer tasks than the target is still cheaper than a shuffle.
_FILE_COUNT_TOLERANCE = 3


def repartition_by_folder(
    df: DataFrame, by: Sequence[str], n_rows: int, n_folders: int
) -> DataFrame:
    """Distribute rows evenly across tasks, with each task covering as few folders as possible.

    The counts may be estimates. ``df`` is scanned an extra time to sample the range bounds.
    """
    # Put the hash in its own column: inlined in the partitioning, the planner would enumerate every
    # equivalent expression, which takes minutes if several of the columns are the same constant.
    hashed_df = df.withColumn("_unit", xxhash64(*df.columns))
    return hashed_df.repartitionByRange(
        _estimate_num_partitions(df, n_rows, n_folders), *by, "_unit"
    ).drop("_unit")


def can_skip_repartition(
    df: DataFrame, n_rows: int, n_folders: int, n_tasks: int, n_files: int
) -> bool:
    """Return whether ``df`` can be written as is, with ``n_tasks`` producing ``n_files``.

    A shuffle's cost scales with rows and its benefit with files, so it pays off only if the average
    file would be small. A few late-arriving rows per task don't justify shuffling all the others.
    """
    target_partitions = _estimate_num_partitions(df, n_rows, n_folders)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    file_budget = target_partitions + n_folders + n_rows // _MIN_ROWS_PER_TASK
    return (
        n_files <= _FILE_COUNT_TOLERANCE * file_budget
        and _FILE_COUNT_TOLERANCE * n_tasks >= min(target_partitions, n_cores)
    )


def _estimate_num_partitions(df: DataFrame, n_rows: int, n_folders: int) -> int:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(n_cores, n_folders + n_rows // _MIN_ROWS_PER_TASK)
    return max(1, target_parallelism, ceil(n_rows / ROWS_PER_FILE))
