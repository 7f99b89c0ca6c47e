"""Tables stored as numbered commits, for jobs that must be restartable and idempotent.

A stream uses its batch ID as the commit number and reads the state ``before`` that ID, so a
replayed batch computes the same rows and adds no duplicates.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dropgate.sources.hadoop import (
    filter_existing_paths,
    exists,
    list_completed_folders,
    glob_paths,
    verbatim,
)

# Number of folders merged into one at each compaction level.
FAN_IN = 16

_FOLDER_PREFIX = "commit="


@dataclass(frozen=True)
class CommitLog:
    """A log stored as Parquet folders ``commit=0``, ``commit=1``, ... under one path.

    Commits are immutable and become visible only once complete. They can be full snapshots, read
    with ``latest``, or increments, written with ``append`` and read together with ``everything``.
    A run is a contiguous range of commit numbers. This class never deletes data; ``superseded``
    lists the folders that can be removed.
    """

    spark: SparkSession
    path: str
    schema: str

    def numbers(self, before: int | None = None) -> list[int]:
        names = list_completed_folders(self.spark, self.path, f"{_FOLDER_PREFIX}*")
        commit_numbers = sorted(
            int(name.removeprefix(_FOLDER_PREFIX)) for name in names
        )
        return [
            number for number in commit_numbers if before is None or number < before
        ]

    def has(self, number: int) -> bool:
        return self._is_finished(self._folder(range(number, number + 1)))

    def commit(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` as commit ``number`` (by default the next) and return the stored rows."""
        number = self._next() if number is None else number
        self._write(lambda: df, range(number, number + 1))
        return self._read([range(number, number + 1)])

    def append(
        self,
        df: DataFrame,
        number: int | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> DataFrame:
        """Commit an increment, then use ``merge`` to compact each commit range it completes.

        Each row is rewritten once per power of ``FAN_IN``, and the number of folders a reader
        opens also grows logarithmically.
        """
        number = self._next() if number is None else number
        committed_df = self.commit(df, number)
        run_size = FAN_IN
        while (number + 1) % run_size == 0:
            run = range(number + 1 - run_size, number + 1)
            self._write(lambda: merge(self._read(self._cover(run))), run)
            run_size *= FAN_IN
        return committed_df

    def latest(self, before: int | None = None) -> DataFrame:
        if before and self.has(before - 1):
            return self._read([range(before - 1, before)])
        return self._read(
            [range(number, number + 1) for number in self.numbers(before)[-1:]]
        )

    def everything(self, before: int | None = None) -> DataFrame:
        return self._read(
            self._cover(range(self._next() if before is None else before))
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by compaction, for cleanup by a retention policy."""
        active_runs = self._cover(range(self._next()))
        return [self._folder(run) for run in self._runs() if run not in active_runs]

    def _runs(self) -> list[range]:
        names = list_completed_folders(self.spark, f"{self.path}/compacted", "*")
        compacted = [range(*map(int, name.split("-"))) for name in names]
        return compacted + [range(number, number + 1) for number in self.numbers()]

    def _next(self) -> int:
        return max((run.stop for run in self._runs()), default=0)

    def _cover(self, target_range: range) -> list[range]:
        """Return the minimal set of stored commit ranges that covers ``target_range``."""
        selected_runs, next_start = [], target_range.start
        for run in sorted(self._runs(), key=lambda run: (run.start, -run.stop)):
            if run.start >= next_start and run.stop <= target_range.stop:
                selected_runs.append(run)
                next_start = run.stop
        return selected_runs

    def _folder(self, run: range) -> str:
        if len(run) == 1:
            return f"{self.path}/{_FOLDER_PREFIX}{run.start}"
        return f"{self.path}/compacted/{run.start}-{run.stop}"

    def _is_finished(self, folder: str) -> bool:
        return exists(self.spark, f"{folder}/_SUCCESS")

    def _write(self, build_df: Callable[[], DataFrame], run: range) -> None:
        if not self._is_finished(self._folder(run)):
            writer = build_df().write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("overwrite").parquet(self._folder(run))

    def _read(self, runs: Sequence[range]) -> DataFrame:
        folders = [verbatim(self._folder(run)) for run in runs]
        return self.spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class PartitionedLog:
    """An incremental log partitioned by key and then by commit, as ``<by>=value/commit=number``.

    A batch writes, lists and reads only the partitions it affects, regardless of history length.
    Writes are not atomic across partitions, and rewriting a commit number overwrites its folders.

    Attributes:
        schema: DDL schema string. The last column is the partition key, a date or a small integer.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def by(self) -> str:
        return self.schema.rpartition(",")[2].split()[0]

    def put(self, df: DataFrame, number: int) -> None:
        commit_df = df.hint("rebalance", self.by).withColumn("commit", lit(number))
        writer = commit_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.by, "commit").parquet(self.path)

    def add(self, df: DataFrame) -> None:
        """Append rows outside any batch, ordered before all other commits. Not idempotent."""
        commit_df = df.hint("rebalance", self.by).withColumn("commit", lit(-1))
        commit_df.write.mode("append").partitionBy(self.by, "commit").parquet(self.path)

    def read(
        self, keys: Iterable | None = None, before: int | None = None
    ) -> DataFrame:
        folders = (
            [self.path]
            if keys is None
            else [f"{self.path}/{self.by}={key}" for key in keys]
        )
        df = self._read(filter_existing_paths(self.spark, folders))
        return (df if before is None else df.filter(col("commit") < before)).drop(
            "commit"
        )

    def read_commit(self, number: int, keys: Iterable | None = None) -> DataFrame:
        """Read the rows that ``put`` wrote for commit ``number``."""
        keys = self.keys_at(number) if keys is None else keys
        folders = [f"{self.path}/{self.by}={key}/commit={number}" for key in keys]
        return self._read(filter_existing_paths(self.spark, folders)).drop("commit")

    def keys_at(self, number: int) -> list[str]:
        """List the partition values in commit ``number``, as they appear in folder names."""
        folders = glob_paths(self.spark, self.path, f"{self.by}=*/commit={number}")
        return [folder.partition("/")[0].partition("=")[2] for folder in folders]

    def keys_of(self, df: DataFrame) -> list:
        return [row[0] for row in df.select(self.by).distinct().collect()]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit bigint")
        partition_reader = reader.option("basePath", self.path) if folders else reader
        return partition_reader.parquet(*map(verbatim, folders))
