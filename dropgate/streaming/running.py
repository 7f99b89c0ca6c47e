"""Utilities for running streaming jobs on available data or on stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from dropgate.sources.hadoop import verbatim

_CACHE_SETTINGS = {
    # Without this, cached data keeps the fixed shuffle partition count regardless of its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cache files are already compressed, so per-column compression would save little.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class StreamJob:
    """Base class for jobs. The checkpoint and tables share ``root``, and so share a lifecycle."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _checkpointed(
        self, df: DataFrame, checkpoint_dir: str = "checkpoint"
    ) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.root}/{checkpoint_dir}"
        )


def drain(writer: DataStreamWriter) -> None:
    """Resume the stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame derived from a micro-batch for the duration of a ``with`` block.

    Partitions are cached on executor disks and recomputed if an executor is lost. The cache
    settings apply to the stream's cloned session, so they don't affect the parent session.
    """
    for key, value in _CACHE_SETTINGS.items():
        df.sparkSession.conf.set(key, value)
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def replay(
    make_writer: Callable[..., DataStreamWriter],
    tables: Sequence[tuple[DataFrame, str]],
    staging_dir: str,
    n_runs: int = 3,
) -> None:
    """Replay stored tables through a streaming job, for example to backfill a new job.

    Rows are hash-partitioned under ``staging_dir`` in one pass, in no particular order. The job is
    started and stopped ``n_runs`` times, as by a scheduler, and sees one more partition each run.

    Args:
        make_writer: Takes one stream per table, in the order of ``tables``.
        tables: Pairs of a table and the schema to declare for its stream.
    """
    for index, (table, _) in enumerate(tables):
        partition_id = pmod(xxhash64(table.columns[0]), lit(n_runs))
        table.withColumn("wave", partition_id).write.partitionBy("wave").parquet(
            f"{staging_dir}/{index}"
        )
    for n_visible in range(1, n_runs + 1):
        partition_glob = "wave={" + ",".join(map(str, range(n_visible))) + "}"
        streams = [
            table.sparkSession.readStream.schema(schema).parquet(
                f"{verbatim(staging_dir)}/{index}/{partition_glob}"
            )
            for index, (table, schema) in enumerate(tables)
        ]
        drain(make_writer(*streams))
