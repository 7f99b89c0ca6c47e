"""A job-owned drop folder whose files the job can safely delete.

The library never deletes files it didn't write. A job that receives files as rows, from a queue
or a table, can spool them here until the gate has routed them.
"""

from collections.abc import Iterable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from dropgate.functions.keys import INPUT_PREFIX
from dropgate.sources import objects
from dropgate.sources.commits import CommitLog
from dropgate.sources.scratch import new_scratch_path


class Spool:
    """A dedicated storage root in the cluster's shared scratch folder."""

    def __init__(self, spark: SparkSession) -> None:
        self._root = new_scratch_path(spark, "spool")
        self._received = CommitLog(spark, f"{self._root}/received", "object_key string")

    @property
    def root(self) -> str:
        return self._root

    def receive(self, files: DataFrame) -> None:
        """Write the ``body`` of each row whose ``object_key`` is a file in the drop folder."""
        key = col("object_key")
        input_files_df = files.filter(key.startswith(INPUT_PREFIX) & ~key.endswith("/"))
        self._received.append(input_files_df.select(key))
        objects.put_objects(input_files_df.withColumn("dest_key", key), self._root)

    def release(self, files: DataFrame) -> None:
        """Delete the given ``files`` that this spool wrote, ignoring any already deleted."""
        spooled_df = self._received.everything().join(files, "object_key", "left_semi")
        delete_files = partial(_delete_files, objects.to_arrow_uri(self._root))
        objects.repartition_for_io(spooled_df, "object_key").foreachPartition(
            delete_files
        )


def _delete_files(root: str, files: Iterable[Row]) -> None:
    file_system, base_path = objects.get_file_system(root)
    for file in files:
        with suppress(FileNotFoundError):
            file_system.delete_file(
                objects.object_path(file_system, base_path, file.object_key)
            )
