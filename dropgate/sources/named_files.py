"""Write text files of any size under explicit names, using a staged commit.

First, each task writes its lines as part files in a staging folder, so large files are written in
parallel. Files are committed only after every part is written: a single part is renamed directly,
while multiple parts are concatenated first. A failure during staging leaves the output unchanged,
and a failure during the commit leaves each file complete, in either its old or new version.
"""

import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from dropgate.sources import objects
from dropgate.sources.scratch import materialize, own_folder
from dropgate.sources.shipping import ship_library

_PART_SCHEMA = "dest_key string, position bigint, part string"
_PART_ARROW_SCHEMA = pa.schema(
    {"dest_key": pa.string(), "position": pa.int64(), "part": pa.string()}
)
_COPY_BUFFER_BYTES = 8 * 2**20


def write_named_files(lines_df: DataFrame, root: str) -> None:
    """Write the ``line`` values for each ``dest_key`` to one file, overwriting any existing file.

    Lines must include their terminators. The line with the lowest ``position`` comes first in its
    file, and the rest are ordered by ``position`` within each part.
    """
    spark = lines_df.sparkSession
    ship_library(spark)
    with own_folder(spark, f"{root}/{objects.STAGING_PREFIX}parts") as staging_dir:
        # Adaptive query execution keeps a small file in one partition and splits up a large one.
        rebalanced_df = lines_df.hint("rebalance", "dest_key").sortWithinPartitions(
            "dest_key", "position", "line"
        )
        parts = rebalanced_df.mapInArrow(
            partial(_write_parts, objects.to_arrow_uri(staging_dir)), _PART_SCHEMA
        )
        _commit(materialize(parts, "parts"), root)


def _commit(parts: DataFrame, root: str) -> None:
    """Commit the staged parts. Each file has at most one part per task, which bounds its list."""
    sorted_parts = sort_array(collect_list(struct("position", "part")))["part"].alias(
        "parts"
    )
    files_df = (
        objects.repartition_for_io(parts, "dest_key")
        .groupBy("dest_key")
        .agg(sorted_parts)
    )
    committed_df = files_df.mapInArrow(
        partial(_commit_files, objects.to_arrow_uri(root)), "dest_key string"
    )
    committed_df.write.format("noop").mode("append").save()


def _write_parts(
    staging_dir: str, batches: objects.Batches
) -> Iterator[pa.RecordBatch]:
    """Write part files under names unique to this task attempt. Only reported parts are used."""
    file_system, base_path = objects.get_file_system(staging_dir)
    file_system.create_dir(base_path)
    parts = []
    for key, runs in groupby(_runs(batches), lambda run: run[0]):
        path = base_path + uuid.uuid4().hex
        first_position = None
        with file_system.open_output_stream(path, compression=None) as file:
            for _, position, data in runs:
                first_position = position if first_position is None else first_position
                file.write(data)
        parts.append({"dest_key": key, "position": first_position, "part": path})
    yield pa.RecordBatch.from_pylist(parts, _PART_ARROW_SCHEMA)


def _runs(batches: objects.Batches) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield the key, first position and bytes of each run of consecutive lines of the same file."""
    for batch in filter(len, batches):
        key_runs = pc.run_end_encode(batch["dest_key"])
        lines = batch["line"].cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
        start = 0
        for key, end in zip(key_runs.values.to_pylist(), key_runs.run_ends.to_pylist()):
            yield key, batch["position"][start].as_py(), data[
                offsets[start] : offsets[end]
            ]
            start = end


def _commit_files(root: str, batches: objects.Batches) -> Iterator[pa.RecordBatch]:
    file_system, base_path = objects.get_file_system(root)
    for batch in batches:
        for key, parts in zip(
            batch["dest_key"].to_pylist(), batch["parts"].to_pylist()
        ):
            if len(parts) == 1:
                _rename(
                    file_system,
                    parts[0],
                    objects.object_path(file_system, base_path, key),
                )
            else:
                with objects.whole_or_not_at_all(
                    file_system, base_path, key
                ) as temp_path:
                    _concatenate(file_system, parts, temp_path)
        yield batch.select(["dest_key"])


def _rename(file_system: fs.FileSystem, part: str, dest_path: str) -> None:
    """Move ``part`` to ``dest_path``, unless an earlier task attempt already did."""
    if (
        file_system.get_file_info(part).is_file
        or not file_system.get_file_info(dest_path).is_file
    ):
        file_system.create_dir(dest_path.rpartition("/")[0])
        file_system.move(part, dest_path)


def _concatenate(
    file_system: fs.FileSystem, parts: Iterable[str], dest_path: str
) -> None:
    with file_system.open_output_stream(dest_path, compression=None) as file:
        for part in parts:
            with file_system.open_input_stream(part, compression=None) as source:
                shutil.copyfileobj(source, file, _COPY_BUFFER_BYTES)
