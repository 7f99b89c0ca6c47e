"""Distributed object storage operations that Spark's file sources don't support.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, but senders upload
such files and need a validation result for them. They also can't read byte ranges or write to an
exact file name. These operations use Arrow's file systems, which accept local paths and ``s3``,
``gs`` and ``hdfs`` URIs. Keys are relative to a ``root``.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache, partial
from itertools import islice
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, lit, timestamp_micros
from pyspark.sql.types import BinaryType, StructField, StructType

from dropgate.sources.scratch import materialize
from dropgate.sources.shipping import ship_library

LISTING_SCHEMA = "object_key string, modified_at timestamp, size_bytes bigint"

_BYTES_PER_BATCH = 4 * 2**20
_ENTRIES_PER_BATCH = 10_000
_FOLDER_CACHE_SIZE = 4_096
# Files are staged here and then renamed, so partial files never appear in other folders.
STAGING_PREFIX = "unfinished/"
# Local file systems and HDFS reject longer names and the three reserved names below. Such names
# are encoded as nested folders there, which also prevents path traversal outside the root.
MAX_NAME_BYTES = 255
_RESERVED_NAMES = ("", ".", "..")
_CHARACTERS_PER_PART = 56
_CONTINUED, _ENDED = "_continued_", "_ended_"
_ENCODED_NAME_PATTERN = re.compile(rf"(?<=/)((?:{_CONTINUED}[^/]*/)+){_ENDED}([^/]*)")

_ENTRY_SCHEMA = "object_key string, size_bytes bigint, micros bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"object_key": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)

Batches = Iterable[pa.RecordBatch]


def list_objects(spark: SparkSession, root: str, *prefixes: str) -> DataFrame:
    """Materialize the key, modification time and size of every file under ``prefixes``.

    Folders are traversed breadth-first, with each level distributed across all tasks. No files
    are opened.
    """
    is_folder = col("object_key").endswith("/")
    prefix_keys = explode(lit(sorted(set(prefixes))).cast("array<string>")).alias(
        "object_key"
    )
    folders_df = repartition_for_io(
        spark.range(1, numPartitions=1).select(prefix_keys), "object_key"
    )
    listing_df = None
    while True:
        entries_df = folders_df.mapInArrow(
            partial(_list_folders, to_arrow_uri(root)), _ENTRY_SCHEMA
        )
        level_df = materialize(entries_df, "listing")
        listing_df = (
            level_df if listing_df is None else listing_df.unionByName(level_df)
        )
        if level_df.filter(is_folder).isEmpty():
            modified_at = timestamp_micros("micros").alias("modified_at")
            return listing_df.filter(~is_folder).select(
                "object_key", modified_at, "size_bytes"
            )
        folders_df = repartition_for_io(level_df.filter(is_folder), "object_key")


def read_ranges(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with the bytes of ``object_key`` in the range ``[start, end)``."""
    schema = StructType([*ranges_df.schema, StructField("body", BinaryType())])
    return repartition_for_io(ranges_df, "object_key", "start").mapInArrow(
        partial(_read, to_arrow_uri(root)), schema
    )


def copy_objects(routes: DataFrame, root: str) -> None:
    """Copy each ``object_key`` to its ``dest_key``. Task retries are idempotent."""
    repartitioned_df = repartition_for_io(
        routes.select("object_key", "dest_key"), "dest_key"
    )
    repartitioned_df.foreachPartition(partial(_copy_partition, to_arrow_uri(root)))


def put_objects(objects: DataFrame, root: str) -> None:
    """Write each ``body`` to its ``dest_key`` without a shuffle. Keys must be unique."""
    ship_library(objects.sparkSession)
    objects.select("dest_key", "body").foreachPartition(
        partial(_put_partition, to_arrow_uri(root))
    )


def get_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``root`` and its base path with a trailing slash."""
    file_system, path = fs.FileSystem.from_uri(to_arrow_uri(root))
    return file_system, path.rstrip("/") + "/"


def to_arrow_uri(root: str) -> str:
    """Convert a Hadoop path, which is never percent-encoded, to a path or URI Arrow accepts."""
    scheme = urlparse(root).scheme
    if scheme == "file":
        return "/" + root.removeprefix("file:").lstrip("/")
    if not scheme:
        return os.path.abspath(root)
    return "s3" + root.removeprefix(scheme) if scheme == "s3a" else root


def object_path(file_system: fs.FileSystem, base_path: str, key: str) -> str:
    """Return the storage path for an object key."""
    needs_encoding = file_system.type_name in ("local", "hdfs")
    return base_path + (
        "/".join(map(_encode_long_name, key.split("/"))) if needs_encoding else key
    )


def _encode_long_name(name: str) -> str:
    if name in _RESERVED_NAMES:
        return f"{_CONTINUED}/{_ENDED}{name}"
    if len(name.encode()) <= MAX_NAME_BYTES:
        return name
    offsets = range(0, len(name), _CHARACTERS_PER_PART)
    *leading_parts, last_part = (
        name[offset : offset + _CHARACTERS_PER_PART] for offset in offsets
    )
    return (
        "".join(f"{_CONTINUED}{part}/" for part in leading_parts) + _ENDED + last_part
    )


def _decode_long_names(key: str) -> str:
    def decode_name(match: re.Match) -> str:
        return (
            "".join(part.removeprefix(_CONTINUED) for part in match[1].split("/"))
            + match[2]
        )

    return _ENCODED_NAME_PATTERN.sub(decode_name, key)


def repartition_for_io(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to a fixed count so AQE doesn't coalesce small rows that represent slow I/O."""
    ship_library(df.sparkSession)
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def _list_folders(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder. Folder keys end with a slash."""
    file_system, base_path = get_file_system(root)

    def list_entries(folder: str) -> Iterator[dict]:
        selector = fs.FileSelector(
            (base_path + folder).rstrip("/"), allow_not_found=True
        )
        for info in file_system.get_file_info(selector):
            path = info.path.removeprefix(base_path)
            if info.is_file:
                micros = info.mtime_ns // 1000
                yield {
                    "object_key": _decode_long_names(path),
                    "size_bytes": info.size,
                    "micros": micros,
                }
            elif info.type == fs.FileType.Directory:
                yield {"object_key": path + "/"}

    folders = (key for batch in batches for key in batch["object_key"].to_pylist())
    entries = (entry for folder in folders for entry in list_entries(folder))
    while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_ARROW_SCHEMA)


def _read(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    file_system, base_path = get_file_system(root)
    for batch in batches:
        ranges = batch.select(["object_key", "start", "end"]).to_pylist()
        bodies, buffered_bytes = [], 0
        for ranges_read, byte_range in enumerate(ranges, 1):
            path = object_path(file_system, base_path, byte_range["object_key"])
            with file_system.open_input_file(path) as source:
                bodies.append(
                    source.read_at(
                        byte_range["end"] - byte_range["start"], byte_range["start"]
                    )
                )
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or ranges_read == len(ranges):
                batch_slice = batch.slice(ranges_read - len(bodies), len(bodies))
                yield batch_slice.append_column("body", pa.array(bodies, pa.binary()))
                bodies, buffered_bytes = [], 0


def _copy_partition(root: str, routes: Iterable[Row]) -> None:
    file_system, base_path = get_file_system(root)

    def copy_object(route: Row, path: str) -> None:
        file_system.copy_file(
            object_path(file_system, base_path, route.object_key), path
        )

    _write_files_atomically(file_system, base_path, routes, copy_object)


def _put_partition(root: str, objects: Iterable[Row]) -> None:
    file_system, base_path = get_file_system(root)

    def write_object(row: Row, path: str) -> None:
        with file_system.open_output_stream(path, compression=None) as file:
            file.write(row.body)

    _write_files_atomically(file_system, base_path, objects, write_object)


def _write_files_atomically(
    file_system: fs.FileSystem,
    base_path: str,
    files: Iterable[Row],
    write: Callable[[Row, str], None],
) -> None:
    """Write each file to its ``dest_key`` atomically, like ``whole_or_not_at_all``.

    Each task uses its own staging folder to avoid lock contention on a shared one.
    """
    staging_dir = base_path + STAGING_PREFIX + uuid.uuid4().hex
    ensure_dir = lru_cache(_FOLDER_CACHE_SIZE)(file_system.create_dir)
    try:
        for index, file in enumerate(files):
            temp_path, dest_path = f"{staging_dir}/{index}", object_path(
                file_system, base_path, file.dest_key
            )
            ensure_dir(staging_dir)
            ensure_dir(dest_path.rpartition("/")[0])
            write(file, temp_path)
            file_system.move(temp_path, dest_path)
    finally:
        with suppress(OSError):
            file_system.delete_dir(staging_dir)


@contextmanager
def whole_or_not_at_all(
    file_system: fs.FileSystem, base_path: str, key: str
) -> Iterator[str]:
    temp_path = base_path + STAGING_PREFIX + uuid.uuid4().hex
    dest_path = object_path(file_system, base_path, key)
    for path in (temp_path, dest_path):
        file_system.create_dir(path.rpartition("/")[0])
    yield temp_path
    file_system.move(temp_path, dest_path)
