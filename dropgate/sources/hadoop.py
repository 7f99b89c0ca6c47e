"""Hadoop FileSystem helpers for operations that the DataFrame API doesn't provide."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def verbatim(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_completed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List direct subfolders of ``parent`` that match ``pattern`` and have a ``_SUCCESS`` file."""
    file_system, marker_glob = resolve_path(
        spark, f"{verbatim(parent)}/{pattern}/_SUCCESS"
    )
    markers = file_system.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist. All ``paths`` must be on the same file system."""
    if not paths:
        return []
    file_system = resolve_path(spark, paths[0])[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if file_system.exists(path_class(path))]


def glob_paths(
    spark: SparkSession, parent: str, pattern: str, last_only: bool = False
) -> list[str]:
    """Return the sorted relative paths under ``parent`` that match ``pattern``."""
    file_system, path = resolve_path(spark, f"{verbatim(parent)}/{pattern}")
    matches = file_system.globStatus(path) or []
    depth = pattern.count("/") + 1
    indices = range(len(matches))[-1:] if last_only else range(len(matches))
    return [
        "/".join(matches[i].getPath().toString().split("/")[-depth:]) for i in indices
    ]


def read_small_file(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, target_path = resolve_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(content)
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"Another writer has made {path}")
