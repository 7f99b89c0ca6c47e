"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dropgate.sources.hadoop import resolve_path, verbatim

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="dropgate-")


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _local_scratch_root()
    raise RuntimeError(
        f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared scratch folder."""
    return _unique_path(_scratch_prefix(spark, label))


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary folder path starting with ``prefix``, and delete it on exit."""
    folder = _unique_path(prefix)
    try:
        yield folder
    finally:
        file_system, path = resolve_path(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage like a checkpoint, but the table is compressed, supports column pruning,
    and gives the optimizer accurate size statistics, which makes automatic broadcast joins safe.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label), (), options)


@contextmanager
def staged(
    df: DataFrame, label: str, partition_by: Sequence[str] = (), **options: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. Use for tables too large to retain."""
    with own_folder(df.sparkSession, _scratch_prefix(df.sparkSession, label)) as folder:
        yield _write_and_read(df, folder, partition_by, options)


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], label: str, **options: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    return _run_in_workspace(spark, job, new_scratch_path(spark, label), options)


@contextmanager
def staged_result_of(
    spark: SparkSession, job: Callable[[], DataFrame], label: str, **options: str
) -> Iterator[DataFrame]:
    """Like ``materialize_job``, but delete the result on exit."""
    with own_folder(spark, _scratch_prefix(spark, label)) as folder:
        yield _run_in_workspace(spark, job, folder, options)


def _run_in_workspace(
    spark: SparkSession,
    job: Callable[[], DataFrame],
    folder: str,
    options: dict[str, str],
) -> DataFrame:
    with own_folder(spark, _scratch_prefix(spark, "workspace")) as workspace:
        token = _WORKSPACE.set(workspace)
        try:
            return _write_and_read(job(), folder, (), options)
        finally:
            _WORKSPACE.reset(token)


def _scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{_WORKSPACE.get() or _get_scratch_root(spark)}/{label}"


def _unique_path(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str], options: dict[str, str]
) -> DataFrame:
    df.write.options(**options).parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(verbatim(folder))
