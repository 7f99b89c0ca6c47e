"""Incremental gate that drains drop folders: each run processes only newly arrived files.

A run copies files to the zones, writes its manifest, commits its routes, and only then releases the
source files. A retry starts over if the routes were not committed and otherwise runs only the
remaining steps, so a run can safely be interrupted at any point.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.functions import keys
from dropgate.operators.skew import join_salted
from dropgate.plans import gating
from dropgate.plans.routing import RouteLog
from dropgate.sources.commits import PartitionedLog
from dropgate.sources.landing import read_listed, read_objects
from dropgate.sources.objects import copy_objects, list_objects
from dropgate.sources.scratch import materialize

# A file overwritten under the same key counts as a new arrival.
_ARRIVAL_COLUMNS = ["object_key", "modified_at", "size_bytes"]


@dataclass(frozen=True)
class DropFolders:
    """The date folders under ``<root>/input``.

    Attributes:
        release: Callback that deletes the given source files, such as ``Spool.release``. The
            library never deletes files it did not write, so without a callback they stay in place.
            Later runs still skip them, and ``drained`` lists them for their owner to delete.
    """

    spark: SparkSession
    root: str
    feed: Feed = LISTINGS_FEED
    release: Callable[[DataFrame], None] | None = None

    def drain(self, days: Sequence[date], run_no: int) -> list[gating.DayVerdict]:
        """Move new files for ``days`` to their zones and return each day's verdict on those files.

        If files share a destination, the one with the greatest key is kept. Only the folders for
        ``days`` are listed.

        Args:
            run_no: Must be greater than any earlier run number for these days. Reuse a number to
                retry an interrupted run; for days it already committed, later arrivals are left
                for the next run.
        """
        last_runs = self._routes.last_runs(days)
        if run_no < max(last_runs.values(), default=run_no):
            raise ValueError(
                f"Run {run_no} is older than run {max(last_runs.values())}"
            )
        if pending_days := [day for day in days if last_runs.get(day) != run_no]:
            self._move_arrivals(pending_days, run_no)
        if self.release:
            self.release(self.drained(days))
        return gating.compute_day_verdicts(
            self._routes.read(days).filter(col("run_no") == run_no), days
        )

    def drained(self, days: Sequence[date]) -> DataFrame:
        """Return processed source files that are still present and unmodified."""
        return self._listing(days).join(
            self._routes.read(days), _ARRIVAL_COLUMNS, "left_semi"
        )

    def manifest(self, run_no: int, days: Sequence[date] | None = None) -> DataFrame:
        """Return the files accepted by one run, in the same format as ``gating.read_manifest``."""
        return self._manifests.read_commit(run_no, days)

    def account(self) -> DataFrame:
        """Return each file's outcome, with ``sha256`` and ``original_exists`` read from storage.

        ``outcome`` is ``moved``, ``overwritten`` by a later move, or ``left`` if never processed.
        """
        routes_df = self._routes.read()
        sort_key = struct("run_no", "object_key")
        latest_routes_df = routes_df.groupBy("dest_key").agg(
            F.max(sort_key).alias("holder")
        )
        is_latest = sort_key == col("holder")
        processed_df = join_salted(
            routes_df, latest_routes_df, ["dest_key"], "object_key"
        ).select(
            "object_key",
            "run_no",
            when(is_latest, "moved").otherwise("overwritten").alias("outcome"),
            when(is_latest, col("dest_key")).alias("stored_key"),
        )
        objects_df = read_objects(
            self.spark, self.root, keys.INPUT_PREFIX, keys.VALIDATED_PREFIX
        )
        sha256 = sha2("body", 256).alias("sha256")
        digests_df = materialize(objects_df.select("object_key", sha256), "digests")
        source_digests_df = digests_df.filter(
            col("object_key").startswith(keys.INPUT_PREFIX)
        )
        files_df = processed_df.join(
            source_digests_df.toDF("object_key", "original"), "object_key", "full"
        )
        # Files without a stored copy join on their own key to avoid skew from null join keys.
        keyed_df = files_df.withColumn("sought", coalesce("stored_key", "object_key"))
        stored_key = when(isnull("run_no"), col("object_key")).otherwise(
            col("stored_key")
        )
        return keyed_df.join(
            digests_df.toDF("sought", "sha256"), "sought", "left"
        ).select(
            "object_key",
            "run_no",
            coalesce("outcome", lit("left")).alias("outcome"),
            stored_key.alias("stored_key"),
            when(stored_key.isNotNull(), col("sha256")).alias("sha256"),
            isnotnull("original").alias("original_exists"),
        )

    def _move_arrivals(self, days: Sequence[date], run_no: int) -> None:
        new_files_df = self._listing(days).join(
            self._routes.read(days), _ARRIVAL_COLUMNS, "left_anti"
        )
        arrivals_df = materialize(new_files_df, "arrivals")
        verdicts_df = gating.build_file_ledger(
            read_listed(arrivals_df, self.root), self.feed
        )
        copy_objects(gating.resolve_zone_routes(verdicts_df), self.root)
        self._manifests.put(gating.build_manifest_rows(verdicts_df), run_no)
        sizes_df = arrivals_df.select("object_key", "size_bytes")
        self._routes.record(verdicts_df.join(sizes_df, "object_key"), run_no)

    def _listing(self, days: Sequence[date]) -> DataFrame:
        return list_objects(self.spark, self.root, *map(keys.input_folder, days))

    @property
    def _routes(self) -> RouteLog:
        return RouteLog(self.spark, self.root)

    @property
    def _manifests(self) -> PartitionedLog:
        return PartitionedLog(
            self.spark, f"{self.root}/run-manifests", gating.MANIFEST_SCHEMA
        )
