"""Streaming jobs that process incoming files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import DataStreamWriter

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.operators import gate
from dropgate.operators.inventory import list_batch_files
from dropgate.plans import gating
from dropgate.plans.intake import get_intake_outputs, rebuild_days
from dropgate.sources.commits import CommitLog, PartitionedLog
from dropgate.sources.landing import read_listed, stream_files, stream_skipped_files
from dropgate.sources.scratch import materialize
from dropgate.streaming.running import StreamJob, drain

_SKIPPED_FILES_CHECKPOINT = "checkpoint-overlooked"
_GATED_SCHEMA = (
    f"batch_no bigint, header array<string>, text string, {gate.LEDGER_SCHEMA}"
)
_STATUS_SCHEMA = (
    "batch_date date, status string, n_files bigint, n_accepted bigint, "
    "first_accepted_at timestamp, last_arrival_at timestamp"
)


class IncrementalIntake(StreamJob):
    """Validate each incoming file once and rebuild only the days with newly accepted files.

    File content is stored with the verdicts, partitioned by day, and a day is always rebuilt from
    its full partition. The outputs therefore match the daily run regardless of batch timing or
    retries, and a batch never reads unrelated days. With ``copy_files``, files are also copied to
    the pass and fail zones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed = LISTINGS_FEED,
        copy_files: bool = False,
    ) -> None:
        super().__init__(spark, root)
        self.feed = feed
        self.copy_files = copy_files
        self.outputs = get_intake_outputs(root, feed)
        self._gated = PartitionedLog(spark, f"{root}/gated", _GATED_SCHEMA)

    def writer(self, objects: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream of objects with a ``body``, such as ``stream_files``."""
        return self._checkpointed(objects).foreachBatch(self._process)

    def overlooked_writer(self, file_listing: DataFrame) -> DataStreamWriter:
        """Build a writer for ``stream_skipped_files``. Must not run concurrently with ``writer``."""
        return self._checkpointed(file_listing, _SKIPPED_FILES_CHECKPOINT).foreachBatch(
            self._process_listed
        )

    # The two streams share one log, so one uses even batch numbers and the other uses odd ones.
    def _process(self, objects: DataFrame, batch_id: int) -> None:
        self._take_in(objects, 2 * batch_id, are_whole=True)

    def _process_listed(self, file_listing: DataFrame, batch_id: int) -> None:
        files = list_batch_files(file_listing)
        batch_no = 2 * batch_id + 1
        if days := self._gated.keys_of(files):
            # The main stream may already have ingested a file before it was overwritten.
            ingested = self._gated.read(days).filter(col("batch_no") != batch_no)
            new_files = materialize(
                files.join(ingested, "object_key", "left_anti"), "arrivals"
            )
            self._take_in(
                read_listed(new_files, self.root).rows, batch_no, are_whole=False
            )

    def _take_in(self, objects: DataFrame, batch_no: int, are_whole: bool) -> None:
        verdicts = gate.build_ledger_rows_with_content(objects, self.feed)
        self._gated.put(
            verdicts.withColumn("batch_no", lit(batch_no).cast("bigint")), batch_no
        )
        stored = self._gated.read(self._gated.keys_at(batch_no))
        is_new = col("batch_no") == batch_no
        if self.copy_files:
            self._fill_zones(
                stored, stored.filter(is_new), objects if are_whole else None
            )

        daily_flags = stored.groupBy("batch_date").agg(
            bool_or(is_new & gate.is_accepted()).alias("has_news"),
            bool_or(col("batch_no") % 2 == 1).alias("may_be_cut"),
        )
        if days := daily_flags.filter("has_news").collect():
            chunks = stored.filter(
                col("batch_date").isin([day.batch_date for day in days])
            )
            accepted = chunks.filter(gate.is_accepted())
            if any(day.may_be_cut for day in days):
                accepted = gate.get_accepted_chunks(
                    chunks, gate.merge_chunk_verdicts(chunks)
                )
            rebuild_days(accepted, len(days), self.root, self.feed, count_rows=False)

    def _fill_zones(
        self, all_chunks: DataFrame, new_chunks: DataFrame, objects: DataFrame | None
    ) -> None:
        """Write new files to their zones. On a destination conflict, the highest key wins."""
        routed_keys = gating.resolve_zone_routes(
            gate.merge_chunk_verdicts(all_chunks)
        ).select("object_key")
        routes = materialize(
            gate.merge_chunk_verdicts(new_chunks).join(routed_keys, "object_key"),
            "routes",
        )
        if objects is None:
            gating.copy_to_zones(routes, self.root)
        else:
            gating.store_in_zones(objects, routes, self.root)

    def ledger(self, days: Sequence[date] | None = None) -> DataFrame:
        return gate.merge_chunk_verdicts(self._gated.read(days)).select(
            *gate.LEDGER_COLUMNS
        )

    def status(self, days: Sequence[date] | None = None) -> DataFrame:
        return gate.count_verdicts(self.ledger(days))


def incremental_ingest(
    spark: SparkSession,
    root: str,
    feed: Feed = LISTINGS_FEED,
    copy_files: bool = False,
    days: Sequence[date] = (),
) -> IncrementalIntake:
    """Ingest the files that have landed under ``<root>/input`` since the last call.

    Most files are read by Spark's file stream. The few it can't read are ingested afterwards.

    Args:
        days: Scan only these days' directories, to avoid listing the full history. Files in other
            directories are deferred until a call includes them.
    """
    job = IncrementalIntake(spark, root, feed, copy_files)
    drain(job.writer(stream_files(spark, root, *days)))
    drain(job.overlooked_writer(stream_skipped_files(spark, root, *days)))
    return job


class BatchStatus(StreamJob):
    """Record each incoming file's verdict and maintain one current status row per day."""

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed = LISTINGS_FEED
    ) -> None:
        super().__init__(spark, root)
        self.feed = feed
        self._ledger = CommitLog(spark, f"{root}/ledger", gate.LEDGER_SCHEMA)
        self._status = CommitLog(spark, f"{root}/status", _STATUS_SCHEMA)

    def writer(self, objects: DataFrame) -> DataStreamWriter:
        return self._checkpointed(
            gate.build_ledger_rows(objects, self.feed)
        ).foreachBatch(self._process)

    def _process(self, verdicts: DataFrame, batch_id: int) -> None:
        batch_counts = gate.count_verdicts(self._ledger.append(verdicts, batch_id))
        by_day = (
            self._status.latest(before=batch_id)
            .unionByName(batch_counts)
            .groupBy("batch_date")
        )
        current_status = by_day.agg(
            gate.to_status(F.sum("n_accepted") > 0).alias("status"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_accepted").alias("n_accepted"),
            F.min("first_accepted_at").alias("first_accepted_at"),
            F.max("last_arrival_at").alias("last_arrival_at"),
        )
        self._status.commit(current_status, batch_id)

    def ledger(self) -> DataFrame:
        return self._ledger.everything()

    def status(self) -> DataFrame:
        return self._status.latest()
