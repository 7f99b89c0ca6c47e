"""Ingestion for a landing zone where senders may overwrite, corrupt or delete their files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.operators import gate
from dropgate.plans import gating, published_intake
from dropgate.plans.gating import DayVerdict
from dropgate.plans.intake import get_intake_outputs, rebuild_days
from dropgate.sources.catalog import register_table
from dropgate.sources.commits import PartitionedLog
from dropgate.sources.parallel import run_concurrently
from dropgate.sources.scratch import staged
from dropgate.sources.versions import DayVersions
from dropgate.streaming.running import StreamJob

_CHANGE_SCHEMA = (
    "version_id bigint, is_deletion boolean, batch_no bigint, header array<string>, text string, "
    + gate.LEDGER_SCHEMA
)


class ResubmissionIntake(StreamJob):
    """Keep each day's outputs consistent with a daily run over its current file versions.

    A file's current version is the latest by ``modified_at`` and then ``version_id``, even with
    out-of-order or duplicate change events. A rejected or deleted version never falls back to an
    earlier one. Each upload is validated once, and a day is rebuilt only if one of its current
    versions has changed. Its rows, ledger, manifest and verdict are then published atomically.

    Attributes:
        versions: The version store. Use its ``snapshot`` to read the ``passed``, ``rejected``,
            ``ledger``, ``manifest`` and ``verdicts`` tables.
        table: The catalog name of the ``passed`` table.
    """

    ledger = published_intake.LEDGER
    manifest = published_intake.MANIFEST
    verdicts = published_intake.VERDICTS

    def __init__(
        self, spark: SparkSession, root: str, table: str, feed: Feed = LISTINGS_FEED
    ) -> None:
        super().__init__(spark, root)
        self.table = table
        self.feed = feed
        self.versions = DayVersions(spark, root)
        self.passed = published_intake.get_pass_table(feed)
        self.rejected = published_intake.get_reject_table(feed)
        self._changes = PartitionedLog(spark, f"{root}/changes", _CHANGE_SCHEMA)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build a writer for objects with a ``version_id``. A null ``body`` marks a deletion."""
        register_table(self.table, self.versions, self.passed)
        flagged = changes.withColumn("is_deletion", isnull("body"))
        ledger_rows = gate.build_ledger_rows_with_content(
            flagged, self.feed, "version_id", "is_deletion"
        )
        return self._checkpointed(ledger_rows).foreachBatch(self._process)

    def outcomes(self, sum_column: str) -> DataFrame:
        """Return each day's verdict, output row counts and the ``total`` of one cleaned column."""
        snapshot = self.versions.snapshot()
        pass_totals = (
            snapshot.read(self.passed)
            .groupBy("batch_date")
            .agg(count("*").alias("n_pass"), F.sum(sum_column).alias("total"))
        )
        reject_totals = (
            snapshot.read(self.rejected)
            .groupBy("batch_date")
            .agg(count("*").alias("n_reject"))
        )
        daily_stats = snapshot.read(self.verdicts).join(
            pass_totals, "batch_date", "left"
        )
        metric_columns = ["n_files", "n_accepted", "n_pass", "n_reject", "total"]
        summary = daily_stats.join(reject_totals, "batch_date", "left").fillna(
            0, metric_columns
        )
        return summary.select("batch_date", "status", "reason", *metric_columns)

    def _process(self, ledger_rows: DataFrame, batch_id: int) -> None:
        self._changes.put(
            ledger_rows.withColumn("batch_no", lit(batch_id).cast("bigint")), batch_id
        )
        changes = self._changes.read(self._changes.keys_at(batch_id))
        with staged(_current_versions(changes), "current-versions") as current:
            is_file = ~col("is_deletion")
            daily_stats = current.groupBy("batch_date").agg(
                count_if(is_file).alias("n_files"),
                count_if(is_file & gate.is_accepted()).alias("n_accepted"),
                F.max("batch_no").alias("changed_in"),
            )
            changed_days = (
                daily_stats.filter(col("changed_in") == batch_id)
                .drop("changed_in")
                .collect()
            )
            if changed_days:
                day_verdicts = [DayVerdict.of(*day) for day in changed_days]
                self._publish(day_verdicts, current.filter(is_file), changes)

    def _publish(
        self, day_verdicts: list[DayVerdict], files: DataFrame, changes: DataFrame
    ) -> None:
        dates = [day.batch_date for day in day_verdicts]
        version = self.versions.new_version()
        files, changes = (
            df.filter(col("batch_date").isin(dates)) for df in (files, changes)
        )
        failed_days = [day.batch_date for day in day_verdicts if not day.n_accepted]
        steps = [
            lambda: self._write_rows(
                files, changes, len(day_verdicts), failed_days, version
            ),
            lambda: gating.write_gate_results(files, day_verdicts, version),
        ]
        run_concurrently(self.spark, steps)
        self.versions.switch(version, dates)
        register_table(self.table, self.versions, self.passed)

    def _write_rows(
        self,
        files: DataFrame,
        changes: DataFrame,
        n_days: int,
        failed_days: list[date],
        version: str,
    ) -> None:
        if len(failed_days) < n_days:
            key_columns = ["object_key", "version_id"]
            accepted = changes.filter(gate.is_accepted()).join(
                files, key_columns, "left_semi"
            )
            rebuild_days(
                accepted.dropDuplicates(key_columns), n_days, version, self.feed
            )
        get_intake_outputs(version, self.feed).write_headers(self.spark, failed_days)


def _current_versions(changes: DataFrame) -> DataFrame:
    """Return each file's latest change, without content, and the first ``batch_no`` it was in."""
    sort_key = struct("modified_at", "version_id", -col("batch_no"))
    change = struct(*changes.drop("header", "text").columns)
    return (
        changes.groupBy("object_key")
        .agg(max_by(change, sort_key).alias("last"))
        .select("last.*")
    )
