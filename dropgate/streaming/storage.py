"""Streaming jobs that process stored objects and job runs."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from dropgate.functions import keys
from dropgate.functions.dates import utc_date
from dropgate.operators.cleanse import has_rows
from dropgate.operators.manifests import parse_manifest
from dropgate.operators.skew import join_salted
from dropgate.sources.commits import CommitLog, PartitionedLog
from dropgate.streaming.running import StreamJob

_BURST_SCHEMA = "bucket string, first_at timestamp, last_at timestamp, n_files bigint, total_bytes bigint"
_OBJECT_SCHEMA = "bucket string, object_key string, modified_at timestamp, size_bytes bigint, day date"
_PENDING_SCHEMA = (
    "run_id bigint, file_name string, started_at timestamp, bucket string, object_key string, "
    "day date"
)
_OUTCOME_SCHEMA = (
    "run_id bigint, file_name string, status string, modified_at timestamp, size_bytes bigint, "
    "day date"
)
_DAY = timedelta(days=1)
_MANIFEST_KEY_COLUMNS = ["run_id", "file_name"]
_OBJECT_KEY_COLUMNS = ["bucket", "object_key"]


class UploadBursts(StreamJob):
    """Sessionize each site's accepted files into bursts that end after ``gap`` of inactivity.

    A session window would send all of a site's objects to one task. Instead, objects are
    pre-aggregated in tumbling windows of length ``gap``, which cannot span two bursts. A batch
    stores only its own windows. They are merged on read, so a late object can still join two bursts.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, root)
        self.quiet = gap
        self._spans = CommitLog(spark, f"{root}/spans", _BURST_SCHEMA)

    def writer(self, objects: DataFrame) -> DataStreamWriter:
        key = col("object_key")
        accepted = objects.filter(key.startswith(keys.PASS_PREFIX) & keys.is_csv(key))
        return self._checkpointed(accepted).foreachBatch(self._process)

    def _process(self, objects: DataFrame, batch_id: int) -> None:
        window = F.window(
            "modified_at", f"{self.quiet // timedelta(microseconds=1)} microseconds"
        )
        spans = objects.groupBy("bucket", window).agg(
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        self._spans.append(spans.drop("window"), batch_id, merge=self._merge)

    def _merge(self, spans: DataFrame) -> DataFrame:
        """Merge spans within the inactivity gap of each other, first per day and then across days."""
        daily_spans = self._merge_within(spans, "bucket", utc_date(col("first_at")))
        return self._merge_within(daily_spans, "bucket")

    def _merge_within(self, spans: DataFrame, *group_keys: str | Column) -> DataFrame:
        grouped = spans.withColumn("group", struct(*group_keys))
        window = Window.partitionBy("group").orderBy("first_at", "last_at")
        prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = grouped.withColumn(
            "starts_burst", col("first_at") > prev_end + self.quiet
        )
        numbered = flagged.withColumn("burst", count_if("starts_burst").over(window))
        bursts = numbered.groupBy("group", "bucket", "burst").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        return bursts.drop("group", "burst")

    def bursts(self) -> DataFrame:
        return self._merge(self._spans.everything())


class ManifestMatch(StreamJob):
    """Assign each manifest entry one final outcome: ``present``, ``late`` or ``missing``.

    An object matches if it was stored between ``lookback`` before the run's start and
    ``grace_period`` after it. Matches are written as soon as both sides have arrived. Either side
    may be arbitrarily late, so the caller must call ``close`` to mark unmatched entries as missing.
    Objects and outcomes are partitioned by day, and a batch reads only the days pending runs need.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback: timedelta = timedelta(hours=24),
        grace_period: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, root)
        self.earliest = lookback
        self.latest = grace_period
        self._pending = CommitLog(spark, f"{root}/pending", _PENDING_SCHEMA)
        self._objects = PartitionedLog(spark, f"{root}/objects", _OBJECT_SCHEMA)
        self._outcomes = PartitionedLog(spark, f"{root}/outcomes", _OUTCOME_SCHEMA)

    def writer(self, runs: DataFrame, objects: DataFrame) -> DataStreamWriter:
        key = concat("validated_prefix", "date_folder", lit("/"), "file_name")
        manifest_entries = parse_manifest(runs).select(
            *_MANIFEST_KEY_COLUMNS, "started_at", "bucket", key.alias("object_key")
        )
        combined = manifest_entries.unionByName(objects, allowMissingColumns=True)
        return self._checkpointed(combined).foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        objects = batch_df.filter(isnull("run_id")).select(
            *_OBJECT_KEY_COLUMNS, "modified_at", "size_bytes"
        )
        self._objects.put(
            objects.withColumn("day", utc_date(col("modified_at"))), batch_id
        )
        pending = self._pending.latest(before=batch_id)
        manifest_entries = batch_df.filter(isnotnull("run_id")).withColumn(
            "day", utc_date(col("started_at"))
        )
        candidates = pending.unionByName(
            manifest_entries.select(pending.columns)
        ).distinct()
        days = self._outcomes.keys_of(candidates)
        resolved = self._outcomes.read(days, before=batch_id)
        pending = self._pending.commit(
            candidates.join(resolved, _MANIFEST_KEY_COLUMNS, "left_anti"), batch_id
        )
        self._outcomes.put(self._match(pending, days), batch_id)

    def _match(self, pending: DataFrame, days: list[date]) -> DataFrame:
        """Join pending entries to stored objects, reading only partitions in the match window."""
        started_at = col("started_at")
        modified_at = col("modified_at")
        day_offsets = range(-self.earliest // _DAY, -(-self.latest // _DAY) + 1)
        objects = self._objects.read(
            {day + offset * _DAY for day in days for offset in day_offsets}
        )
        objects = objects.drop("day")
        joined = join_salted(pending, objects, _OBJECT_KEY_COLUMNS, spread_by="run_id")
        in_window = modified_at.between(
            started_at - self.earliest, started_at + self.latest
        )
        status = when(modified_at <= started_at, "present").otherwise("late")
        return joined.filter(in_window).select(
            *_MANIFEST_KEY_COLUMNS,
            status.alias("status"),
            "modified_at",
            "size_bytes",
            "day",
        )

    def close(self, complete_until: datetime | None = None) -> None:
        """Mark unmatched entries as ``missing``. Call this only while the stream is stopped.

        Args:
            complete_until: The time up to which all stored objects have arrived. Entries that could
                match a later object stay pending. By default, both streams are assumed complete.
        """
        pending = self._pending.latest()
        resolved = self._outcomes.read(self._outcomes.keys_of(pending))
        unmatched = pending.join(resolved, _MANIFEST_KEY_COLUMNS, "left_anti")
        if complete_until:
            unmatched = unmatched.filter(
                col("started_at") + self.latest <= complete_until
            )
        if has_rows(unmatched):
            self._outcomes.add(
                unmatched.select(
                    *_MANIFEST_KEY_COLUMNS, lit("missing").alias("status"), "day"
                )
            )

    def outcomes(self) -> DataFrame:
        return self._outcomes.read().drop("day")
