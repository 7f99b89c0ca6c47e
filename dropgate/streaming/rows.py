"""Streaming jobs that process raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, pmod, window, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.functions.text import record_digest
from dropgate.operators.bloom import apply_bloom_filter
from dropgate.operators.cleanse import cleanse_batch
from dropgate.sources.commits import CommitLog, PartitionedLog
from dropgate.sources.outputs import pass_schema, reject_schema
from dropgate.streaming.running import StreamJob, kept_on_disk

_LINEAGE_SCHEMA = "row_id bigint, batch_date date, file_name string"
_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, n_rows bigint, n_reject bigint, "
    "reject_rate double, alert boolean"
)


class StreamCleanse(StreamJob):
    """Append each row exactly once, either cleaned to the pass table or raw to the reject table.

    Both tables get one commit per batch and are compacted as commits accumulate. If the job stops
    between the two commits, the replayed batch skips the first and writes only the second.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed = LISTINGS_FEED
    ) -> None:
        super().__init__(spark, root)
        self.feed = feed
        self.passed = CommitLog(
            spark, f"{root}/pass", f"{_LINEAGE_SCHEMA}, {pass_schema(feed)}"
        )
        self.rejected = CommitLog(
            spark, f"{root}/reject", f"{_LINEAGE_SCHEMA}, {reject_schema(feed)}"
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(raw_df).foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        passed, rejected = cleanse_batch(batch_df, self.feed)
        self.passed.append(passed, batch_id)
        self.rejected.append(rejected, batch_id)


class NewRecords(StreamJob):
    """Deduplicate records per sender across batches, emitting only the first occurrence.

    The output also serves as the deduplication state. Records are stored with their digests in
    ``n_buckets`` partitions hashed by sender, so a batch reads only its own senders' buckets.
    A Bloom filter prunes stored digests that are absent from the batch before the shuffle. The
    number of buckets must not change for a given root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed = LISTINGS_FEED,
        n_buckets: int = 16,
    ) -> None:
        super().__init__(spark, root)
        self.n_buckets = n_buckets
        self._columns = ["file_name", *feed.columns]
        columns_ddl = ", ".join(f"`{name}` string" for name in self._columns)
        schema = f"{columns_ddl}, digest binary, sender_bucket int"
        self._records = PartitionedLog(spark, f"{root}/records", schema)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(raw_df.select(*self._columns)).foreachBatch(
            self._process
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = pmod(xxhash64("file_name"), lit(self.n_buckets)).cast("int")
        bucketed = batch_df.withColumn("sender_bucket", bucket)
        digest = record_digest(self._columns).alias("digest")
        deduped = bucketed.distinct().select("*", digest)
        if batch_id == 0:
            # There is no prior state, so the records are used only once and need no caching.
            self._records.put(deduped, batch_id)
            return
        with kept_on_disk(deduped):
            seen = self._records.read(self._records.keys_of(deduped), before=batch_id)
            candidate_digests = apply_bloom_filter(
                seen.select("digest"), deduped, "digest"
            )
            self._records.put(
                deduped.join(candidate_digests, "digest", "left_anti"), batch_id
            )

    def records(self) -> DataFrame:
        return self._records.read().select(*self._columns)


class RejectRate(StreamJob):
    """Count rows and rejects per 24-hour sliding window, alerting above ``alert_rate``.

    Windows use arrival time and slide by six hours, so the state grows by four rows a day and can
    be retained indefinitely. Each batch commits a new version of all windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed = LISTINGS_FEED,
        alert_rate: float = 0.1,
    ) -> None:
        super().__init__(spark, root)
        self.feed = feed
        self.alert_rate = alert_rate
        self._windows = CommitLog(spark, f"{root}/windows", _WINDOW_SCHEMA)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        flagged = raw_df.select("landed_at", (~self.feed.is_valid()).alias("is_reject"))
        counts = flagged.groupBy(window("landed_at", "24 hours", "6 hours")).agg(
            count("*").alias("n_rows"), count_if("is_reject").alias("n_reject")
        )
        rate = col("n_reject") / col("n_rows")
        windows = counts.select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "n_rows",
            "n_reject",
            rate.alias("reject_rate"),
            (rate > self.alert_rate).alias("alert"),
        )
        return (
            self._checkpointed(windows).outputMode("complete").foreachBatch(self._store)
        )

    def _store(self, windows: DataFrame, batch_id: int) -> None:
        # The state store only advances when a batch is evaluated, so force evaluation on replay.
        if self._windows.has(batch_id):
            windows.write.format("noop").mode("append").save()
        self._windows.commit(windows, batch_id)

    def windows(self) -> DataFrame:
        return self._windows.latest()
