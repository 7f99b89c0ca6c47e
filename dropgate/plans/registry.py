"""A registry of the latest record for each address, maintained by incremental upserts."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from dropgate.feeds.listings import LISTINGS_FEED, with_address_key
from dropgate.sources.commits import CommitLog

_VALUE_COLUMNS = (
    "name",
    "type",
    "bedroom_limit",
    "guest_limit",
    "expiration_date",
    "data_lineage_id",
)
_RECENCY_COLUMNS = ("last_seen", "landed_at", "row_id")
_SCHEMA = (
    "address_key string, row_id bigint, name string, type string, bedroom_limit int, "
    "guest_limit int, expiration_date date, data_lineage_id string, first_seen date, "
    "last_seen date, landed_at timestamp"
)
_COLUMNS = [column.split()[0] for column in _SCHEMA.split(",")]


class Registry:
    """Tracks the latest record per address, ordered by batch date, arrival time and ``row_id``.

    Merging takes the maximum in that ordering, so it is idempotent and independent of how rows are
    split into increments or the order in which those arrive. Each merge therefore writes only the
    addresses in its increment; increments are merged on read and compacted as they accumulate.
    Commits are atomic, so an interrupted merge has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.increments = CommitLog(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        return (
            _get_latest_records(self.increments.everything())
            .select(*_COLUMNS)
            .drop("landed_at")
        )

    def merge(self, raw: DataFrame) -> None:
        """Upsert the valid rows in ``raw`` by address key."""
        increment = with_address_key(raw.filter(LISTINGS_FEED.is_valid())).select(
            "address_key",
            "row_id",
            *LISTINGS_FEED.cleaned(*_VALUE_COLUMNS),
            col("batch_date").alias("first_seen"),
            col("batch_date").alias("last_seen"),
            "landed_at",
        )
        self.increments.append(
            _get_latest_records(increment), merge=_get_latest_records
        )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("address_key").agg(
        F.max(struct(*_RECENCY_COLUMNS, *_VALUE_COLUMNS)).alias("current"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select("address_key", "first_seen", "current.*")


def split_by_arrival_time(raw: DataFrame, n_increments: int) -> Iterator[DataFrame]:
    """Split ``raw`` into increments covering equal ``landed_at`` intervals, earliest first."""
    landed_at = col("landed_at")
    min_micros, max_micros = raw.agg(
        unix_micros(F.min(landed_at)), unix_micros(F.max(landed_at))
    ).first()
    if min_micros is None:
        return
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * i // n_increments
        for i in range(n_increments + 1)
    ]
    for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds):
        yield raw.filter((landed_at >= start) & (landed_at < end))
