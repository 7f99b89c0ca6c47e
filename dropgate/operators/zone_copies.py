"""Derive each zone's contents from the upload history and detect stale copies.

A file is copied to the zone matching its validation status. If a later upload gets the opposite
status, the earlier copy remains, and a job that trusts the pass zone would keep publishing it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from dropgate.operators.skew import join_salted


def find_stale_copies(uploads: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the current copy at each ``dest_key`` if its file's latest upload has another status.

    Args:
        uploads: A materialized table of ledger rows. Each upload overwrites its destination.
        order_by: The columns that order the uploads; ties are broken by object key.

    Adds ``latest``: the ``order_by`` columns, ``status`` and ``reason`` of the latest upload.
    """
    other_cols = [
        name for name in uploads.columns if name not in (*order_by, "object_key")
    ]
    current_copy = F.max(struct(*order_by, "object_key", *other_cols)).alias("held")
    copies = uploads.groupBy("dest_key").agg(current_copy).select("held.*")
    latest_upload = F.max(struct(*order_by, "status", "reason")).alias("latest")
    latest_by_file = uploads.groupBy("object_key").agg(latest_upload)
    return copies.join(latest_by_file, "object_key").filter(
        col("status") != col("latest.status")
    )


def with_stale_since(
    stale_copies: DataFrame, uploads: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``stale_since`` to ``find_stale_copies`` rows: the ``modified_at`` of the file's next upload."""
    sort_key = struct(*order_by)
    copies = stale_copies.select(
        "object_key", struct("*").alias("copy"), sort_key.alias("place")
    )
    later_uploads = join_salted(uploads, copies, ["object_key"], order_by[-1]).filter(
        sort_key > col("place")
    )
    stale_since = min_by("modified_at", sort_key).alias("stale_since")
    return (
        later_uploads.groupBy("copy").agg(stale_since).select("copy.*", "stale_since")
    )
