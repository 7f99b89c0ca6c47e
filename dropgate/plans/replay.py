"""Replay the logged runs of all sites in a single job.

A successful run overwrites both outputs for its site and date, so only the latest one affects the
result. The log is reduced to those runs first, so rows are read and written only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import keys
from dropgate.functions.dates import FOLDER_DATE
from dropgate.operators import cleanse
from dropgate.sources.folders import replace_parquet_table
from dropgate.sources.parallel import run_concurrently
from dropgate.sources.scratch import materialize, staged

_FOLDER_KEY_COLUMNS = ["bucket", "date_folder"]
_FILE_KEY_COLUMNS = ["batch_date", "file_name"]


def replay_job_runs(
    runs: DataFrame, objects: DataFrame, raw: DataFrame, root: str, feed: Feed
) -> DataFrame:
    """Rebuild the ``pass`` and ``reject`` tables under ``root`` by replaying the full run log.

    A run reads the CSV files directly under its site's pass folder as of its start time. It fails
    without side effects if there are none or it targets another zone. Duplicate log entries count
    once. Files are joined to ``raw`` on file name and batch date, adding the site as ``bucket``.

    Returns, for each logged site and folder, the run counts and the file and row counts of the
    latest successful run.
    """
    stored_files = _get_stored_files(objects)
    latest_runs = materialize(_get_latest_runs(runs, stored_files), "last-runs")
    input_files = stored_files.join(latest_runs, _FOLDER_KEY_COLUMNS).filter(
        col("modified_at") <= col("last.started_at")
    )
    batch_date = FOLDER_DATE.parse(col("date_folder")).alias("batch_date")
    files = materialize(
        input_files.select(*_FOLDER_KEY_COLUMNS, batch_date, "file_name"), "files"
    )

    with staged(
        cleanse.pack_cleanse_results(raw, feed).join(files, _FILE_KEY_COLUMNS),
        "site-rows",
    ) as results:
        valid, invalid = cleanse.split_rows(results)
        passed = valid.select("bucket", *_FILE_KEY_COLUMNS, "row_id", "cleaned.*")
        rejected = invalid.select(
            "bucket", *_FILE_KEY_COLUMNS, "row_id", "as_sent.*", "reject_reason"
        )
        row_counts = results.groupBy(*_FOLDER_KEY_COLUMNS).agg(
            count_if(isnull("reject_reason")).alias("n_pass"),
            count("reject_reason").alias("n_reject"),
        )
        *_, row_counts = run_concurrently(
            raw.sparkSession,
            [
                lambda: replace_parquet_table(passed, f"{root}/pass"),
                lambda: replace_parquet_table(rejected, f"{root}/reject"),
                lambda: materialize(row_counts, "row-counts"),
            ],
        )

    return (
        latest_runs.select(
            *_FOLDER_KEY_COLUMNS,
            "n_runs",
            "n_failed",
            col("last.run_id").alias("last_run_id"),
        )
        .join(
            files.groupBy(*_FOLDER_KEY_COLUMNS).agg(count("*").alias("n_files")),
            _FOLDER_KEY_COLUMNS,
            "left",
        )
        .join(row_counts, _FOLDER_KEY_COLUMNS, "left")
        .fillna(0, ["n_files", "n_pass", "n_reject"])
    )


def _get_stored_files(objects: DataFrame) -> DataFrame:
    key = col("object_key")
    files = objects.filter(key.startswith(keys.PASS_PREFIX) & keys.is_csv(key))
    relative_path = substr(key, lit(len(keys.PASS_PREFIX) + 1))
    return files.filter(relative_path.contains("/")).select(
        "bucket",
        regexp_replace(relative_path, r"/[^/]*\z", "").alias("date_folder"),
        keys.base_name(key).alias("file_name"),
        "modified_at",
    )


def _get_latest_runs(runs: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the run counts and latest successful run for each site and folder.

    A run has input if its folder's earliest file existed when it started. Checking only that
    timestamp avoids a many-to-many join between runs and files.
    """
    earliest_file_times = stored_files.groupBy(*_FOLDER_KEY_COLUMNS).agg(
        F.min("modified_at").alias("earliest")
    )
    distinct_runs = runs.select(
        "run_id", *_FOLDER_KEY_COLUMNS, "validated_prefix", "started_at"
    ).distinct()
    has_file = col("earliest") <= col("started_at")
    succeeded = has_file & (col("validated_prefix") == keys.PASS_PREFIX)
    return (
        distinct_runs.join(earliest_file_times, _FOLDER_KEY_COLUMNS, "left")
        .groupBy(*_FOLDER_KEY_COLUMNS)
        .agg(
            count("*").alias("n_runs"),
            (count("*") - count_if(succeeded)).alias("n_failed"),
            F.max(when(succeeded, struct("started_at", "run_id"))).alias("last"),
        )
    )
