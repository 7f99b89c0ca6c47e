"""Reports that reconcile manifests, stored files and loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    substr,
    substring_index,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import keys
from dropgate.operators.gate import LEDGER_COLUMNS, validate_files, to_status
from dropgate.operators.manifests import (
    diff_manifest,
    summarize_manifest,
    parse_manifest,
)
from dropgate.operators.skew import join_salted, join_tiled
from dropgate.operators.zone_copies import find_stale_copies, with_stale_since
from dropgate.reports.deliveries import count_rows_by_file
from dropgate.sources.scratch import materialize


def _get_stored_csv_files(objects_df: DataFrame) -> DataFrame:
    key = col("object_key")
    return objects_df.filter(keys.is_csv(key)).withColumn(
        "file_name", keys.base_name(key)
    )


def _get_pass_zone_csv_files(objects_df: DataFrame) -> DataFrame:
    """Return the CSV files at any depth under a pass zone folder, with their ``date_folder``."""
    pass_zone_df = _get_stored_csv_files(
        objects_df.filter(col("object_key").startswith(keys.PASS_PREFIX))
    )
    relative_key = substr("object_key", lit(len(keys.PASS_PREFIX) + 1))
    return pass_zone_df.filter(relative_key.contains("/")).withColumns(
        {
            "date_folder": substring_index(relative_key, "/", 1),
            "is_nested": keys.key_depth(relative_key) > 1,
        }
    )


def manifest_reconciliation(runs_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Reconcile each run's manifest with the CSV files in its folder when it started.

    Differences are advisory; a run fails only if it had no input files. Each object is exploded
    into its prefixes at every depth that a run reads, turning the prefix match into an equi-join.
    """
    folder = concat("validated_prefix", "date_folder", lit("/"))
    run_starts_df = runs_df.select(
        "run_id", "bucket", folder.alias("folder"), "started_at"
    ).distinct()
    depths = runs_df.agg(collect_set(keys.key_depth(folder))).first()[0]
    key, depth = col("object_key"), col("depth")
    files_df = (
        _get_stored_csv_files(objects_df)
        .withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter(depth <= keys.key_depth(key))
        .groupBy(
            "bucket", keys.prefix_at_depth(key, depth).alias("folder"), "file_name"
        )
        .agg(F.min("modified_at").alias("modified_at"))
    )
    run_files_df = join_tiled(run_starts_df, files_df, ["bucket", "folder"])
    actual_df = run_files_df.filter(col("modified_at") <= col("started_at"))
    manifest_df = parse_manifest(runs_df.select("run_id", "files"))
    expected_df = manifest_df.unionByName(
        runs_df.select("run_id"), allowMissingColumns=True
    )
    summary_df = summarize_manifest(expected_df, actual_df, ["run_id"])
    status = to_status(col("actual_count") > 0).alias("status")
    return summary_df.select(
        "run_id", status, "expected_count", "actual_count", "missing", "extra"
    )


def manifest_differences(runs_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Find files that appear only in manifests or only in storage, across all runs of a folder.

    Only the pass zone is checked, at any depth. Unlike ``manifest_reconciliation``, this ignores
    timestamps, so a file that merely arrived late for one run is not reported.
    """
    manifest_df = parse_manifest(
        runs_df.filter(col("validated_prefix") == keys.PASS_PREFIX)
    )
    return diff_manifest(
        manifest_df, _get_pass_zone_csv_files(objects_df), ["bucket", "date_folder"]
    )


def stale_folders(runs_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Find pass zone folders that need a run because they contain unprocessed CSV files.

    A run reads its entire folder, so every file stored before it started counts as processed.
    """
    folder_keys = ["bucket", "date_folder"]
    pass_zone_runs_df = runs_df.filter(col("validated_prefix") == keys.PASS_PREFIX)
    last_runs_df = pass_zone_runs_df.groupBy(*folder_keys).agg(
        F.max("started_at").alias("last_run_at")
    )
    stored_df = _get_pass_zone_csv_files(objects_df).select(
        *folder_keys, "object_key", "modified_at", "size_bytes"
    )
    files_df = join_salted(stored_df, last_runs_df, folder_keys, "object_key", "left")
    unprocessed_df = files_df.filter(
        isnull("last_run_at") | (col("modified_at") > col("last_run_at"))
    )
    return unprocessed_df.groupBy(*folder_keys, "last_run_at").agg(
        count("*").alias("n_unseen"),
        F.sum("size_bytes").alias("unseen_bytes"),
        F.min("modified_at").alias("waiting_since"),
    )


def load_completeness(objects_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Report whether each accepted file is in storage, in the raw table, or both.

    Only CSV files directly under a pass zone folder count as stored, aggregated across buckets.
    ``status`` is ``ok``, ``not_loaded`` or ``not_stored``.
    """
    join_keys = ["date_folder", "file_name"]
    stored_df = (
        _get_pass_zone_csv_files(objects_df)
        .filter(~col("is_nested"))
        .groupBy(*join_keys)
    )
    stored_df = stored_df.agg(
        count("*").alias("n_objects"), F.sum("size_bytes").alias("size_bytes")
    )
    loaded_df = count_rows_by_file(raw_df).select(
        keys.date_folder(col("batch_date")).alias("date_folder"), "file_name", "n_rows"
    )
    status = when(col("n_rows") == 0, "not_loaded").when(
        col("n_objects") == 0, "not_stored"
    )
    return (
        stored_df.join(loaded_df, join_keys, "full")
        .fillna(0)
        .withColumn("status", status.otherwise("ok"))
    )


def stale_zone_copies(changes_df: DataFrame, feed: Feed) -> DataFrame:
    """Find copies left in the wrong zone by an upload history, and when each became stale.

    Each upload in ``changes_df`` is validated and overwrites its destination, in ``modified_at``
    and ``version_id`` order. Deletions affect neither zones nor validation results.
    """
    order_by = ["modified_at", "version_id"]
    validated_df = validate_files(changes_df.filter(isnotnull("body")), feed)
    uploads_df = materialize(
        validated_df.select(*LEDGER_COLUMNS, "version_id", "size_bytes"), "uploads"
    )
    return with_stale_since(
        find_stale_copies(uploads_df, order_by), uploads_df, order_by
    ).select(
        "dest_key",
        lower("status").alias("zone"),
        *("batch_date", "object_key", "version_id", "size_bytes"),
        col("latest.version_id").alias("latest_version_id"),
        col("latest.reason").alias("latest_reason"),
        "stale_since",
    )
