"""Reprocess rows rejected for formatting and files rejected for their encoding or header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dropgate.feeds import Feed
from dropgate.feeds.feed import column_name
from dropgate.functions import csv_text, encodings
from dropgate.functions.numbers import repair_count
from dropgate.operators import cleanse, gate, records
from dropgate.operators.inventory import list_batch_files
from dropgate.sources.commits import CommitLog
from dropgate.sources.folders import replace_parquet_table
from dropgate.sources.outputs import TableOutputs
from dropgate.sources.scratch import materialize, staged
from dropgate.sources.tables import SCHEMAS


def replay_rejects(
    spark: SparkSession, tables: TableOutputs, count_columns: Sequence[str]
) -> DataFrame:
    """Repair the formatting of ``count_columns`` in quarantined rows and revalidate them.

    Recovered rows are cleaned and appended to the pass table, skipping existing ``row_id`` values,
    before they are removed from quarantine, so an interrupted replay is safe to retry. Rows that
    are still invalid keep their raw values and get an updated reject reason.

    Returns each row's original and final reject reason and, if recovered, its cleaned counts.
    """
    feed = tables.feed
    quarantine = tables.read_rejects(spark).withColumnRenamed(
        "reject_reason", "first_reason"
    )
    repaired = quarantine.withColumns(
        {
            "as_sent": struct(*count_columns),
            **{name: repair_count(col(name)) for name in count_columns},
        }
    )
    replayed = materialize(
        cleanse.tag_rejects(repaired, feed.rules), "replayed-rejects"
    )
    recovered, still_rejected = cleanse.split_rows(replayed)

    daily_summary = replayed.groupBy("batch_date").agg(
        bool_or(~col("first_reason").eqNullSafe(col("reject_reason"))).alias(
            "is_changed"
        ),
        count("reject_reason").alias("n_left"),
    )
    changed_days = daily_summary.filter("is_changed").collect()
    if changed_days:
        partition_filter = col("batch_date").isin(
            [day.batch_date for day in changed_days]
        )
        published = tables.read_pass(spark).filter(partition_filter)
        new_rows = recovered.join(published, "row_id", "left_anti").hint(
            "rebalance", "batch_date"
        )
        tables.append_pass(cleanse.project_pass(new_rows, feed))
        raw_values = {name: col("as_sent")[name] for name in count_columns}
        remaining_rejects = still_rejected.filter(partition_filter).withColumns(
            raw_values
        )
        emptied = [day.batch_date for day in changed_days if day.n_left == 0]
        tables.write_rejects(remaining_rejects.hint("rebalance", "batch_date"), emptied)

    cleaned_counts = cleanse.clean_columns_if_valid(feed, *count_columns)
    final_reason = col("reject_reason").alias("final_reason")
    return replayed.select("row_id", "first_reason", final_reason, *cleaned_counts)


def get_recoded_file_store(spark: SparkSession, path: str) -> CommitLog:
    """Return the commit log of recovered files (landing zone schema, one version per run)."""
    return CommitLog(spark, path, SCHEMAS["drop_files"])


def recode_refused_files(objects: DataFrame, path: str, feed: Feed) -> DataFrame:
    """Transcode non-UTF-8 CSV files to UTF-8, revalidate them and store those that pass.

    Source files are not modified. Returns each file's guessed ``encoding`` and new validation
    result, plus the data record count and UTF-8 byte size of recovered files.
    """
    body, text = col("body"), col("text")
    non_utf8_files = list_batch_files(objects).filter(
        col("is_csv") & ~is_valid_utf8(body.cast("string"))
    )
    with_encoding = non_utf8_files.withColumn(
        "encoding", encodings.guess_encoding(body)
    )
    decoded = with_encoding.withColumn(
        "text", encodings.decode_as(body, col("encoding"))
    )
    validated = gate.with_header(decoded, feed).withColumn(
        "reason", gate.get_content_failure_reason(feed)
    )
    is_valid = isnull("reason")
    results = materialize(
        validated.select(
            "object_key",
            "modified_at",
            "encoding",
            gate.to_status(is_valid).alias("status"),
            "reason",
            when(is_valid, csv_text.count_data_records(text)).alias("n_records"),
            when(is_valid, octet_length(text).cast("bigint")).alias("utf8_bytes"),
            when(is_valid, text.cast("binary")).alias("body"),
        ),
        "recoded-files",
    )
    recovered = results.filter(gate.is_accepted()).select(
        "object_key", "modified_at", "body"
    )
    get_recoded_file_store(objects.sparkSession, path).commit(recovered)
    return results.drop("modified_at", "body")


def remap_refused_files(
    objects: DataFrame, predictions: DataFrame, root: str, feed: Feed
) -> DataFrame:
    """Parse files with invalid headers using a predicted column mapping and cleanse their rows.

    A file is accepted if its mapping covers every mandatory column. If several positions map to
    one column, the first is used. The ``pass`` and ``reject`` tables under ``root`` are overwritten
    with the rows of accepted files, each with its ``object_key``. Source files are not modified.

    Args:
        predictions: ``object_key``, ``position`` and ``predicted_column``, as returned by
            ``infer_columns``.

    Returns the ``mapping``, ``status`` and record counts of each file with an invalid header.
    """
    sorted_predictions = sort_array(
        collect_list(struct("position", "predicted_column"))
    )
    mappings = predictions.groupBy("object_key").agg(
        sorted_predictions["predicted_column"].alias("mapping")
    )
    bad_header_files = gate.validate_files(objects, feed).filter(
        col("reason") == gate.BAD_HEADER
    )
    mapped = (
        bad_header_files.select("object_key", "batch_date", "file_name", "text")
        .join(materialize(mappings, "mappings"), "object_key", "left")
        .withColumn("mapping", coalesce("mapping", array()))
    )
    mandatory_columns = lit([column_name(header) for header in feed.mandatory])
    status = gate.to_status(size(array_except(mandatory_columns, "mapping")) == 0)
    header = transform("mapping", lambda name: replace(name, lit("_"), lit(" ")))
    validated = mapped.withColumns(
        {
            "status": status,
            "header": header,
            "n_records": csv_text.count_data_records(col("text")),
        }
    )

    with staged(validated, "remapped-files") as files:
        raw = records.scan_csv_files(files.filter(gate.is_accepted()), feed)
        with staged(
            cleanse.pack_cleanse_results(raw, feed), "remapped-rows"
        ) as results:
            for table_name, df in zip(
                ("pass", "reject"), cleanse.unpack_cleanse_results(results)
            ):
                replace_parquet_table(df, f"{root}/{table_name}")
            row_counts = results.groupBy("object_key").agg(
                count_if(isnull("reject_reason")).alias("n_pass"),
                count("reject_reason").alias("n_reject"),
            )
            file_metadata = files.select(
                "object_key", "batch_date", "mapping", "status", "n_records"
            )
            report = file_metadata.join(row_counts, "object_key", "left").fillna(
                0, ["n_pass", "n_reject"]
            )
            return materialize(report, "report")
