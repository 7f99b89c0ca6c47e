"""Export results to senders as two predictably named CSV files per file in the pass zone.

``validated-files/pass/01022026/north.csv`` produces ``north_pass.csv`` and ``north_fail.csv`` in
that date's output and reject folders, using the strict intake rules. Output keys are stable, so
senders can fetch them by name, and a rerun fully overwrites each file.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from dropgate.feeds import Feed
from dropgate.functions import csv_text, keys
from dropgate.operators.records import repartition_text_blocks
from dropgate.plans import designed
from dropgate.plans.folder_job import (
    OUTPUT_PREFIX,
    REJECT_PREFIX,
    list_zone,
    parse_zone_files,
)
from dropgate.sources.landing import read_listed, read_pieces
from dropgate.sources.scratch import staged

_PREFIXES = {"pass": OUTPUT_PREFIX, "reject": REJECT_PREFIX}


def export_sender_outputs(
    spark: SparkSession, root: str, feed: Feed, days: Sequence[date] = ()
) -> None:
    """Write the outputs for the pass zone under ``root``, for ``days`` or all days if empty.

    If the gate has since rejected a file, both of its outputs contain only the header.
    """
    listing_df = list_zone(spark, root, keys.PASS_PREFIX, days)
    current_files = read_listed(listing_df.filter("NOT is_superseded"), root)
    write_outputs(current_files.rows, listing_df, root, feed)


def write_outputs(
    objects_df: DataFrame, sources_df: DataFrame, root: str, feed: Feed
) -> None:
    """Write sender outputs for pass zone rows. ``sources_df`` must be unique by ``object_key``."""
    relative_path = substr("object_key", lit(len(keys.PASS_PREFIX) + 1))
    dest_keys = {
        output_type: designed.build_output_key(prefix, relative_path, output_type)
        for output_type, prefix in _PREFIXES.items()
    }
    records_df = designed.validate_text_records(
        parse_zone_files(objects_df, keys.PASS_PREFIX), feed
    )
    with staged(
        designed.with_cleaned(records_df, feed), "judged-records"
    ) as validated_df:
        designed.write_per_source(validated_df, sources_df, root, feed, dest_keys)


def read_output_totals(
    spark: SparkSession,
    root: str,
    feed: Feed,
    sum_column: str,
    days: Sequence[date] = (),
) -> DataFrame:
    """Compute control totals from storage, with ``n_records`` for each output file.

    Pass outputs also include ``total``, the sum of the integer column ``sum_column``.
    """
    folders = [f"{keys.folder_name(day)}/" for day in days] or [""]
    prefixes = [
        zone_prefix + folder for zone_prefix in _PREFIXES.values() for folder in folders
    ]
    pieces = read_pieces(spark, root, *prefixes)
    key = col("object_key")
    is_pass = key.startswith(OUTPUT_PREFIX)
    text = csv_text.skip_header(col("body").cast("string")).alias("text")
    blocks_df = repartition_text_blocks(
        pieces.rows.filter(keys.is_csv(key)).select(key, text)
    )
    records_df = blocks_df.withColumn(
        "record", explode_outer(csv_text.split_csv_records(col("block")))
    )

    column_index = [output.name for output in feed.outputs].index(sum_column)
    value = when(is_pass, get(csv_text.split_fields(col("record")), column_index))
    total = coalesce(F.sum(value.try_cast("bigint")), lit(0))
    relative_path = regexp_replace(
        substring_index(key, "/", -2), r"_(pass|fail)\.csv\z", ".csv"
    )
    source_key = concat(lit(keys.PASS_PREFIX), relative_path)
    totals_df = records_df.groupBy(key).agg(
        count("record").alias("n_records"), total.alias("total")
    )
    return totals_df.select(
        key.alias("output_key"),
        when(is_pass, "pass").otherwise("fail").alias("side"),
        keys.parse_zone_date(source_key, keys.PASS_PREFIX).alias("batch_date"),
        source_key.alias("source_key"),
        "n_records",
        when(is_pass, col("total")).alias("total"),
    )
