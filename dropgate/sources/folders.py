"""Read and write partitioned output that reruns overwrite partition by partition.

Partition writes use dynamic partition overwrite: one Spark job handles any number of days and
leaves other partitions untouched. Spark overwrites only partitions that receive rows, so callers
must also list those that have become empty, or stale rows would remain.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, struct, to_csv

from dropgate.sources.hadoop import exists, verbatim

_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    # Nulls are written as empty fields and empty strings as "". Spark distinguishes them on read
    # only if nullValue is some other string, so use a sentinel with Unicode noncharacters.
    "nullValue": f"{chr(0xFDD0)}null{chr(0xFDD1)}",
    # With the default setting, the reader drops NUL characters from values containing a quote.
    "charToEscapeQuoteEscaping": '"',
}


def _build_overwrite_writer(rows: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
    )


def replace_csv_folders(
    rows: DataFrame, path: str, by: Sequence[str], emptied: DataFrame | None = None
) -> None:
    """Write CSV with headers, partitioned on ``by``, preserving every value exactly.

    The partitions listed in ``emptied`` are overwritten with a header-only file.
    """
    _build_overwrite_writer(rows, by).options(header="true", **_CSV_DIALECT).csv(path)
    if emptied is not None:
        truncate_csv_folders(emptied.select(*by), path, rows.drop(*by).columns)


def truncate_csv_folders(emptied: DataFrame, path: str, headers: Sequence[str]) -> None:
    """Overwrite each partition listed in ``emptied`` with a header-only file."""
    header_df = emptied.select("*", *[lit(name).alias(name) for name in headers])
    _build_overwrite_writer(header_df, emptied.columns).options(
        header="false", **_CSV_DIALECT
    ).csv(path)


def replace_csv_folder(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV in the shared dialect, writing a header even for empty input."""
    rows.write.mode("overwrite").options(header="true", **_CSV_DIALECT).csv(path)


def format_csv_line(values: Iterable[Column | str]) -> Column:
    """Format ``values`` as one CSV record in the shared dialect, without a line terminator."""
    return to_csv(struct(*values), _CSV_DIALECT)


def read_csv_folders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``replace_csv_folders`` output. ``schema`` also sets the partition column types."""
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    return reader.csv(verbatim(path) if exists(spark, path) else [])


def replace_parquet_folders(
    rows: DataFrame, path: str, by: str = "batch_date", emptied: Iterable[date] = ()
) -> None:
    """Write Parquet partitioned on the date column ``by`` and truncate the ``emptied`` partitions.

    Spark can write an empty file only to an explicit path, so truncating takes one small job per
    existing partition.
    """
    _build_overwrite_writer(rows, [by]).parquet(path)
    for partition_path in (f"{path}/{by}={day.isoformat()}" for day in emptied):
        if exists(rows.sparkSession, partition_path):
            rows.drop(by).limit(0).write.mode("overwrite").parquet(partition_path)


def replace_parquet_table(
    rows: DataFrame, path: str, by: str = "batch_date", sorted_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire table, partitioned on ``by``, rebalancing to split skewed partitions."""
    writer = (
        rows.hint("rebalance", by)
        .sortWithinPartitions(by, *sorted_by)
        .write.mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)


def read_parquet_folders(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.parquet(verbatim(path)) if exists(spark, path) else reader.parquet()
