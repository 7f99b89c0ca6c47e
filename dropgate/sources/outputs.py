"""Output sinks for a feed's passed and rejected rows: daily CSV partitions or typed tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from dropgate.feeds import Feed
from dropgate.functions.dates import FOLDER_DATE
from dropgate.functions.keys import date_folder, folder_name
from dropgate.sources import folders
from dropgate.sources.hadoop import exists

REASON_HEADER = "Reject_Reason"


def pass_schema(feed: Feed) -> str:
    return ", ".join(f"`{output.name}` {output.data_type}" for output in feed.outputs)


def reject_schema(feed: Feed) -> str:
    return ", ".join(f"`{name}` string" for name in [*feed.columns, "reject_reason"])


def pass_headers(feed: Feed) -> dict[str, str]:
    return {output.name: output.header for output in feed.outputs}


def reject_headers(feed: Feed) -> dict[str, str]:
    return {**dict(zip(feed.columns, feed.headers)), "reject_reason": REASON_HEADER}


@dataclass(frozen=True)
class CsvOutputs:
    """CSV with headers in ``<root>/pass`` and ``<root>/reject``, partitioned by ``date_folder=ddMMyyyy``.

    The write methods overwrite the partitions present in ``df`` and truncate those in ``empty_days``.
    """

    root: str
    feed: Feed

    def write_pass(self, df: DataFrame, empty_days: Sequence[date] = ()) -> None:
        self._write(df, "pass", pass_headers(self.feed), empty_days)

    def write_rejects(self, df: DataFrame, empty_days: Sequence[date] = ()) -> None:
        self._write(df, "reject", reject_headers(self.feed), empty_days)

    def write_headers(self, spark: SparkSession, days: Sequence[date]) -> None:
        """Write header-only pass and reject partitions for ``days``."""
        for dataset, headers in self._sides.items():
            self._write_headers(spark, dataset, headers, days)

    def clear(self, spark: SparkSession, days: Sequence[date]) -> None:
        """Truncate the existing partitions for ``days`` without creating missing ones."""
        for dataset, headers in self._sides.items():
            prefix = f"{self.root}/{dataset}/date_folder="
            existing_days = [
                day for day in days if exists(spark, prefix + folder_name(day))
            ]
            self._write_headers(spark, dataset, headers, existing_days)

    def read_pass(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "pass", pass_schema(self.feed))

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "reject", reject_schema(self.feed))

    def _write(
        self,
        df: DataFrame,
        dataset: str,
        headers: Mapping[str, str],
        empty_days: Sequence[date],
    ) -> None:
        partition_col = date_folder(col("batch_date")).alias("date_folder")
        renamed_df = df.select(
            partition_col, *[df[name].alias(header) for name, header in headers.items()]
        )
        folders.replace_csv_folders(
            renamed_df, f"{self.root}/{dataset}", ["date_folder"]
        )
        self._write_headers(df.sparkSession, dataset, headers, empty_days)

    def _write_headers(
        self,
        spark: SparkSession,
        dataset: str,
        headers: Mapping[str, str],
        days: Sequence[date],
    ) -> None:
        if days:
            partition_col = explode(lit(list(map(folder_name, days)))).alias(
                "date_folder"
            )
            partitions_df = spark.range(1, numPartitions=1).select(partition_col)
            folders.truncate_csv_folders(
                partitions_df, f"{self.root}/{dataset}", list(headers.values())
            )

    @property
    def _sides(self) -> dict[str, dict[str, str]]:
        return {"pass": pass_headers(self.feed), "reject": reject_headers(self.feed)}

    def _read(self, spark: SparkSession, dataset: str, schema: str) -> DataFrame:
        df = folders.read_csv_folders(
            spark, f"{self.root}/{dataset}", f"{schema}, date_folder string"
        )
        batch_date = FOLDER_DATE.parse(col("date_folder")).alias("batch_date")
        return df.select(batch_date, "*").drop("date_folder")


@dataclass(frozen=True)
class TableOutputs:
    """Parquet tables in ``<root>/pass`` and ``<root>/reject``, partitioned by ``batch_date``.

    Unlike the CSV outputs, these keep each row's ``row_id`` and ``file_name``, so that rows can
    be traced, retracted and moved between the two tables later.
    """

    root: str
    feed: Feed

    @property
    def pass_path(self) -> str:
        return f"{self.root}/pass"

    @property
    def reject_path(self) -> str:
        return f"{self.root}/reject"

    @property
    def pass_schema(self) -> str:
        return f"row_id bigint, file_name string, {pass_schema(self.feed)}, batch_date date"

    @property
    def reject_schema(self) -> str:
        return f"row_id bigint, file_name string, {reject_schema(self.feed)}, batch_date date"

    def pass_columns(self, df: DataFrame) -> DataFrame:
        return df.select("row_id", "file_name", *pass_headers(self.feed), "batch_date")

    def reject_columns(self, df: DataFrame) -> DataFrame:
        return df.select(
            "row_id", "file_name", *reject_headers(self.feed), "batch_date"
        )

    def write_pass(self, df: DataFrame, empty_days: Sequence[date] = ()) -> None:
        folders.replace_parquet_folders(
            self.pass_columns(df), self.pass_path, emptied=empty_days
        )

    def append_pass(self, df: DataFrame) -> None:
        writer = self.pass_columns(df).write.mode("append")
        writer.partitionBy("batch_date").parquet(self.pass_path)

    def write_rejects(self, df: DataFrame, empty_days: Sequence[date] = ()) -> None:
        rejects_df = self.reject_columns(df)
        folders.replace_parquet_folders(
            rejects_df, self.reject_path, emptied=empty_days
        )

    def read_pass(self, spark: SparkSession) -> DataFrame:
        return folders.read_parquet_folders(spark, self.pass_path, self.pass_schema)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return folders.read_parquet_folders(spark, self.reject_path, self.reject_schema)
