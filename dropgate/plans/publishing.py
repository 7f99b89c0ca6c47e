"""Publish cleaned rows to the SQL catalog and withdraw them by source file lineage."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from dropgate.functions.dates import FOLDER_DATE
from dropgate.operators.duplicates import FILE_KEY_COLUMNS
from dropgate.operators.manifests import parse_manifest
from dropgate.operators.skew import join_salted
from dropgate.plans.cleansing import CleanseJob
from dropgate.sources.catalog import register_table
from dropgate.sources.folders import read_parquet_folders
from dropgate.sources.hadoop import glob_paths
from dropgate.sources.outputs import TableOutputs
from dropgate.sources.scratch import materialize
from dropgate.sources.versions import DayTable, DayVersions

_CAPACITY_BY_DAY_AND_TYPE_SQL = """
    SELECT batch_date,
           type,
           count(*) AS n_listings,
           count(DISTINCT data_lineage_id) AS n_sources,
           sum(coalesce(bedroom_limit, 0)) AS total_bedrooms,
           sum(coalesce(guest_limit, 0)) AS total_guests
    FROM IDENTIFIER(:table)
    GROUP BY batch_date, type
"""


@dataclass(frozen=True)
class PublishedTables(TableOutputs):
    """``TableOutputs`` with a versioned pass table registered in the catalog as ``name``.

    A drop-in replacement for ``TableOutputs``. Queries never see a partial write.
    """

    name: str

    def write_pass(self, df: DataFrame, emptied: Sequence[date] = ()) -> None:
        versions = DayVersions(df.sparkSession, self.root)
        version = versions.new_version()
        path = f"{version}/{self._table.path}"
        self.pass_columns(df).write.partitionBy("batch_date").parquet(path)
        partitions = glob_paths(df.sparkSession, path, "batch_date=*")
        written_days = [
            date.fromisoformat(folder.partition("=")[2]) for folder in partitions
        ]
        versions.switch(version, [*written_days, *emptied])
        register_table(self.name, versions, self._table)

    def append_pass(self, df: DataFrame) -> None:
        days = [row.batch_date for row in df.select("batch_date").distinct().collect()]
        published = (
            DayVersions(df.sparkSession, self.root).snapshot().read(self._table, days)
        )
        self.write_pass(published.unionByName(self.pass_columns(df)))

    def read_pass(self, spark: SparkSession) -> DataFrame:
        return DayVersions(spark, self.root).snapshot().read(self._table)

    @property
    def _table(self) -> DayTable:
        return DayTable("pass", self.pass_schema.rpartition(",")[0])


def publish_table(raw: DataFrame, tables: TableOutputs, name: str) -> PublishedTables:
    """Atomically overwrite each date partition found in ``raw`` in the typed pass table ``name``."""
    published = PublishedTables(tables.root, tables.feed, name)
    CleanseJob(raw, published).write_pass()
    return published


def query_capacity_by_day_and_type(spark: SparkSession, name: str) -> DataFrame:
    """Aggregate listings, senders, bedrooms and guests by day and type from table ``name``."""
    return spark.sql(_CAPACITY_BY_DAY_AND_TYPE_SQL, args={"table": name})


def read_withdrawn(spark: SparkSession, tables: TableOutputs) -> DataFrame:
    return read_parquet_folders(spark, _get_withdrawn_path(tables), tables.pass_schema)


def withdraw_unlisted_files(tables: TableOutputs, runs: DataFrame) -> DataFrame:
    """Move rows whose file is in no run manifest from the pass table to ``<root>/withdrawn``.

    Rows are appended to the side output, unless already present, before they are deleted from the
    table, so an interrupted run neither loses nor duplicates rows. Only affected partitions are
    rewritten.

    Returns per-day row counts (before, withdrawn and after) and the number of affected files.
    """
    spark = runs.sparkSession
    published = tables.read_pass(spark)
    files = materialize(_flag_files_to_withdraw(published, runs), "published-files")
    is_recalled = col("is_recalled")
    daily_counts = files.groupBy("batch_date").agg(
        F.sum("n_rows").alias("n_before"),
        F.sum(when(is_recalled, col("n_rows")).otherwise(0)).alias("n_withdrawn"),
        count_if(is_recalled).alias("n_files_withdrawn"),
    )
    affected_days = daily_counts.filter(col("n_withdrawn") > 0).collect()
    if affected_days:
        partition_filter = col("batch_date").isin(
            [day.batch_date for day in affected_days]
        )
        flagged = join_salted(
            published.filter(partition_filter),
            files,
            FILE_KEY_COLUMNS,
            "row_id",
            sizes=files,
        )
        already_withdrawn = read_withdrawn(spark, tables).filter(partition_filter)
        to_withdraw = tables.pass_columns(
            flagged.filter(is_recalled).join(already_withdrawn, "row_id", "left_anti")
        )
        writer = to_withdraw.hint("rebalance", "batch_date").write.mode("append")
        writer.partitionBy("batch_date").parquet(_get_withdrawn_path(tables))
        emptied = [
            day.batch_date for day in affected_days if day.n_withdrawn == day.n_before
        ]
        tables.write_pass(
            flagged.filter(~is_recalled).hint("rebalance", "batch_date"), emptied
        )
    remaining_counts = (
        tables.read_pass(spark).groupBy("batch_date").agg(count("*").alias("n_after"))
    )
    report = daily_counts.join(remaining_counts, "batch_date", "left").fillna(
        0, ["n_after"]
    )
    return report.select(
        "batch_date", "n_before", "n_withdrawn", "n_after", "n_files_withdrawn"
    )


def _get_withdrawn_path(tables: TableOutputs) -> str:
    return f"{tables.root}/withdrawn"


def _flag_files_to_withdraw(published: DataFrame, runs: DataFrame) -> DataFrame:
    run_date = FOLDER_DATE.parse(col("date_folder")).alias("batch_date")
    manifest_files = parse_manifest(runs.select(run_date, "files")).distinct()
    files = published.groupBy(*FILE_KEY_COLUMNS).agg(count("*").alias("n_rows"))
    flagged = files.join(
        manifest_files.withColumn("is_recalled", lit(False)),
        list(FILE_KEY_COLUMNS),
        "left",
    )
    return flagged.fillna(True, ["is_recalled"])
