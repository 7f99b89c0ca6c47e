"""The main job: validate and clean raw rows into daily pass and reject outputs."""

from datetime import date, timedelta
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    size,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from dropgate.operators import cleanse, layout
from dropgate.sources.outputs import CsvOutputs, TableOutputs
from dropgate.sources.parallel import run_concurrently


class RowCounts(NamedTuple):
    n_pass: int
    n_reject: int


class Spread(NamedTuple):
    """Data distribution statistics needed to plan the pass and reject writes.

    The dates must be exact. The counts only affect file layout and may be approximate.
    """

    pass_days: set[date]
    reject_days: set[date]
    n_pass: int
    n_reject: int
    n_tasks: int
    n_files: int

    @property
    def days(self) -> set[date]:
        return self.pass_days | self.reject_days

    @staticmethod
    def observing(validated_df: DataFrame, observation: Observation) -> DataFrame:
        """Attach metrics without changing the rows. Read them with ``observed`` after a write."""
        # Use epoch days: an observed date goes through Java's legacy calendar, which skips some days.
        epoch_day = unix_date("batch_date")
        is_valid = isnull("reject_reason")
        metrics = [
            collect_set(when(is_valid, epoch_day)).alias("pass_days"),
            collect_set(when(~is_valid, epoch_day)).alias("reject_days"),
            count(when(is_valid, 1)).alias("n_pass"),
            count("reject_reason").alias("n_reject"),
            coalesce(F.max("task") + 1, lit(1)).alias("n_tasks"),
            size(collect_set(struct(epoch_day, "task"))).alias("n_files"),
        ]
        with_partition_id = validated_df.withColumn("task", spark_partition_id())
        return with_partition_id.observe(observation, *metrics).drop("task")

    @classmethod
    def observed(cls, observation: Observation) -> "Spread":
        metrics = observation.get
        for field in ("pass_days", "reject_days"):
            metrics[field] = {
                date(1970, 1, 1) + timedelta(days=epoch_day)
                for epoch_day in metrics[field]
            }
        return cls(**metrics)


class CleanseJob:
    """Overwrite the pass and reject outputs for every batch date in ``raw``.

    The two writes are independent and overwrite whole date partitions, so a rerun recovers from a
    failure at any point, including between them. Rows that arrive roughly in date order, as they
    do from ingestion, are written without a shuffle.

    Args:
        raw: Rows with ``batch_date`` and the feed's columns, which each write scans; or materialized
            ``cleanse.pack_cleanse_results`` output, so rows are validated and cleaned only once.
        outputs: The write destination, which also specifies the feed.
        on_empty: Whether an output with no rows for a date is cleared or keeps its existing data.
        spread: Precomputed statistics for ``raw``, if available. Avoids a scan to count the rows.
    """

    def __init__(
        self,
        raw: DataFrame,
        outputs: CsvOutputs | TableOutputs,
        on_empty: Literal["clear", "skip"] = "clear",
        spread: Spread | None = None,
    ) -> None:
        if on_empty not in ("clear", "skip"):
            raise ValueError(f"on_empty must be 'clear' or 'skip', got {on_empty!r}")
        self._outputs = outputs
        self._clears = on_empty == "clear"
        self._known_spread = spread
        self._is_cleaned = {"cleaned", "as_sent"} <= set(raw.columns)
        if self._is_cleaned:
            self._tagged = raw
            self.sides = cleanse.unpack_cleanse_results(raw)
        else:
            self._tagged = cleanse.validate(raw, outputs.feed)
            self.sides = cleanse.cleanse_batch(raw, outputs.feed)

    def run(self) -> dict[date, RowCounts]:
        counts = {
            day.batch_date: RowCounts(day.n_pass, day.n_reject) for day in self._days
        }
        self.write()
        return counts

    def write(self) -> None:
        run_concurrently(
            self._tagged.sparkSession, [self.write_pass, self.write_rejects]
        )

    def write_pass(self) -> None:
        if self._is_cleaned:
            pass_df = self._arranged(self.sides.passed, self._spread.n_pass)
        else:
            # Repartitioning scans its input twice, so clean the rows afterwards.
            valid_df = self._arranged(
                cleanse.split_rows(self._tagged).passed, self._spread.n_pass
            )
            pass_df = cleanse.project_pass(valid_df, self._outputs.feed)
        self._outputs.write_pass(pass_df, self._days_besides(self._spread.pass_days))

    def write_rejects(self) -> None:
        reject_df = self._arranged(self.sides.rejected, self._spread.n_reject)
        self._outputs.write_rejects(
            reject_df, self._days_besides(self._spread.reject_days)
        )

    @cached_property
    def _days(self) -> list[Row]:
        """Collect pass, reject and task counts per date, reading only the columns the rules need."""
        with_partition_id = self._tagged.withColumn("task", spark_partition_id())
        partition_counts = with_partition_id.groupBy("batch_date", "task").agg(
            count_if(isnull("reject_reason")).alias("n_pass"),
            count("reject_reason").alias("n_reject"),
        )
        daily_stats = partition_counts.groupBy("batch_date").agg(
            F.sum("n_pass").alias("n_pass"),
            F.sum("n_reject").alias("n_reject"),
            count("*").alias("n_tasks"),
            F.max("task").alias("last_task"),
        )
        return daily_stats.collect()

    @cached_property
    def _spread(self) -> Spread:
        return self._known_spread or Spread(
            pass_days={day.batch_date for day in self._days if day.n_pass},
            reject_days={day.batch_date for day in self._days if day.n_reject},
            n_pass=sum(day.n_pass for day in self._days),
            n_reject=sum(day.n_reject for day in self._days),
            n_tasks=max((day.last_task + 1 for day in self._days), default=1),
            n_files=sum(day.n_tasks for day in self._days),
        )

    def _arranged(self, df: DataFrame, n_rows: int) -> DataFrame:
        stats = self._spread
        n_days = len(self._spread.days)
        if layout.can_skip_repartition(
            df, n_rows, n_days, stats.n_tasks, stats.n_files
        ):
            return df
        return layout.repartition_by_folder(df, ["batch_date"], n_rows, n_days)

    def _days_besides(self, non_empty_days: set[date]) -> list[date]:
        return list(self._spread.days - non_empty_days) if self._clears else []


def count_stored_rows(
    spark: SparkSession, outputs: CsvOutputs | TableOutputs
) -> DataFrame:
    """Count the rows currently in the outputs per batch date: ``n_pass`` and rejects by rule."""
    pass_df = outputs.read_pass(spark).select("batch_date")
    reject_df = outputs.read_rejects(spark).select("batch_date", "reject_reason")
    combined_df = pass_df.unionByName(reject_df, allowMissingColumns=True)
    return combined_df.groupBy("batch_date").agg(
        *cleanse.build_outcome_counts(outputs.feed, lit(1))
    )
