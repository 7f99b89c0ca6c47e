"""Versioned daily partitions with atomic replacement.

A run never modifies published data. It writes all tables for its days to a new directory under
``<root>/versions``, then commits a small metadata file (a switch) under ``<root>/switches`` that
maps every day to its current version. Readers use the latest switch, so they see either a day's old
rows or its new ones even if the run fails, and in-flight readers keep their files. Earlier switches
form the table history: each snapshot can be read, compared with another, and restored.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_extract

from dropgate.functions.dates import FOLDER_DATE
from dropgate.functions.keys import folder_name
from dropgate.sources import hadoop
from dropgate.sources.folders import CSV_READ_OPTIONS

# Tombstone version for a day restored to a point before it was published. It has no directory.
_WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by day and stored at ``path`` within each version.

    Attributes:
        schema: The schema of the data files.
        by: The partition column: the batch date, or the date folder in ``ddMMyyyy`` format.
    """

    path: str
    schema: str
    by: Literal["batch_date", "date_folder"] = "batch_date"
    file_format: Literal["parquet", "csv"] = "parquet"

    @property
    def options(self) -> Mapping[str, str]:
        return CSV_READ_OPTIONS if self.file_format == "csv" else {}

    def value(self, day: date) -> str:
        return day.isoformat() if self.by == "batch_date" else folder_name(day)

    def folder(self, version: str, day: date) -> str:
        return f"{version}/{self.path}/{self.by}={self.value(day)}"


class CurrentVersion(NamedTuple):
    """A day's version directory and the number of the switch that made it current."""

    version: str
    since: int


@dataclass(frozen=True)
class Snapshot:
    """The state of all days as of one switch. Reads from a snapshot are consistent across tables."""

    spark: SparkSession
    number: int
    days: Mapping[date, CurrentVersion]

    def read(self, table: DayTable, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table with a ``batch_date`` column, listing only the requested partitions."""
        selected_days = (
            self.days.keys() if days is None else self.days.keys() & set(days)
        )
        partition_dirs = [
            table.folder(self.days[day].version, day) for day in selected_days
        ]
        reader = self.spark.read.format(table.file_format).options(**table.options)
        paths = list(
            map(
                hadoop.verbatim,
                hadoop.filter_existing_paths(self.spark, partition_dirs),
            )
        )
        value = regexp_extract("_metadata.file_path", r"=([^/=]*)/[^/]*\Z", 1)
        day = (
            value.cast("date") if table.by == "batch_date" else FOLDER_DATE.parse(value)
        )
        return reader.schema(table.schema).load(paths).withColumn("batch_date", day)

    def days_unlike(self, other: "Snapshot") -> set[date]:
        """Return the days whose versions differ or that exist in only one of the snapshots."""
        left, right = (
            {(day, entry.version) for day, entry in s.days.items()}
            for s in (self, other)
        )
        return {day for day, _ in left ^ right}

    def changes_since(self, baseline: "Snapshot", table: DayTable) -> DataFrame:
        """Return each distinct row whose count changed, with ``n_before`` and ``n_after``.

        Rows have no primary key, so an update appears as a delete and an insert. Only changed
        partitions are read, and counts are partially aggregated before the shuffle.
        """
        changed_days = self.days_unlike(baseline)
        is_old = col("_is_old")
        old = baseline.read(table, changed_days)
        new = self.read(table, changed_days)
        combined = old.withColumn("_is_old", lit(True)).union(
            new.withColumn("_is_old", lit(False))
        )
        row_counts = combined.groupBy(*[f"`{name}`" for name in new.columns]).agg(
            count_if(is_old).alias("n_before"), count_if(~is_old).alias("n_after")
        )
        return row_counts.filter("n_before != n_after")


@dataclass(frozen=True)
class DayVersions:
    """An append-only version store under ``root``. Supports only one writer at a time."""

    spark: SparkSession
    root: str

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Load the snapshot as of the given switch, by default the latest. Snapshot 0 is empty."""
        if number is None:
            latest = hadoop.glob_paths(
                self.spark, f"{self.root}/switches", "*.json", last_only=True
            )
            number = int(latest[0].removesuffix(".json")) if latest else 0
        elif number and not hadoop.exists(self.spark, self._switch(number)):
            raise ValueError(f"There is no switch {number} under {self.root}")
        metadata = (
            hadoop.read_small_file(self.spark, self._switch(number)) if number else "{}"
        )
        days = {
            date.fromisoformat(day): CurrentVersion(self._folder(name), since)
            for day, (name, since) in json.loads(metadata).items()
        }
        return Snapshot(self.spark, number, days)

    def new_version(self) -> str:
        """Return a new version path to write to. It is invisible to readers until ``switch``."""
        return self._folder(uuid.uuid4().hex)

    def switch(self, version: str, days: Iterable[date]) -> Snapshot:
        """Atomically publish ``version`` for all ``days``. A day with no partition is empty."""
        return self._switch_after(self.snapshot(), dict.fromkeys(days, version))

    def restore(self, number: int, days: Iterable[date] | None = None) -> Snapshot:
        """Roll the days back to the given switch by committing a new one. No data is copied.

        A day that was not yet published becomes empty. If a required version has expired, the
        restore fails without making changes.
        """
        target = self.snapshot(number)
        current = self.snapshot()
        changed_days = current.days_unlike(target) & set(
            current.days if days is None else days
        )
        versions = {
            day: target.days[day].version for day in changed_days & target.days.keys()
        }
        tombstone = self._folder(_WITHDRAWN)
        required = set(versions.values()) - {tombstone}
        if expired := required - set(
            hadoop.filter_existing_paths(self.spark, list(required))
        ):
            raise FileNotFoundError(
                f"Switch {number} needs {min(expired)}, which is gone"
            )
        if not changed_days:
            return current
        return self._switch_after(
            current, dict.fromkeys(changed_days, tombstone) | versions
        )

    def superseded(self, keep_switches: int = 1) -> list[str]:
        """List the versions not referenced by the latest switches, for use by a retention policy.

        The result includes the uncommitted version of any running job.
        """
        if keep_switches < 1:
            raise ValueError(f"keep_switches must be at least 1, not {keep_switches}")
        retained = range(1, self.snapshot().number + 1)[-keep_switches:]
        in_use = {
            entry.version
            for number in retained
            for entry in self.snapshot(number).days.values()
        }
        names = hadoop.glob_paths(self.spark, f"{self.root}/versions", "*")
        return [path for path in map(self._folder, names) if path not in in_use]

    def _switch_after(
        self, previous: Snapshot, versions: Mapping[date, str]
    ) -> Snapshot:
        number = previous.number + 1
        current = {
            **previous.days,
            **{day: CurrentVersion(path, number) for day, path in versions.items()},
        }
        metadata = {
            day.isoformat(): [entry.version.rpartition("/")[2], entry.since]
            for day, entry in sorted(current.items())
        }
        hadoop.create_small_file(
            self.spark, self._switch(number), json.dumps(metadata).encode()
        )
        return Snapshot(self.spark, number, current)

    def _folder(self, name: str) -> str:
        return f"{self.root}/versions/{name}"

    def _switch(self, number: int) -> str:
        return f"{self.root}/switches/{number:010}.json"
