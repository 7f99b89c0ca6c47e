"""Daily intake using write-audit-publish, for tables with concurrent readers.

A run writes the rows, ledger, manifest and verdicts for its days to a new version under
``<root>/published``, verifies the stored row counts, and atomically publishes the days that pass
the audit (see ``sources.versions``). Versions are immutable, so a day can be diffed against an
earlier version or rolled back. Comparing the published ledger with the drop folders identifies
stale days.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.operators import gate
from dropgate.operators.inventory import diff_inventory, select_batch
from dropgate.plans import gating
from dropgate.plans.intake import (
    DayOutcome,
    get_intake_outputs,
    run_intake,
    read_stored_outcomes,
)
from dropgate.sources import hadoop
from dropgate.sources.catalog import register_table
from dropgate.sources.landing import Pieces, list_landing_zone, read_listed
from dropgate.sources.outputs import pass_schema, reject_schema
from dropgate.sources.versions import DayTable, DayVersions, Snapshot

log = logging.getLogger(__name__)

LEDGER = DayTable("ledger", gate.LEDGER_SCHEMA)
MANIFEST = DayTable("manifest", gating.MANIFEST_SCHEMA)
VERDICTS = DayTable("verdicts", gating.DAY_VERDICT_SCHEMA)

ROW_COUNT_MISMATCH = "Stored rows differ from the rows read"
ROW_LOSS_EXCEEDED = "Too many published rows would go"


def get_pass_table(feed: Feed) -> DayTable:
    return DayTable("output/pass", pass_schema(feed), "date_folder", "csv")


def get_reject_table(feed: Feed) -> DayTable:
    return DayTable("output/reject", reject_schema(feed), "date_folder", "csv")


@dataclass(frozen=True)
class PublishOutcome(DayOutcome):
    """A day's outcome, its previous valid row count, and any audit failure reason (``held``)."""

    n_pass_before: int = 0
    held: str | None = None


class PublishedIntake:
    """Intake for one storage root, exposed as catalog tables ``table`` and ``<table>_rejects``.

    The two catalog tables are updated independently after a version switch. For a consistent read
    across tables, read them from the same ``versions.snapshot()``.

    Args:
        max_loss: A day is not published if its valid row count would drop by more than this
            fraction, e.g. when a large file is truncated or deleted. The default allows any drop.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: str,
        feed: Feed = LISTINGS_FEED,
        max_loss: float = 1,
    ) -> None:
        if not 0 <= max_loss <= 1:
            raise ValueError(f"max_loss must lie in [0, 1], not {max_loss}")
        self.spark = spark
        self.root = root
        self.table = table
        self.feed = feed
        self.max_loss = max_loss
        self.versions = DayVersions(spark, f"{root}/published")
        self.passed = get_pass_table(feed)
        self.rejected = get_reject_table(feed)

    def run(
        self, objects: DataFrame | Pieces, days: Sequence[date] = ()
    ) -> list[PublishOutcome]:
        """Ingest ``days`` (default: all with files). Days that fail the audit stay unchanged."""
        version = self.versions.new_version()
        outcomes = run_intake(objects, version, self.feed, days=days)
        failed_days = [
            outcome.batch_date for outcome in outcomes if not outcome.n_accepted
        ]
        get_intake_outputs(version, self.feed).write_headers(self.spark, failed_days)
        self._store_outcomes(version, outcomes)
        audit_results = self._audit(version, outcomes)
        for result in audit_results:
            log.log(logging.WARNING if result.held else logging.INFO, "%s", result)
        if publishable_days := [
            result.batch_date for result in audit_results if not result.held
        ]:
            self.versions.switch(version, publishable_days)
        self.register()
        return audit_results

    def outdated_files(
        self, listing: DataFrame, days: Sequence[date] = ()
    ) -> DataFrame:
        """Diff the published ledger against ``listing`` for ``days`` (default: all)."""
        ledger = self.versions.snapshot().read(LEDGER, days or None)
        return diff_inventory(ledger, select_batch(listing, *days) if days else listing)

    def catch_up(
        self, days: Sequence[date] = (), objects: DataFrame | None = None
    ) -> list[PublishOutcome]:
        """Reprocess days with added, modified or deleted files, without reading other days' files.

        Args:
            days: List only these days' folders.
            objects: The landing zone as a table, used instead of the files under ``<root>/input``.
        """
        listing = (
            list_landing_zone(self.spark, self.root, *days)
            if objects is None
            else objects
        )
        changed_days_df = (
            self.outdated_files(listing, days).select("batch_date").distinct()
        )
        stale_days = sorted(row.batch_date for row in changed_days_df.collect())
        if not stale_days:
            self.register()
            return []
        files = select_batch(listing, *stale_days)
        return self.run(
            read_listed(files, self.root) if objects is None else files, stale_days
        )

    def restore(self, snapshot_number: int, days: Sequence[date] = ()) -> Snapshot:
        """Roll back ``days`` (default: all) to the given snapshot.

        Fix their input folders before the next ``catch_up``, or it will undo the rollback.
        """
        snapshot = self.versions.restore(snapshot_number, days or None)
        self.register()
        return snapshot

    def register(self) -> None:
        """Sync the catalog tables, e.g. after an interrupted run or in a new catalog."""
        register_table(self.table, self.versions, self.passed)
        register_table(f"{self.table}_rejects", self.versions, self.rejected)

    def outcomes(
        self, snapshot: Snapshot, days: Sequence[date]
    ) -> dict[date, DayOutcome]:
        """Return outcomes for the ``days`` published in ``snapshot``, reading only metadata."""
        version_by_day = {
            day: snapshot.days[day].version for day in days if day in snapshot.days
        }
        return {
            outcome.batch_date: outcome
            for version in set(version_by_day.values())
            for outcome in self._read_outcomes(version)
            if version_by_day.get(outcome.batch_date) == version
        }

    def history(self) -> Iterator[tuple[int, date, DayOutcome | None]]:
        """Yield the days changed by each snapshot, in order, with their outcomes.

        The outcome is ``None`` if the day was withdrawn or its version has expired.
        """
        for number in range(1, self.versions.snapshot().number + 1):
            snapshot = self.versions.snapshot(number)
            days = sorted(
                day for day, entry in snapshot.days.items() if entry.since == number
            )
            outcomes = self.outcomes(snapshot, days)
            yield from ((number, day, outcomes.get(day)) for day in days)

    def _audit(
        self, version: str, outcomes: Sequence[DayOutcome]
    ) -> list[PublishOutcome]:
        stored_outcomes = read_stored_outcomes(self.spark, version, self.feed).collect()
        stored_counts = {
            row.batch_date: (row.n_pass, row.n_reject) for row in stored_outcomes
        }
        published = self.outcomes(
            self.versions.snapshot(), [outcome.batch_date for outcome in outcomes]
        )

        def audit_day(outcome: DayOutcome) -> PublishOutcome:
            n_before = (
                published[outcome.batch_date].n_pass
                if outcome.batch_date in published
                else 0
            )
            if stored_counts.get(outcome.batch_date) != (
                outcome.n_pass,
                outcome.n_reject,
            ):
                return PublishOutcome(*astuple(outcome), n_before, ROW_COUNT_MISMATCH)
            exceeds_max_loss = n_before - outcome.n_pass > self.max_loss * n_before
            return PublishOutcome(
                *astuple(outcome),
                n_before,
                ROW_LOSS_EXCEEDED if exceeds_max_loss else None,
            )

        return list(map(audit_day, outcomes))

    def _store_outcomes(self, version: str, outcomes: Sequence[DayOutcome]) -> None:
        payload = json.dumps(list(map(asdict, outcomes)), default=date.isoformat)
        hadoop.create_small_file(
            self.spark, f"{version}/outcomes.json", payload.encode()
        )

    def _read_outcomes(self, version: str) -> list[DayOutcome]:
        path = f"{version}/outcomes.json"
        if not hadoop.exists(self.spark, path):
            return []
        return [
            DayOutcome(
                **record | {"batch_date": date.fromisoformat(record["batch_date"])}
            )
            for record in json.loads(hadoop.read_small_file(self.spark, path))
        ]
