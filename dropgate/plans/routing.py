"""Audit log of the files each run routed to each zone, stored under ``<root>/routes``.

The ledger holds only a day's current validation results. This log also retains files that were
later removed from the landing zone or overwritten, so it identifies the source file of each zone
object and whether that copy is stale.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dropgate.operators import gate
from dropgate.operators.zone_copies import find_stale_copies
from dropgate.sources.commits import PartitionedLog

_SCHEMA = f"run_no int, size_bytes bigint, {gate.LEDGER_SCHEMA}"


class RouteLog:
    """Ledger rows partitioned by day and tagged with a ``run_no`` that increases within each day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._log = PartitionedLog(spark, f"{root}/routes", _SCHEMA)

    def record(self, ledger: DataFrame, run_no: int | None = None) -> None:
        """Log a run after its files are copied. ``run_no`` defaults to the next one for its days."""
        if run_no is None:
            run_no = (
                max(self.last_runs(self._log.keys_of(ledger)).values(), default=0) + 1
            )
        available_columns = [
            name
            for name in ("size_bytes", *gate.LEDGER_COLUMNS)
            if name in ledger.columns
        ]
        self._log.put(
            ledger.select(lit(run_no).alias("run_no"), *available_columns), run_no
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._log.read(days)

    def last_runs(self, days: Sequence[date]) -> dict[date, int]:
        return dict(self.read(days).groupBy("batch_date").max("run_no").collect())

    def superseded(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return stale zone copies whose source file's validation status has since changed."""
        return find_stale_copies(self.read(days), ["run_no"])
