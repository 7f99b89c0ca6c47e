"""End-to-end intake: gate the input files, then validate, clean and write the accepted ones.

Alongside the gate's outputs under the root, a run writes rows to ``output/pass`` and
``output/reject``, partitioned by day. Input files are never moved or deleted, so a day can be
rebuilt at any time. Each file is read and validated once; each row is validated and cleaned once.
"""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from dropgate.feeds import Feed
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.functions import keys
from dropgate.operators import gate
from dropgate.operators.cleanse import pack_cleanse_results
from dropgate.operators.inventory import select_batch
from dropgate.operators.manifests import diff_manifest, parse_manifest
from dropgate.operators.records import scan_csv_files
from dropgate.plans import gating
from dropgate.plans.cleansing import CleanseJob, RowCounts, Spread
from dropgate.sources.landing import Pieces, read_pieces
from dropgate.sources.outputs import CsvOutputs
from dropgate.sources.parallel import run_concurrently
from dropgate.sources.scratch import materialize, staged

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    "batch_date date, status string, reason string, n_files bigint, n_accepted bigint, "
    "n_pass bigint, n_reject bigint"
)


@dataclass(frozen=True)
class DayOutcome(gating.DayVerdict):
    """Result of processing one day. A day still passes even if all of its rows are rejected.

    The day's accepted files are listed by ``gating.read_manifest``.
    """

    n_pass: int = 0
    n_reject: int = 0

    @property
    def date_folder(self) -> str:
        return keys.folder_name(self.batch_date)

    @property
    def validated_prefix(self) -> str:
        return keys.PASS_PREFIX if self.status == gate.PASS else keys.FAIL_PREFIX


def get_intake_outputs(root: str, feed: Feed = LISTINGS_FEED) -> CsvOutputs:
    return CsvOutputs(f"{root}/output", feed)


def rebuild_days(
    accepted_df: DataFrame,
    n_days: int,
    root: str,
    feed: Feed,
    expected: DataFrame | None = None,
    count_rows: bool = True,
) -> dict[date, RowCounts] | None:
    """Overwrite the outputs for the days in ``accepted_df``, parsing each file once.

    Mismatches between the ``expected`` file names and the files whose rows were read are logged.
    If ``count_rows`` is set, return each day's row counts, at the cost of one extra scan.
    """
    parsed_df = pack_cleanse_results(
        scan_csv_files(accepted_df, feed, by_day=n_days > 1), feed
    )
    observation = Observation()
    with staged(
        parsed_df if count_rows else Spread.observing(parsed_df, observation), "rows"
    ) as staged_df:
        outputs = get_intake_outputs(root, feed)
        if count_rows:
            steps = [CleanseJob(staged_df, outputs).run]
        else:
            steps = [
                CleanseJob(
                    staged_df, outputs, spread=Spread.observed(observation)
                ).write
            ]
        if expected is not None:
            steps.append(lambda: log_manifest_mismatches(expected, staged_df))
        return run_concurrently(staged_df.sparkSession, steps)[0]


def run_intake(
    objects: DataFrame | Pieces,
    root: str,
    feed: Feed = LISTINGS_FEED,
    manifest: str | None = None,
    copy_files: bool = False,
    days: Sequence[date] = (),
) -> list[DayOutcome]:
    """Ingest every day that has a file in ``objects``, batching all days into a few Spark jobs.

    A day with no accepted files writes no rows, has its previous output cleared, and does not
    block the other days.

    Args:
        manifest: Comma-separated expected file names, if supplied separately. Defaults to the
            gate's manifest. Mismatches are only logged.
        copy_files: Also copy each file, which must be under ``root``, to the pass or fail zone.
            If files share a destination, the one with the greatest key is copied; all are ingested.
        days: Ingest exactly these days instead. A day with an empty or missing folder fails like
            any other: its verdict is stored, and its rows, ledger and manifest are cleared.
    """
    pieces = Pieces.of(objects)
    files_df = select_batch(pieces.rows, *days) if days else pieces.rows
    spark = files_df.sparkSession
    with staged(
        gate.build_ledger_rows_with_content(files_df, feed), "judged-files"
    ) as validated_df:
        verdicts_df, accepted_df = validated_df, validated_df.filter(gate.is_accepted())
        if pieces.is_cut:
            verdicts_df = materialize(
                gate.merge_chunk_verdicts(validated_df), "verdicts"
            )
            accepted_df = gate.get_accepted_chunks(validated_df, verdicts_df)
        day_verdicts = gating.compute_day_verdicts(verdicts_df, days)
        failed_days = [
            verdict.batch_date for verdict in day_verdicts if not verdict.n_accepted
        ]

        def write_rows() -> dict[date, RowCounts]:
            get_intake_outputs(root, feed).clear(spark, failed_days)
            if len(failed_days) == len(day_verdicts):
                return {}
            return rebuild_days(
                accepted_df,
                len(day_verdicts),
                root,
                feed,
                _get_expected_files(verdicts_df, manifest),
            )

        steps = [
            write_rows,
            lambda: gating.write_gate_results(verdicts_df, day_verdicts, root),
        ]
        if copy_files:
            steps.append(lambda: gating.copy_to_zones(verdicts_df, root))
        row_counts = run_concurrently(spark, steps)[0]
    return [
        DayOutcome(*astuple(verdict), *row_counts.get(verdict.batch_date, ()))
        for verdict in day_verdicts
    ]


def run_daily_intake(
    objects: DataFrame | Pieces,
    root: str,
    day: date,
    feed: Feed = LISTINGS_FEED,
    manifest: str | None = None,
    copy_files: bool = False,
) -> DayOutcome:
    """Call ``run_intake`` for a single day and log the outcome."""
    [outcome] = run_intake(objects, root, feed, manifest, copy_files, [day])
    log.log(logging.WARNING if outcome.reason else logging.INFO, "%s", outcome)
    return outcome


def run_gated_pipeline(
    spark: SparkSession,
    root: str,
    day: date,
    feed: Feed = LISTINGS_FEED,
    manifest: str | None = None,
    copy_files: bool = False,
) -> DayOutcome:
    """Read ``<root>/input/<ddMMyyyy>`` from storage and run the daily intake on it."""
    pieces = read_pieces(spark, root, keys.input_folder(day))
    return run_daily_intake(pieces, root, day, feed, manifest, copy_files)


def read_stored_outcomes(
    spark: SparkSession, root: str, feed: Feed = LISTINGS_FEED
) -> DataFrame:
    """Return each day's stored verdict with the current row counts of its output folders."""
    outputs = get_intake_outputs(root, feed)
    outcomes_df = gating.read_day_verdicts(spark, root).drop("reason")
    output_dfs = {
        "n_pass": outputs.read_pass(spark),
        "n_reject": outputs.read_rejects(spark),
    }
    for count_column, df in output_dfs.items():
        counts_df = df.groupBy("batch_date").agg(count("*").alias(count_column))
        outcomes_df = outcomes_df.join(counts_df, "batch_date", "left")
    return outcomes_df.fillna(0, list(output_dfs))


def log_manifest_mismatches(expected: DataFrame, actual: DataFrame) -> None:
    """Log mismatches between expected and actual ``file_name`` values in each ``batch_date``."""
    mismatches_df = diff_manifest(expected, actual, ["batch_date"])
    for row in (
        mismatches_df.groupBy("side").agg(count("*"), F.min("file_name")).collect()
    ):
        log.warning(
            "Manifest differs from the files that were read: %s: %d, such as %r", *row
        )


def _get_expected_files(verdicts_df: DataFrame, manifest: str | None) -> DataFrame:
    gate_manifest_df = gating.build_manifest_rows(verdicts_df)
    if manifest is None:
        return gate_manifest_df
    return parse_manifest(
        gate_manifest_df.select("batch_date")
        .distinct()
        .withColumn("files", lit(manifest))
    )
