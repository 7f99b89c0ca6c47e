"""Command-line interface. Jobs print one JSON line per day and exit with 1 if no day passed."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from dropgate.feeds.accounts import ACCOUNTS_FEED
from dropgate.feeds.listings import LISTINGS_FEED, build_strict_feed
from dropgate.functions.keys import PASS_PREFIX
from dropgate.operators.gate import PASS
from dropgate.operators.inventory import file_inventory
from dropgate.operators.records import csv_records
from dropgate.plans import gating, intake
from dropgate.plans.archive import compact_outputs
from dropgate.plans.designed import run_designed_intake, aggregate_daily_status
from dropgate.plans.draining import DropFolders
from dropgate.plans.folder_job import run_folder_job
from dropgate.plans.hand_back import export_sender_outputs, read_output_totals
from dropgate.plans.published_intake import PublishedIntake
from dropgate.plans.routing import RouteLog
from dropgate.queries import QUERIES
from dropgate.session import build_session
from dropgate.sources.landing import (
    Pieces,
    get_landing_prefixes,
    list_landing_zone,
    read_pieces,
)
from dropgate.sources.tables import SCHEMAS
from dropgate.streaming.files import incremental_ingest
from dropgate.streaming.resubmissions import ResubmissionIntake
from dropgate.streaming.running import drain

FEEDS = {"listings": LISTINGS_FEED, "accounts": ACCOUNTS_FEED}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    return args.run(build_session(args.local), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dropgate", description="Take in dated drops of CSV files."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(UTC)

    def add_job(
        name: str, handler: Callable, summary: str, has_feed: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "root", help="the storage root, which holds the folder 'input'"
        )
        if has_feed:
            command.add_argument("--feed", choices=FEEDS, default="listings")
        command.set_defaults(run=handler)
        return command

    daily = add_job("daily", _run_daily, "gate, clean and write the files of one day")
    daily.add_argument(
        "--date", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    daily.add_argument(
        "--manifest", help="the expected file names, separated by commas"
    )
    backfill = add_job("backfill", _run_backfill, "take in every date folder at once")
    incremental = add_job(
        "incremental", _run_incremental, "take in what is new since the last call"
    )
    for command in (daily, backfill, incremental):
        command.add_argument(
            "--copy-files", action="store_true", help="also fill the two zones"
        )

    publish = add_job(
        "publish", _publish, "take in the days whose files changed, each in one step"
    )
    publish.add_argument(
        "--all", action="store_true", help="also the days that haven't changed"
    )
    publish.add_argument(
        "--max-loss",
        type=float,
        default=1,
        help="hold a day that loses a larger share of its rows",
    )
    history = add_job(
        "history", _run_history, "name the days of each switch of the published tables"
    )
    changes = add_job(
        "changes", _changes, "list the published rows that came or went since a switch"
    )
    changes.add_argument("--until", type=int, help="a later switch; default: the last")
    changes.add_argument(
        "--rejects", action="store_true", help="compare the rejected rows"
    )
    restore = add_job(
        "restore",
        _run_restore,
        "put published days back to what they were after a switch",
    )
    for command in (changes, restore):
        command.add_argument("switch", type=int, help="its number in the history")
    for command in (publish, history, changes, restore):
        command.add_argument(
            "--table", default="published_rows", help="the catalog name to use"
        )

    gate = add_job(
        "gate",
        _run_gate,
        "only gate: fill the zones, and write the ledger and the manifest",
    )

    drain_job = add_job(
        "drain",
        _run_drain,
        "gate only what has arrived since the last run of these days",
    )
    drain_job.add_argument("--date", type=date.fromisoformat, nargs="+", required=True)
    drain_job.add_argument(
        "--run-no", type=int, required=True, help="the same one repeats a run"
    )

    folder_job = add_job(
        "job",
        _run_folder_job,
        "only clean and write: take in a folder that is gated already",
    )
    folder_job.add_argument("date_folder", help="the folder's name, ddMMyyyy")
    folder_job.add_argument(
        "--prefix", default=PASS_PREFIX, help="the zone that holds the folder"
    )
    folder_job.add_argument(
        "--manifest", help="the expected file names; default: the gate's manifest"
    )

    strict = add_job(
        "designed", _run_designed, "run the stricter listings job", has_feed=False
    )
    strict.add_argument(
        "--table", default="designed_listings", help="the catalog name to use"
    )
    export = add_job(
        "hand-back",
        _run_hand_back,
        "write two named files per accepted one",
        has_feed=False,
    )
    for command in (strict, export):
        command.add_argument("--run-at", type=datetime.fromisoformat, default=now)

    resubmissions = add_job(
        "resubmissions", _run_resubmissions, "follow a log of uploads and deletions"
    )
    resubmissions.add_argument(
        "log", help="a folder of Parquet files with the columns of drop_versions"
    )
    resubmissions.add_argument(
        "--table", default="current_listings", help="the catalog name to use"
    )

    views = [
        add_job(
            "inventory",
            _run_inventory,
            "list the dropped files without opening one",
            has_feed=False,
        ),
        add_job(
            "records",
            _records,
            "read the dropped files as ragged records",
            has_feed=False,
        ),
        add_job(
            "superseded",
            _run_superseded,
            "list the copies that no longer count",
            has_feed=False,
        ),
    ]
    for command in (
        backfill,
        incremental,
        publish,
        restore,
        gate,
        strict,
        export,
        *views,
    ):
        command.add_argument(
            "--date",
            type=date.fromisoformat,
            nargs="+",
            default=[],
            help="default: all days",
        )

    compact = add_job(
        "compact", _run_compact, "gather the daily pass outputs into a monthly archive"
    )
    compact.add_argument(
        "--month", type=date.fromisoformat, help="any of its days; default: all"
    )

    subparsers.add_parser("list", help="name the ready-made queries")
    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "tables", help="the folder that holds raw_listings.parquet and the others"
    )
    query.set_defaults(run=_run_query)
    for command in (query, export, changes, *views):
        command.add_argument(
            "--out", help="write the rows as Parquet to this new folder"
        )
    return parser


def _report_statuses(daily_results: Iterable[Mapping]) -> int:
    statuses = []
    for result in daily_results:
        print(json.dumps(result, default=str))
        statuses.append(result["status"])
    return 0 if PASS in statuses else 1


def _show_rows(df: DataFrame, args: Namespace) -> int:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=40)
    return 0


def _read_landing_chunks(spark: SparkSession, args: Namespace) -> Pieces:
    return read_pieces(spark, args.root, *get_landing_prefixes(*args.date))


def _run_daily(spark: SparkSession, args: Namespace) -> int:
    outcome = intake.run_gated_pipeline(
        spark, args.root, args.date, FEEDS[args.feed], args.manifest, args.copy_files
    )
    location = {
        "date_folder": outcome.date_folder,
        "validated_prefix": outcome.validated_prefix,
    }
    return _report_statuses([asdict(outcome) | location])


def _run_gate(spark: SparkSession, args: Namespace) -> int:
    chunks = _read_landing_chunks(spark, args)
    feed = FEEDS[args.feed]
    outcomes = gating.run_gate(chunks, args.root, feed, args.date)
    return _report_statuses(map(asdict, outcomes))


def _run_drain(spark: SparkSession, args: Namespace) -> int:
    folders = DropFolders(spark, args.root, FEEDS[args.feed])
    return _report_statuses(map(asdict, folders.drain(args.date, args.run_no)))


def _run_folder_job(spark: SparkSession, args: Namespace) -> int:
    manifest = args.manifest
    if manifest is None:
        manifest = gating.read_manifest(spark, args.root)
    outcome = run_folder_job(
        spark, args.root, args.prefix, args.date_folder, manifest, FEEDS[args.feed]
    )
    return _report_statuses([asdict(outcome)])


def _run_backfill(spark: SparkSession, args: Namespace) -> int:
    outcomes = intake.run_intake(
        _read_landing_chunks(spark, args),
        args.root,
        FEEDS[args.feed],
        copy_files=args.copy_files,
        days=args.date,
    )
    return _report_statuses(map(asdict, outcomes))


def _run_incremental(spark: SparkSession, args: Namespace) -> int:
    feed = FEEDS[args.feed]
    job = incremental_ingest(spark, args.root, feed, args.copy_files, args.date)
    return _report_statuses(
        row.asDict() for row in sorted(job.status(args.date or None).collect())
    )


def _build_published_intake(
    spark: SparkSession, args: Namespace, max_loss: float = 1
) -> PublishedIntake:
    return PublishedIntake(spark, args.root, args.table, FEEDS[args.feed], max_loss)


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Run the publish job. Return 0 if there is nothing to do, and 1 if any day is withheld."""
    job = _build_published_intake(spark, args, args.max_loss)
    days = args.date
    releases = (
        job.run(_read_landing_chunks(spark, args), days)
        if args.all
        else job.catch_up(days)
    )
    exit_code = _report_statuses(map(asdict, releases)) if releases else 0
    return 1 if any(release.held for release in releases) else exit_code


def _run_history(spark: SparkSession, args: Namespace) -> int:
    for version, day, outcome in _build_published_intake(spark, args).history():
        entry = {"switch": version, "batch_date": day} | (
            asdict(outcome) if outcome else {}
        )
        print(json.dumps(entry, default=str))
    return 0


def _changes(spark: SparkSession, args: Namespace) -> int:
    job = _build_published_intake(spark, args)
    start_snapshot, end_snapshot = map(job.versions.snapshot, (args.switch, args.until))
    table = job.rejected if args.rejects else job.passed
    return _show_rows(end_snapshot.changes_since(start_snapshot, table), args)


def _run_restore(spark: SparkSession, args: Namespace) -> int:
    snapshot = _build_published_intake(spark, args).restore(args.switch, args.date)
    print(json.dumps({"switch": snapshot.number}))
    return 0


def _run_resubmissions(spark: SparkSession, args: Namespace) -> int:
    job = ResubmissionIntake(spark, args.root, args.table, FEEDS[args.feed])
    drain(
        job.writer(spark.readStream.schema(SCHEMAS["drop_versions"]).parquet(args.log))
    )
    status_df = job.versions.snapshot().read(job.verdicts).orderBy("batch_date")
    return _report_statuses(row.asDict() for row in status_df.collect())


def _run_designed(spark: SparkSession, args: Namespace) -> int:
    root = f"{args.root}/designed"
    feed = build_strict_feed(args.run_at)
    files_df = run_designed_intake(
        _read_landing_chunks(spark, args), root, feed, args.table, args.date
    )
    return _report_statuses(
        row.asDict() for row in sorted(aggregate_daily_status(files_df).collect())
    )


def _run_hand_back(spark: SparkSession, args: Namespace) -> int:
    feed = build_strict_feed(args.run_at)
    export_sender_outputs(spark, args.root, feed, args.date)
    return _show_rows(
        read_output_totals(spark, args.root, feed, "guest_limit", args.date), args
    )


def _run_inventory(spark: SparkSession, args: Namespace) -> int:
    return _show_rows(
        file_inventory(list_landing_zone(spark, args.root, *args.date)), args
    )


def _records(spark: SparkSession, args: Namespace) -> int:
    return _show_rows(csv_records(_read_landing_chunks(spark, args)), args)


def _run_superseded(spark: SparkSession, args: Namespace) -> int:
    return _show_rows(RouteLog(spark, args.root).superseded(args.date or None), args)


def _run_compact(spark: SparkSession, args: Namespace) -> int:
    daily_outputs = intake.get_intake_outputs(args.root, FEEDS[args.feed])
    archive_df = compact_outputs(
        spark, daily_outputs, f"{args.root}/archive", args.month
    )
    for month, n_rows in sorted(archive_df.groupBy("month").count().collect()):
        print(json.dumps({"month": month.isoformat(), "n_rows": n_rows}))
    return 0


def _run_query(spark: SparkSession, args: Namespace) -> int:
    return _show_rows(QUERIES[args.name](spark, args.tables), args)
