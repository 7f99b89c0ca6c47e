"""Tests for streaming jobs across restarts, micro-batch replays and late-arriving data."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dropgate.plans import intake as daily
from dropgate.sources.commits import CommitLog
from dropgate.sources.scratch import staged
from dropgate.sources.tables import SCHEMAS
from dropgate.sources.versions import DayVersions
from dropgate.streaming.files import BatchStatus, IncrementalIntake
from dropgate.streaming.resubmissions import ResubmissionIntake
from dropgate.streaming.rows import NewRecords, RejectRate, StreamCleanse
from dropgate.streaming.running import drain
from dropgate.streaming.storage import ManifestMatch, UploadBursts
from tests.support.files import stopped_at
from tests.support.tables import (
    DAY,
    GOOD_FILE,
    HEADER,
    NOON,
    RECORD,
    assert_same_rows,
    read_data_files,
    make_dataframe,
    make_landing_zone,
    make_listings,
)

INVALID_VALUES = {"guest_limit": "many"}
PASS_ZONE = "validated-files/pass/"


class FileStreamInput:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.path = str(folder)
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(self.path)

    def add(self, df):
        df.write.mode("append").parquet(self.path)


def uncommit_last_batch(job):
    """Delete the latest checkpoint commit to simulate a crash between write and commit."""
    commits_dir = Path(job.root) / "checkpoint" / "commits"
    last_batch_id = max(
        (entry.name for entry in commits_dir.iterdir() if entry.name.isdigit()), key=int
    )
    for entry in commits_dir.glob(f"*{last_batch_id}*"):
        entry.unlink()


def process_and_replay(job, *sources):
    """Process the new rows, then replay the last micro-batch."""
    streams = [source.stream for source in sources]
    drain(job.writer(*streams))
    uncommit_last_batch(job)
    drain(job.writer(*streams))


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def ids(commit_log):
    return sorted(row.row_id for row in commit_log.everything().collect())


def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    job = StreamCleanse(spark, str(tmp_path))
    source = FileStreamInput(spark, tmp_path / "in", "raw_listings")
    source.add(make_listings(spark, {}, INVALID_VALUES, {}))
    original_commit = CommitLog.commit

    def fail_on_reject_commit(table, *args):
        if table is job.rejected:
            raise RuntimeError("stopped")
        return original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitLog, "commit", fail_on_reject_commit)
        drain(job.writer(source.stream))
    assert (ids(job.passed), ids(job.rejected)) == ([0, 2], [])

    source.add(make_listings(spark, INVALID_VALUES, {}, first_id=3))
    process_and_replay(job, source)
    assert (ids(job.passed), ids(job.rejected)) == ([0, 2, 4], [1, 3])
    reasons_df = (
        job.rejected.everything().select("guest_limit", "reject_reason").distinct()
    )
    assert reasons_df.collect() == [("many", "Invalid Guest Limit")]


def test_replayed_files_are_counted_and_ingested_once(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "in", "drop_files")
    status_job = BatchStatus(spark, str(tmp_path / "status"))
    intake_job = IncrementalIntake(spark, str(tmp_path / "intake"))
    batches = [
        ({"a.txt": GOOD_FILE}, ("Fail", 1, 0)),
        ({"b.csv": GOOD_FILE}, ("Pass", 2, 1)),
    ]
    for contents, expected in batches:
        source.add(
            make_landing_zone(
                spark,
                {f"input/01022026/{name}": text for name, text in contents.items()},
            )
        )
        for job in (status_job, intake_job):
            process_and_replay(job, source)
            status_df = job.status().select(
                "batch_date", "status", "n_files", "n_accepted"
            )
            assert status_df.collect() == [(DAY, *expected)]
    assert status_job.ledger().count() == 2
    assert intake_job.outputs.read_pass(spark).count() == 1


def test_rebuild_scans_cleaned_rows_only_for_writes(spark, tmp_path, monkeypatch):
    n_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            n_scanned.add(batch.num_rows)
            yield batch

    @contextmanager
    def stage_with_scan_counter(df, label):
        with staged(df, label) as staged_df:
            yield staged_df.mapInArrow(count_scanned_rows, staged_df.schema)

    monkeypatch.setattr(daily, "staged", stage_with_scan_counter)
    source = FileStreamInput(spark, tmp_path / "in", "drop_files")
    source.add(
        make_landing_zone(
            spark, {"input/01022026/a.csv": f"{GOOD_FILE}{RECORD}\n,,hotel\n"}
        )
    )
    drain(IncrementalIntake(spark, str(tmp_path)).writer(source.stream))
    assert n_scanned.value == 2 * 3


def test_incremental_output_matches_daily_run_on_edge_cases(spark, tmp_path):
    # Synthetic test data: duplicate records, missing names and records with too few fields.
    only_rejects = f"{HEADER}\noak inn,,,many\n,,hotel\n"
    batches = [
        {},
        {"input/misfiled/a.csv": GOOD_FILE, "input/03022026/empty.csv": ""},
        {
            "input/01022026/a.csv": f"{GOOD_FILE}{RECORD}\n",
            "input/02022026/a.csv": only_rejects,
        },
        {"input/01022026/late.csv": only_rejects, "input/04022026/a.csv": GOOD_FILE},
    ]
    source = FileStreamInput(spark, tmp_path / "in", "drop_files")
    for contents in batches:
        source.add(make_landing_zone(spark, contents))
        drain(IncrementalIntake(spark, str(tmp_path / "stream")).writer(source.stream))
    daily.run_intake(spark.read.parquet(source.path), str(tmp_path / "daily"))

    def read_headers_and_rows(root):
        output_files = read_data_files(tmp_path / root / "output").items()
        headers = {
            (Path(name).parent, text.splitlines()[0]) for name, text in output_files
        }
        rows = [
            (Path(name).parent, row)
            for name, text in output_files
            for row in text.splitlines()[1:]
        ]
        return headers, sorted(rows)

    assert read_headers_and_rows("stream") == read_headers_and_rows("daily")
    assert list(map(len, read_headers_and_rows("stream"))) == [6, 7]


def test_publishes_only_latest_file_version(spark, tmp_path):
    job = ResubmissionIntake(spark, str(tmp_path / "site"), "resubmitted")
    source = FileStreamInput(spark, tmp_path / "in", "drop_versions")

    def add_versions(*changes):
        rows = [
            (
                version,
                f"input/0{day}022026/a.csv",
                minutes_after_noon(minute),
                name and make_csv_bytes(name),
            )
            for version, day, minute, name in changes
        ]
        source.add(make_dataframe(spark, "drop_versions", rows))

    def make_csv_bytes(name):
        return GOOD_FILE.replace("oak inn", name).encode()

    def get_published_names():
        return sorted(row.name for row in spark.table("resubmitted").collect())

    add_versions((1, 1, 10, "First"), (2, 2, 10, "Other"), (2, 2, 10, "Other"))
    drain(job.writer(source.stream))
    next_day_version = job.versions.snapshot().days[DAY + timedelta(days=1)]

    add_versions((3, 1, 10, "Second"), (9, 2, 5, "Late"), (2, 2, 10, "Other"))
    with stopped_at(DayVersions, "switch"):
        drain(job.writer(source.stream))
    assert get_published_names() == ["First", "Other"]
    process_and_replay(job, source)
    assert get_published_names() == ["Other", "Second"]

    for change in [(4, 1, 30, None), (5, 1, 20, "Before The Deletion")]:
        add_versions(change)
        drain(job.writer(source.stream))
    snapshot = job.versions.snapshot()
    assert (
        get_published_names() == ["Other"]
        and snapshot.days[DAY + timedelta(days=1)] == next_day_version
    )
    assert snapshot.read(job.verdicts, [DAY]).collect() == [
        ("Fail", "No input files", 0, 0, DAY)
    ]
    assert [snapshot.read(table).count() for table in (job.ledger, job.manifest)] == [
        1,
        1,
    ]


def test_deduplication_state_persists_across_restarts(spark, tmp_path):
    job = NewRecords(spark, str(tmp_path))
    source = FileStreamInput(spark, tmp_path / "in", "raw_listings")
    source.add(make_listings(spark, {}, {}, {"type": None}))
    process_and_replay(job, source)
    late_duplicate = {"landed_at": NOON + timedelta(days=900)}
    source.add(
        make_listings(
            spark,
            late_duplicate,
            {"type": None},
            {"type": ""},
            {"file_name": "other.csv"},
        )
    )
    process_and_replay(job, source)
    assert sorted(job.records().select("file_name", "type").collect(), key=str) == [
        ("good.csv", ""),
        ("good.csv", "hotel"),
        ("good.csv", None),
        ("other.csv", "hotel"),
    ]


def test_deduplicator_reads_each_batch_once_without_leaking_session_state(
    spark, tmp_path
):
    job = NewRecords(spark, str(tmp_path))
    source = FileStreamInput(spark, tmp_path / "in", "raw_listings")
    initial_conf = spark.conf.getAll
    n_persisted_rdds = len(spark.sparkContext._jsc.getPersistentRDDs())
    for name in ("first", "second"):
        source.add(make_listings(spark, {}, {}, {"name": name}))
        query = job.writer(source.stream).trigger(availableNow=True).start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert spark.conf.getAll == initial_conf
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_persisted_rdds


def test_deduplicator_handles_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    job = NewRecords(spark, str(tmp_path))
    source = FileStreamInput(spark, tmp_path / "in", "raw_listings")
    columns = job.records().columns
    edge_cases = [
        dict.fromkeys(columns),
        dict.fromkeys(columns, ""),
        {"file_name": None},
        {"row_id": 0},
    ]
    for rows in (
        [],
        edge_cases * 2,
        edge_cases,
        [],
        [*edge_cases, {"name": "Oak Inn"}, {"name": "oak inn "}],
    ):
        source.add(make_listings(spark, *rows))
        drain(job.writer(source.stream))
    assert_same_rows(
        job.records(), spark.read.parquet(source.path).select(*columns).distinct()
    )


def corrupt_files(folder):
    """Overwrite data files with invalid bytes so that any job that reads one fails."""
    corrupted_files = {name: b"garbage" for name in read_data_files(folder)}
    for name, content in corrupted_files.items():
        (folder / name).write_bytes(content)
    assert corrupted_files
    return lambda: corrupted_files.items() <= read_data_files(folder).items()


def test_batch_does_not_read_or_rewrite_unrelated_partitions(spark, tmp_path):
    listing_source, file_source, run_source, object_source = (
        FileStreamInput(spark, tmp_path / table, table)
        for table in ("raw_listings", "drop_files", "job_runs", "zone_objects")
    )
    jobs = {
        "records": (NewRecords(spark, str(tmp_path / "records")), listing_source),
        "gated": (IncrementalIntake(spark, str(tmp_path / "gated")), file_source),
        "spans": (UploadBursts(spark, str(tmp_path / "spans")), object_source),
        "objects": (
            ManifestMatch(spark, str(tmp_path / "objects")),
            run_source,
            object_source,
        ),
    }

    def ingest_batch(month, file_name):
        event_time = NOON + timedelta(days=30 * month)
        listing_source.add(make_listings(spark, {"file_name": file_name}))
        file_source.add(
            make_landing_zone(spark, {f"input/010{month}2026/a.csv": GOOD_FILE})
        )
        run_source.add(
            make_dataframe(
                spark,
                "job_runs",
                [(month, "site", PASS_ZONE, f"{month}", "a.csv", event_time)],
            )
        )
        object_source.add(
            make_dataframe(
                spark,
                "zone_objects",
                [(f"{PASS_ZONE}{month}/a.csv", "site", 5, event_time)],
            )
        )
        for job, *sources in jobs.values():
            drain(job.writer(*[source.stream for source in sources]))

    ingest_batch(1, "one.csv")
    # A resolved manifest entry is only removed from the pending state in the next batch.
    run_source.add(make_dataframe(spark, "job_runs", []))
    drain(jobs["objects"][0].writer(run_source.stream, object_source.stream))
    folders = [
        *(tmp_path / table / table for table in jobs),
        tmp_path / "objects" / "outcomes",
    ]
    unchanged_checks = [corrupt_files(folder) for folder in folders]
    ingest_batch(2, "two.csv")
    assert all(is_unchanged() for is_unchanged in unchanged_checks)
    assert all(
        set(read_data_files(folder).values()) > {b"garbage"} for folder in folders
    )


def test_late_rows_update_reject_rate(spark, tmp_path):
    job = RejectRate(spark, str(tmp_path))
    source = FileStreamInput(spark, tmp_path / "in", "raw_listings")
    batches = [
        [INVALID_VALUES, *[{}] * 9, {"landed_at": NOON + timedelta(days=90)}],
        [INVALID_VALUES],
    ]
    for rows, expected in zip(batches, [(10, 1, False), (11, 2, True)]):
        source.add(make_listings(spark, *rows))
        process_and_replay(job, source)
        windows_df = job.windows()
        noon_windows_df = windows_df.filter(windows_df.window_start <= NOON).select(
            "n_rows", "n_reject", "alert"
        )
        assert noon_windows_df.collect() == [expected] * 4


def test_late_object_merges_two_bursts(spark, tmp_path):
    job = UploadBursts(spark, str(tmp_path))
    source = FileStreamInput(spark, tmp_path / "in", "zone_objects")
    for minutes, expected in [([0, 60, 91], [1, 1, 1]), ([30], [3, 1])]:
        objects = [
            (f"{PASS_ZONE}d/{minute}.csv", "site", 5, minutes_after_noon(minute))
            for minute in minutes
        ]
        source.add(make_dataframe(spark, "zone_objects", objects))
        process_and_replay(job, source)
        assert [
            burst.n_files for burst in job.bursts().orderBy("first_at").collect()
        ] == expected


def test_each_manifest_entry_gets_one_outcome_regardless_of_arrival_order(
    spark, tmp_path
):
    job = ManifestMatch(spark, str(tmp_path))
    run_source = FileStreamInput(spark, tmp_path / "runs", "job_runs")
    object_source = FileStreamInput(spark, tmp_path / "zone", "zone_objects")

    def ingest_batch(new_runs, new_objects):
        run_rows = [
            (run, "site", PASS_ZONE, "d", files, minutes_after_noon(minute))
            for run, files, minute in new_runs
        ]
        object_rows = [
            (f"{PASS_ZONE}d/{name}", "site", 5, minutes_after_noon(minute))
            for name, minute in new_objects
        ]
        run_source.add(make_dataframe(spark, "job_runs", run_rows))
        object_source.add(make_dataframe(spark, "zone_objects", object_rows))
        process_and_replay(job, run_source, object_source)

    def get_outcomes():
        return sorted(job.outcomes().select("run_id", "file_name", "status").collect())

    first_run = (1, "a,b,c", 0)
    ingest_batch([first_run], [("a", 0), ("d", 600)])
    assert get_outcomes() == [(1, "a", "present")]

    ingest_batch([first_run, (2, "d,e", 600)], [("b", 60), ("c", 61)])
    job.close(complete_until=minutes_after_noon(600))
    resolved_outcomes = [
        (1, "a", "present"),
        (1, "b", "late"),
        (1, "c", "missing"),
        (2, "d", "present"),
    ]
    assert get_outcomes() == resolved_outcomes

    ingest_batch([first_run], [])
    job.close()
    job.close()
    assert get_outcomes() == [*resolved_outcomes, (2, "e", "missing")]
