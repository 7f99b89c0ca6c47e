"""Tests for published intake: audits, metadata-based incremental loads, snapshot diffs and restores."""

import json
import os
from datetime import timedelta

import pytest

from dropgate import cli
from dropgate.operators.inventory import (
    diff_inventory,
    replay_change_log,
    filter_on_time_changes,
)
from dropgate.plans.published_intake import (
    LEDGER,
    MANIFEST,
    ROW_COUNT_MISMATCH,
    ROW_LOSS_EXCEEDED,
    VERDICTS,
    PublishedIntake,
)
from dropgate.sources.outputs import CsvOutputs
from dropgate.sources.versions import DayTable, DayVersions
from tests.support.files import drop, opened_under, stopped_at
from tests.support.tables import (
    DAY,
    GOOD_FILE,
    NOON,
    RECORD,
    row_multiset,
    make_dataframe,
    make_landing_zone,
)

NEXT_DAY = DAY + timedelta(days=1)
LATER = NOON + timedelta(days=1)
MIXED_FILE = f"{GOOD_FILE}{RECORD.replace(',2,', ',two,')}\n"
NAMES_TABLE = DayTable("names", "name string")


def read_names(spark, table):
    return sorted(row.name for row in spark.table(table).collect())


def publish_names(versions, rows, days):
    version = versions.new_version()
    names_df = make_dataframe(versions.spark, "name string, batch_date date", rows)
    names_df.write.partitionBy("batch_date").parquet(f"{version}/{NAMES_TABLE.path}")
    return versions.switch(version, days)


def test_interrupted_run_or_row_count_mismatch_leaves_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    job = PublishedIntake(spark, str(tmp_path), "audited")
    job.run(make_landing_zone(spark, {"input/01022026/a.csv": MIXED_FILE}))
    initial_snapshot = job.versions.snapshot()
    changed_df = make_landing_zone(
        spark, {"input/01022026/b.csv": MIXED_FILE.replace("oak", "fig")}
    )

    with stopped_at(DayVersions, "switch"):
        job.run(changed_df)
    monkeypatch.setattr(CsvOutputs, "write_rejects", lambda *_: None)
    assert [release.held for release in job.run(changed_df)] == [ROW_COUNT_MISMATCH]

    assert job.versions.snapshot() == initial_snapshot
    assert read_names(spark, "audited") == ["Oak Inn"]
    assert read_names(spark, "audited_rejects") == ["oak inn"]
    assert [
        initial_snapshot.read(table).first().file_name for table in (LEDGER, MANIFEST)
    ] == ["a.csv"] * 2
    assert initial_snapshot.read(VERDICTS).collect() == [("Pass", None, 1, 1, DAY)]


def test_publish_blocks_only_partitions_exceeding_max_loss(spark, tmp_path):
    def make_files(*record_counts):
        bodies = [GOOD_FILE + f"{RECORD}\n" * (n - 1) for n in record_counts]
        return make_landing_zone(
            spark, {f"input/0{n}022026/a.csv": b for n, b in enumerate(bodies, 1)}
        )

    def count_published_rows():
        return dict(spark.table("guarded").groupBy("date_folder").count().collect())

    job = PublishedIntake(spark, str(tmp_path), "guarded", max_loss=0.5)
    job.run(make_files(4, 4))
    releases = [
        (release.n_pass_before, release.n_pass, release.held)
        for release in job.run(make_files(1, 2))
    ]
    assert releases == [(4, 1, ROW_LOSS_EXCEEDED), (4, 2, None)]
    assert count_published_rows() == {"01022026": 4, "02022026": 2}

    job.restore(0, [DAY])
    assert count_published_rows() == {"02022026": 2}
    job.restore(1)
    assert count_published_rows() == {"01022026": 4, "02022026": 4}
    assert [
        (switch, day, entry and entry.n_pass) for switch, day, entry in job.history()
    ] == [
        (1, DAY, 4),
        (1, NEXT_DAY, 4),
        (2, NEXT_DAY, 2),
        (3, DAY, None),
        (4, DAY, 4),
        (4, NEXT_DAY, 4),
    ]


def test_incremental_publish_reads_only_dates_with_changed_files(
    spark, tmp_path, capsys
):
    def run_cli(command, *args):
        exit_code = cli.main([command, str(tmp_path), *args, "--table", "caught_up"])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    def publish(*args):
        with opened_under(tmp_path / "input") as opened_paths:
            exit_code, releases = run_cli("publish", *args)
        csv_paths = sorted(path for path in opened_paths if path.endswith(".csv"))
        return (
            exit_code,
            [
                (release["batch_date"], release["n_pass"], release["held"])
                for release in releases
            ],
            csv_paths,
        )

    drop(tmp_path, {f"0{n}022026/a.csv": GOOD_FILE for n in (1, 2, 3)})
    assert len(publish()[1]) == 3
    assert publish() == (0, [], [])

    drop(
        tmp_path,
        {
            "01022026/a.csv": GOOD_FILE.replace("oak", "fig"),
            "04022026/b.csv": GOOD_FILE,
        },
    )
    os.utime(tmp_path / "input/01022026/a.csv", (1, 1))
    (tmp_path / "input/02022026/a.csv").unlink()
    assert publish("--max-loss", "0.5") == (
        1,
        [
            ("2026-02-01", 1, None),
            ("2026-02-02", 0, ROW_LOSS_EXCEEDED),
            ("2026-02-04", 1, None),
        ],
        ["01022026/a.csv", "04022026/b.csv"],
    )
    assert publish("--date", "2026-02-02") == (1, [("2026-02-02", 0, None)], [])
    assert read_names(spark, "caught_up") == ["Fig Inn", "Oak Inn", "Oak Inn"]
    assert run_cli("history")[1][-1]["reason"] == "No input files"

    run_cli("changes", "1", "--until", "2", "--out", str(tmp_path / "changes"))
    changes_df = spark.read.parquet(str(tmp_path / "changes"))[
        "name", "n_before", "n_after"
    ]
    assert sorted(changes_df.collect()) == [
        ("Fig Inn", 0, 1),
        ("Oak Inn", 0, 1),
        ("Oak Inn", 1, 0),
    ]
    assert run_cli("restore", "1") == (0, [{"switch": 4}])
    assert read_names(spark, "caught_up") == ["Oak Inn"] * 3


def test_snapshot_diff_counts_duplicates_and_skips_unchanged_partitions(
    spark, tmp_path
):
    versions = DayVersions(spark, str(tmp_path))
    old_rows = [
        ("kept", DAY),
        ("copied", DAY),
        (None, DAY),
        (None, DAY),
        ("other", NEXT_DAY),
    ]
    old_snapshot = publish_names(versions, old_rows, [DAY, NEXT_DAY])
    new_rows = [("kept", DAY), ("copied", DAY), ("copied", DAY), (None, DAY), ("", DAY)]
    new_snapshot = publish_names(versions, new_rows, [DAY])

    changes_df = new_snapshot.changes_since(old_snapshot, NAMES_TABLE)
    assert set(row_multiset(changes_df)) == {
        ("copied", DAY, 1, 2),
        (None, DAY, 2, 1),
        ("", DAY, 0, 1),
    }
    assert not any(NEXT_DAY.isoformat() in path for path in changes_df.inputFiles())
    assert versions.restore(1).changes_since(old_snapshot, NAMES_TABLE).isEmpty()
    assert versions.restore(1).number == 3
    assert versions.superseded() == [new_snapshot.days[DAY].version]
    assert versions.superseded(keep_switches=2) == []


def test_restore_fails_for_missing_data_or_unknown_snapshot(spark, tmp_path):
    versions = DayVersions(spark, str(tmp_path))
    versions.switch(versions.new_version(), [DAY])
    current_snapshot = publish_names(versions, [("kept", DAY)], [DAY])
    with pytest.raises(FileNotFoundError, match="gone"):
        versions.restore(1)
    with pytest.raises(ValueError, match="no switch 7"):
        versions.restore(7)
    assert versions.snapshot() == current_snapshot


def test_diff_inventory_compares_object_key_and_modification_time(spark):
    def make_inventory(mtimes):
        rows = [(f"input/{key}", mtime) for key, mtime in mtimes.items()]
        return make_dataframe(spark, "object_key string, modified_at timestamp", rows)

    unchanged = {"01022026/same": NOON, "01022026/timeless": None}
    previous_df = make_inventory(
        unchanged | {"01022026/edited": LATER, "01022026/gone": None}
    )
    ignored = {"01022026/folder/": NOON, "31022026/misfiled": NOON}
    current_df = make_inventory(
        unchanged | ignored | {"01022026/edited": NOON, "01022026/new": NOON}
    )
    assert set(row_multiset(diff_inventory(previous_df, current_df))) == {
        ("input/01022026/edited", DAY, "rewritten", LATER, NOON),
        ("input/01022026/gone", DAY, "removed", None, None),
        ("input/01022026/new", DAY, "new", None, NOON),
    }


def test_replay_change_log_keeps_latest_change_per_key(spark):
    tied_key = "input/01022026/tied"
    deleted_key = "input/01022026/deleted"
    uploads = [
        (2, tied_key, NOON, b"2"),
        (1, tied_key, NOON, b"1"),
        (4, deleted_key, NOON, b""),
    ]
    changes_df = make_dataframe(
        spark, "drop_versions", [*uploads, (3, deleted_key, LATER, None)]
    )
    assert set(row_multiset(replay_change_log(changes_df))) == {(tied_key, NOON, b"2")}
    assert set(row_multiset(replay_change_log(filter_on_time_changes(changes_df)))) == {
        (tied_key, NOON, b"2"),
        (deleted_key, NOON, b""),
    }
