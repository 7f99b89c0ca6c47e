"""Tests for jobs that modify stored tables. Each job must be idempotent and safe to interrupt."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from dropgate.feeds.listings import LIMIT_COLUMNS, LISTINGS_FEED
from dropgate.operators.gate import build_ledger_rows
from dropgate.plans import archive, publishing, recovery
from dropgate.plans.cleansing import CleanseJob
from dropgate.plans.registry import Registry, split_by_arrival_time
from dropgate.sources import commits, scratch
from dropgate.sources.commits import CommitLog
from dropgate.sources.outputs import CsvOutputs, TableOutputs
from dropgate.sources.tables import raw_listings
from tests.support.tables import (
    DAY,
    GOOD_FILE,
    NOON,
    assert_same_rows,
    read_data_files,
    make_dataframe,
    make_landing_zone,
    make_listings,
)

NEXT_DAY = DAY + timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def tables(tmp_path):
    return TableOutputs(str(tmp_path), LISTINGS_FEED)


def ids(df):
    return sorted(row.row_id for row in df.collect())


def test_republishing_overwrites_only_affected_date_partitions(spark, tables):
    publishing.publish_table(
        make_listings(spark, {}, {"batch_date": NEXT_DAY}), tables, "published"
    )
    third_day = {"batch_date": NEXT_DAY + timedelta(days=1)}
    for _ in range(2):
        publishing.publish_table(
            make_listings(spark, {}, third_day, first_id=5), tables, "published"
        )
        assert ids(spark.table("published")) == [1, 5, 6]
    assert dict(spark.table("published").dtypes)["expiration_date"] == "date"

    publishing.publish_table(
        make_listings(spark, {"guest_limit": "x"}), tables, "published"
    )
    assert ids(spark.table("published")) == [1, 6]


def test_publish_fails_if_table_exists_at_another_location(spark, tmp_path):
    outputs, other_outputs = (
        TableOutputs(str(tmp_path / name), LISTINGS_FEED)
        for name in ("it's one", "other")
    )
    for _ in range(2):
        publishing.publish_table(make_listings(spark, {}), outputs, "contested")
    with pytest.raises(ValueError, match="exists already"):
        publishing.publish_table(make_listings(spark, {}), other_outputs, "contested")


def test_withdraw_unlisted_files_is_crash_safe_and_idempotent(
    spark, tables, tmp_path, monkeypatch
):
    unlisted_row = {"file_name": "stray.csv"}
    last_day = NEXT_DAY + timedelta(days=1)
    rows = [
        {},
        unlisted_row,
        {"batch_date": NEXT_DAY},
        {**unlisted_row, "batch_date": last_day},
    ]
    CleanseJob(make_listings(spark, *rows), tables).write_pass()
    runs = [
        (1, "b", "p/", folder, " good.csv,", NOON)
        for folder in ("01022026", "02022026")
    ]
    runs = make_dataframe(
        spark, "job_runs", [*runs, (2, "b", "p/", "1022026", "stray.csv", NOON)]
    )
    next_day_files = read_data_files(tmp_path / "pass" / f"batch_date={NEXT_DAY}")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableOutputs, "write_pass", stop)
        publishing.withdraw_unlisted_files(tables, runs)
    report = sorted(publishing.withdraw_unlisted_files(tables, runs).collect())

    assert report == [(DAY, 2, 1, 1, 1), (NEXT_DAY, 1, 0, 1, 0), (last_day, 1, 1, 0, 1)]
    assert ids(tables.read_pass(spark)) == [0, 2]
    assert ids(publishing.read_withdrawn(spark, tables)) == [1, 3]
    assert (
        read_data_files(tmp_path / "pass" / f"batch_date={NEXT_DAY}") == next_day_files
    )

    files_before_rerun = read_data_files(tmp_path)
    assert (
        not publishing.withdraw_unlisted_files(tables, runs)
        .filter("n_withdrawn > 0")
        .collect()
    )
    assert read_data_files(tmp_path) == files_before_rerun


def test_replay_rejects_is_crash_safe_and_idempotent(spark, tables, monkeypatch):
    rows = [
        {},
        {"name": "7 fixable", "bedroom_limit": " 3", "guest_limit": "4.0"},
        {"bedroom_limit": "+3", "guest_limit": " four"},
        {"batch_date": NEXT_DAY, "guest_limit": "\t"},
    ]
    CleanseJob(make_listings(spark, *rows), tables).run()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableOutputs, "write_rejects", stop)
        recovery.replay_rejects(spark, tables, LIMIT_COLUMNS)
    for _ in range(2):
        recovery.replay_rejects(spark, tables, LIMIT_COLUMNS)
        assert sorted(
            tables.read_pass(spark).select("row_id", "name", *LIMIT_COLUMNS).collect()
        ) == [
            (0, "Oak Inn", 2, 4),
            (1, "Fixable", 3, 4),
            (3, "Oak Inn", 2, 0),
        ]
        rejects_df = tables.read_rejects(spark).select(
            "row_id", *LIMIT_COLUMNS, "reject_reason"
        )
        assert rejects_df.collect() == [(2, "+3", " four", "Invalid Guest Limit")]


def test_recovered_files_are_stored_as_utf8_and_pass_validation(spark, tmp_path):
    # The incorrectly encoded and truncated files are synthetic test data.
    text = GOOD_FILE.replace("oak", "café").replace("\n", "\r\n")
    utf16_body = text.encode("utf-16")
    bodies = {"a": text.encode("latin-1"), "b": utf16_body, "c": utf16_body[:-1]}
    objects = make_landing_zone(
        spark, {f"input/01022026/{n}.csv": body for n, body in bodies.items()}
    )
    recovery.recode_refused_files(objects, str(tmp_path), LISTINGS_FEED)

    stored_df = recovery.get_recoded_file_store(spark, str(tmp_path)).latest()
    assert [row.body for row in stored_df.collect()] == [text.encode()] * 2
    assert [
        row.status for row in build_ledger_rows(stored_df, LISTINGS_FEED).collect()
    ] == ["Pass"] * 2


def test_archive_compacts_daily_rows_into_one_file_per_month(
    spark, awkward_dir, tmp_path
):
    daily_outputs = CsvOutputs(str(tmp_path / "daily"), LISTINGS_FEED)
    path = tmp_path / "archive"
    CleanseJob(raw_listings(spark, awkward_dir), daily_outputs).write_pass()
    archive.compact_outputs(spark, daily_outputs, str(path))
    archived_df = archive.compact_outputs(
        spark, daily_outputs, str(path), month=date(2026, 1, 20)
    )
    assert_same_rows(archived_df.drop("month"), daily_outputs.read_pass(spark))
    assert len(read_data_files(path)) == 3


def test_archive_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    daily_outputs = CsvOutputs(str(tmp_path / "daily"), LISTINGS_FEED)
    CleanseJob(make_listings(spark, {}, {}), daily_outputs).write_pass()
    original_write = archive.replace_parquet_folders
    monkeypatch.setattr(
        archive,
        "replace_parquet_folders",
        lambda df, *a, **k: original_write(df.limit(1), *a, **k),
    )
    with pytest.raises(archive.RowCountMismatchError):
        archive.compact_outputs(spark, daily_outputs, str(tmp_path / "archive"))


def test_registry_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, awkward_dir, tmp_path
):
    raw_df = raw_listings(spark, awkward_dir)
    full_registry, incremental_registry = (
        Registry(spark, str(tmp_path / name)) for name in "ab"
    )
    full_registry.merge(raw_df)
    first, second, third = split_by_arrival_time(raw_df, 3)
    for increment in (third, first, third, second):
        incremental_registry.merge(increment)
    assert_same_rows(incremental_registry.read(), full_registry.read())


def test_small_merge_does_not_rewrite_existing_registry_files(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.merge(
        make_listings(spark, *[{"address": f"{number} elm st"} for number in range(50)])
    )
    before = read_data_files(tmp_path)
    registry.merge(
        make_listings(
            spark, {"address": "7 Elm St", "batch_date": NEXT_DAY}, first_id=50
        )
    )
    assert before.items() < read_data_files(tmp_path).items()
    assert (registry.increments.latest().count(), registry.read().count()) == (1, 50)
    [updated] = registry.read().filter("row_id = 50").collect()
    assert (updated.address_key, updated.first_seen, updated.last_seen) == (
        "7 elm st",
        DAY,
        NEXT_DAY,
    )


def test_commits_are_compacted_and_superseded_ones_can_be_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "FAN_IN", 2)
    commit_log = CommitLog(spark, str(tmp_path / "all"), "row_id bigint")
    for number in (0, 1, 1, 2, 3, 4, 5, 6):
        commit_log.append(make_dataframe(spark, "row_id bigint", [(number,)]), number)
    assert ids(commit_log.everything(before=3)) == [0, 1, 2]
    scanned_dirs = {
        name.split("/")[-2] for name in commit_log.everything().inputFiles()
    }
    assert scanned_dirs == {"0-4", "4-6", "commit=6"}

    superseded = {Path(folder).name for folder in commit_log.superseded()}
    shutil.copytree(
        commit_log.path,
        tmp_path / "kept",
        ignore=lambda _, names: superseded & {*names},
    )
    pruned_log = CommitLog(spark, str(tmp_path / "kept"), "row_id bigint")
    pruned_log.append(make_dataframe(spark, "row_id bigint", [(7,)]))
    assert (len(superseded), ids(pruned_log.everything())) == (8, list(range(8)))


def test_incomplete_commit_is_not_visible(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "odd [name] *"), "row_id bigint")
    commit_log.commit(make_dataframe(spark, "row_id bigint", [(1,)]))
    # Simulate a commit interrupted after writing its data but before its _SUCCESS marker.
    writer = make_dataframe(spark, "row_id bigint", [(99,)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{commit_log.path}/commit=1")
    assert ids(commit_log.latest()) == ids(commit_log.everything()) == [1]

    commit_log.commit(make_dataframe(spark, "row_id bigint", [(2,)]))
    commit_log.commit(make_dataframe(spark, "row_id bigint", [(3,)]), number=1)
    assert (
        ids(commit_log.latest()),
        ids(commit_log.everything()),
        ids(commit_log.latest(before=1)),
    ) == (
        [2],
        [1, 2],
        [1],
    )


def test_scratch_tables_use_shared_dir_and_staged_tables_are_cleaned_up(spark):
    shared_dir = scratch.new_scratch_path(spark, "probe").rpartition("/")[0]
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    with scratch.staged(spark.range(3, numPartitions=1), "probe") as staged_df:
        [file] = staged_df.inputFiles()
        assert shared_dir.removeprefix("file:") in file
    with pytest.raises(Exception, match="does not exist"):
        spark.read.parquet(file)
