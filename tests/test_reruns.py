"""Tests for reruns after partial failures, emptied input folders and changed validation results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, when

from dropgate.feeds.listings import LISTINGS_FEED, build_strict_feed
from dropgate.functions.keys import PASS_PREFIX
from dropgate.plans import folder_job, gating, intake, publishing
from dropgate.plans.designed import run_designed_intake
from dropgate.plans.draining import DropFolders
from dropgate.plans.hand_back import export_sender_outputs
from dropgate.plans.routing import RouteLog
from dropgate.sources import named_files
from dropgate.sources.landing import list_landing_zone, read_pieces
from dropgate.sources.outputs import TableOutputs
from dropgate.sources.spool import Spool
from dropgate.sources.versions import DayVersions
from tests.support.files import read_text_files, drop, stopped_at
from tests.support.tables import (
    DAY,
    GOOD_FILE,
    NOON,
    RECORD,
    make_dataframe,
    make_landing_zone,
    make_listings,
)

NEXT_DAY = DAY + timedelta(days=1)
MIXED_FILE = f"{GOOD_FILE}{RECORD.replace(',2,', ',two,')}\n"
DESIGNED_FEED = build_strict_feed(datetime(2026, 2, 13, 2, tzinfo=UTC))


def column(df, name):
    return sorted(row[name] for row in df.collect())


def run_gate(spark, root):
    return gating.run_gate(read_pieces(spark, str(root), "input/"), str(root))


@pytest.mark.usefixtures("tiny_partitions")
def test_part_files_merge_into_one_file_despite_commit_retry(
    spark, tmp_path, monkeypatch
):
    part_counts = {}
    original_commit = named_files._commit

    def commit_twice(parts, root):
        part_counts.update(parts.groupBy("dest_key").count().collect())
        for _ in ("first attempt", "second attempt"):
            original_commit(parts, root)

    monkeypatch.setattr(named_files, "_commit", commit_twice)
    lines_df = spark.range(40_000, numPartitions=8).select(
        when(col("id") < 2, "out/small é").otherwise("out/large").alias("dest_key"),
        (-col("id")).alias("position"),
        concat(col("id").cast("string"), lit("\n")).alias("line"),
    )
    named_files.write_named_files(lines_df, str(tmp_path))
    written_files = read_text_files(tmp_path)
    assert part_counts["out/large"] > 2 and written_files.keys() == part_counts.keys()
    assert written_files["out/small é"] == "1\n0\n" and written_files[
        "out/large"
    ].startswith("39999\n")
    assert sorted(map(int, written_files["out/large"].split())) == list(
        range(2, 40_000)
    )


def test_interrupted_designed_intake_keeps_previous_version_readable(spark, tmp_path):
    def run(contents, days=()):
        run_designed_intake(
            make_landing_zone(spark, contents),
            str(tmp_path),
            DESIGNED_FEED,
            "stopped",
            days,
        )

    run({"input/01022026/a.csv": GOOD_FILE})
    versions = DayVersions(spark, str(tmp_path))
    updated_csv = GOOD_FILE.replace("oak", "fig")
    before = versions.snapshot()
    with stopped_at(DayVersions, "switch"):
        run({"input/01022026/a.csv": updated_csv})
    assert versions.snapshot() == before and len(versions.superseded()) == 1
    assert column(spark.table("stopped"), "name") == ["Oak Inn"]
    assert (
        "Oak Inn"
        in Path(before.days[DAY].version, "pass/01022026/a_pass.csv").read_text()
    )

    run({}, [DAY])
    assert spark.table("stopped").isEmpty()


def test_catalog_updates_only_changed_partitions_and_recovers_missed_updates(
    spark, tmp_path, monkeypatch
):
    tables = TableOutputs(str(tmp_path / "it's [1] 100%"), LISTINGS_FEED)

    def publish(first_id, *days):
        listings_df = make_listings(
            spark, *[{"batch_date": day} for day in days], first_id=first_id
        )
        return publishing.publish_table(listings_df, tables, "switched")

    published = publish(0, DAY, NEXT_DAY, DAY + timedelta(days=2))
    initial_snapshot_df = published.read_pass(spark)
    with stopped_at(publishing, "register_table"):
        publish(10, DAY)
    assert column(spark.table("switched"), "row_id") == [0, 1, 2]

    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    publish(20, NEXT_DAY)
    assert column(spark.table("switched"), "row_id") == [2, 10, 20]
    assert column(initial_snapshot_df, "row_id") == [0, 1, 2]
    assert sum("LOCATION" in statement for statement in statements) == 2


def test_published_table_supports_appends_and_file_withdrawal(spark, tmp_path):
    listings_df = make_listings(spark, {}, {"file_name": "b"})
    tables = TableOutputs(str(tmp_path), LISTINGS_FEED)
    published = publishing.publish_table(listings_df, tables, "recalled")
    published.append_pass(
        published.read_pass(spark).withColumn("row_id", col("row_id") + 5)
    )
    runs_df = make_dataframe(
        spark, "job_runs", [(1, "site", PASS_PREFIX, "01022026", "good.csv", NOON)]
    )
    publishing.withdraw_unlisted_files(published, runs_df)
    assert column(spark.table("recalled"), "row_id") == [0, 5]


def test_rerun_on_emptied_folder_records_failure_and_removes_rows(spark, tmp_path):
    root = str(tmp_path)
    contents = {f"input/0{n}022026/a.csv": MIXED_FILE for n in (1, 2)}
    intake.run_intake(make_landing_zone(spark, contents), root)
    assert intake.run_gated_pipeline(spark, root, DAY).reason == "No input files"

    assert sorted(gating.read_day_verdicts(spark, root).collect()) == [
        (DAY, "Fail", "No input files", 0, 0),
        (NEXT_DAY, "Pass", None, 1, 1),
    ]
    assert sorted(intake.read_stored_outcomes(spark, root).collect()) == [
        (DAY, "Fail", 0, 0, 0, 0),
        (NEXT_DAY, "Pass", 1, 1, 1, 1),
    ]
    for read in (gating.read_ledger, gating.read_manifest):
        assert column(read(spark, root), "batch_date") == [NEXT_DAY]


def test_folder_job_unpublishes_invalid_file_until_it_is_fixed(spark, tmp_path):
    def ingest_and_get_lineage_ids(contents):
        drop(tmp_path, contents)
        run_gate(spark, tmp_path)
        manifest_df = gating.read_manifest(spark, str(tmp_path))
        folder_job.run_folder_jobs(
            spark, str(tmp_path), PASS_PREFIX, [DAY, NEXT_DAY], manifest_df
        )
        return column(folder_job.read_output(spark, str(tmp_path)), "data_lineage_id")

    files = ["01022026/a.csv", "01022026/b.csv", "02022026/c.csv"]
    assert ingest_and_get_lineage_ids(dict.fromkeys(files, GOOD_FILE)) == [
        "a",
        "b",
        "c",
    ]
    assert ingest_and_get_lineage_ids(dict.fromkeys(files[1:], "Wrong\nheader")) == [
        "a"
    ]
    assert ingest_and_get_lineage_ids({files[1]: GOOD_FILE}) == ["a", "b"]
    assert column(RouteLog(spark, str(tmp_path)).superseded(), "dest_key") == [
        "validated-files/fail/01022026/b.csv",
        "validated-files/pass/02022026/c.csv",
    ]


def test_sender_outputs_survive_interruption_and_reflect_latest_validation(
    spark, tmp_path
):
    drop(
        tmp_path,
        {"01022026/_a é%20.csv.csv": MIXED_FILE, "01022026/sub/b.csv": GOOD_FILE},
    )
    run_gate(spark, tmp_path)
    export_sender_outputs(spark, str(tmp_path), DESIGNED_FEED)
    before = read_text_files(tmp_path / "glue-job")
    assert {name: text.count("\n") for name, text in before.items()} == {
        "output/01022026/_a é%20.csv_pass.csv": 2,
        "output/01022026/b_pass.csv": 2,
        "reject/01022026/_a é%20.csv_fail.csv": 2,
        "reject/01022026/b_fail.csv": 1,
    }

    drop(tmp_path, {"01022026/sub/b.csv": ""})
    run_gate(spark, tmp_path)
    with stopped_at(named_files, "_commit"):
        export_sender_outputs(spark, str(tmp_path), DESIGNED_FEED, [DAY])
    assert read_text_files(tmp_path / "glue-job") == before
    export_sender_outputs(spark, str(tmp_path), DESIGNED_FEED, [DAY])
    header = before["output/01022026/b_pass.csv"].splitlines(keepends=True)[0]
    assert read_text_files(tmp_path / "glue-job") == before | {
        "output/01022026/b_pass.csv": header
    }


def test_drain_can_be_retried_after_failure_before_or_during_deletion(spark):
    spool = Spool(spark)
    last_key = "input/01022026/z/a.csv"
    contents = {
        "input/01022026/a.csv": GOOD_FILE,
        last_key: MIXED_FILE,
        "input/02022026/b.csv": "",
    }
    spool.receive(make_landing_zone(spark, contents))
    folders = DropFolders(spark, spool.root, release=spool.release)
    with stopped_at(RouteLog, "record"):
        folders.drain([DAY], 1)
    assert len(read_text_files(Path(spool.root, "input"))) == 3

    def release_last_file_only(files_df):
        spool.release(files_df.filter(col("object_key") == last_key))

    DropFolders(spark, spool.root, release=release_last_file_only).drain([DAY], 1)
    assert folders.drain([DAY], 1) == [gating.DayVerdict(DAY, "Pass", None, 2, 2)]
    assert read_text_files(Path(spool.root, "input")) == {"02022026/b.csv": ""}
    assert read_text_files(Path(spool.root, PASS_PREFIX)) == {
        "01022026/a.csv": MIXED_FILE
    }
    file_outcomes = sorted(folders.account().collect())
    assert [row.outcome for row in file_outcomes] == ["overwritten", "moved", "left"]


def test_external_files_are_retained_and_validated_only_once(spark, tmp_path):
    folders = DropFolders(spark, str(tmp_path))
    drop(tmp_path, {"01022026/a.csv": GOOD_FILE, "01022026/b.csv": GOOD_FILE})
    folders.drain([DAY], 1)
    drop(tmp_path, {"01022026/b.csv": MIXED_FILE, "01022026/c.txt": GOOD_FILE})
    assert folders.drain([DAY], 2) == [gating.DayVerdict(DAY, "Pass", None, 2, 1)]
    manifests = [column(folders.manifest(run_no), "file_name") for run_no in (1, 2)]
    assert manifests == [["a.csv", "b.csv"], ["b.csv"]]
    assert (
        folders.drained([DAY]).count() == len(read_text_files(tmp_path / "input")) == 3
    )
    with pytest.raises(ValueError, match="older"):
        folders.drain([DAY], 1)


def test_spool_prevents_path_traversal_and_deletes_only_its_own_files(spark):
    spool = Spool(spark)
    keys = ["input/../../a", "input/.//b", f"input/{'é' * 200}/c"]
    spool.receive(make_landing_zone(spark, dict.fromkeys(keys, "")))
    drop(Path(spool.root), {"foreign": "stays"})
    files_df = list_landing_zone(spark, spool.root)
    assert column(files_df, "object_key") == sorted([*keys, "input/foreign"])
    spool.release(files_df)
    assert read_text_files(Path(spool.root, "input")) == {"foreign": "stays"}
