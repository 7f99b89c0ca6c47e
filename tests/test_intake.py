"""End-to-end intake tests, from files on disk to outputs, including the CLI."""

import csv
import json
import logging
import os
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import pytest

from dropgate import cli
from dropgate.feeds.listings import LISTINGS_FEED, build_strict_feed
from dropgate.operators import gate, inventory, records
from dropgate.plans import gating, intake, recovery
from dropgate.plans.designed import validate_records, run_designed_intake
from dropgate.plans.intake import DayOutcome
from dropgate.reports import landing as reports
from dropgate.sources import landing
from dropgate.sources.tables import drop_files
from dropgate.sources.versions import DayVersions
from dropgate.streaming.files import incremental_ingest
from tests.support import awkward
from tests.support.files import drop
from tests.support.tables import (
    DAY,
    GOOD_FILE,
    HEADER,
    NOON,
    RECORD,
    assert_same_rows,
    read_data_files,
    make_landing_zone,
    get_physical_plan,
)

BAD_RECORD = RECORD.replace(",2,", ",two,")
DESIGNED = build_strict_feed(datetime(2026, 2, 13, 2, tzinfo=UTC))


@pytest.fixture
def root(tmp_path):
    return tmp_path / "site [a] 100%"


def read_lineage_ids(spark, root):
    pass_df = intake.get_intake_outputs(str(root)).read_pass(spark)
    return sorted(row.data_lineage_id for row in pass_df.collect())


def test_landing_zone_includes_hidden_nested_and_empty_files(spark, root):
    bodies = {
        "01022026/_a.csv": b"a",
        "01022026/x/y/.b": b"",
        "loose é+%20.gz": b"\xff",
    }
    drop(root, bodies)
    (root / "input" / "02022026").mkdir()
    objects = landing.read_landing_zone(spark, str(root))
    assert dict(objects.select("object_key", "body").collect()) == {
        f"input/{key}": body for key, body in bodies.items()
    }
    assert landing.read_landing_zone(spark, str(root), DAY).count() == 2


def test_daily_run_writes_outputs_and_copies_files_to_zones(spark, root):
    drop(
        root,
        {
            "01022026/a +%20é.csv": f"{GOOD_FILE}{BAD_RECORD}\n",
            "01022026/_b.csv": GOOD_FILE,
            "01022026/retry/_b.csv": f"{GOOD_FILE}{RECORD}\n",
            "01022026/empty.csv": b"",
            "02022026/tomorrow.csv": GOOD_FILE,
        },
    )
    outcome = intake.run_gated_pipeline(spark, str(root), DAY, copy_files=True)

    assert outcome == DayOutcome(
        DAY, "Pass", None, n_files=4, n_accepted=3, n_pass=4, n_reject=1
    )
    assert read_lineage_ids(spark, root) == ["_b", "_b", "_b", "a +%20é"]
    assert intake.read_stored_outcomes(spark, str(root)).collect() == [
        (DAY, "Pass", 4, 3, 4, 1)
    ]
    zones = root / "validated-files"
    assert (zones / "pass/01022026/_b.csv").read_text() == f"{GOOD_FILE}{RECORD}\n"
    assert (zones / "fail/01022026/empty.csv").exists()
    assert (root / "input/01022026/empty.csv").exists()


def test_second_file_on_same_day_does_not_duplicate_rows(spark, root):
    for name in ("a", "b"):
        drop(root, {f"01022026/{name}.csv": GOOD_FILE})
        intake.run_gated_pipeline(spark, str(root), DAY)
    assert read_lineage_ids(spark, root) == ["a", "b"]
    assert gating.read_ledger(spark, str(root)).count() == 2


def test_day_without_accepted_files_writes_no_rows(spark, root):
    assert intake.run_gated_pipeline(spark, str(root), DAY) == DayOutcome(
        DAY, "Fail", "No input files"
    )
    drop(root, {"01022026/a.txt": GOOD_FILE})
    outcome = intake.run_gated_pipeline(spark, str(root), DAY)
    assert outcome == DayOutcome(DAY, "Fail", "No files passed validation", n_files=1)
    assert not (root / "output").exists()


def test_manifest_differences_only_warn(spark, tmp_path, caplog):
    objects = make_landing_zone(spark, {"input/01022026/a.csv": GOOD_FILE})
    with caplog.at_level(logging.WARNING, "dropgate"):
        outcome = intake.run_daily_intake(
            objects, str(tmp_path), DAY, manifest="b.csv, "
        )
    assert (outcome.status, outcome.n_pass) == ("Pass", 1)
    assert "missing: 1, such as 'b.csv'" in caplog.text
    assert "extra: 1, such as 'a.csv'" in caplog.text


def test_backfill_matches_daily_run(spark, awkward_dir, tmp_path):
    objects = drop_files(spark, awkward_dir)
    backfill_dir = str(tmp_path / "at once")
    daily_dir = str(tmp_path / "alone")
    outcomes = intake.run_intake(objects, backfill_dir)
    assert intake.run_daily_intake(objects, daily_dir, DAY) in outcomes
    for read_method in ("read_pass", "read_rejects"):
        backfill_df = getattr(intake.get_intake_outputs(backfill_dir), read_method)(
            spark
        )
        daily_df = getattr(intake.get_intake_outputs(daily_dir), read_method)(spark)
        assert_same_rows(backfill_df.filter(backfill_df.batch_date == DAY), daily_df)


@pytest.mark.parametrize("piece_bytes", [23, 90, 400])
def test_chunked_read_matches_whole_file_read(
    spark, root, tmp_path, monkeypatch, piece_bytes
):
    rng = Random(piece_bytes)
    quote_heavy = ["".join(rng.choices('aé,""\n\n\r', k=900)) for _ in range(25)]
    contents = [
        *[body for _, _, body in awkward.drop_files(rng)],
        *[
            awkward.BOM + GOOD_FILE.replace("Name", '"Name"') + records
            for records in quote_heavy
        ],
        HEADER + "\n,,hotel" * 300 + f"\n{RECORD}",
        HEADER + "\n,,hotel" * 300,
        f'"{GOOD_FILE * 9}',
        (GOOD_FILE * 30).encode() + b"\xff\n" + GOOD_FILE.encode() * 3,
    ]
    bodies = {f"01022026/{number}.csv": body for number, body in enumerate(contents)}
    bodies["01022026/large.txt"] = GOOD_FILE * 30
    drop(root, bodies)
    whole_files = make_landing_zone(
        spark, {f"input/{key}": body for key, body in bodies.items()}
    )
    monkeypatch.setattr(landing, "PIECE_BYTES", piece_bytes)
    chunks = landing.read_pieces(spark, str(root), "input/")
    assert chunks.rows.count() > 2 * len(bodies)
    assert_same_rows(records.csv_records(chunks), records.csv_records(whole_files))

    results = []
    for objects, folder in (
        (chunks, str(tmp_path / "cut")),
        (whole_files, str(tmp_path / "whole")),
    ):
        intake.run_intake(objects, folder)
        outputs = intake.get_intake_outputs(folder)
        ledger = gating.read_ledger(spark, folder).drop("modified_at")
        validated_df = validate_records(landing.Pieces.of(objects).rows, DESIGNED).drop(
            "block_number"
        )
        results.append(
            [
                ledger,
                outputs.read_pass(spark),
                outputs.read_rejects(spark),
                validated_df,
            ]
        )
    for chunked_df, whole_file_df in zip(*results):
        assert_same_rows(chunked_df, whole_file_df)


def test_reports_read_each_file_once_without_chunking(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "PIECE_BYTES", 100)
    bodies = {
        "01022026/large.csv": GOOD_FILE + f"{RECORD}\n" * 30,
        "01022026/a+b %41: é.csv": GOOD_FILE + f"{RECORD}\n" * 30,
        "01022026/_x=1/one.txt": "same start " * 30 + "1",
        "01022026/two.txt._COPYING_": "same start " * 30 + "2",
        "01022026/latin+%20.csv": (GOOD_FILE + f"café {RECORD}\n" * 30).encode(
            "latin-1"
        ),
        "01022026/empty.csv": "",
    }
    drop(root, bodies)
    for key in bodies:
        os.utime(root / "input" / key, (NOON.timestamp(), NOON.timestamp()))
    stored_df = landing.read_landing_zone(spark, str(root))
    in_memory_df = make_landing_zone(
        spark, {f"input/{key}": body for key, body in bodies.items()}
    )
    assert "binaryFile" in get_physical_plan(stored_df)
    for build_report in (
        inventory.file_inventory,
        records.csv_records,
        reports.resent_files,
        lambda objects: gate.file_check_matrix(objects, LISTINGS_FEED),
        lambda objects: reports.late_files(objects, LISTINGS_FEED),
        lambda objects: recovery.recode_refused_files(
            objects, str(tmp_path / "new"), LISTINGS_FEED
        ),
    ):
        assert_same_rows(build_report(stored_df), build_report(in_memory_df))
    with pytest.raises(AttributeError):
        inventory.file_inventory(landing.read_pieces(spark, str(root), "input/"))


def test_files_with_cr_line_endings_or_long_lines_are_chunked(spark, root, monkeypatch):
    monkeypatch.setattr(landing, "PIECE_BYTES", 200)
    monkeypatch.setattr(landing, "_LINE_SEARCH_BYTES", 4)
    drop(root, {"01022026/a.csv": HEADER + f"\r{RECORD}" * 50})
    chunks = landing.read_pieces(spark, str(root), "input/")
    assert max(len(chunk.body) for chunk in chunks.rows.collect()) < 400
    assert intake.run_intake(chunks, str(root))[0].n_pass == 50


def test_failed_rerun_clears_existing_rows_for_that_day(spark, root):
    mixed_body = f"{GOOD_FILE}{BAD_RECORD}\n"
    drop(root, {f"0{day}022026/a.csv": mixed_body for day in (1, 2, 3)})
    intake.run_intake(landing.read_landing_zone(spark, str(root)), str(root))

    def read_daily_counts():
        outcomes = sorted(intake.read_stored_outcomes(spark, str(root)).collect())
        return [
            (outcome.status, outcome.n_pass, outcome.n_reject) for outcome in outcomes
        ]

    drop(root, {"01022026/a.csv": f"Wrong,Header\n{RECORD}"})
    assert intake.run_gated_pipeline(spark, str(root), DAY).status == "Fail"
    assert read_daily_counts() == [("Fail", 0, 0), ("Pass", 1, 1), ("Pass", 1, 1)]

    drop(root, {"02022026/a.csv": "", "04022026/a.txt": GOOD_FILE})
    intake.run_intake(landing.read_landing_zone(spark, str(root)), str(root))
    assert read_daily_counts() == [
        ("Fail", 0, 0),
        ("Fail", 0, 0),
        ("Pass", 1, 1),
        ("Fail", 0, 0),
    ]
    assert not list(root.glob("output/*/*04022026"))
    assert gating.read_manifest(spark, str(root)).select("date_folder").collect() == [
        ("03022026",)
    ]


def test_intake_reads_each_file_once_and_logs_no_spurious_warnings(
    spark, tmp_path, caplog
):
    objects = make_landing_zone(
        spark, {"input/01022026/ a, b.csv": f"{GOOD_FILE}{BAD_RECORD}\n"}
    )
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    with caplog.at_level(logging.WARNING, "dropgate"):
        [outcome] = intake.run_intake(
            objects.mapInArrow(count_reads, objects.schema), str(tmp_path)
        )
    assert (read_count.value, outcome.n_pass, outcome.n_reject, caplog.text) == (
        1,
        1,
        1,
        "",
    )


def test_late_arriving_file_rebuilds_only_its_date_partition(spark, root):
    drop(root, {"01022026/a é+%20.csv": GOOD_FILE, "02022026/b.csv": GOOD_FILE})
    incremental_ingest(spark, str(root))
    before = read_data_files(root / "output")
    incremental_ingest(spark, str(root))
    assert read_data_files(root / "output") == before

    drop(root, {"01022026/late/_c.csv": GOOD_FILE, "02022026/empty.csv": b""})
    job = incremental_ingest(spark, str(root))
    after = read_data_files(root / "output")
    assert read_lineage_ids(spark, root) == ["_c", "a é+%20", "b"]
    assert {name for name in before if name in after} == {
        n for n in before if "02022026" in n
    }
    assert job.ledger().count() == 4


def test_incremental_ingest_counts_chunked_file_once(spark, root, monkeypatch):
    monkeypatch.setattr(landing, "PIECE_BYTES", 100)
    assert incremental_ingest(spark, str(root)).ledger().isEmpty()
    missing_fields_body = HEADER + "\n,,hotel" * 50
    drop(root, {"01022026/a.csv": f"{missing_fields_body}\n{RECORD}"})
    drop(root, {"01022026/b.csv": missing_fields_body})
    job = incremental_ingest(spark, str(root))
    reasons_df = job.ledger().select("file_name", "reason")
    assert sorted(reasons_df.collect()) == [
        ("a.csv", None),
        ("b.csv", "Missing mandatory fields"),
    ]
    assert job.outputs.read_pass(spark).count() == 1
    assert job.outputs.read_rejects(spark).count() == 50


def read_output(file):
    return list(csv.DictReader(file.read_text().splitlines()))


def read_current_outputs(spark, root, output_name):
    files_by_path = {}
    for day, (version, _) in DayVersions(spark, str(root)).snapshot().days.items():
        files = filter(
            Path.is_file, Path(version, output_name, f"{day:%d%m%Y}").rglob("*")
        )
        files_by_path |= {
            str(file.relative_to(Path(version, output_name))): file for file in files
        }
    return dict(sorted(files_by_path.items()))


def test_designed_intake_writes_separate_outputs_per_file(spark, tmp_path):
    objects = make_landing_zone(
        spark,
        {
            "input/01022026/a é.csv": f"{GOOD_FILE}{RECORD}\n{BAD_RECORD}\n{RECORD},tenth\n",
            "input/01022026/retry/a é.csv": GOOD_FILE,
            "input/01022026/b.csv": f"Name,Owner\n{RECORD}\n",
            "input/02022026/c.csv": HEADER,
        },
    )
    report = run_designed_intake(objects, str(tmp_path), DESIGNED, "strict_files")
    assert sorted(
        report.select("pass_name", "n_pass", "n_reject", "n_duplicate").collect()
    ) == [
        ("a é_pass.csv", 1, 0, 0),
        ("a é_pass.csv", 1, 3, 1),
        ("b_pass.csv", 0, 1, 0),
        ("c_pass.csv", 0, 0, 0),
    ]

    stems = ["01022026/a é", "01022026/b", "01022026/retry/a é", "02022026/c"]
    assert list(read_current_outputs(spark, tmp_path, "pass")) == [
        f"{stem}_pass.csv" for stem in stems
    ]
    pass_files, reject_files = (
        sorted(
            map(
                read_output, read_current_outputs(spark, tmp_path, output_name).values()
            ),
            key=len,
        )
        for output_name in ("pass", "reject")
    )
    assert [list(map(len, files)) for files in (pass_files, reject_files)] == [
        [0, 0, 1, 1],
        [0, 0, 1, 3],
    ]
    assert pass_files[-1][0]["Gis Easting"] == "3680000"
    assert pass_files[-1][0]["Data Lineage Id"] == "a é_20260213020000"
    assert reject_files[2][0]["Reject_Reason"] == "Schema mismatch"
    by_reason = {row["Reject_Reason"]: row for row in reject_files[3]}
    assert by_reason["Invalid Bedroom/Guest Limit"]["Bedroom Limit"] == "two"
    assert by_reason["Duplicate record"]["Name"] == "oak inn"
    malformed_row = by_reason["Incomplete record - missing fields"]
    assert json.loads(malformed_row["Whole Record"])[-1] == "tenth"

    query = "SELECT address, expiration_date FROM strict_files WHERE date_folder = '01022026'"
    assert spark.sql(query).collect() == [("1 Elm St", date(2025, 12, 25))] * 2

    new_objects = make_landing_zone(
        spark, {f"input/0{n}022026/d.csv": GOOD_FILE for n in (1, 3)}
    )
    run_designed_intake(new_objects, str(tmp_path), DESIGNED, "strict_files")
    stems = ["01022026/d", "02022026/c", "03022026/d"]
    assert list(read_current_outputs(spark, tmp_path, "pass")) == [
        f"{stem}_pass.csv" for stem in stems
    ]
    days = spark.sql("SELECT date_folder FROM strict_files ORDER BY 1").collect()
    assert days == [("01022026",), ("03022026",)]


def test_designed_intake_writes_every_duplicate_to_rejects(spark, tmp_path):
    objects = make_landing_zone(
        spark, {"input/01022026/a.csv": HEADER + f"\n{BAD_RECORD}" * 20_002}
    )
    run_designed_intake(objects, str(tmp_path), DESIGNED, "strict_copies")
    [rejects] = [
        file.read_bytes()
        for file in read_current_outputs(spark, tmp_path, "reject").values()
    ]
    assert (rejects.count(b"Duplicate record"), rejects.count(b"Invalid Bedroom")) == (
        20_001,
        1,
    )


def run_command(capsys, *arguments):
    exit_code = cli.main([str(argument) for argument in arguments])
    return exit_code, [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_jobs(root, capsys):
    drop(
        root, {"01022026/a.csv": f"{HEADER}\n{BAD_RECORD}", "02022026/b.csv": GOOD_FILE}
    )

    exit_code, [outcome] = run_command(capsys, "daily", root, "--date", "2026-02-01")
    assert (exit_code, outcome["status"], outcome["n_pass"], outcome["n_reject"]) == (
        0,
        "Pass",
        0,
        1,
    )
    exit_code, [outcome] = run_command(
        capsys, "daily", root, "--date", "2026-02-01", "--feed", "accounts"
    )
    assert (exit_code, outcome["reason"]) == (1, "No files passed validation")
    exit_code, [outcome] = run_command(
        capsys, "designed", root, "--date", "2026-02-01", "--table", "by_cli"
    )
    assert (exit_code, outcome["status"]) == (1, "Fail")

    exit_code, outcomes = run_command(capsys, "backfill", root)
    assert (exit_code, [outcome["n_pass"] for outcome in outcomes]) == (0, [0, 1])
    assert run_command(capsys, "compact", root) == (
        0,
        [{"month": "2026-02-01", "n_rows": 1}],
    )


@pytest.mark.usefixtures("spark")
def test_gate_and_job_as_separate_commands(root, capsys):
    drop(
        root,
        {
            "01022026/a, b.csv": f"{GOOD_FILE}{BAD_RECORD}\n",
            "01022026/c.txt": GOOD_FILE,
        },
    )
    exit_code, [outcome] = run_command(capsys, "gate", root)
    assert (exit_code, outcome["n_accepted"], (root / "output").exists()) == (
        0,
        1,
        False,
    )
    exit_code, [outcome] = run_command(capsys, "job", root, "01022026")
    assert (
        exit_code,
        [outcome[n] for n in ("n_missing", "n_extra", "n_pass", "n_reject")],
    ) == (0, [0, 0, 1, 1])
    exit_code, [outcome] = run_command(
        capsys, "job", root, "02022026", "--manifest", "a.csv"
    )
    assert (exit_code, outcome["reason"]) == (
        1,
        "No CSV files found in validated folder.",
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", ["backfill", "incremental"])
def test_copy_files_flag_populates_zones(root, capsys, command):
    expected_body = f"{GOOD_FILE}{RECORD}\n"
    for bodies in (
        {"01022026/z/a.csv": expected_body, "02022026/.b": ""},
        {"01022026/a.csv": GOOD_FILE},
    ):
        drop(root, bodies)
        run_command(capsys, command, root, "--copy-files")
    zones = root / "validated-files"
    zone_files = {
        str(p.relative_to(zones)): p.read_text()
        for p in zones.rglob("*")
        if p.is_file()
    }
    assert zone_files == {"pass/01022026/a.csv": expected_body, "fail/02022026/.b": ""}


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "column_profile" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "column_profile", awkward_dir, "--out", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
