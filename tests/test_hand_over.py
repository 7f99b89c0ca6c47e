"""Tests for running the gate and the job separately, and for jobs that consume their records."""

from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.plans import feedback, folder_job, gating, queries, recovery, replay
from dropgate.plans.folder_job import FolderOutcome
from dropgate.sources import objects as storage
from dropgate.sources.landing import read_objects
from dropgate.sources.tables import drop_files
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

BAD_RECORD = RECORD.replace(",2,", ",two,")
PASS_ZONE = "validated-files/pass/"


def write_files(root, bodies):
    for key, body in bodies.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(body)


def test_folder_job_reads_all_files_and_only_warns_on_manifest_mismatch(
    spark, tmp_path, caplog
):
    included_files = {
        "a.csv": f"{GOOD_FILE}{BAD_RECORD}\n",
        "_b.csv": GOOD_FILE,
        "only.csv": HEADER,
    }
    ignored_files = {"c.CSV": GOOD_FILE, "sub/d.csv": GOOD_FILE}
    write_files(tmp_path / "elsewhere/01022026", included_files | ignored_files)
    for _ in range(2):
        outcome = folder_job.run_folder_job(
            spark, str(tmp_path), "elsewhere/", "01022026", " a.csv,,gone.csv, a.csv"
        )
    assert outcome == FolderOutcome(
        DAY, "Pass", None, 3, n_missing=1, n_extra=2, n_pass=2, n_reject=1
    )
    assert "1 missing, 2 extra" in caplog.text
    output_df = folder_job.read_output(spark, str(tmp_path)).select(
        "batch_date", "data_lineage_id"
    )
    assert sorted(output_df.collect()) == [(DAY, "_b"), (DAY, "a")]
    rejects = b"".join(
        read_data_files(tmp_path / folder_job.REJECT_PREFIX / "01022026").values()
    )
    assert rejects.count(b",two,") == rejects.count(b"Invalid Bedroom Limit") == 1


def test_failed_folder_writes_nothing_and_does_not_block_others(spark, tmp_path):
    bodies = {
        "01022026/a.csv": GOOD_FILE,
        "01022026/b.csv": "Name\nx",
        "02022026/a.csv": GOOD_FILE,
    }
    write_files(tmp_path / PASS_ZONE, {**bodies, "03022026/a.txt": GOOD_FILE})
    days = [DAY + timedelta(days=n) for n in range(3)]
    empty_manifest_df = make_dataframe(spark, "batch_date date, file_name string", [])
    outcomes = folder_job.run_folder_jobs(
        spark, str(tmp_path), PASS_ZONE, days, empty_manifest_df
    )
    assert [outcome.reason for outcome in outcomes] == [
        "Header mismatch",
        None,
        folder_job.NO_CSV_FILES,
    ]
    for zone in (folder_job.OUTPUT_PREFIX, folder_job.REJECT_PREFIX):
        assert [folder.name for folder in (tmp_path / zone).iterdir()] == ["02022026"]


def test_zones_store_exact_copy_of_last_file_by_key(spark, tmp_path):
    bodies = {
        "a/x.gz": b"first",
        "b/x.gz": b"\xff\x00",
        "_é %20+.csv": GOOD_FILE,
        "sub/": b"",
    }
    objects = make_landing_zone(
        spark, {f"input/01022026/{key}": body for key, body in bodies.items()}
    )
    for _ in range(2):
        routes = gating.store_in_zones(
            objects, gating.build_file_ledger(objects), str(tmp_path)
        )
    contents = gating.read_zone_contents(spark, str(tmp_path), routes)
    assert sorted(contents.select("dest_key", "n_sources", "size_bytes").collect()) == [
        ("validated-files/fail/01022026/x.gz", 2, 2),
        ("validated-files/pass/01022026/_é %20+.csv", 1, len(GOOD_FILE)),
    ]
    assert (tmp_path / "validated-files/fail/01022026/x.gz").read_bytes() == b"\xff\x00"


def test_failed_write_leaves_no_partial_file_in_zone(spark, tmp_path):
    unwritable_df = make_dataframe(
        spark, "dest_key string, body binary", [("zone/a.csv", None)]
    )
    with pytest.raises(Py4JJavaError):
        storage.put_objects(unwritable_df, str(tmp_path))
    assert not list((tmp_path / "zone").iterdir())


def test_read_partition_count_is_bounded_for_many_files(spark, tmp_path):
    objects = [
        (f"zone/{number % 3}/{number}.csv", b"%d" % number) for number in range(400)
    ]
    storage.put_objects(
        make_dataframe(spark, "dest_key string, body binary", objects), str(tmp_path)
    )
    assert not list((tmp_path / storage.STAGING_PREFIX).iterdir())
    stored_df = read_objects(spark, str(tmp_path), "zone/")
    assert sorted(stored_df.select("object_key", "body").collect()) == sorted(objects)
    assert stored_df.rdd.getNumPartitions() <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_replay_uses_latest_successful_run_per_site_and_date(spark, tmp_path):
    def noon_plus(minutes):
        return NOON + timedelta(minutes=minutes)

    arrivals = [
        ("a.csv", 0),
        ("b.csv", 10),
        ("late.csv", 11),
        ("sub/c.csv", 0),
        ("d.CSV", 0),
    ]
    objects = [
        (f"{PASS_ZONE}01022026/{name}", "site", 1, noon_plus(minutes))
        for name, minutes in arrivals
    ]
    runs = [
        (1, "site", PASS_ZONE, "01022026", None, noon_plus(-1)),
        *[(2, "site", PASS_ZONE, "01022026", None, noon_plus(10))] * 2,
        (3, "site", PASS_ZONE, "01022026", None, noon_plus(10)),
        (4, "site", PASS_ZONE, "01022026", None, noon_plus(0)),
        (5, "site", "validated-files/fail/", "01022026", None, noon_plus(99)),
        (6, "site", PASS_ZONE, "1022026", None, noon_plus(99)),
    ]
    rows = [
        {"file_name": "a.csv"},
        {"file_name": "a.csv", "guest_limit": "-"},
        {"file_name": "late.csv"},
    ]
    tables = (
        make_dataframe(spark, "job_runs", runs),
        make_dataframe(spark, "zone_objects", objects),
        make_listings(spark, *rows),
    )
    for _ in range(2):
        report = replay.replay_job_runs(*tables, str(tmp_path), LISTINGS_FEED)
    assert sorted(report.collect()) == [
        ("site", "01022026", 5, 2, 3, 2, 1, 1),
        ("site", "1022026", 1, 1, None, 0, 0, 0),
    ]
    for output_name, row_id in (("pass", 0), ("reject", 1)):
        output_df = spark.read.parquet(str(tmp_path / output_name))
        assert output_df.select("bucket", "batch_date", "row_id").collect() == [
            ("site", DAY, row_id)
        ]


@pytest.mark.usefixtures("everything_is_hot")
class TestAcrossBlocks:
    def test_rejects_are_located_by_record_line_and_field(self, spark, tmp_path):
        header = (
            "﻿Guest Limit,Name,Address,Type,Bedroom Limit,Expiration Date,Location,X,Y"
        )
        lines = [
            header,
            '4,"two\nlines"',
            "",
            '" 4",inn',
            "4,inn",
            "4,,,hotel",
            "x,inn,,,y",
        ]
        objects = make_landing_zone(spark, {"input/01022026/a.csv": "\r\n".join(lines)})
        locations_df = feedback.locate_rejects(objects, str(tmp_path), LISTINGS_FEED)
        assert sorted(
            locations_df.drop("object_key", "batch_date", "file_name").collect()
        ) == [
            (2, 5, "Invalid Guest Limit", 1, " 4"),
            (4, 7, "Missing mandatory fields", None, None),
            (5, 8, "Invalid Bedroom Limit", 5, "y"),
        ]


def test_remapping_rejected_files_uses_first_position_of_each_column(spark, tmp_path):
    bodies = {
        "a": "w,x,y,z\n\n4,1 elm st,inn,other\nmany,,inn\n4",
        "b": "w,x\ninn,4",
        "c": "\n\n",
    }
    objects = make_landing_zone(
        spark, {f"input/01022026/{n}.csv": body for n, body in bodies.items()}
    )
    mappings = {
        "a": ["guest_limit", "address", "name", "name"],
        "b": ["name", "unknown"],
    }
    predictions_df = make_dataframe(
        spark,
        "object_key string, position int, predicted_column string",
        [
            (f"input/01022026/{n}.csv", *indexed_column)
            for n, columns in mappings.items()
            for indexed_column in enumerate(columns, 1)
        ],
    )
    for _ in range(2):
        report = recovery.remap_refused_files(
            objects, predictions_df, str(tmp_path), LISTINGS_FEED
        )
    assert [row[2:] for row in sorted(report.collect())] == [
        (mappings["a"], "Pass", 3, 1, 2),
        (mappings["b"], "Fail", 1, 0, 0),
        ([], "Fail", 0, 0, 0),
    ]
    recovered_df = spark.read.parquet(str(tmp_path / "pass"))
    assert recovered_df.select("file_name", "name", "guest_limit").collect() == [
        ("a.csv", "Inn", 4)
    ]


def test_most_rejected_sample_files_are_recovered(spark, sample_dir):
    report = queries.remapped_files(spark, sample_dir)
    rejected_df = gating.build_file_ledger(drop_files(spark, sample_dir)).filter(
        "reason = 'Header mismatch'"
    )
    assert_same_rows(report.select("object_key"), rejected_df.select("object_key"))
    passed_files = report.filter("status = 'Pass'").collect()
    assert len(passed_files) > report.count() / 2
    assert all(file.n_pass + file.n_reject == file.n_records for file in passed_files)
