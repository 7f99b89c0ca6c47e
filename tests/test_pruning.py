"""Tests that a run lists and opens only the directories and files it needs."""

import os
from datetime import timedelta

from pyspark.sql.functions import col

from dropgate import cli
from dropgate.functions.keys import PASS_PREFIX
from dropgate.operators.bloom import apply_bloom_filter
from dropgate.operators.inventory import select_batch
from dropgate.plans import folder_job
from dropgate.sources import landing
from dropgate.sources.tables import drop_files
from dropgate.streaming.files import incremental_ingest
from tests.support.files import drop, opened_under
from tests.support.tables import DAY, GOOD_FILE, make_dataframe, get_physical_plan

DAYS = [DAY, DAY + timedelta(days=1)]
THREE_DAY_FILES = {
    f"{folder}/a.csv": GOOD_FILE for folder in ("01012020", "01022026", "02022026")
}
TWO_DAY_PATHS = {"01022026", "01022026/a.csv", "02022026", "02022026/a.csv"}


def test_inventory_lists_files_without_opening_them(spark, tmp_path):
    drop(tmp_path, {"01022026/huge.csv": "", "01022026/sub/_a": "abc"})
    os.truncate(tmp_path / "input/01022026/huge.csv", 5 * 2**30)
    with opened_under(tmp_path / "input") as opened_paths:
        assert (
            cli.main(["inventory", str(tmp_path), "--out", str(tmp_path / "out")]) == 0
        )
    assert opened_paths == {"01022026", "01022026/sub"}
    inventory_df = spark.read.parquet(str(tmp_path / "out"))[
        "file_name", "batch_date", "size_bytes"
    ]
    assert sorted(inventory_df.collect()) == [
        ("_a", DAY, 3),
        ("huge.csv", DAY, 5 * 2**30),
    ]


def test_gate_and_folder_job_read_only_requested_dates(spark, tmp_path):
    drop(tmp_path, THREE_DAY_FILES)
    cli.main(["gate", str(tmp_path), "--date", "2020-01-01"])
    with opened_under(tmp_path / "input") as opened_by_gate:
        cli.main(["drain", str(tmp_path), "--run-no", "1", "--date", *map(str, DAYS)])
    empty_df = make_dataframe(spark, "batch_date date, file_name string", [])
    with opened_under(tmp_path / PASS_PREFIX) as opened_by_job:
        outcomes = folder_job.run_folder_jobs(
            spark, str(tmp_path), PASS_PREFIX, DAYS, empty_df
        )
    assert opened_by_gate == opened_by_job == TWO_DAY_PATHS
    assert [outcome.n_pass for outcome in outcomes] == [1, 1]


def test_multi_date_filter_is_pushed_down_to_table_scan(spark, awkward_dir):
    batch_df = select_batch(drop_files(spark, awkward_dir), *DAYS)
    assert get_physical_plan(batch_df).count("StringStartsWith(object_key,input/0") == 2
    assert {row.object_key[6:14] for row in batch_df.collect()} == {
        "01022026",
        "02022026",
    }


def test_regular_files_are_read_only_through_file_stream(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "read_ranges", None)
    drop(tmp_path, THREE_DAY_FILES)
    os.utime(tmp_path / "input/01012020/a.csv", (1, 1))
    with opened_under(tmp_path / "input") as opened_paths:
        incremental_ingest(spark, str(tmp_path), days=DAYS)
    assert opened_paths == TWO_DAY_PATHS
    with opened_under(tmp_path / "input") as opened_paths:
        job = incremental_ingest(spark, str(tmp_path))
    assert {path for path in opened_paths if path.endswith(".csv")} == {
        "01012020/a.csv"
    }
    assert job.outputs.read_pass(spark).count() == 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 3)
    counts_by_match = dict(
        apply_bloom_filter(df, keys_df, "id")
        .groupBy(col("id") % 3 == 0)
        .count()
        .collect()
    )
    assert counts_by_match[True] == 100_000 and counts_by_match.get(False, 0) < 20
