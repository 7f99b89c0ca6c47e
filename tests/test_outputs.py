"""Tests for the output files written by the cleansing job."""

import csv
import time
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, date_add, lit, raise_error, when

from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.operators import layout
from dropgate.operators.cleanse import cleanse_batch
from dropgate.plans.cleansing import CleanseJob, count_stored_rows
from dropgate.sources.outputs import CsvOutputs, TableOutputs
from dropgate.sources.tables import raw_listings
from tests.support.tables import (
    DAY,
    HEADER,
    assert_same_rows,
    read_data_files,
    make_listings,
)

NEXT_DAY = DAY + timedelta(days=1)
INVALID_VALUES = {"guest_limit": " 3"}
BOTH_OUTPUT_TYPES = pytest.mark.parametrize("kind", [CsvOutputs, TableOutputs])


def counts_by_day(spark, outputs):
    counts_df = count_stored_rows(spark, outputs).select(
        "batch_date", "n_pass", "n_bad_guest"
    )
    return {day: (n_pass, n_reject) for day, n_pass, n_reject in counts_df.collect()}


def read_with_csv_module(folder):
    headers, records = set(), []
    for path in sorted(folder.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        headers.add(",".join(header))
        records += data_rows
    return headers, records


def test_csv_outputs_have_declared_headers_and_preserve_values(spark, tmp_path):
    raw_df = make_listings(
        spark, {}, {**INVALID_VALUES, "name": ' say "hi",\nthen go\\ '}
    )
    CleanseJob(raw_df, CsvOutputs(str(tmp_path), LISTINGS_FEED)).run()

    headers, records = read_with_csv_module(tmp_path / "pass" / "date_folder=01022026")
    assert headers == {
        "Name,Address,Type,Bedroom Limit,Guest Limit,Expiration Date,"
        "Loc_Latitude,Loc_Longitude,GIS_Easting,GIS_Northing,Data_Lineage_ID"
    }
    expected_line = (
        "Oak Inn,1 elm st,hotel,2,4,2025-12-25,29.9,-90.1,3680000,530000,good"
    )
    assert records == [expected_line.split(",")]

    headers, [record] = read_with_csv_module(
        tmp_path / "reject" / "date_folder=01022026"
    )
    assert headers == {f"{HEADER},Reject_Reason"}
    assert record[0] == ' say "hi",\nthen go\\ '
    assert (record[4], record[9]) == (" 3", "Invalid Guest Limit")


def assert_round_trip(spark, raw_df, outputs):
    CleanseJob(raw_df, outputs).run()
    stored_dfs = (outputs.read_pass(spark), outputs.read_rejects(spark))
    for actual_df, expected_df in zip(stored_dfs, cleanse_batch(raw_df, LISTINGS_FEED)):
        assert_same_rows(actual_df, expected_df.select(actual_df.columns))


@BOTH_OUTPUT_TYPES
def test_edge_case_rows_round_trip(spark, awkward_dir, tmp_path, kind):
    assert_round_trip(
        spark, raw_listings(spark, awkward_dir), kind(str(tmp_path), LISTINGS_FEED)
    )


cells = st.none() | st.text(max_size=4) | st.text('a ,"\\\r\n\t#\0', max_size=5)


@settings(max_examples=5)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(["name", "type", "y"], cells)), min_size=100
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, overrides):
    raw_df = make_listings(
        spark, *overrides, *[{**override, **INVALID_VALUES} for override in overrides]
    )
    assert_round_trip(
        spark, raw_df, CsvOutputs(str(tmp_path_factory.mktemp("any")), LISTINGS_FEED)
    )


@BOTH_OUTPUT_TYPES
def test_rerun_overwrites_its_partitions_and_clears_stale_rows(spark, tmp_path, kind):
    outputs = kind(str(tmp_path), LISTINGS_FEED)
    CleanseJob(
        make_listings(spark, {}, INVALID_VALUES, {"batch_date": NEXT_DAY}), outputs
    ).run()
    assert counts_by_day(spark, outputs) == {DAY: (1, 1), NEXT_DAY: (1, 0)}

    assert CleanseJob(make_listings(spark, {}, {}), outputs).run() == {DAY: (2, 0)}
    assert counts_by_day(spark, outputs) == {DAY: (2, 0), NEXT_DAY: (1, 0)}

    CleanseJob(make_listings(spark, INVALID_VALUES), outputs).run()
    assert counts_by_day(spark, outputs) == {DAY: (0, 1), NEXT_DAY: (1, 0)}


def test_empty_partition_contains_only_header(spark, tmp_path):
    CleanseJob(make_listings(spark, {}), CsvOutputs(str(tmp_path), LISTINGS_FEED)).run()
    assert list(read_data_files(tmp_path / "reject").values()) == [
        f"{HEADER},Reject_Reason\n".encode()
    ]


def test_on_empty_skip_keeps_stale_rows(spark, tmp_path):
    outputs = CsvOutputs(str(tmp_path), LISTINGS_FEED)
    CleanseJob(make_listings(spark, INVALID_VALUES), outputs).run()
    CleanseJob(make_listings(spark, {}), outputs, on_empty="skip").run()
    assert counts_by_day(spark, outputs) == {DAY: (1, 1)}


def test_rerun_recovers_from_crash_between_pass_and_reject_writes(spark, tmp_path):
    outputs = CsvOutputs(str(tmp_path), LISTINGS_FEED)
    CleanseJob(make_listings(spark, INVALID_VALUES, INVALID_VALUES), outputs).run()
    corrected_df = make_listings(spark, {}, {})
    CleanseJob(corrected_df, outputs).write_pass()
    assert counts_by_day(spark, outputs) == {DAY: (2, 2)}
    CleanseJob(corrected_df, outputs).run()
    assert counts_by_day(spark, outputs) == {DAY: (2, 0)}


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    outputs = CsvOutputs(str(tmp_path), LISTINGS_FEED)
    CleanseJob(make_listings(spark, {}), outputs).run()
    files_before = read_data_files(tmp_path)
    failing_df = make_listings(spark, {}, {}).withColumn(
        "x", when(col("row_id") == 1, raise_error("lost")).otherwise("1")
    )
    with pytest.raises(Exception, match="lost"):
        CleanseJob(failing_df, outputs).run()
    assert read_data_files(tmp_path) == files_before


@BOTH_OUTPUT_TYPES
def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, tmp_path, kind):
    def fail_first_attempts(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

    raw_df = raw_listings(spark, awkward_dir).repartition(4, "batch_date")
    assert_round_trip(
        spark,
        raw_df.mapInArrow(fail_first_attempts, raw_df.schema),
        kind(str(tmp_path), LISTINGS_FEED),
    )


def generate_rows(spark, n_rows, n_partitions, day_offset):
    template = make_listings(spark, {}).drop("row_id", "batch_date").first().asDict()
    df = spark.range(n_rows, numPartitions=n_partitions).withColumnRenamed(
        "id", "row_id"
    )
    batch_date = date_add(lit(date(2026, 1, 1)), day_offset.cast("int"))
    return df.withColumns(
        {"batch_date": batch_date, **{k: lit(v) for k, v in template.items()}}
    )


def test_write_compacts_scattered_dates_and_splits_skewed_date(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 1_000)
    row_id = col("row_id")
    raw_df = generate_rows(
        spark, 6_000, 30, when(row_id % 2 == 0, 0).otherwise(row_id % 20)
    )
    CleanseJob(raw_df, CsvOutputs(str(tmp_path), LISTINGS_FEED)).write_pass()
    row_counts = [body.count(b"\n") - 1 for body in read_data_files(tmp_path).values()]
    assert sum(row_counts) == 6_000
    assert len(row_counts) <= 11 + 6
    assert max(row_counts) < 1_500


def test_constant_columns_do_not_stall_the_planner(spark, tmp_path):
    raw_df = generate_rows(spark, 1_000, 50, col("row_id") % 9).distinct()
    constant_df = raw_df.withColumns(
        {name: lit("same") for name in LISTINGS_FEED.columns}
    )
    start_time = time.monotonic()
    layout.repartition_by_folder(constant_df, ["batch_date"], 1_000, 9).write.parquet(
        str(tmp_path / "out")
    )
    assert time.monotonic() - start_time < 30


def test_date_ordered_rows_are_written_without_shuffle(spark, tmp_path):
    raw_df = generate_rows(spark, 600, 6, col("row_id") / 200)
    CleanseJob(raw_df, CsvOutputs(str(tmp_path), LISTINGS_FEED)).write_pass()
    assert [body.count(b"\n") - 1 for body in read_data_files(tmp_path).values()] == [
        100
    ] * 6


def test_few_late_rows_per_task_do_not_trigger_shuffle(spark, tmp_path):
    row_id = col("row_id")
    day_offset = when(row_id % 1_000 == 0, row_id / 1_000 % 4).otherwise(
        row_id / 60_000
    )
    raw_df = generate_rows(spark, 240_000, 12, day_offset)
    CleanseJob(raw_df, CsvOutputs(str(tmp_path), LISTINGS_FEED)).write_pass()
    row_counts = sorted(
        body.count(b"\n") - 1 for body in read_data_files(tmp_path).values()
    )
    assert row_counts == [5] * 36 + [19_985] * 12
