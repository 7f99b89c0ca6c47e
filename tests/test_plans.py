"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import pytest

from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.operators import gate, records
from dropgate.operators.cleanse import cleanse_batch
from dropgate.operators.inventory import get_latest_batch_date, select_batch
from dropgate.plans.designed import validate_records, expand_rejected_records
from dropgate.queries import QUERIES
from dropgate.sources.tables import drop_files, raw_listings
from tests.support.tables import DAY, get_physical_plan


def test_cleansing_runs_in_single_codegen_stage(spark, sample_dir):
    for output_df in cleanse_batch(raw_listings(spark, sample_dir), LISTINGS_FEED):
        plan_lines = get_physical_plan(output_df).splitlines()
        assert all("*(1)" in line for line in plan_lines if "FileScan" not in line)


def test_gate_avoids_shuffle_and_pushes_down_date_filter(spark, sample_dir):
    plan = get_physical_plan(
        gate.build_ledger_rows(
            select_batch(drop_files(spark, sample_dir), DAY), LISTINGS_FEED
        )
    )
    assert "Exchange" not in plan
    assert "StringStartsWith(object_key,input/01022026/)" in plan


def test_csv_scan_decodes_each_file_once_and_shuffles_once(spark, sample_dir):
    accepted_df = gate.get_accepted_files(drop_files(spark, sample_dir), LISTINGS_FEED)
    plan = get_physical_plan(records.scan_csv_files(accepted_df, LISTINGS_FEED))
    assert plan.count("isValid") == 1
    assert plan.count("Exchange") == 1


def test_skewed_and_regular_duplicates_share_one_file_scan(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(records, "RECORDS_PER_BLOCK", 1)
    rejected_df = expand_rejected_records(
        validate_records(drop_files(spark, sample_dir), LISTINGS_FEED)
    )
    result_df = rejected_df.select("object_key", "fields", "reject_reason")
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert "Union" in final_plan
    assert final_plan.count("FileScan") == 1


def test_get_latest_batch_date_does_not_read_file_bodies(spark, sample_dir):
    unreadable_body_df = drop_files(spark, sample_dir).selectExpr(
        "object_key", "CAST(raise_error('a body was read') AS BINARY) AS body"
    )
    assert get_latest_batch_date(unreadable_body_df)


@pytest.mark.parametrize("name", ["top_rejected_values", "reject_review_sample"])
def test_group_limits_apply_before_shuffle(spark, sample_dir, name):
    assert ", Partial" in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["volume_anomalies"](spark, sample_dir))
    assert "ReadSchema: struct<batch_date:date,file_name:string>" in plan
