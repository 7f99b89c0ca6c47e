"""Test sketches and samples against exact results computed without Spark."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from dropgate.definitions import expand_includes
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.reports import profiles, queries, rejects
from dropgate.sources.tables import raw_listings
from tests.support.tables import (
    DAY,
    row_multiset,
    read_data_files,
    make_listings,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_reference_rows(data_dir):
    """Return every raw row with its parsed values, computed by the reference SQL."""
    return run_sql(
        expand_includes("WITH {{listings}} FROM listings"), data_dir
    ).to_pylist()


def assert_frequent_values(actual, counts_by_column):
    estimates = {(row.column_name, row.value): row for row in actual}
    assert len(estimates) == len(actual)
    for column, counts in counts_by_column.items():
        total = counts.total()
        frequent = {
            (column, value) for value, count in counts.items() if 1_000 * count >= total
        }
        assert frequent <= estimates.keys()
    for (column, value), row in estimates.items():
        count, total = counts_by_column[column][value], counts_by_column[column].total()
        assert row.n_values == total
        assert 2_000 * count >= total
        assert 2_000 * abs(row.estimated_count - count) <= total


def test_frequent_values(spark, data_dir):
    rows = load_reference_rows(data_dir)
    counts = {
        column: Counter(row[column] for row in rows if row[column] is not None)
        for column in ("name", "address", "location")
    }
    assert_frequent_values(queries.frequent_values(spark, data_dir).collect(), counts)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 1_000 == 0, "").when(row_id % 2_500 == 1, "rare")
    value = value.when(row_id < 900, "early").otherwise(row_id.cast("string"))
    df = spark.range(400_000, numPartitions=7).select(value.alias("name"))
    counts = Counter(df.toArrow()["name"].to_pylist())
    actual = profiles.frequent_values(df, ["name"]).collect()
    assert_frequent_values(actual, {"name": counts})
    assert {row.value for row in actual} == {"", "early"}


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    measures = {"bedroom_limit": "bedrooms", "guest_limit": "guests"}
    measures |= {"gis_easting": "easting", "gis_northing": "northing"}
    groups = defaultdict(list)
    for row in load_reference_rows(data_dir):
        for measure, column in measures.items():
            if row["reject_reason"] is None and row[column] is not None:
                groups[row["batch_date"], measure].append(row[column])

    actual = queries.approx_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        values = sorted(groups[row[:2]])
        assert row.n_values == len(values)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank / len(values) <= quantile + 0.005
            assert upper_rank / len(values) >= quantile - 0.005


def test_distinct_addresses(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in load_reference_rows(data_dir):
        if row["address_key"]:
            keys_by_day[row["batch_date"]].append(row["address_key"])

    actual = queries.approx_distinct_addresses(spark, data_dir).collect()
    assert {row.batch_date: row.n_rows for row in actual} == {
        d: len(k) for d, k in keys_by_day.items()
    }
    for row in actual:
        estimates = {
            1: row.distinct_day,
            7: row.distinct_week,
            9_999: row.distinct_total,
        }
        for window_days, estimate in estimates.items():
            days = [
                day
                for day in keys_by_day
                if 0 <= (row.batch_date - day).days < window_days
            ]
            exact = len({key for day in days for key in keys_by_day[day]})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_incremental_address_summary_write_preserves_existing_files(spark, tmp_path):
    profiles.write_address_summaries(
        make_listings(spark, {}, {"address": "2 oak"}), str(tmp_path)
    )
    files_before = read_data_files(tmp_path)
    later_row = {"batch_date": DAY + timedelta(days=7), "address": " 1 ELM ST"}
    profiles.write_address_summaries(make_listings(spark, later_row), str(tmp_path))
    assert files_before.items() < read_data_files(tmp_path).items()
    daily_rows = sorted(
        profiles.approx_distinct_addresses(spark, str(tmp_path)).collect()
    )
    assert [row[1:] for row in daily_rows] == [(2, 2, 2, 2), (1, 1, 1, 2)]


def test_similar_files(spark, data_dir):
    records = defaultdict(set)
    for row in load_reference_rows(data_dir):
        records[row["batch_date"], row["file_name"]].add(
            tuple(row[c] for c in LISTINGS_FEED.columns)
        )
    jaccard_by_pair = {
        (*a, *b): len(records[a] & records[b]) / len(records[a] | records[b])
        for a, b in combinations(sorted(records), 2)
    }

    rows = queries.similar_files(spark, data_dir).collect()
    actual = {row[:4]: row for row in rows}
    assert len(actual) == len(rows)
    assert {pair for pair, value in jaccard_by_pair.items() if value >= 0.85} <= set(
        actual
    )
    for pair, row in actual.items():
        assert row.similarity == pytest.approx(jaccard_by_pair[pair])
        assert row.similarity >= 0.8
        assert row.n_records_a == len(records[pair[:2]])
        assert row.n_records_b == len(records[pair[2:]])


def test_review_sample_has_exact_stratum_sizes_and_unchanged_rows(spark, data_dir):
    rejected = {
        row["row_id"]: row
        for row in load_reference_rows(data_dir)
        if row["reject_reason"]
    }
    stratum_sizes = Counter(
        (row["batch_date"], row["reject_reason"]) for row in rejected.values()
    )

    sample = queries.reject_review_sample(spark, data_dir).collect()
    assert len({row.row_id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(n, 20) for key, n in stratum_sizes.items()
    }
    for row in sample:
        assert row.stratum_size == stratum_sizes[row[1:3]]
        assert list(row[4:]) == [
            rejected[row.row_id][c] for c in ["file_name", *LISTINGS_FEED.columns]
        ]


def test_review_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    raw_df = raw_listings(spark, awkward_dir)
    sample = row_multiset(rejects.reject_review_sample(raw_df, size=3, seed=1))
    repartitioned_df = raw_df.repartition(7).sortWithinPartitions("name")
    assert (
        row_multiset(rejects.reject_review_sample(repartitioned_df, size=3, seed=1))
        == sample
    )
    assert row_multiset(rejects.reject_review_sample(raw_df, size=3, seed=2)) != sample


def test_review_sample_is_uniform_across_row_positions(spark):
    days = [DAY + timedelta(days=offset) for offset in range(400)]
    rows = [{"batch_date": day, "guest_limit": "x"} for day in days for _ in range(5)]
    sample_df = rejects.reject_review_sample(make_listings(spark, *rows), size=2)
    position_counts = Counter(row.row_id % 5 for row in sample_df.collect())
    assert all(abs(position_counts[position] - 160) < 40 for position in range(5))
