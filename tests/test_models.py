"""Model tests: accuracy on held-out rows, label leakage and edge-case inputs."""

import math
from collections import Counter
from datetime import timedelta
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, when

from dropgate.definitions import expand_includes
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.models import queries
from dropgate.models.columns import infer_columns
from dropgate.models.grid import impute_grid
from dropgate.models.imputation import impute_guest_limit, impute_type, is_held_out
from dropgate.models.unusual import score_file_anomalies
from dropgate.sources.tables import drop_files, raw_listings
from tests.support.tables import (
    DAY,
    HEADER,
    row_multiset,
    make_landing_zone,
    make_listings,
    run_sql,
)

HELD_OUT = "coalesce(length(trim(address, ' ')) % 5 = 0, false) AS held_out"
VALID = "reject_reason IS NULL"


def load_reference_labels(data_dir, label_expr, condition):
    """Return a mapping from row ID to ``(held_out, label)``."""
    query = f"SELECT row_id, {HELD_OUT}, {label_expr} AS label FROM listings WHERE {condition}"
    rows = run_sql(expand_includes("WITH {{listings}} " + query), data_dir).to_pylist()
    return {row["row_id"]: (row["held_out"], row["label"]) for row in rows}


def split(rows):
    targets = {key: row for key, row in rows.items() if row[0] or row[1] is None}
    return targets, [label for key, (_, label) in rows.items() if key not in targets]


def predicted_types(spark, data_dir):
    targets, train_labels = split(
        load_reference_labels(data_dir, "nullif(lower(trim(type, ' ')), '')", VALID)
    )
    predictions = queries.impute_type(spark, data_dir).collect()
    assert sorted((row[0], row[1:3]) for row in predictions) == sorted(targets.items())
    assert {row.predicted_type for row in predictions} <= set(train_labels)
    return [row for row in predictions if row.label], train_labels


def predicted_guests(spark, data_dir):
    targets, train_labels = split(
        load_reference_labels(
            data_dir, "if(guests BETWEEN 1 AND 500, guests, NULL)", VALID
        )
    )
    predictions = queries.impute_guest_limit(spark, data_dir).collect()
    assert sorted((row[0], row[1:3]) for row in predictions) == sorted(targets.items())
    assert all(1 <= row.predicted_guests <= 500 for row in predictions)
    return [row for row in predictions if row.label], train_labels


def grid_errors(spark, data_dir):
    label_expr = (
        "CASE WHEN easting::BIGINT + northing IS NOT NULL THEN [easting, northing] END"
    )
    bbox_filter = "latitude BETWEEN 25 AND 35 AND longitude BETWEEN -95 AND -85"
    targets, _ = split(load_reference_labels(data_dir, label_expr, bbox_filter))
    predictions = queries.impute_grid(spark, data_dir).collect()
    expected_flags = [
        (key, held_out, label is not None) for key, (held_out, label) in targets.items()
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected_flags)
    assert all(math.isfinite(value) for row in predictions for value in row[3:])
    return [
        math.dist(row[3:], targets[row.row_id][1])
        for row in predictions
        if row.labelled
    ]


def test_type_imputation_beats_majority_class_baseline(spark, sample_dir):
    predictions, train_labels = predicted_types(spark, sample_dir)
    [(majority_class, _)] = Counter(train_labels).most_common(1)
    baseline = mean(row.label == majority_class for row in predictions)
    assert (
        mean(row.label == row.predicted_type for row in predictions) >= baseline + 0.3
    )


def test_guest_limit_imputation_beats_median_baseline(spark, sample_dir):
    predictions, train_labels = predicted_guests(spark, sample_dir)
    train_median = median(train_labels)
    baseline = mean(abs(row.label - train_median) for row in predictions)
    assert (
        mean(abs(row.label - row.predicted_guests) for row in predictions)
        <= 0.4 * baseline
    )


def test_median_grid_error_is_within_three_feet(spark, sample_dir):
    assert median(grid_errors(spark, sample_dir)) <= 3


@pytest.mark.parametrize("check", [predicted_types, predicted_guests, grid_errors])
def test_edge_case_targets_get_valid_predictions(spark, awkward_dir, check):
    assert check(spark, awkward_dir)


@pytest.mark.parametrize(
    ("impute", "labels"),
    [
        (impute_type, {"type": "castle"}),
        (impute_guest_limit, {"guest_limit": "444"}),
        (impute_grid, {"x": "1", "y": "2"}),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, impute, labels
):
    raw_df = raw_listings(spark, sample_dir).filter(LISTINGS_FEED.is_valid())
    overrides = {
        c: when(is_held_out(), value).otherwise(col(c)) for c, value in labels.items()
    }

    def predict(df):
        predictions_df = impute(df)
        prediction_cols = [
            name for name in predictions_df.columns if name.startswith("predicted")
        ]
        return {
            row[0]: tuple(row[1:])
            for row in predictions_df.select("row_id", *prediction_cols).collect()
        }

    before = predict(raw_df)
    after = predict(raw_df.withColumns(overrides).repartition(5))
    assert before.keys() == after.keys()
    assert all(
        after[key] == pytest.approx(value, abs=0.01) for key, value in before.items()
    )


@pytest.mark.parametrize("impute", [impute_type, impute_guest_limit, impute_grid])
def test_imputation_requires_at_least_one_training_row(spark, impute):
    held_out = {"address": "five!"}
    assert impute(make_listings(spark, held_out)).first()[-1] is None
    assert impute(make_listings(spark, held_out, {})).first()[-1] in (
        "hotel",
        4,
        pytest.approx(530000),
    )


def test_grid_fit_is_robust_to_one_third_outliers_and_duplicates(spark):
    rng = Random(2)

    def make_row(north, east, x=None, y=None):
        x = x or 3_680_000 + 316_500 * east - 3_900 * north
        y = y or 530_000 + 363_700 * north
        return {
            "location": f"({29.95 + north}, {-90.07 + east})",
            "x": str(x),
            "y": str(y),
        }

    def sample_offset(max_degrees=0.05):
        return rng.uniform(-max_degrees, max_degrees), rng.uniform(
            -max_degrees, max_degrees
        )

    inliers = [make_row(*sample_offset()) for _ in range(400)]
    swapped = [make_row(*sample_offset(), 530_000, 3_680_000) for _ in range(70)]
    misplaced = [
        {**rng.choice(inliers), "location": make_row(*sample_offset(4))["location"]}
        for _ in range(70)
    ]
    shuffled = [
        {**rng.choice(inliers), "location": make_row(*sample_offset())["location"]}
        for _ in range(60)
    ]
    target = {**make_row(0.04, -0.03), "x": None}
    raw_df = make_listings(
        spark, target, *inliers, *swapped, *misplaced, *shuffled, *swapped[:1] * 2_000
    )
    assert impute_grid(raw_df).first()[3:] == pytest.approx((3_670_349, 544_548), abs=3)


def test_columns_are_inferred_from_values_not_header_or_order(spark, sample_dir):
    records = [
        '531200,9,a@example.org,"(29.9, -90.02)",Guest House,4,,Oak Inn,3671000,1 Elm St,1/2/2027',
        '528300.5,5,b@example.org,"(29.95, -90.1)",Motel,2,,Fig Lodge,3684500.5,7 Oak Ave,3/4/2026',
    ]
    # The email addresses in the unknown column are synthetic.
    bodies = {"input/01022026/shuffled.csv": "\n".join(["", f"{HEADER},a,b", *records])}
    objects = drop_files(spark, sample_dir).unionByName(
        make_landing_zone(spark, bodies)
    )
    predictions_df = infer_columns(objects, LISTINGS_FEED).filter(
        col("object_key").isin(*bodies)
    )
    assert [
        row.predicted_column for row in predictions_df.orderBy("position").collect()
    ] == [
        *[
            "y",
            "guest_limit",
            "unknown",
            "location",
            "type",
            "bedroom_limit",
            "unknown",
        ],
        *["name", "x", "address", "expiration_date"],
    ]


def test_injected_anomalies_rank_first_and_usual_sender_patterns_are_not_flagged(spark):
    rng = Random(4)
    anomalies = {
        ("s1", 5): (
            "no_guest_limit",
            lambda rows: [{**row, "guest_limit": None} for row in rows],
        ),
        ("s2", 3): (
            "no_nearby_location",
            lambda rows: [{**r, "location": "(0, 0)"} for r in rows],
        ),
        ("s3", 4): ("rows", lambda rows: rows[:4]),
        ("s4", 2): ("repeated", lambda rows: rows * 2),
    }
    raw_rows = []
    for sender in [f"s{number}" for number in range(8)]:
        for day in range(6):
            file_metadata = {
                "file_name": sender,
                "batch_date": DAY + timedelta(days=day),
            }
            sender_defaults = {"type": None} if sender == "s0" else {}
            names = [
                rng.choice([None, *"abcdefghi"]) for _ in range(rng.randint(55, 65))
            ]
            rows = [
                {**file_metadata, **sender_defaults, "name": name, "y": str(n)}
                for n, name in enumerate(names)
            ]
            raw_rows += (
                anomalies[sender, day][1](rows) if (sender, day) in anomalies else rows
            )

    flagged = (
        score_file_anomalies(make_listings(spark, *raw_rows))
        .filter("is_unusual")
        .collect()
    )
    assert {
        (row.file_name, (row.batch_date - DAY).days): row.signal for row in flagged
    } == {file_key: signal for file_key, (signal, _) in anomalies.items()}
    assert {row.rank_in_day for row in flagged} == {1}


def test_edge_case_files_get_finite_scores_and_unique_daily_ranks(spark, awkward_dir):
    scores = queries.unusual_files(spark, awkward_dir).collect()
    files = run_sql(
        "SELECT DISTINCT batch_date, file_name FROM raw_listings", awkward_dir
    )
    assert Counter((row.batch_date, row.file_name) for row in scores) == row_multiset(
        files
    )
    assert all(math.isfinite(row.score) for row in scores)
    assert len({(row.batch_date, row.rank_in_day) for row in scores}) == len(scores)


def test_imputation_handles_high_cardinality_types(spark):
    type_labels = [first + second for first in "abcde" for second in "abcdefgh"]
    rows = [
        {
            "name": f"the {label}",
            "type": label,
            "address": "x" * length,
            "guest_limit": str(n + 1),
        }
        for n, label in enumerate(type_labels)
        for length in (1, 2, 5)
    ]
    raw_df = make_listings(spark, *rows)
    types_df = impute_type(raw_df).select("label", "predicted_type")
    assert sorted(types_df.collect()) == [(label, label) for label in type_labels]
    guests_df = impute_guest_limit(raw_df).select("label", "predicted_guests")
    assert sorted(guests_df.collect()) == [(n, n) for n in range(1, 41)]
