from collections import Counter
from math import floor, inf, isfinite, nan
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from dropgate.llm.hard_negatives import MiningConfig, mine_hard_negatives


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {name: lit("mine") for name in ("score", "rank", "turn", "limits")}
    )


def brute_force_triples(rows, is_anchor, config):
    valid_rows = [
        (vec_id, [floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and isfinite(x) for x in vector)
    ]
    min_pct, max_pct = config.window_percent
    triples = Counter()
    for anchor_id, anchor, anchor_label in {
        row[0]: row for row in valid_rows if is_anchor(row[0])
    }.values():
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        positives = [
            (vec_id, -cost) for cost, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[: config.n_positives]:
            candidates = [
                row
                for row in negatives
                if min_pct * positive_score <= 100 * row[1] <= max_pct * positive_score
            ]
            for rank, (vec_id, score) in enumerate(candidates[: config.n_negatives], 1):
                triples[
                    anchor_id, positive_id, rank, vec_id, positive_score, score
                ] += 1
    return triples


@pytest.mark.parametrize(
    ("mining", "n_labels"),
    [(MiningConfig(), 10), (MiningConfig(8, 3, (50, 100), scale=2), 60)],
)
def test_overlapping_score_windows_match_brute_force(spark, mining, n_labels):
    # Coarse quantization produces many ties, and rare labels produce positives with scores <= 0.
    rng = Random(n_labels)
    rows = [
        (i, [rng.uniform(-1, 1) for _ in range(4)], rng.randrange(n_labels))
        for i in range(500)
    ]
    vectors_df = table(spark, rows)
    triples_df = mine_hard_negatives(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), mining, shard_rows=120
    )
    expected = brute_force_triples(rows, lambda vec_id: vec_id % 5 == 0, mining)
    assert Counter(triples_df.collect()) == expected and expected.total() > 1000


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *[
            (0, [1.0, 0.0], 1),
            (0, [1.0, 0.0], 1),
            (1, [10.0, 0.0], 1),
            (2, [0.0, 0.0], 1),
        ],
        *[
            (3, [9.0, 0.0], 2),
            (3, [9.0, 0.0], 2),
            (4, [3.0, 5.0], 2),
            (5, [9.01, 0.0], 2),
        ],
        *[
            (6, [0.0, 1e30], 2),
            (7, [3e13, 0.0], 1),
            (8, [2e13, 1.0], 2),
            (9, [-1e300, 0.0], 3),
        ],
        *[
            (10, None, 2),
            (11, [5.0, nan], 2),
            (12, [5.0, -inf], 2),
            (13, [5.0, None], 2),
        ],
        *[
            (14, [5.0, 0.0], None),
            (None, [5.0, 0.0], 2),
            (15, [], 1),
            (16, [], 1),
            (17, [], 2),
        ],
        *[(20, [1.0], 1), (21, [2.0], 1), (22, [1.0], 2)],
    ]
    anchor_ids = {0, 10, 14, 15, 20}
    vectors_df = table(spark, rows)
    actual = mine_hard_negatives(
        vectors_df, vectors_df.filter(col("vec_id").isin(anchor_ids))
    ).collect()
    assert Counter(actual) == brute_force_triples(
        rows, anchor_ids.__contains__, MiningConfig()
    )
    assert [row.negative_id for row in sorted(actual) if row.positive_id == 1] == [
        3,
        3,
        4,
    ]
    assert mine_hard_negatives(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()
