"""Tests for the generic operators against brute-force reference implementations."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    rank,
    sequence,
    spark_partition_id,
    when,
)

from dropgate.operators import near_texts, skew
from dropgate.operators.components import component_labels, connected_components
from dropgate.operators.ordered import (
    with_previous,
    with_rank_by_count,
    with_running_total,
)
from dropgate.operators.similar_sets import find_similar_set_pairs
from tests.support.tables import assert_same_rows, make_dataframe


def make_skewed_rows(spark, n_rows, id_column="id"):
    """Build a skewed DataFrame where half the rows have key 0 and some have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 11 > 0, row_id % 23)
    return spark.range(n_rows).select(key.alias("key"), row_id.alias(id_column))


def rows_per_task(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = make_skewed_rows(spark, 400)
    lookup_df = spark.range(15).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    salted_df = skew.join_salted(df, lookup_df, ["key"], "id", how)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("everything_is_hot")
def test_tiled_join_matches_regular_join(spark):
    left_df = make_skewed_rows(spark, 60, "a")
    right_df = make_skewed_rows(spark, 45, "b")
    assert_same_rows(
        skew.join_tiled(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


@pytest.mark.usefixtures("everything_is_hot")
def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(2_000).selectExpr("id", "if(id >= 0, 7L, 8L) AS key")
    lookup_df = make_dataframe(spark, "key bigint", [(7,), (8,)])
    assert max(rows_per_task(df.join(lookup_df, "key"))) == 2_000
    assert max(rows_per_task(skew.join_salted(df, lookup_df, ["key"], "id"))) < 800
    small_df = df.filter("id < 60")
    assert (
        max(
            rows_per_task(
                skew.join_tiled(small_df, small_df.toDF("other", "key"), ["key"])
            )
        )
        < 1_400
    )


@pytest.mark.usefixtures("everything_is_hot")
def test_split_windows_match_native_window_functions(spark):
    df = make_skewed_rows(spark, 500).dropna().withColumn("value", col("id") * 7 % 5)
    id_window = Window.partitionBy("key").orderBy("id")
    value_window = Window.partitionBy("key").orderBy(desc("value"))
    lagged_df = with_previous(df, ["key"], ["id"], ["id"])
    running_total_df = with_running_total(df, ["key"], ["id"], col("value"), "x")
    cases = [
        (lagged_df.withColumn("x", col("previous.id")), lag("id").over(id_window)),
        (running_total_df, F.sum("value").over(id_window)),
        (
            with_rank_by_count(df, ["key"], "value", "id", "x"),
            rank().over(value_window),
        ),
    ]
    for actual_df, expected_col in cases:
        assert_same_rows(
            actual_df.select("id", "x"), df.select("id", expected_col.alias("x"))
        )


def test_connected_components_on_chains_stars_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = Random(3)
    shuffled = rng.sample(range(1_000, 1_200), 200)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2_500, leaf) for leaf in range(2_000, 2_100)] + [(3_000, 3_000)]
    edges += [
        (rng.randrange(4_000, 4_200), rng.randrange(4_000, 4_200)) for _ in range(120)
    ]

    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    actual = connected_components(
        make_dataframe(spark, "a int, b int", edges)
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )
    labels = component_labels(
        make_dataframe(spark, "a int, b int", edges[-120:])
    ).collect()
    assert sorted(labels) == sorted(row[:2] for row in actual if row.node >= 4_000)


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *"abé🌿"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize(
    "quiet_visits", [0, 60, 10**6], ids=["crowded", "mixed", "quiet"]
)
def test_near_text_pairs_match_brute_force(spark, monkeypatch, quiet_visits):
    monkeypatch.setattr(near_texts, "QUIET_VISITS", quiet_visits)
    rng = Random(5)
    lengths = [
        1,
        3,
        12,
        *range(near_texts.SHORT_TEXT_LENGTH - 1, near_texts.SHORT_TEXT_LENGTH + 3),
        90,
    ]
    originals = ["".join(rng.choices("abé🌿 ", k=length)) for length in lengths]
    coordinates = [-51, -25, -1, 0, 0, 15, 20, 25, 49, 50, 2**31 - 1]
    points = {
        add_typos(rng, text): (rng.choice(coordinates), rng.choice(coordinates[2:7]))
        for text in originals * 45
    }

    expected = []
    for text_a, text_b in combinations(sorted(points), 2):
        squared_distance = sum(
            (a - b) ** 2 for a, b in zip(points[text_a], points[text_b])
        )
        if squared_distance <= 625 and abs(len(text_a) - len(text_b)) <= 2:
            expected.append(
                (text_a, text_b, edit_distance(text_a, text_b), squared_distance**0.5)
            )
    expected = [pair for pair in expected if pair[2] <= 2]

    df = make_dataframe(
        spark,
        "text string, x int, y int",
        [(text, *point) for text, point in points.items()],
    )
    assert len(expected) > 200
    assert sorted(near_texts.find_near_text_pairs(df, 25, 2).collect()) == expected


def test_common_suffix_does_not_inflate_candidate_pairs(spark):
    rng = Random(6)
    prefixes = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(3000)
    }
    texts = [f"{prefix} street, new orleans, louisiana 70112" for prefix in prefixes]
    df = make_dataframe(
        spark, "text string, x int, y int", [(text, 1, 1) for text in texts]
    )
    cell_entries_df = df.selectExpr(
        "*", "0 AS cell_x", "0 AS cell_y", "xxhash64(text) AS visit"
    )
    signature_counts = (
        near_texts._build_qgram_signatures(cell_entries_df, 2)
        .groupBy("signature")
        .count()
        .collect()
    )
    assert sum(row["count"] ** 2 for row in signature_counts) < len(texts)
    near_duplicate_df = make_dataframe(
        spark, "text string, x int, y int", [(texts[0][1:] + "!", 1, 1)]
    )
    assert (
        near_texts.find_near_text_pairs(df.union(near_duplicate_df), 25, 2).count() == 1
    )


def test_long_texts_are_compared_without_truncation(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "QUIET_VISITS", 0)
    middle = "long street " * 400
    texts = [f"a{middle}a", f"b{middle}b", f"c{middle}cc"]
    df = make_dataframe(
        spark, "text string, x int, y int", [(text, 1, 1) for text in texts]
    )
    assert near_texts.find_near_text_pairs(df, 25, 2).collect() == [
        (texts[0], texts[1], 2, 0.0)
    ]


@pytest.mark.usefixtures("everything_is_hot")
def test_similar_set_pairs_match_jaccard_for_small_and_large_sets(spark):
    ranges = [
        (0, 100),
        (0, 100),
        (0, 100),
        (5, 100),
        (40, 140),
        (500, 501),
        (500, 501),
        (501, 502),
    ]
    ranges += [(600, 604), (600, 605), (700, 703), (700, 704)]
    ranges += [(10_000, 40_000), (10_000, 40_000), (11_000, 41_000), (20_000, 50_000)]
    sets = [set(range(*bounds)) for bounds in ranges]
    range_rows = [(set_id, *bounds) for set_id, bounds in enumerate(ranges)]
    members_df = make_dataframe(spark, "set_id int, start int, end int", range_rows)
    members_df = members_df.select(
        "set_id", explode(sequence("start", col("end") - 1)).alias("n")
    )
    duplicated_df = members_df.union(members_df.filter("n % 3 = 0"))
    actual = find_similar_set_pairs(
        duplicated_df.withColumn("digest", col("n").cast("string")), 0.8
    ).collect()

    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
    }
    assert sorted(pair[:2] for pair in actual) == [
        p for p, s in jaccard.items() if s >= 0.8
    ]
    for a, b, estimate, size_a, size_b in actual:
        assert (size_a, size_b) == (len(sets[a]), len(sets[b]))
        is_exact = size_a < 4_096 or jaccard[a, b] == 1
        assert estimate == pytest.approx(jaccard[a, b], abs=0 if is_exact else 0.03)
