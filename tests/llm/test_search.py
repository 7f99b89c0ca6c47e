"""Tests for multi-index hashing and no-random-access (NRA) top-k search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dropgate.llm import queries
from dropgate.llm.multi_index import Coder, MultiIndex, SubstringTables
from dropgate.llm.no_random_access import SortedLists, top_inner_products
from dropgate.llm.sql import TOP_INNER_PRODUCTS_SQL
from dropgate.llm.vectors import search_shards
from dropgate.sources.tables import read_table
from tests.support.tables import assert_same_rows, run_sql

NAN, INF = float("nan"), float("inf")
EDGE_CASE_VECTORS = [
    *[
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [-0.0001, 1.0]),
    ],
    *[
        (4, [0.0, 0.0]),
        (5, None),
        (6, [NAN, 1.0]),
        (7, [-INF, 1.0]),
        (8, [None, 1.0]),
        (9, []),
    ],
    *[(10, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (11, [-1e300, 0.0])],
]


def make_vectors(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("mine") for name in ("code", "score", "rank", "shard")}
    )


def test_probe_returns_all_codes_within_hamming_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 64, (3000, 5)).astype(np.uint16)
    codes[:500] = codes[0]
    tables = SubstringTables(codes, 6)
    for code in codes[[0, 700, 701]]:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        for radius, indices, actual_distances in tables.probe(code):
            assert indices.tolist() == np.flatnonzero(distances <= radius).tolist()
            assert actual_distances.tolist() == distances[indices].tolist()
        assert len(indices) == len(codes)


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(2)
    sample = (
        rng.normal(size=(8, 16))[rng.integers(0, 8, 600)]
        + rng.normal(size=(600, 16)) / 5
    )
    learned, baseline = (
        Coder.fit(rows, 2, 8, 0).rotation for rows in (sample, sample[:3])
    )
    assert np.allclose(learned @ learned.T, np.eye(16))
    assert np.abs(sample @ learned).sum() > 1.05 * np.abs(sample @ baseline).sum()


def recall(neighbors, vectors, query_ids, k):
    normalized = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for row in neighbors:
        assert row.score == pytest.approx(
            normalized[row.query_id] @ normalized[row.vec_id], abs=1e-12
        )
    ground_truth = {
        (q, v)
        for q in query_ids
        for v in np.argsort(-(normalized @ normalized[q]))[1 : k + 1].tolist()
    }
    assert len(neighbors) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbors}) / len(
        ground_truth
    )


def test_recall_on_random_vectors_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(9000, 64))
    df = make_vectors(spark, enumerate(vectors.tolist()))
    neighbors_df = MultiIndex.build(df).search(
        df.filter("vec_id % 50 = 0"), 5, block_queries=70
    )
    assert recall(neighbors_df.collect(), vectors, range(0, 9000, 50), 5) >= 0.95


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(read_table(spark, sample_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    neighbors = queries.hashed_neighbors(spark, sample_dir).collect()
    assert recall(neighbors, vectors, range(0, len(rows), 50), 5) >= 0.95


def test_neighbor_search_handles_edge_cases_and_empty_input(spark):
    df = make_vectors(spark, EDGE_CASE_VECTORS)
    neighbors_df = MultiIndex.build(df).search(
        df.filter("vec_id = 0 OR vec_id BETWEEN 4 AND 10"), 9
    )
    assert [
        (r.query_id, r.rank, r.vec_id, round(r.score, 6))
        for r in sorted(neighbors_df.collect())
    ] == [
        *[
            (0, 1, 1, 1.0),
            (0, 2, 2, 1.0),
            (0, 3, 2, 1.0),
            (0, 4, 3, -0.0001),
            (0, 5, 11, -1.0),
        ]
    ]
    for small_df in (df.limit(0), make_vectors(spark, EDGE_CASE_VECTORS[:1])):
        assert MultiIndex.build(small_df).search(small_df, 5).isEmpty()


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_nra_is_exact_with_ties_mixed_signs_and_large_values(spread):
    rng = np.random.default_rng(spread)
    for n_rows in (1, 2, 7, 400):
        vectors, query_vectors = (
            rng.integers(-spread, spread, (n, 4)) for n in (n_rows, 30)
        )
        excluded = rng.random((30, n_rows)) < 0.2
        results = list(SortedLists(vectors).aggregate(query_vectors, 5, excluded))
        assert sorted(result[0] for result in results) == list(range(30))
        for query_idx, indices, scores, _ in results:
            ranked = sorted(
                (-int(vectors[r] @ query_vectors[query_idx]), r)
                for r in np.flatnonzero(~excluded[query_idx])
            )
            assert list(zip(-scores, indices)) == ranked[:5]


def test_nra_stops_early_once_top_k_is_final():
    vectors = np.random.default_rng(4).integers(-10, 10, (1000, 8))
    vectors[[17, 400, 900]] += 500
    query = np.ones((1, 8), int)
    excluded = np.zeros((1, 1000), bool)
    [(_, indices, _, fraction_scanned)] = SortedLists(vectors).aggregate(
        query, 3, excluded
    )
    assert (sorted(indices), fraction_scanned) == ([17, 400, 900], 1 / 32)


def test_top_inner_products_handles_edge_cases_and_empty_input(spark):
    df = make_vectors(spark, [*EDGE_CASE_VECTORS, (12, [3e6, 0.0]), (13, [0.0, 1e300])])
    query_df = df.filter("vec_id = 0 OR vec_id BETWEEN 5 AND 10")
    top_scores_df = top_inner_products(df, query_df, 7, shard_rows=2)
    expected = zip(
        [12, 1, 2, 2, 4, 13, 3], [3_000_000 * 2**20, 2**21, 2**21, 2**21, 0, 0, -1024]
    )
    assert sorted(top_scores_df.collect()) == [
        (0, rank, *row) for rank, row in enumerate(expected, 1)
    ]
    assert top_inner_products(df.limit(0), df.limit(0), 3).isEmpty()
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_inner_products(df, query_df, 8).collect()


def test_search_only_matches_vectors_of_same_dimension(spark):
    df = make_vectors(
        spark, [(0, [1.0]), (1, [2.0]), *[(n, [1.0, n / 1]) for n in (2, 3, 4)]]
    )
    neighbors_df = MultiIndex.build(df).search(df, 1)
    top_scores_df = top_inner_products(df, df, 1)
    assert [row.vec_id for row in sorted(neighbors_df.collect())] == [1, 0, 3, 4, 3]
    assert [row.vec_id for row in sorted(top_scores_df.collect())] == [1, 0, 4, 4, 3]


def test_each_shard_is_opened_once_and_receives_each_query_once(spark):
    def open_shard(shard):
        open_id = np.random.default_rng().integers(2**62, size=1)
        return lambda block: [(open_id, np.array([len(shard)]), np.array([len(block)]))]

    df = make_vectors(spark, [(i, [1.0]) for i in range(300)]).select(
        "vec_id", "embedding"
    )
    calls_df = search_shards(
        df, df, open_shard, "opening long, rows long, queries long", 100, 7
    )
    shards = calls_df.groupBy("opening", "rows").sum("queries").collect()
    assert [row[2] for row in shards] == [300] * 3 and sum(
        row.rows for row in shards
    ) == 300


def test_top_scores_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(TOP_INNER_PRODUCTS_SQL, sample_dir)
    assert_same_rows(queries.exact_top_scores(spark, sample_dir), expected)
