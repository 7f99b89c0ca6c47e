from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from dropgate.llm import minhash, queries
from dropgate.llm.minhash import near_duplicates
from dropgate.llm.shingle_sets import TensoredBands, parity, shingle_set
from dropgate.sources.tables import read_table
from tests.llm.corpus import (
    connected_components,
    make_documents,
    edge_case_documents,
    random_text,
)


def get_shingles(text, n_words=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1))
    return {tuple(words[i : i + n_words]) for i in starts} - {()}


def brute_force_clusters(docs):
    sets = {doc_id: get_shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    components = connected_components(sets, edges)
    return sorted(
        (doc_id, len(sets[doc_id]), components[doc_id], components[doc_id] == doc_id)
        for doc_id in sets
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "text", [None, " \t", "A", "a b c", "a A a a a a", "É é\xa0x a b\x0bc d"]
)
def test_shingle_set_has_one_hash_per_distinct_shingle(text):
    assert len(shingle_set(text and text.encode(), 4)) == len(get_shingles(text))


def test_lsh_miss_rate_matches_formula():
    rng = np.random.default_rng(1)
    bands = TensoredBands(n_halves=4)
    n_missed = 0
    for _ in range(3000):
        values = rng.integers(2**64, size=100, dtype=np.uint64)
        shared_keys = np.intersect1d(
            bands.halves(values[:80]), bands.halves(values[20:])
        )
        n_missed += len(set(shared_keys & 1)) < 2
        assert (
            np.bitwise_count(
                (parity(values[:80]) ^ parity(values[20:])).view("u8")
            ).sum()
            <= 40
        )
    assert n_missed / 3000 == pytest.approx(bands.miss_rate(0.6), abs=0.03)
    assert TensoredBands().miss_rate(0.8) < 2.5e-5


def test_minhash_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    assert sorted(queries.minhash_groups(spark, sample_dir).collect()) == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_clusters_transitive_matches_dense_groups_and_threshold_boundary(spark):
    rng = Random(2)
    words = random_text(rng, 400).split()
    boilerplate = random_text(rng, 90)
    original = random_text(rng, 200)
    texts = [
        *(" ".join(words[i : i + 100]) for i in range(0, 300, 9)),
        *(f"{boilerplate} {random_text(rng, rng.randint(6, 40))}" for _ in range(80)),
        *(apply_random_edits(rng, original, rng.randint(2, 7)) for _ in range(80)),
    ]
    for n_shared in (79, 80):
        doc_words = random_text(rng, 103).split()
        texts += [" ".join(doc_words), " ".join(doc_words[: n_shared + 3]).upper()]
    rng.shuffle(texts)
    clusters_df = near_duplicates(make_documents(spark, enumerate(texts)), 4)
    assert sorted(clusters_df.collect()) == brute_force_clusters(enumerate(texts))


def test_avoids_quadratic_comparisons_for_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    rng = Random(3)
    pair_counts = []
    original_verify = minhash._verified

    def verify_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(minhash, "_verified", verify_spy)
    boilerplate = random_text(rng, 100)
    original = random_text(rng, 200)
    texts = [f"{boilerplate} {random_text(rng, 20)}" for _ in range(1000)]
    texts += [apply_random_edits(rng, original, 1) for _ in range(1000)]
    assert (
        near_duplicates(make_documents(spark, enumerate(texts))).filter("kept").count()
        == 1001
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_cases_and_empty_input(spark):
    assert Counter(near_duplicates(edge_case_documents(spark), 4).collect()) == Counter(
        [
            *[(1, 37, 1, True), (1, 37, 1, True), (1, 27, 1, True), (2, 37, 1, False)],
            *[(3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 69_997, 6, True)],
            *[(7, 7, 7, True), (None, 17, None, False), (None, 0, None, False)],
            (-(2**62), 1, -(2**62), True),
        ]
    )
    assert near_duplicates(make_documents(spark, [])).isEmpty()
