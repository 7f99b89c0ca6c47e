import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from dropgate.llm import queries, trie_join
from dropgate.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from dropgate.sources.tables import read_table
from tests.llm.corpus import (
    connected_components,
    make_documents,
    edge_case_documents,
    edge_case_rows,
)
from tests.support.tables import make_dataframe


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_matches_reference_implementation():
    for text in [*(row[1] for row in edge_case_rows()), "A b", "a b c d", "É É É É a"]:
        assert compute_simhash(
            text and text.encode(), 3
        ) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(3, 10_000), (3, 25), (0, 10_000), (6, 10_000)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_rows):
    rng = Random(distance)
    values = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(150))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        parent = rng.choice(values[:1] if rng.random() < 0.2 else values)
        values.append(((parent ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints = {value: value for value in values}
    df = make_dataframe(spark, "value bigint", [(value,) for value in fingerprints])
    edges = trie_join.find_spanning_edges(df, distance, task_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_deduplicates_edge_case_documents(spark):
    docs = edge_case_documents(spark)
    rows = find_near_duplicates(docs).collect()
    assert len(rows) == len(edge_case_rows())
    assert {(row.doc_id, row.component_id) for row in rows} == {
        *[(1, 1), (2, 1), (6, 6), (7, 7), (None, None), (-(2**62), -(2**62))],
        *[(3, 3), (4, 3), (5, 3), (None, 3)],
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        -(2**62),
        0,
        1,
        1,
        3,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_simhash_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    components = connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    expected = {
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert set(queries.simhash_groups(spark, sample_dir).collect()) == expected
