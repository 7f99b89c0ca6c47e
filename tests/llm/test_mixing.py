from collections import Counter
from random import Random

import numpy as np
import pytest

from dropgate.llm import cube, queries
from dropgate.llm.mixing import apply_mix, fixed_weights, plan_mix, cyclic_weights
from dropgate.llm.sql import SOURCE_SIZES_SQL
from tests.llm.corpus import make_documents, edge_case_documents
from tests.support.tables import assert_same_rows, run_sql


def make_sized_documents(spark, sizes_by_source):
    sizes = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return make_documents(
        spark, [(i, "w " * size, "en", name) for i, (name, size) in enumerate(sizes)]
    )


def test_flight_phase_preserves_count_and_size_totals():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 900, 5000)
    probs = rng.random(5000)
    updated_probs = cube.run_flight_phase(sizes, probs, 2, rng)
    assert len(cube.find_undecided_units(updated_probs)) <= 2
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_cube_sampling_preserves_inclusion_probabilities():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 500, 40)
    probs = np.linspace(0.1, 0.9, 40)
    samples = [
        cube.run_landing_phase(sizes, cube.run_flight_phase(sizes, probs, 8, rng), rng)
        for _ in range(1200)
    ]
    assert np.abs(np.mean(samples, axis=0) - probs).max() < 0.06
    assert np.abs(np.array(samples) @ sizes - probs @ sizes).max() <= sizes.max() / 2


def test_equal_sizes_give_exact_sample_count():
    rng = np.random.default_rng(3)
    sizes = np.full(100, 7)
    assert (
        cube.run_landing_phase(
            sizes, cube.run_flight_phase(sizes, np.full(100, 0.3), 20, rng), rng
        ).sum()
        == 30
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Split 1,500 words 5:2:1:5. "B" and null hit the cap first; "a" only after redistribution.
    sources = {"B": [10] * 5, "a": [10] * 15, "é": [10] * 75, None: [10] * 5}
    plan = plan_mix(
        make_sized_documents(spark, sources), cyclic_weights((5, 2, 1)), 1.5
    )
    totals = plan.groupBy("source", "source_size", "target").sum("taken").collect()
    assert set(totals) == {
        ("B", 50, 100, 100),
        ("a", 150, 300, 300),
        ("é", 750, 1000, 1000),
        (None, 50, 100, 100),
    }


def test_skewed_source_is_balanced_across_groups_deterministically(spark):
    rng = Random(4)
    sources = {
        "hot": [rng.randint(1, 200) for _ in range(3000)],
        "cold": [50] * 40,
        "off": [9],
    }
    docs = make_sized_documents(spark, sources)
    weights = fixed_weights({"hot": 99, "cold": 1})
    plan = plan_mix(docs, weights, 0.4, group_size=64)
    rows = plan.collect()
    for name, sizes in sources.items():
        source_rows = [row for row in rows if row.source == name]
        rate = source_rows[0].target / sum(sizes)
        assert len(source_rows) == len(sizes)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(sizes) / 2
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(sizes)) < 2
    assert_same_rows(plan, plan_mix(docs.repartition(7), weights, 0.4, group_size=64))


def test_mix_replicates_edge_case_rows_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    plan = plan_mix(docs, cyclic_weights((5, 2, 1)), 1.5)
    rows = plan.collect()
    mixed_df = apply_mix(docs, plan)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert all(row.taken <= 2 * row.size for row in rows)
    assert {row.copies for row in rows if row.source == "empty"} == {0}
    assert mixed_df.columns == docs.columns
    expected = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, cyclic_weights((1,)))).isEmpty()


def test_balanced_mix_query_meets_source_targets(spark, sample_dir):
    plan = queries.balanced_mix(spark, sample_dir)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size"),
        run_sql(SOURCE_SIZES_SQL, sample_dir),
    )
    sources = plan.groupBy("source", "source_size", "target").sum("taken").collect()
    assert sum(s.target for s in sources) == pytest.approx(
        1.5 * sum(s.source_size for s in sources)
    )
    assert all(
        source[3] == pytest.approx(source.target, rel=0.05) for source in sources
    )

    sorted_sources = sorted(
        sources, key=lambda source: (source.source is None, source.source)
    )
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source.source_size for source in sources)
    while weights:
        quotas = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped = {
            s: 2 * s.source_size
            for s, quota in quotas.items()
            if quota > 2 * s.source_size
        }
        targets |= capped or quotas
        remaining_budget -= sum(capped.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    assert all(source.target == pytest.approx(targets[source]) for source in sources)
