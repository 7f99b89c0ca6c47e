from collections import Counter
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from dropgate.llm.documents import stored
from dropgate.sources.scratch import new_scratch_path
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    template_lines,
)


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = stored(stage(spark, docs, ""), name)
        assert name == "packing" or docs.columns == corpus_pipeline.COLUMNS
        results[name] = docs.collect()
    return results


def test_every_stage_takes_effect(spark):
    rng = Random(1)
    clean_rows = [(i, random_text(rng, 60), "en", "ab"[i % 2]) for i in range(40)]
    words = random_text(rng, 3000).split()
    rewrapped = "\n".join(" ".join(words[i : i + 50]) for i in range(0, 3000, 50))
    dirty_rows = [
        (100, "12345 !!!", "en", "a"),
        (101, random_text(rng, 60, "αβγδεζηθ"), None, "a"),
        (102, clean_rows[0][1], "en", "a"),
        (103, f"{clean_rows[1][1]}\n{random_text(rng, 30)}", None, "a"),
        (104, " ".join(words), "en", "b"),
        (105, rewrapped, "en", "b"),
    ]
    results = run_stages(spark, make_documents(spark, clean_rows + dirty_rows))
    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    assert ids["language_id"] == {*range(40), 102, 103, 104, 105}
    assert ids["line_dedup"] == {*range(40), 103, 104, 105}
    assert ids["simhash_near_dedup"] == {*range(40), 103, 104}
    [deduped_row] = [row for row in results["line_dedup"] if row.doc_id == 103]
    assert (deduped_row.lang, deduped_row.n_chars, len(deduped_row.text)) == (
        "en",
        209,
        209,
    )

    word_counts = {
        name: sum(len(row.text.split()) for row in results[name])
        for name in list(ids)[2:4]
    }
    assert word_counts["source_mixing"] == pytest.approx(
        1.5 * word_counts["simhash_near_dedup"], rel=0.3
    )
    first_chunk_counts = Counter(
        row.doc_id for row in results["packing"] if row.start == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in results["source_mixing"])


def test_removes_near_duplicates_among_templated_lines(spark):
    docs = make_documents(spark, enumerate(template_lines(Random(2), 300)))
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()
    }
    assert retained_ids == set(range(0, 600, 2))


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        # Drops texts with no letters and the single word that doesn't match the synthetic language.
        (corpus_pipeline.keep_known_languages, {4, 5, 6, 10, 11}),
        # Both drop the duplicate row and the duplicate text with the higher ID.
        # Texts with no words also count as near duplicates.
        (corpus_pipeline.remove_repeated_lines, {1, 3}),
        (corpus_pipeline.remove_near_duplicates, {1, 3, 5, 6, 10}),
    ],
)
def test_filters_drop_expected_edge_case_documents(spark, stage, gone):
    expected = [row[:2] for i, row in enumerate(edge_case_rows()) if i not in gone]
    filtered_df = stage(spark, edge_case_documents(spark), "").select("doc_id", "text")
    assert Counter(filtered_df.collect()) == Counter(expected)


def test_edge_case_documents_are_mixed_and_packed_without_truncation(spark):
    docs = edge_case_documents(spark)
    original_counts = Counter(edge_case_rows())
    mixed_counts = Counter(
        row[:4] for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    )
    assert mixed_counts <= original_counts + original_counts
    assert {row: n for row, n in mixed_counts.items() if row[3] != "books"} == {
        row: 2 * n for row, n in original_counts.items() if row[3] in ("web", None)
    }
    chunks = corpus_pipeline.pack_into_sequences(spark, docs, "").collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_handles_empty_input(spark):
    assert not any(run_stages(spark, make_documents(spark, [])).values())


def test_end_to_end_run_cleans_up_intermediate_output(spark, sample_dir):
    scratch_root = Path(new_scratch_path(spark, "any")).parent
    existing_paths = set(scratch_root.iterdir())
    assert (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count() > 700
    )
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_root.iterdir()) - existing_paths
    ] == ["packing"]
