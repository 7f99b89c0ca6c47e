"""Tests for language identification and importance resampling."""

import re
from collections import Counter
from itertools import pairwise
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from dropgate.llm import importance, language_id, queries
from dropgate.llm.language_id import (
    TextVectorizer,
    fit_languages,
    held_out,
    identify_languages,
)
from dropgate.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support.tables import assert_same_rows


def cosine_similarity(a, b):
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def test_text_vectors_depend_only_on_letter_sequence():
    vectorizer = TextVectorizer()
    base_vec, variant_vec, reversed_vec = (
        vectorizer.bundle(vectorizer.ngrams(text))
        for text in ("abcdefgh", "1. ABCDEFGH!!", "hgfedcba")
    )
    assert base_vec.tolist() == variant_vec.tolist()
    assert abs(cosine_similarity(base_vec, reversed_vec)) < 0.1


def test_bundle_sums_ngram_vectors():
    vectorizer = TextVectorizer(n=4)
    ngrams = vectorizer.ngrams(random_text(Random(1), 300))
    expected = sum(vectorizer.bundle(ngrams[i : i + 1]) for i in range(len(ngrams)))
    assert vectorizer.bundle(ngrams).tolist() == expected.tolist()
    assert (
        vectorizer.bundle(ngrams, np.full(len(ngrams), 2.0)).tolist()
        == (2 * expected).tolist()
    )


def test_language_prediction_uses_full_text(spark):
    rng = Random(2)
    alphabets = {"one": "abcdefgh", "two": "efghijkl", "three": "абвгдежз"}
    rows = [
        (0, random_text(rng, 200, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(5)
    ]
    model = fit_languages(
        make_documents(spark, [*rows, (1, "mnop", None), (2, "123", "digits")])
    )
    assert model.languages == ("one", "three", "two")
    assert (
        model.predict(
            random_text(rng, 30, "abcdefgh") + " " + random_text(rng, 300, "абвгдежз")
        )[0]
        == "three"
    )
    assert model.predict(random_text(rng, 200, "αβγδεζηθ"))[1] < 0.1
    assert [model.predict(text) for text in (None, "", "12 ² ́!")] == [("und", 0.0)] * 3
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(make_documents(spark, rows), max_languages=2)


def test_language_id_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert [row.lang_pred for row in rows] == [
        *["en"] * 4,
        *["und"] * 3,
        "en",
        "tr",
        "en",
        "und",
        "en",
    ]
    assert all(0 <= row.score <= 1 and row["a.b c"] == "mine" for row in rows)
    empty_model = fit_languages(make_documents(spark, []))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(make_documents(spark, []), empty_model).isEmpty()


def test_held_out_language_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.hypervector_languages(spark, sample_dir).filter("held_out")
    eval_rows = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(eval_rows) > 100
    assert np.mean([row.lang == row.lang_pred for row in eval_rows]) >= 0.98


def test_ngram_hashes_are_position_independent():
    texts = pa.array(["skipped", "The cat!!", None, "é\tTHE\n\ncat !!", " "]).slice(1)
    buckets, doc_indices = importance.hashed_ngrams(texts, 1 << 30)
    assert np.bincount(doc_indices, minlength=4).tolist() == [5, 0, 7, 0]
    assert len(set(buckets[doc_indices == 0])) == 5
    assert set(buckets[doc_indices == 0]) < set(buckets[doc_indices == 2])


def test_sampling_is_proportional_to_weights(spark):
    docs = make_documents(
        spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(20_000)]
    )
    log_ratios = np.zeros(1024)
    log_ratios[importance.hashed_ngrams(pa.array(["a"]), 1024)[0]] = np.log(3)
    model = importance.ImportanceModel(log_ratios)
    resampled_df = importance.resample(docs, model, share=0.05, example_ngrams=1)
    selected = [row.doc_id % 2 for row in resampled_df.filter("selected").collect()]
    assert len(selected) == 1000
    assert np.mean(selected) == pytest.approx(0.25, abs=0.04)
    assert_same_rows(
        resampled_df, importance.resample(docs.repartition(3), model, 0.05, 1)
    )


def test_resample_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    model = importance.fit_importance(
        importance.label_target_documents(docs, docs.select("doc_id").limit(2))
    )
    rows = sorted(
        importance.resample(docs, model, 0.5).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in rows] == list(range(1, len(edge_case_rows()) + 1))
    assert [row.selected for row in rows] == [True] * 6 + [False] * 6
    assert [(row.doc_id, row.log_weight) for row in rows[-4:]] == [
        (doc_id, None) for doc_id in (3, 4, 5, None)
    ]

    empty_df = make_documents(spark, [])
    empty_model = importance.fit_importance(
        importance.label_target_documents(empty_df, empty_df.select("doc_id"))
    )
    assert not empty_model.log_ratios.any()
    assert importance.resample(empty_df, empty_model, 0.5).isEmpty()


def test_held_out_quality_auc_on_sample_data(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = held_out(col("doc_id"), folds=3)
    target_ids_df = labels.filter(~is_held_out & (col("quality") == 1)).select("doc_id")
    model = importance.fit_importance(
        importance.label_target_documents(docs, target_ids_df)
    )
    eval_rows = (
        importance.resample(docs, model, 0.85)
        .join(labels.filter(is_held_out), "doc_id")
        .collect()
    )
    good_ranks, bad_ranks = (
        [row.rank for row in eval_rows if row.quality == q] for q in (1, 0)
    )
    assert np.mean([good < bad for good in good_ranks for bad in bad_ranks]) > 0.85


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    vectorizer = TextVectorizer()
    text = " the cat éats the rat "
    letter_vectors = 1 - 2 * np.unpackbits(
        language_id._letter_vectors(vectorizer)[0], axis=1
    ).astype(int)

    def rotate(letter, shift):
        return np.roll(
            letter_vectors[0 if letter == " " else ord(letter) + 1], 8 * shift
        )

    trigrams = set(zip(text, text[1:], text[2:]))
    expected = sum(rotate(a, 2) * rotate(b, 1) * rotate(c, 0) for a, b, c in trigrams)
    assert vectorizer.bundle(vectorizer.ngrams(text)).tolist() == expected.tolist()


def test_weights_match_unhashed_ngram_reference(spark):
    texts = ["a b, a", "B c c", "a b c d!", "d"]
    tokens = [re.findall(r"\w+|[^\w ]+", text.lower()) for text in texts]
    ngrams = [[*doc_tokens, *pairwise(doc_tokens)] for doc_tokens in tokens]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(ngrams[0])
    n_buckets = 1 << 16

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    docs = make_documents(spark, enumerate(texts))
    model = importance.fit_importance(docs.withColumn("is_target", col("doc_id") == 0))
    actual = [
        row.log_weight
        for row in sorted(importance.resample(docs, model, 0.5).collect())
    ]
    assert actual == pytest.approx(
        [
            512 * sum(map(log_ratio, doc_ngrams)) / len(doc_ngrams)
            for doc_ngrams in ngrams
        ]
    )


def test_resampling_query_ranks_by_descending_sampling_key(spark, sample_dir):
    rows = queries.importance_resampling(spark, sample_dir).collect()
    rows.sort(key=lambda row: (row.draw is None, -(row.draw or 0), row.doc_id))
    n_rows = read_table(spark, sample_dir, "documents").count()
    expected = [(rank, rank <= 0.85 * n_rows) for rank in range(1, n_rows + 1)]
    assert [(row.rank, row.selected) for row in rows] == expected
