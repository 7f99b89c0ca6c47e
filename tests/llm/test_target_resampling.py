import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dropgate.llm import queries, target_resampling
from dropgate.llm.target_resampling import HashedNgrams, TargetModel, resample_to_target
from dropgate.sources.tables import read_table
from tests.llm.corpus import make_documents, edge_case_documents, edge_case_rows


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, max_n=2):
    words = tokenize(text)
    ngrams = [
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    ]
    return [crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_resample(docs, target_texts, percent, min_words):
    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        b: floor(
            1000
            * log((target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target))
        )
        for b in raw_counts
    }
    rows = []
    for doc_id, text in docs:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        score = weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        rows.append(
            [doc_id, len(doc_log_ratios), weight, score, None, len(tokenize(text))]
        )
    eligible = [row for row in rows if row[5] >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0], row[5]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 2, 4])
@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text("aZ9é日 \n\x00_-", max_size=30), min_size=1, max_size=6
    )
)
def test_batch_features_match_reference_regardless_of_chunking(
    monkeypatch, longest, texts
):
    monkeypatch.setattr(target_resampling, "_STRETCH_BYTES", 3)
    chunks = HashedNgrams(longest=longest).of_batch(pa.array(texts, pa.string()))
    assert Counter(
        pair for chunk in chunks for pair in zip(chunk.owners, chunk.buckets)
    ) == Counter(
        (doc_idx, bucket)
        for doc_idx, text in enumerate(texts)
        for bucket in hash_ngrams(text, longest)
    )


def test_resampling_query_matches_reference_implementation(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    target_texts = [
        row.text for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    actual = Counter(queries.target_resampling(spark, sample_dir).collect())
    assert actual == reference_resample(docs, target_texts, 25, 20)


def test_handles_edge_cases_with_empty_target(spark):
    docs = edge_case_documents(spark).withColumnsRenamed(
        {"size": "weight", "copies": "n_words"}
    )
    resampled_df = resample_to_target(
        docs, TargetModel.fit(docs.limit(0), docs), 75, seed=7
    )
    assert Counter(resampled_df.collect()) == reference_resample(
        [row[:2] for row in edge_case_rows()], [], 75, 0
    )


def test_breaks_ties_by_lowest_id_and_handles_empty_input(spark):
    uniform_model = TargetModel(HashedNgrams(), np.zeros(10_000, np.int64))
    rows = resample_to_target(
        make_documents(spark, [(i, "a") for i in range(500)]), uniform_model, 100
    ).collect()
    assert len({row.score for row in rows}) < 490
    ranked = sorted(rows, key=lambda row: (-row.score, row.doc_id))
    assert [row.rank for row in ranked] == list(range(1, 501))
    assert resample_to_target(make_documents(spark, []), uniform_model, 25).isEmpty()
