"""Tests for tokenization, Simple-8b token files and sequence packing."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dropgate.llm import queries, recipe, simple8b, tokenizing
from dropgate.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from dropgate.llm.token_files import Frame, read_token_files, write_token_files
from dropgate.llm.tokenizing import Vocabulary
from dropgate.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(recipe.vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def test_per_word_encoding_matches_full_text_encoding(spark, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    rng = Random(1)
    parts = [*"aZΣé'ſ1²!  \t\n\x1c\x85 ́​", "'s", "'re", "<|endoftext|>", "日"]
    encoder = recipe.vocabulary().encoder(spark)
    for _ in range(5):
        texts = [None, "", *("".join(rng.choices(parts, k=30)) for _ in range(300))]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(plain_ids, texts)
        )


def test_byte_level_vocabulary_preserves_whitespace(spark):
    vocabulary = Vocabulary.named("byte_bpe_50k.json", end_id=50256)
    ids, _ = vocabulary.encoder(spark).encode(pa.array(["a  b\n"]))
    assert ids.tolist() == [
        *Tokenizer.from_file(vocabulary.path).encode("a  b\n").ids,
        50256,
    ]


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=8),
    st.integers(1, 500),
    st.sampled_from([1, 255, 2**15 - 1, 2**32 - 1]),
)
def test_simple8b_round_trips_in_full_and_per_block(runs, block_size, escape_threshold):
    rng = np.random.default_rng(len(runs))
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, n) for bits, n in runs)]
    ).astype("<u4")
    encoded = simple8b.encode(ids, block_size, escape_threshold)
    assert simple8b.decode(encoded, escape_threshold).tolist() == ids.tolist()
    for block in range(0, len(encoded.word_offsets) - 1, 7):
        expected = ids[block * block_size :][:block_size]
        assert (
            simple8b.decode(encoded, escape_threshold, block, block + 1).tolist()
            == expected.tolist()
        )


def test_simple8b_packs_maximum_values_per_word():
    values = np.array([0] * 240 + [1] * 60 + [2**15 - 1, 1, 2, 3, 2**32 - 1], np.uint32)
    words, _ = simple8b.pack(values, np.array([0, len(values)]))
    four_value_word = 12 << 60 | 3 << 45 | 2 << 30 | 1 << 15 | 2**15 - 1
    assert words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        four_value_word,
        15 << 60 | 2**32 - 1,
    ]


def test_escaping_outlier_preserves_packing_density():
    encoded = simple8b.encode(
        np.array([0] * 30 + [49_000] + [0] * 29, np.uint32), 1024, 2**15 - 1
    )
    assert (len(encoded.words), len(encoded.escapes)) == (1, 1)


def test_frame_supports_range_reads_and_detects_truncation():
    ids = np.arange(0, 60_000, 7, dtype="<u4")
    encoded = simple8b.encode(ids, 100, 2**15 - 1)
    data = Frame(
        100, 2**15 - 1, encoded, pa.array([5, None]), np.array([0, 9, len(ids)])
    ).to_bytes()
    assert Frame.from_bytes(data).ids(4650, 4999).tolist() == ids[4650:4999].tolist()
    assert Frame.from_bytes(data).doc_ids.to_pylist() == [5, None]
    with pytest.raises(ValueError, match="cut short"):
        Frame.from_bytes(data[:-8])


def test_token_files_round_trip_edge_case_documents_in_order(
    spark, tmp_path, plain_ids
):
    output_dir = str(tmp_path / "tokens [a] 100%")
    write_token_files(
        edge_case_documents(spark),
        output_dir,
        recipe.vocabulary(),
        16,
        frame_text_bytes=300,
    )
    # Simulate a partial shard file left by a lost executor.
    (tmp_path / "tokens [a] 100%/shards/shard-000000-lost.s8b").write_bytes(
        b"half a frame"
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [
        -(2**62),
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    expected = Counter(
        (doc_id, *plain_ids(text)) for doc_id, text, *_ in edge_case_rows()
    )
    assert Counter((row.doc_id, *decode_token_ids(row.ids)) for row in rows) == expected
    with pytest.raises(FileExistsError):
        write_token_files(edge_case_documents(spark), output_dir, recipe.vocabulary())


def test_handles_empty_input(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), recipe.vocabulary())
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_documents(make_documents(spark, []), recipe.vocabulary()).isEmpty()


@settings(max_examples=100)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_idx = next(
            i for i, used in enumerate(bin_loads) if used + sizes[item] <= 20
        )
        expected[item] = bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += sizes[item]
    assert dict(enumerate(zip(*first_fit_decreasing(sizes, 20)))) == expected


def pack_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_edge_case_tokens_are_packed_exactly_once(spark, plain_ids):
    packed_df = pack_documents(
        edge_case_documents(spark), recipe.vocabulary(), 64, group_bytes=100_000
    )
    chunks = packed_df.collect()
    expected = Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in ((row[0], plain_ids(row[1])) for row in edge_case_rows())
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, *decode_token_ids(c.ids)) for c in chunks
        )
        == expected
    )

    sequences = pack_sequences(chunks, 64)
    for row in assemble_sequences(packed_df, 64, pad_id=7).collect():
        ids = [
            token
            for chunk in sequences[row.sequence_id]
            for token in decode_token_ids(chunk.ids)
        ]
        padding = 0 if len(ids).bit_count() == 1 else 64 - len(ids)
        assert decode_token_ids(row.ids) == ids + [7] * padding


def test_packing_separates_duplicates_and_is_independent_of_partitioning(spark):
    rng = Random(2)
    rows = [(doc_id, random_text(rng, rng.randint(1, 12))) for doc_id in range(200)]
    docs = make_documents(spark, rows * 2)
    packed_df = pack_documents(docs, recipe.vocabulary(), 128, group_bytes=5000)
    for chunks in pack_sequences(packed_df.collect(), 128).values():
        assert len({chunk.doc_id for chunk in chunks}) == len(chunks)
    repacked_df = pack_documents(
        docs.repartition(5), recipe.vocabulary(), 128, group_bytes=5000
    )
    assert_same_rows(packed_df, repacked_df)


def test_packing_multi_batch_group_is_independent_of_row_order(spark):
    rng = Random(3)
    rows = [(doc_id, random_text(rng, 5)) for doc_id in range(300)] + [
        (0, random_text(rng, 5))
    ] * 300
    original_df, shuffled_df = (
        pack_documents(
            make_documents(spark, input_rows),
            recipe.vocabulary(),
            128,
            group_bytes=1000,
        )
        for input_rows in (rows, rng.sample(rows, len(rows)))
    )
    assert_same_rows(original_df, shuffled_df)


def test_token_and_packing_queries_on_sample_data(spark, sample_dir, plain_ids):
    docs = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in docs}
    starts = np.cumsum([0, *map(len, tokens_by_doc.values())]).tolist()
    assert sorted(queries.simple8b_tokens(spark, sample_dir).collect()) == [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    chunks = queries.first_fit_packing(spark, sample_dir).collect()
    assert all(
        c.ids_crc32 == zlib.crc32(tokens_by_doc[c.doc_id][c.start :][: c.length])
        for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == starts[-1]
    assert starts[-1] > 0.99 * 2048 * len(pack_sequences(chunks, 2048))
