"""Approximate nearest neighbors by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A rotation learned by iterative quantization (Gong and Lazebnik, 2011) turns each vector into a
binary code. The code is split into m substrings, each with its own hash table. Two codes that
differ in fewer than m * (s + 1) bits have a substring that differs in at most s, so probing every
table within s bits retrieves every code within that radius. These candidates are reranked by exact
cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, lit, size, xxhash64

from dropgate.llm.batches import (
    Batches,
    concatenated_ranges,
    map_batches,
    lengths_to_offsets,
)
from dropgate.llm.documents import stored
from dropgate.llm.vectors import (
    SearchResults,
    SearchFunction,
    merge_shard_top_k,
    filter_finite_vectors,
    to_matrix,
    search_shards,
    top_k_indices,
)

_ITERATIONS = 20
# Each vector length needs its own rotation, and all rotations are sent to every encoding task.
MAX_LENGTHS = 64


@dataclass(frozen=True, eq=False)
class Coder:
    """Encodes vectors as binary codes, each a row of substrings of up to 16 bits."""

    center: np.ndarray
    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_substrings: int, substring_bits: int, seed: int
    ) -> "Coder":
        """Fit the rotation by alternately binarizing the sample and minimizing quantization error.

        With more bits than dimensions, the rotation maps into the larger space, preserving angles.
        """
        unit_vectors = _l2_normalize(sample)
        center = (
            unit_vectors.mean(axis=0) if len(sample) > 1 else np.zeros(sample.shape[1])
        )
        centered = unit_vectors - center
        shape = sample.shape[1], n_substrings * substring_bits
        rotation = _nearest_rotation(np.random.default_rng(seed).normal(size=shape))
        for _ in range(_ITERATIONS if len(sample) > sample.shape[1] else 0):
            rotation = _nearest_rotation(centered.T @ np.sign(centered @ rotation))
        return cls(center, rotation, substring_bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (_l2_normalize(vectors) - self.center) @ self.rotation > 0
        substrings = bits.reshape(len(vectors), -1, self.substring_bits)
        return (substrings @ (1 << np.arange(self.substring_bits))).astype(np.uint16)


class SubstringTables:
    """Indexes binary codes with one hash table per substring. Bucket sizes are unbounded."""

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self._bits = substring_bits
        self._tables = np.arange(codes.shape[1]) << substring_bits
        buckets = (codes + self._tables).ravel()
        self._rows = np.argsort(buckets, kind="stable") // codes.shape[1]
        self._sizes = np.bincount(buckets, minlength=codes.shape[1] << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        self._words = _to_uint64_words(codes)

    def probe(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield increasing radii, each with all rows within it and their Hamming distances."""
        words = _to_uint64_words(code[None])
        retrieved = np.zeros(self._words.shape[1], bool)
        for n_flips in range(self._bits + 1):
            buckets = (
                (code + self._tables)[:, None] ^ _bit_flip_masks(self._bits, n_flips)
            ).ravel()
            retrieved[
                self._rows[
                    concatenated_ranges(self._starts[buckets], self._sizes[buckets])
                ]
            ] = True
            rows = np.flatnonzero(retrieved)
            distances = np.bitwise_count(self._words.take(rows, axis=1) ^ words).sum(
                axis=0
            )
            radius = len(code) * (n_flips + 1) - 1
            yield radius, rows[distances <= radius], distances[distances <= radius]

    def nearest(self, code: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the rows within the smallest radius containing at least ``min_candidates`` rows.

        If the index has fewer rows than that, return all of them.
        """
        for _, rows, distances in self.probe(code):
            if len(rows) >= min_candidates:
                return rows[
                    distances
                    <= np.partition(distances, min_candidates - 1)[min_candidates - 1]
                ]
        return rows


@dataclass(frozen=True)
class MultiIndex:
    """An approximate nearest neighbor index over binary codes.

    ``coders`` is keyed by vector length. ``rows`` is a materialized DataFrame of ``vec_id``,
    ``embedding`` and ``code``.
    """

    coders: dict[int, Coder]
    substring_bits: int
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_substrings: int = 16,
        substring_bits: int = 12,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> "MultiIndex":
        """Index all valid rows, fitting each vector length's rotation on up to ``sample_rows``.

        A row is skipped if its id is null, or its vector is null, empty, zero, or contains a null
        or non-finite component. More than ``MAX_LENGTHS`` distinct lengths raises ``ValueError``.
        Empty input produces an empty index. Other columns are ignored, regardless of name.
        """
        valid_vectors = _filter_nonzero_vectors(vectors)
        length_col = size("embedding")
        lengths = [
            row[0]
            for row in valid_vectors.select(length_col).distinct().take(MAX_LENGTHS + 1)
        ]
        if len(lengths) > MAX_LENGTHS:
            raise ValueError(
                f"The vectors have more than {MAX_LENGTHS} different lengths"
            )

        def fit_coder(length: int) -> Coder:
            shuffled = valid_vectors.filter(length_col == length).orderBy(
                xxhash64(lit(seed), "vec_id")
            )
            sample = to_matrix(shuffled.limit(sample_rows).toArrow())
            return Coder.fit(sample, n_substrings, substring_bits, seed)

        coders = {length: fit_coder(length) for length in lengths}
        return cls(
            coders,
            substring_bits,
            stored(_encode_vectors(valid_vectors, coders), "codes"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank: int = 128,
        rerank_share: float = 1 / 32,
        shard_rows: int | None = None,
        block_queries: int = 2048,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbors for each valid query by cosine similarity.

        Scores use double precision. A query is compared only with vectors of the same length,
        excluding rows with its own id. Ties are broken by the smaller id. Duplicate rows are
        separate candidates, and queries with the same id share one result list. In each shard, the
        radius grows until it covers at least ``rerank`` rows and ``rerank_share`` of the shard, and
        every row within it is reranked.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
        """
        bits = self.substring_bits

        def build_shard_searcher(shard: pa.Table) -> SearchFunction:
            tables = SubstringTables(to_matrix(shard, "code").astype(np.uint16), bits)
            ids = shard["vec_id"].to_numpy()
            vectors = _rescale(to_matrix(shard))
            norms = np.linalg.norm(vectors, axis=1)
            min_candidates = max(rerank, k, int(rerank_share * len(shard))) + 1

            def search_block(block: pa.RecordBatch) -> SearchResults:
                query_vectors = _rescale(to_matrix(block))
                codes = to_matrix(block, "code").astype(np.uint16)
                for query_id, query, code in zip(
                    block["vec_id"].to_numpy(), query_vectors, codes
                ):
                    rows = tables.nearest(code, min_candidates)
                    rows = rows[ids[rows] != query_id]
                    # Unlike matmul, this sums every row the same way, so duplicates tie exactly.
                    dot_products = (vectors[rows] * query).sum(axis=1)
                    similarities = dot_products / (norms[rows] * np.linalg.norm(query))
                    top_k = top_k_indices(similarities, k)
                    yield np.full(len(top_k), query_id), ids[rows[top_k]], similarities[
                        top_k
                    ]

            return search_block

        valid_queries = _filter_nonzero_vectors(queries).filter(
            size("embedding").isin(list(self.coders))
        )
        schema = "query_id long, vec_id long, score double"
        shard_results = search_shards(
            _encode_vectors(valid_queries, self.coders),
            self.rows,
            build_shard_searcher,
            schema,
            shard_rows,
            block_queries,
        )
        return merge_shard_top_k(shard_results, k)


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors).filter(exists("embedding", lambda x: x != 0))


def _encode_vectors(vectors: DataFrame, coders: dict[int, Coder]) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                same_length_batch = batch.filter(lengths == length)
                codes = (
                    coders[length].encode(to_matrix(same_length_batch)).astype(np.int32)
                )
                code_lists = pa.FixedSizeListArray.from_arrays(
                    codes.ravel(), codes.shape[1]
                )
                yield same_length_batch.append_column(
                    "code", code_lists.cast(pa.list_(pa.int32()))
                )

    schema = (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, code array<int>"
    )
    return map_batches(vectors, encode_batches, schema)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale each vector by a power of two.

    This preserves cosine similarity while keeping the squared components in floating-point range.
    """
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(float), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack the codes into 64-bit words, with one column per code."""
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return np.ascontiguousarray(padded.view(np.uint64).T)


@cache
def _bit_flip_masks(n_bits: int, n_flips: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << n_bits)) == n_flips)
