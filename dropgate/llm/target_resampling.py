"""Importance resampling of a corpus toward a target hashed n-gram distribution (Xie et al., 2023).

Feature extraction is vectorized per batch. The texts are concatenated with a sentinel between them,
a single regex pass finds all words, and a binary search over the document offsets maps each word to
its document. N-grams that cross a document boundary are masked, and the rest are aggregated with
``bincount``. The corpus is read twice, to count and to weight, and its texts are never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from dropgate.llm.batches import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    lengths_to_offsets,
)
from dropgate.llm.documents import stored
from dropgate.operators.ordered import with_running_total

# Log ratios, weights and noise are integers in thousandths of a nat, so sums are order-independent.
UNITS_PER_NAT = 1000

_NON_WORD_BYTES = rb"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD = re.compile(rb"([^" + _NON_WORD_BYTES + rb"]+)")
_SEPARATOR = re.compile(rb"[" + _NON_WORD_BYTES + rb"]|\Z")
_SENTINEL = b"\n"
# Approximate chunk size. Bounds the words held in memory, even within a single long text.
_STRETCH_BYTES = 2**18
# To extend a CRC-32 by a space, look up its low byte here and XOR with its remaining bytes.
_SPACE_CRC_TABLE = np.array(
    [crc32(b" ", low_byte) for low_byte in range(256)], np.uint32
)


class NgramFeatures(NamedTuple):
    """N-grams of ``n_words`` words: the hash bucket of each, and its text's index in the batch."""

    n_words: int
    buckets: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to ``longest`` words into buckets using CRC-32.

    Only A-Z are lowercased. A word is a sequence of a-z, digits and non-ASCII characters.
    """

    n_buckets: int = 10_000
    longest: int = 2

    def of_batch(self, texts: pa.Array) -> Iterator[NgramFeatures]:
        """Yield every feature of every text exactly once, in no particular order."""
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        offsets = lengths_to_offsets(
            np.fromiter(map(len, values), np.int64) + len(_SENTINEL)
        )
        words, doc_indices = [], np.empty(0, np.int64)
        for new_words, starts in _iter_word_chunks(_SENTINEL.join(values).lower()):
            # Carry over the previous chunk's last words, since n-grams can span chunks.
            n_overlap = min(self.longest - 1, len(words))
            words = words[len(words) - n_overlap :] + new_words
            new_doc_indices = np.searchsorted(offsets, starts, "right") - 1
            doc_indices = np.concatenate(
                [doc_indices[len(doc_indices) - n_overlap :], new_doc_indices]
            )
            yield from self._ngrams(words, doc_indices, n_overlap)

    def count(self, texts: DataFrame) -> np.ndarray:
        """Count the features of ``text`` by bucket. Only one row per bucket is collected."""

        def count_partition(batches: Batches) -> Batches:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in split_batches_by_text_size(batches, _STRETCH_BYTES):
                for features in self.of_batch(batch["text"]):
                    counts += np.bincount(features.buckets, minlength=self.n_buckets)
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
            )

        partial_counts = map_batches(
            texts.select("text"), count_partition, "bucket long, n long"
        )
        buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
        counts = np.zeros(self.n_buckets, np.int64)
        counts[buckets.to_numpy()] = totals.to_numpy()
        return counts

    def _ngrams(
        self, words: list[bytes], doc_indices: np.ndarray, n_overlap: int
    ) -> Iterator[NgramFeatures]:
        """Yield the n-grams ending after the overlap. Each checksum extends that of its prefix."""
        prefix_crcs = np.zeros(len(words), np.uint32)
        for prefix_len in range(min(self.longest, len(words))):
            checksums = np.fromiter(
                map(crc32, words[prefix_len:], prefix_crcs.tolist()), np.uint32
            )
            mask = doc_indices[: len(checksums)] == doc_indices[prefix_len:]
            mask[: max(n_overlap - prefix_len, 0)] = False
            yield NgramFeatures(
                prefix_len + 1,
                checksums[mask] % self.n_buckets,
                doc_indices[prefix_len:][mask],
            )
            prefix_crcs = _SPACE_CRC_TABLE[checksums & 0xFF] ^ (checksums >> 8)


@dataclass(frozen=True, eq=False)
class TargetModel:
    """Importance model. ``gains`` is the log ratio of target to raw probability per bucket."""

    ngrams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, ngrams: HashedNgrams = HashedNgrams()
    ) -> "TargetModel":
        """Fit on all texts of both tables with add-one smoothing; an empty table is uniform."""
        target_counts, raw_counts = (
            ngrams.count(texts) + 1.0 for texts in (target, raw)
        )
        ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
        return cls(ngrams, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio)."""

        def compute_weights(batches: Batches) -> Batches:
            for batch in split_batches_by_text_size(batches, _STRETCH_BYTES):
                n_words, n_features, log_ratios = np.zeros((3, len(batch)), np.int64)
                for n, buckets, doc_indices in self.ngrams.of_batch(batch["text"]):
                    counts = np.bincount(doc_indices, minlength=len(batch))
                    n_words += counts * (n == 1)
                    n_features += counts
                    log_ratios += np.bincount(
                        doc_indices, self.gains[buckets], len(batch)
                    ).astype(np.int64)
                columns = [
                    batch["doc_id"],
                    n_words,
                    n_features,
                    log_ratios // np.maximum(n_features, 1),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_words", "n_features", "weight"]
                )

        texts = docs.select(col("doc_id").cast("long"), "text")
        schema = "doc_id long, n_words long, n_features long, weight long"
        return map_batches(texts, compute_weights, schema)


def resample_to_target(
    docs: DataFrame, model: TargetModel, percent: int, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Sample ``percent`` of the rows with at least ``min_words``, rounded down, by Gumbel top-k.

    Texts are never truncated. A null or wordless text has no features and weight 0. The noise
    depends only on the seed and the id, with a null id hashed as an empty string. Ties are broken
    by ascending id, nulls last. Duplicate rows are counted and ranked individually. Empty input
    returns no rows. Other columns are ignored, regardless of their names.

    Returns one row per input row with ``doc_id``, ``n_features``, ``weight``, ``score`` (weight
    plus noise), ``rank`` (1-based, or null if not sampled) and ``n_words``.
    """
    scored = model.weigh(docs).withColumns(
        {
            "score": col("weight") + _gumbel_noise(seed),
            "serial": monotonically_increasing_id(),
        }
    )
    scores = stored(scored, "scores")
    is_eligible = col("n_words") >= min_words
    eligible = scores.filter(is_eligible).withColumns(
        {"descending": -col("score"), "lacks_id": isnull("doc_id")}
    )
    # ``serial`` is only a salt that spreads duplicate rows across tasks.
    sort_columns = ["descending", "lacks_id", "doc_id", "n_words", "serial"]
    ranked = with_running_total(eligible, [], sort_columns, lit(1), "place")
    rank = when(col("place") <= percent * eligible.count() // 100, col("place"))
    all_rows = ranked.unionByName(scores.filter(~is_eligible), allowMissingColumns=True)
    return all_rows.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
    )


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    hash_value = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return floor(-UNITS_PER_NAT * log(-log((hash_value + 0.5) / 2**32)))


def _iter_word_chunks(text: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield the words and their start offsets for each chunk. Chunks never split a word."""
    start = 0
    while start < len(text):
        end = _SEPARATOR.search(text, min(start + 2 * _STRETCH_BYTES, len(text))).end()
        separators_and_words = _WORD.split(text[start:end])
        ends = start + np.cumsum(np.fromiter(map(len, separators_and_words), np.int64))
        yield separators_and_words[1::2], ends[:-1:2]
        start = end
