"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modeled as a distribution over hashed unigrams and bigrams.
A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to weight.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from dropgate.llm.batches import (
    Batches,
    split_batches_by_text_size,
    map_batches,
    lengths_to_offsets,
    splitmix64_finalize,
)
from dropgate.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, stored
from dropgate.operators.ordered import with_running_total

_BATCH_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.full(256, _PUNCTUATION, np.uint8)
_BYTE_CLASSES[[byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]] = (
    _WORD
)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    Texts are lowercased. A token is a run of letters and digits, or a run of ASCII punctuation.
    """
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    byte_classes = _BYTE_CLASSES[data]
    run_starts = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(_SPACE)))
    is_token = byte_classes[run_starts] != _SPACE
    if not is_token.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Polynomial hash: sum byte * base ** position over each run, then multiply by the inverse
    # power at the run's start to make the hash position-independent.
    powers, inverses = _hash_base_powers(1 << max(len(data), _BATCH_BYTES).bit_length())
    sums = np.add.reduceat(data * powers[: len(data)], run_starts)[is_token]
    unigrams = splitmix64_finalize(sums * inverses[run_starts[is_token]])
    text_indices = np.searchsorted(text_offsets, run_starts[is_token], "right") - 1
    same_text = text_indices[1:] == text_indices[:-1]
    bigrams = splitmix64_finalize(unigrams[:-1] * np.uint64(_HASH_BASE) + unigrams[1:])[
        same_text
    ]
    buckets = np.concatenate([unigrams, bigrams]) % np.uint64(n_buckets)
    return buckets.astype(np.int64), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )


def label_target_documents(
    docs: DataFrame, target_ids: DataFrame, max_docs: int = 200_000
) -> DataFrame:
    """Add ``is_target``, which is true where ``doc_id`` is in the single-column ``target_ids``.

    At most ``max_docs`` ids are sampled by hash. This keeps them small enough for a broadcast
    join, which avoids shuffling the texts.
    """
    ids = target_ids.toDF("doc_id").dropna().distinct()
    sampled_ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    target_lookup = broadcast(sampled_ids.withColumn("is_target", lit(True)))
    return (
        docs.drop("is_target")
        .join(target_lookup, "doc_id", "left")
        .fillna(False, "is_target")
    )


def fit_importance(
    docs: DataFrame, n_buckets: int = 1 << 16, smoothing: float = 1.0
) -> ImportanceModel:
    """Fit the raw model on every ``text`` and the target model on ``is_target`` rows, in one pass.

    The target model is smoothed toward the raw model with ``smoothing`` pseudocounts per bucket,
    so without target text all ratios are 1. Only one row per bucket is collected to the driver.
    """

    def count_ngrams(batches: Batches) -> Batches:
        raw_counts, target_counts = np.zeros((2, n_buckets), np.int64)
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            buckets, text_indices = hashed_ngrams(batch["text"], n_buckets)
            is_target = (
                batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            raw_counts += np.bincount(buckets, minlength=n_buckets)
            target_counts += np.bincount(
                buckets[is_target[text_indices]], minlength=n_buckets
            )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    partial_counts = map_batches(
        docs.select("text", "is_target"),
        count_ngrams,
        "bucket long, raw long, target long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    buckets, *counts = (column.to_numpy() for column in totals.columns)
    raw_counts, target_counts = np.zeros((2, n_buckets))
    raw_counts[buckets], target_counts[buckets] = counts
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    prior = smoothing * n_buckets
    return ImportanceModel(
        np.log(
            (target_counts + prior * raw_probs)
            / (target_counts.sum() + prior)
            / raw_probs
        )
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    example_ngrams: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly the fraction ``share`` of the rows, rounded down, using Gumbel top-k.

    Likelihood ratios scale with text length, so ``log_weight`` is normalized to a length of
    ``example_ngrams`` n-grams. A null or tokenless text has a null weight and ranks last.
    The noise depends only on id, text and seed. Ties are broken by smaller id, nulls last.
    Duplicate rows get consecutive ranks, and an empty input produces no rows.
    Even very long texts are processed whole, using about 40 bytes of memory per byte of text.
    Other columns are ignored, regardless of their names.

    Returns one row per input row: ``doc_id``, ``n_ngrams``, ``log_weight``, ``draw`` (log weight
    plus noise), ``rank`` (1-based) and ``selected``.
    """
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def compute_log_weights(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            buckets, text_indices = hashed_ngrams(
                batch["text"], len(broadcast_log_ratios.value)
            )
            n_ngrams = np.bincount(text_indices, minlength=len(batch))
            sums = np.bincount(
                text_indices, broadcast_log_ratios.value[buckets], minlength=len(batch)
            )
            log_weights = pa.array(
                example_ngrams * sums / np.maximum(n_ngrams, 1), mask=n_ngrams == 0
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_ngrams", pa.array(n_ngrams))
                .append_column("log_weight", log_weights)
            )

    texts = docs.select(*document_key(), col("doc_id").cast("long"), "text")
    schema = "order_id long, digest long, doc_id long, n_ngrams long, log_weight double"
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY_COLUMNS), 12) + 0.5
    ) / 2**52
    gumbel_score = col("log_weight") - log(-log(uniform))
    scored = stored(
        map_batches(texts, compute_log_weights, schema).withColumn(
            "draw", gumbel_score
        ),
        "weights",
    )
    with_sort_key = scored.withColumn(
        "descending", coalesce(-col("draw"), lit(float("inf")))
    )
    ranked = with_running_total(
        with_sort_key, [], ["descending", *DOCUMENT_KEY_COLUMNS], lit(1), "rank"
    )
    is_selected = col("rank") <= int(share * scored.count() + 1e-9)
    return ranked.select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        "draw",
        "rank",
        is_selected.alias("selected"),
    )


@lru_cache(maxsize=1)
def _hash_base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``n`` powers of the hash base and of its inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(n, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
