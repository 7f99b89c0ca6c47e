"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes, and each group is packed
independently. This bounds memory usage and shuffles the corpus, at a cost of at most one extra
partially filled sequence per group compared with packing the whole corpus at once.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dropgate.llm.batches import (
    Batches,
    to_binary_array,
    map_groups,
    lengths_to_offsets,
)
from dropgate.llm.tokenizing import Encoder, Vocabulary

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "copy long, ids binary"
)
_SEQUENCES_PER_GROUP = 2**32
# Duplicate rows are distributed round-robin across this many disjoint sets of sequences.
_LANES = 4
# Per-row overhead in bytes, excluding the text.
_ROW_BYTES = 16
_ID_BYTES = 4


class TournamentTree:
    """Complete binary tree of remaining bin capacities; each node holds its children's maximum."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits; return the bin index and its prior free space."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset in that bin. Ties are placed in input order."""
    sizes = np.asarray(sizes, np.int64)
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [tree.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0], capacity - placements[:, 1]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    group_bytes: int = 6 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document without truncation and assign every token to exactly one sequence.

    Only documents longer than ``capacity`` are split, into full sequences plus a remainder.
    Null or empty text yields only the end-of-text token, and a null ``doc_id`` stays null.
    Duplicate rows are all packed and numbered by ``copy``; up to four copies are guaranteed
    separate sequences. Empty input returns no rows. The result depends on the rows and the seed,
    not on partitioning. Other columns are ignored regardless of their names.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0), ``copy`` and
    ``ids`` (little-endian unsigned 32-bit integers in a single binary value).
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    bucketed = texts.withColumn("lot", row_hash).withColumn(
        "group", pmod("lot", lit(ceil(total_bytes / group_bytes)))
    )
    encoder = vocabulary.encoder(docs.sparkSession)

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences, copy_counts = 0, Counter()
        # A group only spans multiple chunks when it is skewed by a heavily duplicated row.
        for chunk in _rebatch_by_size(batches, 4 * group_bytes):
            chunk = chunk.combine_chunks().to_batches()[0]
            first_sequence_id = (
                chunk["group"][0].as_py() * _SEQUENCES_PER_GROUP + n_sequences
            )
            pieces, n_used = _pack_batch(
                chunk,
                _assign_copy_numbers(chunk, copy_counts),
                encoder,
                capacity,
                first_sequence_id,
            )
            n_sequences += n_used
            yield pieces

    sorted_docs = bucketed.repartition("group").sortWithinPartitions("group", "lot")
    return map_groups(sorted_docs, ["group"], pack_group, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``doc_offsets`` and padded ``ids`` for each sequence.

    ``doc_offsets`` holds the start offset of each piece, for attention masks. A sequence is padded
    to ``capacity`` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("doc_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _rebatch_by_size(batches: Batches, n_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows into chunks of about ``n_bytes``, independent of input batch boundaries."""

    def slice_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            offsets = bytes_read + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            chunk_ids, starts = np.unique(offsets[:-1] // n_bytes, return_index=True)
            for chunk_id, start, end in zip(
                chunk_ids, starts, [*starts[1:], len(batch)]
            ):
                yield chunk_id, batch.slice(start, end - start)
            bytes_read = offsets[-1]

    for _, slices in groupby(slice_batches(), lambda item: item[0]):
        yield pa.Table.from_batches([batch for _, batch in slices])


def _assign_copy_numbers(batch: pa.RecordBatch, copy_counts: Counter) -> np.ndarray:
    copy_numbers = []
    for row_hash in batch["lot"].to_pylist():
        copy_numbers.append(copy_counts[row_hash])
        copy_counts[row_hash] += 1
    return np.array(copy_numbers, np.int64)


def _pack_batch(
    batch: pa.RecordBatch,
    copy_numbers: np.ndarray,
    encoder: Encoder,
    capacity: int,
    first_sequence_id: int,
) -> tuple[pa.RecordBatch, int]:
    """Pack a batch of documents and return the pieces and the number of sequences used."""
    ids, doc_offsets = encoder.encode(batch["text"])
    doc_tokens = np.diff(doc_offsets)
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
    start = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    ) * capacity
    length = np.minimum(capacity, doc_tokens[doc_indices] - start)

    sequence_id = np.empty_like(doc_indices)
    offset = np.empty_like(doc_indices)
    n_sequences = 0
    lanes = copy_numbers[doc_indices] % _LANES
    for lane in np.unique(lanes):
        piece_indices = np.flatnonzero(lanes == lane)
        bins, offset[piece_indices] = first_fit_decreasing(
            length[piece_indices], capacity
        )
        sequence_id[piece_indices] = first_sequence_id + n_sequences + bins
        n_sequences += int(bins.max()) + 1

    columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": sequence_id,
        "offset": offset,
        "copy": copy_numbers[doc_indices],
        "ids": to_binary_array(ids, lengths_to_offsets(length)),
    }
    return pa.record_batch(columns), n_sequences
