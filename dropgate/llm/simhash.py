"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_digest

from dropgate.llm.batches import Batches, map_batches
from dropgate.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    deduplicate_documents,
    document_key,
    stored,
)
from dropgate.llm.trie_join import FINGERPRINT_BITS, find_spanning_edges
from dropgate.operators.components import connected_components

SEED = 42
_SHINGLES_PER_STEP = 2**16 - 1


def compute_simhash(text: bytes | None, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are space-joined and
    weighted by frequency. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words returns 0.
    """
    words = (text or b"").lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Texts are never truncated. Null texts and texts with no words have fingerprint 0 and are matched
    like any other. There is one output row per input row, including duplicates. Null ids stay null
    and sort last, so ``component_id`` is null only if every id in the group is null. Empty input
    returns no rows. Fingerprints are deduplicated before the similarity join, so exact duplicates
    do not add to its cost. Other columns are ignored regardless of their names.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``is_first``
    (whether this id and text represent the group), and the join key for ``drop_near_duplicates``.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            simhashes = [compute_simhash(text.as_py(), shingle_words) for text in texts]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(simhashes, pa.int64())
            )

    texts = docs.select(*document_key(), col("doc_id").cast("long"), "text")
    schema = "order_id long, digest long, doc_id long, node long"
    fingerprints = stored(
        map_batches(texts, compute_fingerprints, schema), "fingerprints"
    )
    doc_key = struct(*DOCUMENT_KEY_COLUMNS, "doc_id")
    nodes = stored(
        fingerprints.groupBy("node").agg(F.min(doc_key).alias("first")), "nodes"
    )
    edges = find_spanning_edges(nodes.select("node"), max_distance, rows_per_task)
    groups = _with_representatives(nodes, connected_components(edges))
    return fingerprints.join(groups.select("node", "leader"), "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (doc_key == col("leader")).alias("is_first"),
        *DOCUMENT_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns."""
    representative_keys = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(*DOCUMENT_KEY_COLUMNS)
    )
    deduplicated = deduplicate_documents(docs).join(
        representative_keys.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    return deduplicated.select("row.*")


def _with_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each node's component, and materialize the result.

    ``components`` maps each connected ``node`` to its ``component``; isolated nodes represent
    themselves. Join inputs are materialized so adaptive query execution can split a skewed group.
    """
    connected_nodes = stored(
        components.select("node", "component").join(nodes, "node"), "linked"
    )
    representatives = stored(
        connected_nodes.groupBy("component").agg(F.min("first").alias("leader")),
        "leaders",
    )
    node_representatives = (
        connected_nodes.select("node", "component")
        .join(representatives, "component")
        .drop("component")
    )
    joined = nodes.join(node_representatives, "node", "left")
    return stored(joined.withColumn("leader", coalesce("leader", "first")), "groups")
