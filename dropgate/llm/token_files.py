"""Read and write a corpus as binary files of Simple-8b encoded token ids.

``FOLDER/shards`` has one file per range of documents. A file is a sequence of frames, each holding
the token ids of a few megabytes of text. All numbers are little-endian::

    8 bytes   S8BIDS01
    int64     ids per block, first escaped id, then the length of each of the seven sections
    uint64[]  words           int64[]  word offset of each block, plus the end offset
    uint64[]  escape words    int64[]  escape word offset of each block, plus the end offset
    int64[]   document ids    int64[]  token offset of each document, plus the end offset
    int64[]   indices of the documents with a null id

``FOLDER/frames`` is a Parquet index of the frames. It is written last and lists only the files of
successful task attempts, so orphan files from a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropgate.llm import simple8b
from dropgate.llm.batches import (
    Batches,
    to_binary_array,
    split_batches_by_text_size,
    map_batches,
)
from dropgate.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, stored
from dropgate.llm.tokenizing import Vocabulary
from dropgate.operators.ordered import with_running_total
from dropgate.sources.hadoop import exists, qualify_path, verbatim

MAGIC = b"S8BIDS01"
_N_SECTIONS = 7
_FRAMES_SCHEMA = (
    "shard int, file string, byte_offset long, n_bytes long, n_docs long, n_tokens long"
)


@dataclass(frozen=True)
class Frame:
    """The encoded token ids of a range of consecutive documents."""

    block_size: int
    escape_from: int
    coded: simple8b.EncodedIds
    doc_ids: pa.Array
    doc_offsets: np.ndarray

    def to_bytes(self) -> bytes:
        null_indices = np.flatnonzero(
            self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        )
        sections = [
            *self.coded,
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_offsets,
            null_indices,
        ]
        header = np.array([self.block_size, self.escape_from, *map(len, sections)])
        return MAGIC + b"".join(
            part.astype("<i8").tobytes() for part in [header, *sections]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Frame":
        if not data.startswith(MAGIC):
            raise ValueError("This is not a frame of token ids")
        header, body = np.split(
            np.frombuffer(data, "<i8", offset=len(MAGIC)), [2 + _N_SECTIONS]
        )
        block_size, escape_from, *lengths = header.tolist()
        if sum(lengths) != len(body):
            raise ValueError("A frame of token ids is cut short")
        words, word_offsets, escapes, escape_offsets, ids, doc_offsets, null_indices = (
            np.split(body, np.cumsum(lengths[:-1]))
        )
        encoded = simple8b.EncodedIds(
            words.view("<u8"), word_offsets, escapes.view("<u8"), escape_offsets
        )
        doc_ids = pa.array(ids, mask=np.isin(np.arange(len(ids)), null_indices))
        return cls(block_size, escape_from, encoded, doc_ids, doc_offsets)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, self.block_size)
        end_block = -(-end // self.block_size)
        ids = simple8b.decode(self.coded, self.escape_from, first_block, end_block)
        return ids[offset_in_block : offset_in_block + end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_size: int = 1024,
    escape_from: int = 2**15 - 1,
    frame_text_bytes: int = 6 << 20,
) -> None:
    """Tokenize each text without truncation and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only the end-of-document id. Null document ids sort last. Rows
    with duplicate ids are all written, in an order determined by their texts. Empty input produces
    a corpus with no frames. Other columns are ignored, regardless of their names.

    Args:
        folder: Output directory, writable by all executors. Must not already contain a corpus.
        escape_from: The smallest id to escape. The default packs at least four ids per word.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/frames"):
        raise FileExistsError(f"{folder} holds a corpus already")
    encoder = vocabulary.encoder(spark)
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def write_shard(batches: Batches) -> Batches:
        chunks = split_batches_by_text_size(batches, frame_text_bytes)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.s8b"
        entries = []
        filesystem, path = _resolve_filesystem(shards_uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder.encode(chunk["text"])
                encoded = simple8b.encode(ids, block_size, escape_from)
                data = Frame(
                    block_size, escape_from, encoded, chunk["doc_id"], offsets
                ).to_bytes()
                entries.append(
                    (shard_id, file_name, file.tell(), len(data), len(chunk), len(ids))
                )
                file.write(data)
        types = [pa.int32(), pa.string(), *[pa.int64()] * 4]
        names = [column.split()[0] for column in _FRAMES_SCHEMA.split(",")]
        yield pa.record_batch(list(map(pa.array, zip(*entries), types)), names)

    keyed = docs.select(*document_key(), col("doc_id").cast("long"), "text")
    sorted_docs = (
        keyed.repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .select("doc_id", "text")
    )
    frames = stored(map_batches(sorted_docs, write_shard, _FRAMES_SCHEMA), "frames")
    indexed = with_running_total(
        frames, [], ["shard", "byte_offset"], col("n_tokens"), "end"
    )
    indexed.select(
        *frames.columns, (col("end") - col("n_tokens")).alias("start")
    ).write.parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the token files of a corpus into one row per document.

    Returns ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``, packed
    into one binary value as little-endian unsigned 32-bit integers.
    """
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def read_frames(batches: Batches) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                frame = Frame.from_bytes(
                    file.read_at(entry["n_bytes"], entry["byte_offset"])
                )
            offsets = frame.doc_offsets
            yield pa.record_batch(
                {
                    "doc_id": frame.doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(frame.ids(0, int(offsets[-1])), offsets),
                }
            )

    frames = spark.read.schema(f"{_FRAMES_SCHEMA}, start long").parquet(
        verbatim(f"{folder}/frames")
    )
    # Each tiny index row expands to megabytes, so set the partition count to stop AQE coalescing.
    repartitioned = frames.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    return map_batches(
        repartitioned, read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which isn't percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath("/" + rest.lstrip("/"))
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
