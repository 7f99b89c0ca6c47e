"""Text tokenization inside Spark tasks."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dropgate.llm.batches import lengths_to_offsets

# Per-worker word cache limit. Above it, the most recently added half of the words is evicted.
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer from the ``tokenizers`` library and its end-of-document token id.

    Attributes:
        path: Path to the tokenizer's JSON file. Only the driver needs access to it.
        drops_white_space: Set this if whitespace only separates words and doesn't affect the ids.
            Each distinct word is then encoded once per worker, giving the same ids at a fraction
            of the cost. Not valid for byte-level vocabularies.
    """

    path: str
    end_id: int
    drops_white_space: bool = False

    @classmethod
    def named(
        cls,
        file_name: str,
        end_id: int,
        drops_white_space: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Create a vocabulary from ``file_name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path, end_id, drops_white_space)

    def encoder(self, spark: SparkSession) -> "Encoder":
        """Create an encoder for tasks. Broadcasts the file, whose size is corpus-independent."""
        return Encoder(
            self, spark.sparkContext.broadcast(Path(self.path).read_text("utf-8"))
        )


@dataclass(frozen=True)
class Encoder:
    vocabulary: Vocabulary
    definition: Broadcast

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's offset followed by the total length.

        Each text is encoded without truncation or special tokens, and the end-of-document id is
        appended. Null texts are treated as empty.
        """
        tokenizer = _load_tokenizer(self.definition.value)
        texts = texts.cast(pa.string()).fill_null("")
        encode = (
            tokenizer.by_words
            if self.vocabulary.drops_white_space
            else tokenizer.by_texts
        )
        ids, offsets = encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.vocabulary.end_id)
        return terminated_ids.astype("<u4", copy=False), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_with_offsets(self._encode(texts))

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        n_cached = len(self._words)
        words = pc.ascii_split_whitespace(texts)
        # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[n_cached:])]
        )
        self._words = dict_encoded.dictionary
        ids, word_offsets = _flatten_with_offsets(
            self._ids.take(dict_encoded.indices[n_cached:])
        )
        return (
            ids,
            word_offsets[lengths_to_offsets(pc.list_value_length(words).to_numpy())],
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        id_chunks = [self._ids[:0]]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_chunks)


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> _CachingTokenizer:
    # Spark already runs one worker per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _CachingTokenizer(tokenizer_json)


def _flatten_with_offsets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
