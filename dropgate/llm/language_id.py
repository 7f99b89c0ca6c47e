"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random bipolar vector. An n-gram is encoded by binding its letter
vectors, each rotated by its distance from the end to preserve order. A text vector sums the text's
distinct n-grams, and a language prototype sums the n-grams of its training texts. The predicted
language is the one with the highest cosine similarity. Signs are stored as bits, so binding is XOR.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache, lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, posexplode, sqrt
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dropgate.llm.batches import Batches, split_batches_by_text_size, map_batches

UNDETERMINED = "und"
# Code points are hashed to this many letter vectors. A prime keeps script blocks from aligning.
_N_LETTERS = 8191
_LETTER_BITS = 13
_GAP, _MARK, _LETTER = range(3)
# Maximum number of binary rows that can be summed without overflowing a byte.
_ROWS_PER_SUM = 255


@dataclass(frozen=True)
class TextVectorizer:
    """Encodes texts as vectors; ``n`` may be 1 to 4 and ``dimensions`` any multiple of 64."""

    n: int = 3
    dimensions: int = 2048
    seed: int = 0

    def ngrams(self, text: str | None) -> np.ndarray:
        """Return the distinct n-grams of the lowercased text, or an empty array without letters.

        Separators between words and at each end of the text are normalized to a single space.
        """
        code_points = np.frombuffer(
            f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4"
        )
        char_classes = _build_char_classes()[code_points]
        if char_classes.max() < _LETTER:
            return np.empty(0, np.int64)
        in_word = char_classes > _GAP
        letters = np.where(in_word, code_points % _N_LETTERS + 1, 0).astype(np.int64)
        letters = np.pad(
            letters[in_word | np.append(True, in_word[:-1])], (0, max(0, self.n - 3))
        )
        codes = letters[: len(letters) - self.n + 1].copy()
        for offset in range(1, self.n):
            codes = codes << _LETTER_BITS | letters[offset : offset + len(codes)]
        codes.sort()
        return codes[np.append(True, codes[1:] != codes[:-1])]

    def bundle(
        self, ngrams: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sum of the n-gram vectors, optionally weighted."""
        negative_counts = np.zeros(self.dimensions)
        for start in range(0, len(ngrams), _ROWS_PER_SUM):
            chunk = slice(start, start + _ROWS_PER_SUM)
            bits = np.unpackbits(self._bind(ngrams[chunk]), axis=1)
            if weights is None:
                negative_counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
            else:
                negative_counts += weights[chunk] @ bits
        return (len(ngrams) if weights is None else weights.sum()) - 2 * negative_counts

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        rotated = _letter_vectors(self)
        letter_mask = (1 << _LETTER_BITS) - 1
        ngram_vectors = rotated[0][ngrams & letter_mask]
        for shift in range(1, self.n):
            ngram_vectors ^= rotated[shift][
                ngrams >> shift * _LETTER_BITS & letter_mask
            ]
        return ngram_vectors


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language labels in ascending order, each with a unit-norm prototype vector."""

    profiler: TextVectorizer
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        ngrams = self.profiler.ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        text_vector = self.profiler.bundle(ngrams)
        similarities = self.prototypes @ text_vector / np.linalg.norm(text_vector)
        nearest = int(similarities.argmax())
        return self.languages[nearest], min(max(float(similarities[nearest]), 0.0), 1.0)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return true for documents in the holdout fold. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % folds == 0, lit(False))


def fit_languages(
    labelled_docs: DataFrame,
    vectorizer: TextVectorizer = TextVectorizer(),
    max_languages: int = 4096,
) -> LanguageModel:
    """Fit one prototype per non-null ``lang``, using the rows whose ``text`` contains a letter.

    Each n-gram is weighted by the square root of its document frequency, so that common n-grams
    don't dominate. Only the prototypes are collected to the driver. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """

    def count_ngrams(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches, 16 << 20):
            ngrams_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                ngrams_by_lang[lang].append(vectorizer.ngrams(text.as_py()))
            for lang, ngram_arrays in ngrams_by_lang.items():
                ngrams, counts = np.unique(
                    np.concatenate(ngram_arrays), return_counts=True
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "n": counts}
                )

    def bundle_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            encoded_langs = batch["lang"].dictionary_encode()
            ngrams = batch["ngram"].to_numpy()
            weights = batch["weight"].to_numpy()
            for lang_index, lang in enumerate(encoded_langs.dictionary.to_pylist()):
                mask = encoded_langs.indices.to_numpy() == lang_index
                partial_sum = vectorizer.bundle(ngrams[mask], weights[mask]).astype(
                    np.int64
                )
                yield pa.record_batch({"lang": [lang], "part": [partial_sum]})

    texts = labelled_docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), "text"
    )
    counts = map_batches(texts, count_ngrams, "lang string, ngram long, n long")
    # Integer weights sum exactly, so the model doesn't depend on aggregation order.
    weights = counts.groupBy("lang", "ngram").agg(
        F.round(16 * sqrt(F.sum("n"))).alias("weight")
    )
    partial_sums = map_batches(weights, bundle_ngrams, "lang string, part array<long>")
    sums = (
        partial_sums.select("lang", posexplode("part"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    collected_sums = sums.limit(max_languages * vectorizer.dimensions + 1).toArrow()
    if len(collected_sums) > max_languages * vectorizer.dimensions:
        raise ValueError(f"There are more than {max_languages} languages")
    sorted_sums = collected_sums.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = (
        sorted_sums["sum"].to_numpy().reshape(-1, vectorizer.dimensions).astype(float)
    )
    languages = tuple(sorted_sums["lang"].unique().to_pylist())
    return LanguageModel(
        vectorizer, languages, vectors / np.linalg.norm(vectors, axis=1)[:, None]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, its cosine similarity clipped to [0, 1].

    Predictions use the full ``text`` and no other column. A text that is null or has no letters
    gets ``und`` with score 0, as does every text if the model is empty. Ties go to the language
    that sorts first. Rows are classified independently, including duplicates, and an empty input
    produces no rows.
    """
    prediction_fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
    ]
    input_df = docs.drop(*(field.name for field in prediction_fields))
    passthrough_names = [
        name for name in input_df.columns if keep_text or name != "text"
    ]
    # Python workers don't support all column names, so alias the non-text columns by position.
    aliased_df = input_df.toDF(
        *(
            name if name == "text" else f"c{i}"
            for i, name in enumerate(input_df.columns)
        )
    )
    passthrough_fields = [
        field for field in aliased_df.schema if keep_text or field.name != "text"
    ]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                broadcast_model.value.predict(text.as_py()) for text in batch["text"]
            ]
            yield (
                (batch if keep_text else batch.drop_columns("text"))
                .append_column(
                    "lang_pred", pa.array([lang for lang, _ in results], pa.string())
                )
                .append_column(
                    "score", pa.array([score for _, score in results], pa.float64())
                )
            )

    predictions = map_batches(
        aliased_df, predict, StructType(passthrough_fields + prediction_fields)
    )
    return predictions.toDF(
        *passthrough_names, *(field.name for field in prediction_fields)
    )


@cache
def _build_char_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, combining mark or neither."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    return np.array(
        [
            class_by_category.get(category(chr(code_point))[0], _GAP)
            for code_point in range(0x110000)
        ],
        np.uint8,
    )


@lru_cache(maxsize=2)
def _letter_vectors(vectorizer: TextVectorizer) -> list[np.ndarray]:
    """Return the letter vectors rotated by 0 to n - 1 bytes. Row 0 is the space character."""
    shape = (_N_LETTERS + 1, vectorizer.dimensions // 8)
    vectors = np.random.default_rng(vectorizer.seed).integers(0, 256, shape, np.uint8)
    return [np.roll(vectors, shift, axis=1) for shift in range(vectorizer.n)]
