"""Hashed word shingle sets and two compact sketches of them: parity bitmaps and MinHash bands."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from dropgate.llm.batches import splitmix64_finalize

PARITY_WORDS = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of ``n_words`` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``n_words`` words forms a single shingle.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(n_words, len(words))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    shingles.sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first_occurrence]


def parity(shingles: np.ndarray) -> np.ndarray:
    """Return a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference.
    """
    n_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount(
        (shingles >> 40).astype(np.int64) % n_bits, minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


@dataclass(frozen=True)
class TensoredBands:
    """LSH bucket keys built from pairs of half-keys (Andoni and Indyk, 2006).

    Each of ``n_halves`` left half-keys is paired with each of ``n_halves`` right half-keys, and
    each half-key combines ``half_rows`` MinHash values. By default, 96 values yield 256 six-row
    keys, for which standard banding would need 1,536.
    """

    n_halves: int = 16
    half_rows: int = 3
    seed: int = 0

    def miss_rate(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no key."""
        return 1 - (1 - (1 - jaccard**self.half_rows) ** self.n_halves) ** 2

    def halves(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the half-keys of a shingle set. Left half-keys are even; right ones are odd."""
        multipliers, offsets = self._permutations
        hashes = (splitmix64_finalize(shingles) >> 32).astype(np.uint32)
        minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            permuted = multipliers * hashes[start : start + _SHINGLES_PER_STEP]
            permuted += offsets
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        digests = half_indices = np.arange(2 * self.n_halves, dtype=np.uint64)
        for row in minhashes.reshape(self.half_rows, -1):
            digests = digests * _HASH_MULTIPLIER + row
        return (digests << 1 | half_indices & 1).view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = 2, 2 * self.n_halves * self.half_rows, 1
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype="u4"
        )
        return multipliers | 1, offsets
