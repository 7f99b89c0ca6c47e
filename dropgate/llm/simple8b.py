"""Simple-8b codec for token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each word has a 4-bit selector in its top bits, giving the count and bit width of the values in its
60-bit payload. Words never span blocks, so each block can be decoded independently and encoding is
vectorized across blocks.

A single rare, large id would force a sparse layout on its neighbors. To avoid this, ids are stored
as ``id + 1`` and zero is reserved as an escape code. Escaped ids go into a second Simple-8b stream
with its own offsets for the same blocks.
"""

from typing import NamedTuple

import numpy as np

from dropgate.llm.batches import lengths_to_offsets

# Number of values per word, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD_BITS = 60
BIT_WIDTHS = PAYLOAD_BITS // VALUES_PER_WORD


class EncodedIds(NamedTuple):
    """Encoded token ids, as a main stream and an escape stream.

    Block ``b`` is ``words[word_offsets[b]:word_offsets[b + 1]]``; escapes are indexed the same way.
    """

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, block_size: int, escape_threshold: int) -> EncodedIds:
    """Encode uint32 ids in blocks of ``block_size``, escaping ids >= ``escape_threshold``."""
    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    escape_indices = np.flatnonzero(ids >= escape_threshold)
    codes = ids + np.uint32(1)
    codes[escape_indices] = 0
    escape_values = ids[escape_indices] - np.uint32(escape_threshold)
    return EncodedIds(
        *pack(codes, block_offsets),
        *pack(escape_values, np.searchsorted(escape_indices, block_offsets)),
    )


def decode(
    encoded: EncodedIds, escape_threshold: int, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode the ids in blocks ``[start, end)``, or in all blocks by default."""
    end = len(encoded.word_offsets) - 1 if end is None else end
    codes = unpack(
        encoded.words[encoded.word_offsets[start] : encoded.word_offsets[end]]
    )
    escape_values = unpack(
        encoded.escapes[encoded.escape_offsets[start] : encoded.escape_offsets[end]]
    )
    ids = codes - np.uint32(1)
    ids[codes == 0] = escape_values + np.uint32(escape_threshold)
    return ids


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily bit-pack each block and return the words and each block's word offset."""
    densest = _densest_selectors(values, block_offsets)
    is_word_start = np.zeros(len(values), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        is_word_start[positions] = True
        positions = positions + VALUES_PER_WORD[densest[positions]]

    word_starts = np.flatnonzero(is_word_start)
    selectors = densest[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(VALUES_PER_WORD[selector]):
            payload |= values[starts + slot].astype(np.uint64) << int(
                slot * BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload
    return words, np.searchsorted(word_starts, block_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(VALUES_PER_WORD[selectors])
    values = np.zeros(offsets[-1], "<u4")
    for selector, word_indices in _group_by_selector(selectors):
        starts = offsets[word_indices]
        payload = words[word_indices]
        width = int(BIT_WIDTHS[selector])
        for slot in range(VALUES_PER_WORD[selector]):
            values[starts + slot] = (payload >> slot * width) & np.uint64(
                (1 << width) - 1
            )
    return values


def _densest_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within its block.

    If a layout fits, so does every sparser one, so it is enough to count the layouts that fit.
    """
    max_widths = np.frexp(values)[1].astype(np.uint8)
    # A block's first value must start a new word, so the lookahead treats it as too wide to fit.
    lookahead_widths = max_widths.copy()
    lookahead_widths[block_offsets[block_offsets < len(values)]] = PAYLOAD_BITS + 1
    densest = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    window_size = 1
    for count, width in zip(VALUES_PER_WORD[-2::-1], BIT_WIDTHS[-2::-1]):
        for offset in range(window_size, count):
            max_widths = np.maximum(max_widths[:-1], lookahead_widths[offset:])
        window_size = count
        fits = max_widths <= np.uint8(width)
        if not fits.any():
            break
        densest[: len(fits)] -= fits
    return densest


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping zero-run selectors, which have no payload."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(VALUES_PER_WORD)) * BIT_WIDTHS
    )
    return [
        (selector, np.flatnonzero(selectors == selector)) for selector in used_selectors
    ]
