"""Vectorized 64-bit word hashing for batches of texts. Words are split on ASCII whitespace."""

import numpy as np
import pyarrow as pa

from kerbside.llm.support.arrays import (
    flatten_column,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    in_word = np.zeros(len(data) + 2, bool)
    np.logical_not(is_space(data), out=in_word[1:-1])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order and the word count of each text.

    If ``lower`` is true, ASCII letters are lowercased before hashing.
    """
    data, offsets = flatten_column(texts)
    starts, ends = word_bounds(data, offsets)
    # Read each word in 8-byte chunks, mixing each chunk with the number of bytes left in the word.
    padded = data.tobytes() + bytes(8)
    windows = np.ndarray(
        len(data) + 1, "<u8", padded.lower() if lower else padded, strides=1
    )
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    n_remaining = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = windows[chunk_starts] << (64 - 8 * np.minimum(n_remaining, 8))
    hashes = np.add.reduceat(
        mix_bits(chunks ^ (n_remaining * GOLDEN_RATIO_64)),
        lengths_to_offsets(n_chunks)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
