"""A suffix array over a batch of text, for finding all occurrences of many short patterns."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tunemill.llm.arrays import concat_ranges

# Big-endian, so bytewise comparison preserves symbol order. Symbol 0 is reserved for padding.
SYMBOL_DTYPE = np.dtype(">u2")
_MAX_SYMBOL = np.iinfo(SYMBOL_DTYPE).max


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling (Manber and Myers, 1993), except that each sort key packs as many ranks as
    fit into one integer rather than just two.
    """
    size = len(symbols)
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        padded = np.concatenate(
            [ranks, np.zeros(ranks_per_key * prefix_length, np.int64)]
        )
        keys = np.zeros(size, np.int64)
        for offset in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys |= padded[offset : offset + size]
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and start offset of every occurrence, grouped by pattern.

    ``patterns`` has one zero-padded row of symbols per pattern. Suffixes that start with a pattern
    form a contiguous range of the suffix array, located with two binary searches.
    """
    depth = patterns.shape[1]
    order = build_suffix_array(symbols, depth)
    padded = np.concatenate([symbols, np.zeros(depth - 1, symbols.dtype)]).astype(
        SYMBOL_DTYPE
    )
    suffixes = _as_byte_strings(sliding_window_view(padded, depth)[order])
    starts = np.searchsorted(suffixes, _as_byte_strings(patterns))
    upper_bounds = _as_byte_strings(np.where(patterns == 0, _MAX_SYMBOL, patterns))
    counts = np.searchsorted(suffixes, upper_bounds, "right") - starts
    return (
        np.repeat(np.arange(len(patterns), dtype=np.int32), counts),
        order[concat_ranges(starts, counts)],
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    packed = np.ascontiguousarray(rows, SYMBOL_DTYPE)
    return packed.view(f"S{packed.shape[1] * packed.itemsize}").ravel()
