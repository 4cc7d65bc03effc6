"""Compatibility checks for adjacent pieces of a BPE vocabulary.

BPE repeatedly merges the best-ranked adjacent pair of symbols, taking the leftmost on ties. Two
pieces are *compatible* if running BPE on their concatenation yields exactly those two. A sequence
of pieces is the encoding of its text if and only if every adjacent pair is compatible (Berglund
and van der Merwe, 2023), which reduces encoding to a path search on the lattice of matches.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from tunemill.llm.words import HASH_MULTIPLIER

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MEMO_BITS = 21


class PieceMerges:
    """Per-piece merge history: each merge's rank and the first and last symbols before it."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        shape = self._size, max(map(len, ids))
        self._next_rank = np.full(shape, _NO_MERGE_RANK, np.int32)
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32), shape[1]
        ).reshape(shape)
        self._last = self._first.copy()

        self.reachable = [text for text in ids if self._trace(text, ids, ranks)]
        pair_ranks = {
            ids[text[:split]] * self._size + ids[text[split:]]: ranks[piece_id]
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        pair_ranks[self._size**2] = _NO_MERGE_RANK
        self._pairs, self._pair_ranks = np.array(sorted(pair_ranks.items())).T.copy()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_memo"}

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the id pairs that BPE leaves unchanged."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (
            (pair_keys.view(np.uint64) * HASH_MULTIPLIER) >> (64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """A direct-mapped cache of recent pairs, with the compatibility flag in the lowest bit."""
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def _trace(self, text: str, ids: Mapping[str, int], ranks: list[int]) -> bool:
        """Record the BPE merges for a piece's text and return whether they produce that piece."""
        piece_id, symbols = ids[text], list(text)
        for step in range(len(text) - 1):
            pairs = (left + right for left, right in pairwise(symbols))
            merges = [
                (ranks[ids[pair]], pos) for pos, pair in enumerate(pairs) if pair in ids
            ]
            if not merges:
                return False
            self._next_rank[piece_id, step], pos = min(merges)
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return True

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank and check that no cross-boundary merge comes first."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_rank = self._next_rank[left, left_step]
            right_rank = self._next_rank[right, right_step]
            boundary_rank = self._rank_of(
                self._last[left, left_step], self._first[right, right_step]
            )
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[pending[crosses_boundary]] = False

            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_step = (left_step + (left_rank <= right_rank))[is_active]
            right_step = (right_step + (left_rank > right_rank))[is_active]
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        idx = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[idx] == pair_keys, self._pair_ranks[idx], _NO_MERGE_RANK
        )
