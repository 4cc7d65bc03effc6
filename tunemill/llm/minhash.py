"""Word shingling, b-bit MinHash signatures, and multi-index hashing over those signatures."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from tunemill.llm.words import hash_ngrams, hash_words

# Shingles hashed per batch, so that intermediate arrays for long texts fit in the CPU cache.
_STRIDE = 1024


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A text shorter than one shingle yields a single shingle, and a text with no words yields none.
    """
    word_hashes = hash_words(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(
        hash_ngrams(word_hashes, min(words_per_shingle, len(word_hashes)))
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def is_similar(left: np.ndarray, right: np.ndarray, threshold_percent: int) -> bool:
    """Return whether the Jaccard similarity of two non-empty shingle sets meets the threshold."""
    if 100 * min(len(left), len(right)) < threshold_percent * max(
        len(left), len(right)
    ):
        return False
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index for Hamming search over signatures of ``chunks * chunk_length`` MinHash values.

    Each value is truncated to ``bits`` bits (Li and König, 2010), and the distance between two
    signatures is the number of values that differ. By the pigeonhole principle, two signatures
    within ``radius`` differ in at most ``chunk_errors`` values of some chunk (Norouzi et al., 2012).
    A *probe* is one choice of mismatch positions in one chunk, and its key is a hash of the chunk's
    remaining values, so every pair within the radius shares a key. Nearly all pairs slightly
    outside the radius do too, and those within ``radius + slack`` are also reported.

    The defaults give 120 values and a radius of 47. Pairs with a Jaccard similarity of exactly 0.75
    fall outside the radius 2 times in 10,000, with a false negative rate below one in ten million.
    """

    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1
    bits: int = 16
    slack: int = 9
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.chunks > 0 and 0 <= self.chunk_errors < self.chunk_length):
            raise ValueError(
                "An index needs chunks that are longer than their allowed errors."
            )
        if not 1 <= self.bits <= 16:
            raise ValueError("A MinHash value keeps from 1 to 16 bits.")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the b-bit MinHash signature of a shingle set."""
        hashes = (shingles >> 32).astype(np.uint32)
        multipliers = self._factors.astype(np.uint32)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _STRIDE):
            permuted = multipliers[:, None] * hashes[start : start + _STRIDE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (
            ((min_hashes * multipliers) >> (32 - self.bits))
            .astype(self._value_type)
            .tobytes()
        )

    def matrix(self, signatures: bytes | np.ndarray) -> np.ndarray:
        """Reshape concatenated signatures into a matrix with one row per signature."""
        return np.frombuffer(signatures, self._value_type).reshape(
            -1, len(self._factors)
        )

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """Return each signature's probe keys, prefixed with the probe id so that they ascend."""
        hashes = (matrix[:, self._probes] * self._factors[self._probes]).sum(axis=2)
        prefixes = np.arange(len(self._probes)) << self._hash_bits
        return prefixes | (hashes >> (64 - self._hash_bits)).astype(np.int64)

    def close_rows(
        self, matrix: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, neighbors)`` for each row close to later rows with a different label.

        The caller may merge labels during iteration to skip further comparisons between them.
        """
        for row in range(len(matrix) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            neighbors = candidates[
                (matrix[candidates] != matrix[row]).sum(axis=1)
                <= self.radius + self.slack
            ]
            if len(neighbors):
                yield row, neighbors

    @property
    def _value_type(self) -> str:
        return "u1" if self.bits <= 8 else "<u2"

    @property
    def _hash_bits(self) -> int:
        return 63 - len(self._probes).bit_length()

    @cached_property
    def _factors(self) -> np.ndarray:
        """One odd multiplier per MinHash value, used to permute the hashes."""
        positions = range(self.chunks * self.chunk_length)
        return (
            hash_words([f"{self.seed} {position}".encode() for position in positions])
            | 1
        )

    @cached_property
    def _probes(self) -> np.ndarray:
        """The signature positions that must match for each probe."""
        chunks = np.arange(self.chunks * self.chunk_length).reshape(self.chunks, -1)
        probe_size = self.chunk_length - self.chunk_errors
        return np.array(
            [probe for chunk in chunks for probe in combinations(chunk, probe_size)]
        )
