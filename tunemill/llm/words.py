"""Shared whitespace and word definitions, word hashing, and a let-binding for SQL expressions."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Space, tab, line feed, vertical tab, form feed and carriage return. ``bytes.split`` splits on the
# same six characters.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes
