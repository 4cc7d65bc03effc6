"""NumPy views of Arrow string arrays, and pre-tokenization of text into distinct words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_SPACE = 0x20

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls count as empty."""
    binary = texts.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets. Inverse of ``texts_to_bytes``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return token IDs for each string, calling ``encode`` once on the batch's distinct words.

    Strings are split only before a space that does not follow whitespace, and each word keeps its
    leading space. The result is exact for tokenizers whose tokens never span such a boundary.
    """
    data, offsets = texts_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[2:] == _SPACE)
    is_boundary[
        spaces[(data[spaces + 1] > _SPACE) & ~_IS_MULTIBYTE_SPACE_SUFFIX[data[spaces]]]
        + 2
    ] = True
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    words = bytes_to_texts(data, word_offsets).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
    )
