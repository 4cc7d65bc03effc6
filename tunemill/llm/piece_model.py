"""A SentencePiece BPE model that encodes whole batches using a suffix array.

The batch's distinct words are concatenated and indexed. Searching the index for every piece gives
the edges of a lattice, which are sorted by end position and relaxed in that order, vectorized
across all words. An edge is accepted if it is compatible with the accepted edge ending at its
start. Exactly one edge is accepted per end position, so the resulting path is the BPE encoding.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tunemill.errors import SettingsError
from tunemill.llm.arrays import (
    lengths_to_offsets,
    encode_by_word,
    concat_ranges,
    texts_to_bytes,
)
from tunemill.llm.piece_merges import PieceMerges
from tunemill.llm.suffix_array import find_occurrences
from tunemill.llm.tasks import iter_slices

SPACE_MARK = "▁"

# Word separator, one past the maximum Unicode code point. It produces no tokens.
_SEPARATOR = 0x110000
_UTF8_STEPS = [0x80, 0x800, 0x10000, _SEPARATOR]
_UTF8_WIDTHS = np.array([1, 2, 3, 4, 0])

# Bytes of text per lattice. The lattice itself uses about 200 times as much memory.
_LATTICE_BYTES = 1 << 19

# The top bits of a UTF-8 continuation byte, an always-invalid byte, and Python's surrogate escapes.
_CONTINUATION, _NEVER_VALID = 0b10, 0xFF
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A batch encoder and decoder that produces the same ids as the ``sentencepiece`` library.

    The model must use BPE with byte fallback, a leading space and no other normalization. Loading
    validates this encoder against the library on the whole vocabulary and rejects any other model.
    """

    def __init__(self, path: str) -> None:
        sp = SentencePieceProcessor(model_file=path)
        all_ids = list(range(sp.get_piece_size()))
        texts = [piece.replace(SPACE_MARK, " ") for piece in sp.id_to_piece(all_ids)]
        special_checks = sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused
        vocab = {
            text: i
            for i, text in enumerate(texts)
            if not any(check(i) for check in special_checks)
        }
        alphabet = sorted(set("".join(vocab)))
        unsupported_error = SettingsError(
            f"{path} is not a plain BPE model with byte fallback."
        )
        if not vocab.keys() >= set(alphabet):
            raise unsupported_error

        self._unknown = sp.unk_id()
        self._byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._merges = PieceMerges(vocab, np.array(sp.get_score(all_ids)))
        self._alphabet = np.array([*map(ord, alphabet), _SEPARATOR + 1], np.uint32)
        self._lengths = np.array(
            [len(text) if text in vocab else 1 for text in texts], np.int32
        )

        # Sort shorter pieces first, so that the last edge from each position is the longest.
        search_pieces = sorted(
            self._merges.reachable, key=lambda text: (len(text), text)
        )
        self._searched_ids = np.array([vocab[text] for text in search_pieces], np.int32)
        self._patterns = np.zeros(
            (len(search_pieces), len(search_pieces[-1])), np.uint16
        )
        char_mask = (
            np.arange(len(search_pieces[-1])) < self._lengths[self._searched_ids, None]
        )
        self._patterns[char_mask] = self._letters(
            _to_code_points("".join(search_pieces))
        )

        id_to_bytes = {i: text.encode() for text, i in vocab.items()}
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self._unknown] = sp.decode([self._unknown]).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in all_ids], pa.binary()
        )
        self._starts_word = np.array([text.startswith(" ") for text in texts])

        samples = [a + b for a, b in pairwise(vocab)] + ["  a \t b\n ", "Ａﬁ\U0010fffd"]
        if self.encode(pa.array(samples)).to_pylist() != sp.encode(
            samples, num_threads=1
        ):
            raise unsupported_error

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null texts produce an empty list."""
        normalized = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        prefix = pc.if_else(pc.equal(normalized, ""), "", " ").cast(normalized.type)
        prefixed = pc.binary_join_element_wise(
            prefix, normalized, pa.scalar("", normalized.type)
        )
        return encode_by_word(prefixed, self._encode_words)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text.

        Control ids produce no output, out-of-vocabulary ids decode as the unknown piece, and each
        invalid UTF-8 byte is replaced with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        piece_ids = np.append(
            np.where(in_vocab, flat_ids, self._unknown), self._unknown
        )
        data, piece_offsets = texts_to_bytes(self._surfaces.take(piece_ids))

        # A multi-byte character cannot span a control id.
        control_offsets = piece_offsets[:-1][np.diff(piece_offsets) == 0]
        data = data.copy()
        data[control_offsets[data[control_offsets] >> 6 == _CONTINUATION]] = (
            _NEVER_VALID
        )

        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        first_piece_ids = piece_ids[
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        ]
        starts = text_offsets[:-1] + self._starts_word[first_piece_ids]
        return [
            _decode_utf8(data[start:end])
            for start, end in zip(starts, text_offsets[1:], strict=True)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = [
            self._encode_lattice(chunk) for chunk in iter_slices(words, _LATTICE_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _encode_lattice(self, words: pa.Array) -> pa.ListArray:
        data, _ = texts_to_bytes(words)
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy())
        code_points = np.insert(
            _to_code_points(str(data, "utf-8")), word_ends, _SEPARATOR
        )
        ends, piece_ids = self._best_path(self._letters(code_points))

        # Use byte fallback for characters that no piece covers.
        widths = _UTF8_WIDTHS[np.searchsorted(_UTF8_STEPS, code_points, "right")]
        is_unknown = piece_ids == self._unknown
        counts = np.where(is_unknown, widths[ends - 1], 1)
        ids = np.repeat(piece_ids, counts)
        fallback_idx = concat_ranges(
            lengths_to_offsets(widths)[ends[is_unknown] - 1], counts[is_unknown]
        )
        ids[ids == self._unknown] = self._byte_ids[data[fallback_idx]]
        offsets = np.append(0, np.cumsum(counts)[counts == 0]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def _best_path(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each piece in the encoding."""
        pattern_idx, starts = find_occurrences(char_ids, self._patterns)
        piece_ids = self._searched_ids[pattern_idx]
        starts = starts.astype(np.int32)
        ends = starts + self._lengths[piece_ids]

        # Every path visits the positions no edge spans, so measure depth from the last such boundary.
        positions = np.arange(len(char_ids) + 1, dtype=np.int32)
        max_ends = positions.copy()
        max_ends[starts + 1] = ends
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depths = positions - np.maximum.accumulate(np.where(is_boundary, positions, 0))
        edge_depths = depths.astype(np.min_scalar_type(depths.max()))[ends - 1]
        edge_order = np.argsort(edge_depths, kind="stable")

        incoming_ids = np.full(len(positions), self._unknown, np.int32)
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(edge_depths)).tolist()):
            edges = edge_order[lo:hi]
            edges = edges[
                self._merges.are_compatible(
                    incoming_ids[starts[edges]], piece_ids[edges]
                )
            ]
            incoming_ids[ends[edges]] = piece_ids[edges]

        on_path = is_boundary.copy()
        frontier = np.flatnonzero(is_boundary)[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = frontier - self._lengths[incoming_ids[frontier]]
            frontier = frontier[~is_boundary[frontier]]
        path = np.flatnonzero(on_path)[1:]
        return path, incoming_ids[path]

    def _letters(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its one-based index in the vocabulary's alphabet, or 0 if absent."""
        idx = np.searchsorted(self._alphabet, code_points)
        return np.where(self._alphabet[idx] == code_points, idx + 1, 0).astype(
            np.uint16
        )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", str(data, "utf-8", "surrogateescape"))
