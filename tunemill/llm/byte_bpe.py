"""Byte-level BPE encoding from a tokenizer file, an order of magnitude faster than ``tokenizers``.

Each distinct word in a batch is encoded once. Ordinary words use ``tiktoken``, loaded with the
file's vocabulary. Words on which the two libraries could disagree, such as those with special
tokens, consecutive whitespace or recently assigned code points, fall back to ``tokenizers``.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tunemill.errors import SettingsError
from tunemill.llm.arrays import lengths_to_offsets, encode_by_word, texts_to_bytes
from tunemill.llm.tasks import iter_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The byte-level pre-tokenizer's pattern, without its rule for consecutive whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)

# Visible characters with a long-stable Unicode category: Latin, Greek, Cyrillic, punctuation, kana,
# CJK unified ideographs and Hangul.
STABLE_CHARACTERS = "[!-~¡-ɏΑ-ΡΣ-ώЀ-ҁ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]"
_ORDINARY_WORD = rf"^ {STABLE_CHARACTERS}+(\n{STABLE_CHARACTERS}+)*$"

# ``tokenizers`` uses a few hundred bytes of memory per input byte.
_LIBRARY_SLICE_BYTES = 1 << 17

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise SettingsError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return str(Path(folder) / name)


class ByteBpe:
    """Encoder matching ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(self._definition)):
            raise SettingsError(f"{path} is not a plain byte-level BPE tokenizer.")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating nulls as empty strings."""
        return encode_by_word(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_ordinary = pc.match_substring_regex(words, _ORDINARY_WORD)
        for token in self._library.get_added_tokens_decoder().values():
            is_ordinary = pc.and_not(
                is_ordinary, pc.match_substring(words, token.content)
            )
        is_ordinary = is_ordinary.to_numpy(zero_copy_only=False)

        encoded = [self._encode_ordinary(words.filter(is_ordinary))]
        for chunk in iter_slices(words.filter(~is_ordinary), _LIBRARY_SLICE_BYTES):
            results = (
                self._library.encode(w, add_special_tokens=False)
                for w in chunk.to_pylist()
            )
            encoded.append(
                pa.array([result.ids for result in results], _TOKEN_IDS_TYPE)
            )
        fallback_positions = len(encoded[0]) + np.cumsum(~is_ordinary)
        positions = np.where(is_ordinary, np.cumsum(is_ordinary), fallback_positions)
        return pa.concat_arrays(encoded).take(positions - 1)

    def _encode_ordinary(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one call, which is safe as each leading space starts a new token."""
        data, byte_offsets = texts_to_bytes(words)
        encoding, token_lengths = self._fast
        ids = encoding.encode_to_numpy(str(data, "utf-8"), disallowed_special=())
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), byte_offsets
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _fast(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The vocabulary as a ``tiktoken`` encoding, and each token's byte length indexed by id."""
        vocabulary = self._library.get_vocab(with_added_tokens=False)
        byte_map = _unicode_to_bytes()
        ranks = {
            token.translate(byte_map).encode("latin-1"): n
            for token, n in vocabulary.items()
        }
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, token_lengths


def _unicode_to_bytes() -> dict[int, int]:
    """Map the vocabulary's placeholders (U+0100 onwards) to bytes with no visible Latin-1 form."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(invisible, start=0x100))


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether the tokenizer can be reproduced word by word, merging in token id order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported = [definition[step] for step in ("normalizer", "truncation", "padding")]
    unsupported += [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        model["dropout"],
    ]
    for token in definition["added_tokens"]:
        unsupported += [" " in token["content"], token["lstrip"], token["rstrip"]]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported) and merged_ids == sorted(merged_ids)
