"""License detection using conditional compression.

The block of words around each trigger word, such as "license", is compressed with each template as
a raw Zstandard dictionary, and the templates are ranked by bytes saved. Compression only measures
overall similarity, and a single word can turn one license into another. Each candidate template is
therefore aligned with the block word by word, and the first with few edits and no critical
differences is reported as the match.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.license_templates import TEMPLATES, LicenseTemplate
from tunemill.llm.rows import column, text_or_empty
from tunemill.llm.tasks import map_batches

# Every template must contain one of these words after ``_SYNONYMS`` has been applied.
TRIGGER_WORDS = frozenset(
    "license unlicense cc cc0 commons permission redistribution reserved unencumbered".split()
)

# Tokenization maps synonyms to a canonical form and drops stop words.
_SYNONYMS = {"licence": "license", "noderivs": "noderivatives"} | dict.fromkeys(
    ("licenced", "released", "distributed", "published", "available"), "licensed"
)
_STOP_WORDS = frozenset({"the", "a", "an", "of", "terms", "version", "v"})

# A difference in one of these words, or in a version number, changes the license terms.
_NEGATIONS = frozenset({"not", "no", "never", "non", "nor"})
_CRITICAL_WORDS = _NEGATIONS | set(
    "nc nd sa noncommercial noderivatives sharealike lesser affero only except".split()
)
_NEGATION_WINDOW = 2

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

_NOTICES_TYPE = (
    "ARRAY<STRUCT<license: STRING, start: LONG, end: LONG, saved_bytes: LONG,"
    " missing: ARRAY<STRING>, added: ARRAY<STRING>>>"
)

# A candidate template must save at least this fraction of the bytes it saves on its own text.
_MIN_SAVING = 0.4

# With a target length, the fast strategy stores literals uncompressed, so savings come from matches
# alone. On short blocks, the noise from entropy coding can exceed the savings from a notice.
_COMPRESSION_PARAMS = {
    "target_length": 1,
    "min_match": 6,
    "window_log": 14,
    "hash_log": 12,
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_difference: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, sorted distinct ``licenses`` and ``notices`` for each input row.

    Each notice contains its ``license``, its ``start`` and ``end`` offsets in code points, the
    ``saved_bytes`` used to rank it, and the words ``missing`` or ``added`` relative to the template.
    The edit distance may be at most ``max_difference`` times the template's word count. Matching
    ignores case, punctuation and line breaks, and skips notices that directly follow a negation.

    Null and empty texts have no notices, and long texts are never truncated. Ties in bytes saved go
    to the longer template, then the earlier one. Rows are scanned independently, so null ids and
    duplicate rows are preserved, and an empty input produces an empty result. Other columns are
    ignored.
    """
    for template in templates:
        if TRIGGER_WORDS.isdisjoint(_tokenize(template.wording)[0]):
            raise ValueError(
                f"A template of {template.license} has none of {sorted(TRIGGER_WORDS)}."
            )
    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    scan_fn = partial(_scan, tuple(templates), max_difference)
    return map_batches(texts_df, scan_fn, f"id LONG, notices {_NOTICES_TYPE}").select(
        F.col("id").alias(id_column),
        F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


class _Alignment(NamedTuple):
    """The matched word range [``first``, ``beyond``) and its differences from a template."""

    first: int
    beyond: int
    edits: int
    missing: list[str]
    added: list[str]


class _CompressionDictionary:
    """A license template prepared as a Zstandard dictionary."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = _tokenize(template.wording)[0]
        # Round the window radius up to a power of two so templates can share a compression baseline.
        self.reach = 1 << len(self.words).bit_length()
        content = _encode_words(self.words)
        zstd_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = _compressor(zstd_dict)
        best_saving = len(_compressor().compress(content)) - len(
            self.compressor.compress(content)
        )
        self.min_saving = _MIN_SAVING * best_saving


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], max_difference: float
    ) -> None:
        self._dictionaries = [
            _CompressionDictionary(template) for template in templates
        ]
        self._reaches = {dictionary.reach for dictionary in self._dictionaries}
        self._unaided = _compressor()
        self._max_difference = max_difference

    def notices(self, text: str) -> Iterator[tuple]:
        """Yield the non-overlapping license notices in a text, from left to right."""
        words, spans = _tokenize(text)
        prev_end = 0
        for trigger_idx, word in enumerate(words):
            if trigger_idx < prev_end or word not in TRIGGER_WORDS:
                continue
            for saved_bytes, dictionary in self._winners(words, prev_end, trigger_idx):
                start = max(prev_end, trigger_idx - dictionary.reach)
                match = _align(
                    dictionary.words,
                    words,
                    start,
                    trigger_idx,
                    trigger_idx + dictionary.reach,
                )
                preceding = words[
                    max(prev_end, match.first - _NEGATION_WINDOW) : match.first
                ]
                if match.first <= trigger_idx and self._agrees(
                    dictionary, match, preceding
                ):
                    span = spans[match.first][0], spans[match.beyond - 1][1]
                    yield dictionary.license, *span, saved_bytes, match.missing, match.added
                    prev_end = match.beyond
                    break

    def _winners(
        self, words: list[str], prev_end: int, trigger_idx: int
    ) -> list[tuple[int, _CompressionDictionary]]:
        """Return candidate templates for the block around a trigger word, most bytes saved first."""
        blocks = {
            n: _encode_words(words[max(prev_end, trigger_idx - n) : trigger_idx + n])
            for n in self._reaches
        }
        baseline_sizes = {
            n: len(self._unaided.compress(block)) for n, block in blocks.items()
        }
        savings = (
            (baseline_sizes[d.reach] - len(d.compressor.compress(blocks[d.reach])), d)
            for d in self._dictionaries
        )
        candidates = [
            (saved_bytes, d)
            for saved_bytes, d in savings
            if saved_bytes >= d.min_saving
        ]
        return sorted(
            candidates, key=lambda candidate: (-candidate[0], -len(candidate[1].words))
        )

    def _agrees(
        self,
        dictionary: _CompressionDictionary,
        match: _Alignment,
        preceding: list[str],
    ) -> bool:
        # A number that is only deleted or only inserted is a list marker, not a version change.
        changes_version = all(
            any(word[0].isdigit() for word in diff)
            for diff in (match.missing, match.added)
        )
        omits_version = (
            dictionary.words[-1][0].isdigit() and dictionary.words[-1] in match.missing
        )
        return (
            match.edits <= self._max_difference * len(dictionary.words)
            and _CRITICAL_WORDS.isdisjoint(match.missing + match.added)
            and _NEGATIONS.isdisjoint(preceding)
            and not (changes_version or omits_version)
        )


_get_scanner = lru_cache(maxsize=4)(_LicenseScanner)


def _scan(
    templates: tuple[LicenseTemplate, ...], max_difference: float, batch: pa.RecordBatch
) -> dict:
    triggers = TRIGGER_WORDS | {
        word for word, canonical in _SYNONYMS.items() if canonical in TRIGGER_WORDS
    }
    trigger_pattern = rf"(^|[^a-z0-9])({'|'.join(sorted(triggers))})([^a-z0-9]|$)"
    has_trigger = pc.match_substring_regex(
        batch["text"], trigger_pattern, ignore_case=True
    )
    notices: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
    for row in pc.indices_nonzero(has_trigger).to_pylist():
        notices[row] += _get_scanner(templates, max_difference).notices(
            batch["text"][row].as_py()
        )
    return {"id": batch["id"], "notices": notices}


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized words and their character spans, excluding stop words."""
    words, spans = [], []
    for match in _WORD.finditer(text):
        word = match[0].lower().removesuffix(".0")
        if word[1:2].isdigit():
            word = word.removeprefix("v")
        if word not in _STOP_WORDS:
            words.append(_SYNONYMS.get(word, word))
            spans.append(match.span())
    return words, spans


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _compressor(
    zstd_dict: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, **_COMPRESSION_PARAMS
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _align(
    template: list[str], words: list[str], start: int, trigger_idx: int, stop: int
) -> _Alignment:
    """Find the template's closest match in ``words[start:stop]`` ending at or after the trigger."""
    block = words[start:stop]
    costs = _edit_costs(template, block)
    min_end = trigger_idx - start + 1
    end = min_end + int(costs[-1, min_end:].argmin())

    row = len(template)
    col = end
    missing = []
    added = []
    while row:
        if col and block[col - 1] == template[row - 1]:
            row, col = row - 1, col - 1
            continue
        is_substitution = col > 0 and costs[row - 1, col - 1] < costs[row, col]
        is_deletion = not is_substitution and costs[row - 1, col] < costs[row, col]
        if is_substitution or is_deletion:
            row -= 1
            missing.insert(0, template[row])
        if not is_deletion:
            col -= 1
            added.insert(0, block[col])
    return _Alignment(start + col, start + end, int(costs[-1, end]), missing, added)


def _edit_costs(template: list[str], block: list[str]) -> np.ndarray:
    """Compute, at [i, j], the minimum edit distance of ``template[:i]`` to a suffix of ``block[:j]``."""
    block_words = np.array(block, object)
    positions = np.arange(len(block) + 1)
    costs = np.zeros((len(template) + 1, len(positions)), np.int64)
    for row, word in enumerate(template):
        row_costs = costs[row] + 1
        row_costs[1:] = np.minimum(
            row_costs[1:], costs[row, :-1] + (block_words != word)
        )
        costs[row + 1] = np.minimum.accumulate(row_costs - positions) + positions
    return costs
