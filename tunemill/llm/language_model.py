"""Text likelihoods for language identification: naive Bayes over hashed byte trigrams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import texts_to_bytes
from tunemill.llm.rows import column, text_or_empty
from tunemill.llm.tasks import map_batches

# The language code for "undetermined". Its trigram distribution is uniform, so it scores highest
# for texts that match none of the known languages.
UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The fraction of a text's trigrams modelled as uniform noise, e.g. names, quotations and code.
_FOREIGN_SHARE = 0.2

# Digits, punctuation and whitespace are all treated as word separators.
_SEPARATOR = 0
_LETTER_OR_SEPARATOR = np.uint8(
    [b if b > 127 or chr(b).isalpha() else _SEPARATOR for b in range(256)]
)

_SAMPLING_STEPS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, one row per language. The last language is ``UNDETERMINED``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_per_language: int = 2000,
        max_languages: int = 200,
        label_column: str = "lang",
        text_column: str = "text",
    ) -> Self:
        """Fit a model on a bounded sample of the ``max_languages`` most frequent labels.

        About ``sample_per_language`` texts per label are sampled by hash. Unlabelled rows are
        ignored; if no rows are labelled, the model contains only ``UNDETERMINED``.
        """
        label = column(label_column).cast("string")
        rows = labelled.select(
            label.alias("label"), text_or_empty(text_column).alias("text")
        )
        label_counts = (
            rows.filter(F.col("label") != UNDETERMINED).groupBy("label").count()
        )
        top_counts = dict(
            sorted(label_counts.orderBy(F.desc("count"), "label").take(max_languages))
        )

        counts = np.zeros((len(top_counts) + 1, _BUCKETS))
        if top_counts:
            label_index = (
                F.array_position(F.lit(list(top_counts)), F.col("label")) - 1
            ).cast("int")
            sample_rate = F.get(
                F.lit([sample_per_language / n for n in top_counts.values()]),
                label_index,
            )
            hash_fraction = (
                F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_STEPS)) / _SAMPLING_STEPS
            )
            sample = rows.filter(hash_fraction < sample_rate).select(
                label_index.alias("language"), "text"
            )
            partial_counts = map_batches(
                sample, _count_trigrams, "cell LONG, n LONG", 1 << 20
            )
            totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()

        counts[counts.sum(axis=1) == 0] = 1
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE / _BUCKETS
        return cls((*top_counts, UNDETERMINED), np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> pa.ListArray:
        """Return each full text's log-likelihood per language, or null if it has no letters."""
        rows, buckets = _extract_trigrams(texts)
        scores = [
            np.bincount(rows, log_probs[buckets], len(texts))
            for log_probs in self.log_probabilities
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(scores),
            np.stack(scores, axis=1).ravel().astype(np.float64),
            mask=pa.array(np.bincount(rows, minlength=len(texts)) == 0),
        )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of the trigram centred on each letter byte."""
    data, byte_offsets = texts_to_bytes(pc.utf8_lower(texts))
    letters = np.insert(_LETTER_OR_SEPARATOR[data], byte_offsets, _SEPARATOR).astype(
        np.uint32
    )
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    rows = np.repeat(np.arange(len(texts)), np.diff(byte_offsets) + 1)[:-1]
    is_letter = letters[1:-1] != _SEPARATOR
    return rows[is_letter], (
        trigrams[is_letter] * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
    ).astype(np.intp)


def _count_trigrams(batch: pa.RecordBatch) -> dict:
    rows, buckets = _extract_trigrams(batch["text"])
    languages = batch["language"].to_numpy().astype(np.int64)
    cells, counts = np.unique(languages[rows] * _BUCKETS + buckets, return_counts=True)
    return {"cell": cells, "n": counts}
