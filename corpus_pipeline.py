"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
schema. Every result is materialized before the next stage reads it, so losing an executor only
requires recomputing part of one stage.

Every stage processes text of any length without truncation, accepts nulls in any column, and
returns empty output for empty input. Extra columns, regardless of name, pass unchanged through all
but the last stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunemill.llm.corpus import DOCUMENTS
from tunemill.llm.exact_dedup import deduplicate
from tunemill.llm.language import SignalColumns, filter_languages
from tunemill.llm.language_model import UNDETERMINED, LanguageModel
from tunemill.llm.near_dedup import fuzzy_deduplicate
from tunemill.llm.pii import PiiDetector
from tunemill.llm.queries import packing_layout
from tunemill.sources.stored import create_scratch_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Texts without letters (including null and empty ones) and texts where two languages tie are
    dropped. Duplicate rows are kept or dropped together. The ``source`` column is used as the host.
    If no document is labelled, there is no training data and the input is returned unchanged.
    """
    model = LanguageModel.fit(docs)
    if model.languages == (UNDETERMINED,):
        return docs
    return filter_languages(docs, model, SignalColumns(host="source"))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are treated as equal. Duplicate rows are collapsed into one.
    """
    return deduplicate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Two texts are linked when their five-word shingles have a Jaccard similarity of at least 0.75.
    Null, empty and blank texts never match another text. Duplicate rows are collapsed into one.
    """
    return fuzzy_deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type, merging overlapping spans, and update ``n_chars``.

    All rows are kept, including duplicates. Null, empty and PII-free texts are unchanged.
    """
    return PiiDetector(docs).redacted(length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row, including duplicate rows, into 1,024-token sequences.

    A null or empty text yields only the end token. Chunks of equal length are packed in id order.
    """
    return packing_layout(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing layout."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        output = create_scratch_table(spark, name)
        output.replace(stage(spark, docs, sf_dir))
        docs = output.read()
    return docs
