"""Small synthetic corpora and helpers for the text-processing tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.reshape import create_local_df

# Syllables and function words for each synthetic language.
LANGUAGE_VOCABULARIES = {
    "en": (
        "th er on an re he in ed nd ha st ou wh ly ing",
        "the of and to a in is that ok",
    ),
    "de": (
        "en er ch ie ge st sch ung keit ver au ü ö ä pf",
        "der die das und zu den von mit ok",
    ),
    "fr": (
        "ou é è an eau oi ai que eux ment tre ier ç ê",
        "le la les de des et un une ok",
    ),
}

# Column names the operators use themselves, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key id kept spans host key ids length offset sequence_id piece verdict language votes"
    " count payload _word _bits n_words group_size component_id a.b `quoted`"
).split()


def generate_prose(
    seed: int, words: int = 80, language: str = "en", words_per_line: int = 15
) -> str:
    """Generate synthetic prose that is deterministic for the given arguments."""
    rng = random.Random(f"{seed} {language}")
    syllables, function_words = (
        vocab.split() for vocab in LANGUAGE_VOCABULARIES[language]
    )

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = (
        "\n" if (index + 1) % words_per_line == 0 else " " for index in range(words)
    )
    return "".join(generate_word() + separator for separator in separators).rstrip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("bcdfgjkmpqvwxz", k=7))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a\x00b \x1c c\x85d\u00a0e\u2028f\u3000g",
    "🎵 İß ς ﬁ \U0010fffd \ufeff",
    "  lead and trail  \n\n\n",
    "一二三四五六七八九十" * 30,
    "w" * 3000,
    generate_prose(0, words=30_000),
]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame, numbering rows from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_local_df(spark, rows, "doc_id LONG, text STRING").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must neither use nor modify."""
    extra_cols = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
