"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

The rules follow the heuristics of Rae et al. (2021, appendix A.1): length, symbol, stop word and
line ratios. There are no shuffles or Python UDFs, so evaluation costs a single scan regardless of
data skew.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.rows import column, text_or_empty
from tunemill.llm.words import WHITE_SPACE, WORD_PATTERN, let

SYMBOL = "[#*$%&|<>]"
BULLETS = ("-", "*", "•", "‣", "◦")
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the be to of and a in that have it is was for on with as at by this from are
    der die das und in zu den von mit sich des auf für ist im dem nicht ein eine als
    le la les de des du et un une en que qui est dans pour au avec pas sur par
    el la los las de del y en que un una por con no para es se su lo al
    """.split())

# Metrics available to rules, mapped to their numerator and optional denominator counts.
METRICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper thresholds for one text quality metric."""

    measure: str
    minimum: float = 0.0
    maximum: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {list(METRICS)}."
            )

    def holds_for(self, counts: Column) -> Column:
        """Return whether a text with these counts passes the rule. 0/0 is treated as 0."""
        numer, denom = METRICS[self.measure]
        value = (
            counts[numer] / F.greatest(counts[denom], F.lit(1))
            if denom
            else counts[numer]
        )
        return value.between(float(self.minimum), float(self.maximum))


DEFAULT_RULES = (
    QualityRule("n_words", minimum=20),
    QualityRule("mean_word_length", minimum=3, maximum=12),
    QualityRule("symbol_ratio", maximum=0.1),
    QualityRule("stop_word_ratio", minimum=0.02),
    QualityRule("repeat_word_ratio", maximum=0.3),
    QualityRule("dup_line_ratio", maximum=0.3),
    QualityRule("bullet_line_ratio", maximum=0.9),
    QualityRule("ellipsis_line_ratio", maximum=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, counts, ``failed_rules`` and ``kept`` flag for each input row.

    The counts are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
    ``n_stop_words`` (in lower, title or upper case); ``n_repeat_words`` (words covered by 8-grams
    that occur more than once in the text); and ``n_lines`` (non-blank lines), along with its subsets
    ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Null text is treated as empty, so all its counts are 0. Thresholds are inclusive, and long texts
    are not truncated. Rows are evaluated independently, so null ids and duplicate rows are
    preserved, and empty input produces empty output. Other columns are ignored.
    """
    result = compile_rules(rules, stop_words)(text_or_empty(text_column))
    evaluated = docs.select(column(id_column).alias("id"), result.alias("verdict"))
    return evaluated.select(F.col("id").alias(id_column), "verdict.*")


def compile_rules(
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Callable[[Column], Column]:
    """Compile rules into a function mapping non-null text to a struct of counts and results."""
    case_variants = sorted(
        {s for word in stop_words for s in (word, word.title(), word.upper())}
    )

    def apply_rules(counts: Column) -> Column:
        violations = [
            F.when(~rule.holds_for(counts), F.lit(rule.measure)) for rule in rules
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return lambda text: let(_counts(text, case_variants), apply_rules)


def _counts(text: Column, stop_words: list[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_stop_words": _count_if(words, lambda word: word.isin(stop_words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_if(lines, _is_bullet),
            "n_ellipsis_lines": _count_if(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: _trim_whitespace(line) != "")
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _is_bullet(line: Column) -> Column:
    return F.left(_trim_whitespace(line), F.lit(1)).isin(*BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        _trim_whitespace(line), lambda text: text.endswith("...") | text.endswith("…")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Texts without repeats skip the sort."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def count_covered_words(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))
        )
        repeat_starts = let(F.sort_array(indexed), _repeated_window_starts)
        all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_unique, 0).otherwise(let(repeat_starts, _union_length))

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_covered_words)
    ).otherwise(0)


def _repeated_window_starts(by_hash: Column) -> Column:
    """Return the ascending start offsets of duplicate windows, given windows sorted by hash."""

    def is_repeated(window: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(by_hash, index + step)["hash"] for step in (-1, 1)
        )
        return window["hash"].eqNullSafe(prev_hash) | window["hash"].eqNullSafe(
            next_hash
        )

    return F.sort_array(F.filter(by_hash, is_repeated)["at"])


def _union_length(places: Column) -> Column:
    """Count the words covered by windows at these ascending offsets, counting overlaps once."""
    lengths = F.transform(
        places,
        lambda start, i: F.least(F.get(places, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
