"""Language identification by Bayesian fusion of text likelihoods and source metadata.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(suffix | language)
                           * P(language | host)

The text likelihood dominates for long texts, while metadata resolves short and ambiguous ones. The
host prior is learned from the corpus itself: text-only probabilities are summed by host, domain
and suffix, and each level is smoothed towards its parent. Each level excludes the texts of the
level below, so a text never contributes to its own prior.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.language_model import UNDETERMINED, LanguageModel
from tunemill.llm.rows import column, drop_rows, row_key, text_or_empty
from tunemill.llm.tasks import make_arrow_udf
from tunemill.llm.words import let
from tunemill.operators.joins import LookupTable
from tunemill.runtime import materialize

# Country-code TLDs whose sites are mostly written in one language.
TLDS_BY_LANGUAGE = {
    "en": "au ie nz uk us",
    "de": "at de li",
    "fr": "fr mc",
    "es": "ar cl es mx pe uy ve",
    "pt": "br pt",
    "it": "it",
    "nl": "nl",
    "pl": "pl",
    "ru": "ru",
    "ja": "jp",
    "ko": "kr",
    "zh": "cn tw",
}

# A host's parent levels, mapped to the number of labels each keeps before the suffix.
_HOST_LEVELS = {"domain": 1, "suffix": 0}

# Two-label public suffixes, such as co.uk, under which unrelated sites register domains.
_SECOND_LEVEL_SUFFIX = r"\.(ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org)\.[a-z]{2}$"

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and acceptance criteria for language identification.

    ``text_weight`` scales down the log-likelihood, since overlapping trigrams are highly
    correlated. Each ``reliability`` is the probability that the hint is correct. ``smoothing`` is
    the pseudo-count, in texts, given to the parent level's prior. If ``languages`` is unset, every
    language in the model is accepted.
    """

    text_weight: float = 0.25
    declared_reliability: float = 0.9
    suffix_reliability: float = 0.75
    smoothing: float = 10.0
    min_confidence: float = 0.65
    languages: Collection[str] | None = None


DEFAULT_FUSION_CONFIG = FusionConfig()


@dataclass(frozen=True)
class SignalColumns:
    """Input column names, or None for missing signals. ``declared`` holds tags like ``de-AT``."""

    text: str = "text"
    host: str | None = None
    declared: str | None = None


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    signals: SignalColumns,
    config: FusionConfig = DEFAULT_FUSION_CONFIG,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each input row's ``keep`` columns, ``language``, ``confidence`` and ``accepted``.

    ``text_language`` is the text-only prediction. Null texts and texts without letters are
    undetermined with confidence 1, and undetermined texts are never accepted. Texts are scored in
    full, regardless of length. A null host or declared language provides no signal, and ties are
    broken by language name. Null ids and duplicate rows are scored like any other row. Empty input
    produces empty output, and other columns are ignored.
    """
    passthrough = F.struct(*map(column, keep))
    return _predict_languages(docs, passthrough, model, signals, config).select(
        "carried.*", "language", "confidence", "text_language", "accepted"
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    signals: SignalColumns,
    config: FusionConfig = DEFAULT_FUSION_CONFIG,
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep the rows that ``identify_languages`` accepts, with all their columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    key = row_key(id_column, signals.text)
    predictions = _predict_languages(docs, key, model, signals, config)
    rejected = (
        predictions.filter("NOT accepted").selectExpr("carried AS row_key").distinct()
    )
    return drop_rows(docs, key, materialize(rejected))


def _predict_languages(
    docs: DataFrame,
    passthrough: Column,
    model: LanguageModel,
    signals: SignalColumns,
    config: FusionConfig,
) -> DataFrame:
    score_udf = make_arrow_udf(
        docs.sparkSession, model.log_likelihoods, "ARRAY<DOUBLE>", _SLICE_BYTES
    )
    scored = docs.select(
        passthrough.alias("carried"),
        _normalize_string(signals.host).alias("host"),
        F.regexp_substr(_normalize_string(signals.declared), F.lit("[a-z]+")).alias(
            "declared"
        ),
        score_udf(text_or_empty(signals.text)).alias("by_text"),
    ).withColumn("by_text", F.transform("by_text", lambda x: x * config.text_weight))
    scored = materialize(scored.withColumn("votes", _softmax(F.col("by_text"))))

    languages = F.lit(list(model.languages))
    language_by_tld = F.create_map(
        *(
            F.lit(x)
            for lang, tlds in TLDS_BY_LANGUAGE.items()
            for tld in tlds.split()
            for x in (tld, lang)
        )
    )
    tld_language = F.try_element_at(
        language_by_tld, F.regexp_extract("host", r"\.([a-z]+)$", 1)
    )
    posterior = _softmax(
        _sum_arrays(
            F.col("by_text"),
            F.transform("prior", lambda p: F.log(p)),
            _hint_log_odds(
                F.col("declared"), model.languages, config.declared_reliability
            ),
            _hint_log_odds(tld_language, model.languages, config.suffix_reliability),
        )
    )

    def argmax_language(probs_column: str) -> Column:
        position = F.array_position(probs_column, F.array_max(probs_column)).cast("int")
        return F.coalesce(F.element_at(languages, position), F.lit(UNDETERMINED))

    allowed = [
        lang for lang in model.languages[:-1] if lang in (config.languages or [lang])
    ]
    is_confident = F.col("confidence") >= config.min_confidence
    return (
        _with_priors(scored, len(model.languages), config.smoothing)
        .withColumn("posterior", posterior)
        .select(
            "carried",
            argmax_language("posterior").alias("language"),
            F.round(F.coalesce(F.array_max("posterior"), F.lit(1.0)), 6).alias(
                "confidence"
            ),
            argmax_language("votes").alias("text_language"),
        )
        .withColumn("accepted", F.col("language").isin(allowed) & is_confident)
    )


def _with_priors(scored: DataFrame, num_languages: int, smoothing: float) -> DataFrame:
    """Add each row's leave-one-out ``prior``, computed from the ``votes`` of all other rows."""
    vote_sums = F.array(
        *(F.zeroifnull(F.sum(F.col("votes")[i])) for i in range(num_languages))
    )
    row_count = F.count("*")
    levels = {
        name: _host_suffix(num_labels) for name, num_labels in _HOST_LEVELS.items()
    }
    by_host = scored.groupBy("host").agg(
        vote_sums.alias("votes"), row_count.alias("rows")
    )
    hosts = materialize(by_host.withColumns(levels))
    global_votes = F.lit(hosts.agg(vote_sums).first()[0])

    host_stats = hosts
    for level in _HOST_LEVELS:
        totals = hosts.groupBy(level).agg(
            vote_sums.alias(f"{level}_votes"), row_count.alias("hosts")
        )
        host_stats = (
            LookupTable.of(totals, [level])
            .attach_to(host_stats, ["host"], "hosts")
            .drop("hosts")
        )
    level_votes = host_stats.selectExpr(
        "host", "rows", "suffix_votes", "domain_votes", "votes AS host_votes"
    )
    rows = LookupTable.of(level_votes, ["host"]).attach_to(
        scored, ["carried"], base_rows="rows"
    )

    # A row without a host is treated as its own group at every level.
    votes_by_level = [
        F.coalesce(f"{level}_votes", "votes") for level in ("suffix", "domain", "host")
    ]
    prior = F.lit([1 / num_languages] * num_languages)
    parent_votes = global_votes
    for votes in (*votes_by_level, F.col("votes")):
        sibling_votes = F.zip_with(
            parent_votes,
            votes,
            lambda parent, child: F.greatest(parent - child, F.lit(0.0)),
        )
        prior = _normalize_weights(
            F.zip_with(sibling_votes, prior, lambda n, p: n + smoothing * p)
        )
        parent_votes = votes
    return rows.withColumn("prior", prior)


def _host_suffix(labels_before_suffix: int) -> Column:
    num_labels = (
        F.when(F.col("host").rlike(_SECOND_LEVEL_SUFFIX), 2).otherwise(1)
        + labels_before_suffix
    )
    return F.call_function("substring_index", F.col("host"), F.lit("."), -num_labels)


def _hint_log_odds(
    hint: Column, languages: Sequence[str], reliability: float
) -> Column:
    """Return log-odds favouring the hinted language, or ``UNDETERMINED`` if the model lacks it."""
    log_odds = math.log(reliability / (1 - reliability) * max(len(languages) - 1, 1))
    resolved_hint = F.when(hint.isin(list(languages)), hint).when(
        hint.isNotNull(), UNDETERMINED
    )

    def build_log_odds(lang: Column) -> Column:
        return F.transform(
            F.lit(list(languages)), lambda x: F.when(x == lang, log_odds).otherwise(0.0)
        )

    return let(resolved_hint, build_log_odds)


def _normalize_string(column_name: str | None) -> Column:
    value = column(column_name) if column_name else F.lit(None)
    return F.nullif(F.lower(F.trim(value.cast("string"))), F.lit(""))


def _sum_arrays(first: Column, *others: Column) -> Column:
    for other in others:
        first = F.zip_with(first, other, lambda a, b: a + b)
    return first


def _softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize_weights(let(logits, exponentiate))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            sum_expr, lambda total: F.transform(values, lambda weight: weight / total)
        )

    return let(weights, divide_by_sum)
