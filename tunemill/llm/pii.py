"""PII detection by bootstrapping context patterns from seed entities.

Seeds are addresses, card numbers, phone numbers and keys whose format can be validated, plus any
values supplied by the caller. Their adjacent words become *patterns*, such as ``phone : _``.
Patterns and the *instances* that fill their slots form a corpus-wide bipartite graph, whose two
sides are scored iteratively from each other (as in Snowball, Agichtein and Gravano 2000). Any
candidate in the slot of a trusted pattern is also treated as PII, regardless of its format.

A pattern's confidence is computed over all its occurrences in the corpus, not only those next to a
candidate identifier. This prevents generic patterns such as ``the _`` from being trusted.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.columns import quoted
from tunemill.llm.pii_mentions import (
    IDENTIFIER,
    KINDS,
    MENTION_PREFILTER,
    hash_contexts,
    extract_mentions,
)
from tunemill.llm.rows import row_key, split_rows, text_or_empty, unwrap_rows
from tunemill.llm.sieve import BitmapFilter, TaskSieve
from tunemill.llm.tasks import make_arrow_udf, map_rows
from tunemill.operators.joins import lookup
from tunemill.runtime import materialize, materialize_with_count

_MENTION_SCHEMA = (
    "id LONG, text_hash LONG, start LONG, end LONG, kind STRING, instance STRING,"
    " patterns ARRAY<STRUCT<pattern: STRING, context: LONG>>"
)

# Number of distinct contexts a task buffers before flushing its partial counts.
_MAX_PENDING_CONTEXTS = 200_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds a pattern must meet to be trusted.

    Confidence is the fraction of a pattern's occurrences whose slot contains PII, weighted by
    instance score. An ordinary word in the slot counts as a full negative, while an unknown
    candidate is weighted by ``unknown_weight`` (Batista et al., 2015). Support is the number of
    distinct known instances, so duplicate documents do not inflate it.
    """

    min_confidence: float = 0.5
    min_support: int = 5
    unknown_weight: float = 0.5


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


class PiiDetector:
    """Detects and redacts PII. The constructor scans the corpus twice and learns the patterns.

    ``known_values`` may supply additional seeds in its first column. They match only where they
    occur as a candidate: a word of five or more characters containing a digit or an at sign.

    Null text is treated as empty, and long texts are not truncated. Spans of different kinds may
    overlap; they are sorted by start, then by kind in ``KINDS`` order. Rows with null or duplicate
    ids each get the spans of their own text. Empty input produces empty output. Other columns are
    ignored, and ``redacted`` passes them through unchanged.
    """

    def __init__(
        self,
        docs: DataFrame,
        known_values: DataFrame | None = None,
        config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        self._docs = docs
        self._id_column = id_column
        self._text_column = text_column
        self._key = row_key(id_column, text_column)
        texts = docs.select(self._key, text_or_empty(text_column).alias("text"))
        self._mentions = _find_mentions(texts, known_values)
        self._patterns = _bootstrap(
            _build_pattern_graph(self._mentions, texts, config), config
        )

    def patterns(self) -> DataFrame:
        """Return each trusted ``pattern`` with its ``confidence`` and ``support``."""
        return self._patterns

    def spans(self) -> DataFrame:
        """Return each input row's id and ``spans`` (structs of ``start``, ``kind`` and ``end``)."""
        rows = self._docs.select(self._key).join(
            self._spans_by_row(), "row_key", "left"
        )
        spans = F.coalesce("spans", F.array()).alias("spans")
        return rows.select(F.col("row_key.id").alias(self._id_column), spans)

    def redacted(self, length_column: str | None = None) -> DataFrame:
        """Return all rows with each span replaced by a placeholder for its kind, e.g. ``<EMAIL>``.

        Overlapping spans are merged. If ``length_column`` is given, it is set to the new length in
        code points for rows whose text changes.
        """
        spans = materialize(self._spans_by_row())
        candidates, unmatched = split_rows(self._docs, self._key, spans)
        redact_udf = make_arrow_udf(self._docs.sparkSession, _redact, "STRING")
        text = redact_udf(
            F.struct(F.col("row")[self._text_column].alias("text"), "spans")
        )
        updated_row = F.col("row").withField(quoted(self._text_column), F.col("text"))
        if length_column:
            length = F.length("text").cast(self._docs.schema[length_column].dataType)
            updated_row = updated_row.withField(quoted(length_column), length)
        row = (
            F.when(F.isnull("spans"), F.col("row")).otherwise(updated_row).alias("row")
        )
        masked = (
            candidates.join(spans, "row_key", "left")
            .withColumn("text", text)
            .select(row)
        )
        return unwrap_rows(masked, unmatched)

    def _spans_by_row(self) -> DataFrame:
        span_key = ["row_key", "start", "end"]
        slots = self._mentions.filter("kind IS NULL").select(
            *span_key, F.inline("patterns")
        )
        discovered = (
            lookup(slots, self._patterns, ["pattern"], span_key)
            .filter("confidence IS NOT NULL")
            .select(*span_key, F.lit(IDENTIFIER).alias("kind"))
        )
        pii = (
            self._mentions.filter("kind IS NOT NULL")
            .select(*span_key, "kind")
            .union(discovered)
        )
        rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", rank, "kind", "end"))
        )
        spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
        return pii.groupBy("row_key").agg(spans.alias("spans"))


def _find_mentions(texts: DataFrame, known_values: DataFrame | None) -> DataFrame:
    """Extract seeds and candidates with their context patterns. Only seeds have a ``kind``."""
    prefiltered = texts.filter(F.col("text").rlike(MENTION_PREFILTER)).select(
        "row_key.*", "text"
    )
    mentions = map_rows(prefiltered, _mention_rows, _MENTION_SCHEMA)
    mentions = materialize(mentions.withColumn("row_key", F.struct("id", "text_hash")))
    if known_values is None:
        return mentions
    values = known_values.select(
        known_values[0].cast("string").alias("instance")
    ).distinct()
    seeds = values.withColumn("known_as", F.lit(IDENTIFIER))
    joined = lookup(mentions, seeds, ["instance"], ["row_key", "start"])
    return materialize(
        joined.withColumn("kind", F.coalesce("kind", "known_as")).drop("known_as")
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build pattern-instance edges, each with its ``share`` of the pattern's occurrences."""
    edges = materialize(
        mentions.select("instance", "kind", F.inline("patterns"))
        .groupBy("pattern", "context", "instance")
        .agg(
            F.count("*").alias("fills"), F.expr("bool_or(kind IS NOT NULL) AS is_seed")
        )
    )
    supported = (
        edges.groupBy("pattern", "context")
        .count()
        .filter(f"count >= {config.min_support}")
    )
    count_contexts = partial(
        _count_contexts, BitmapFilter.of(supported, F.col("context")).for_tasks()
    )
    counts = map_rows(
        texts.selectExpr("binary(text)"), count_contexts, "context LONG, seen LONG"
    )
    totals = counts.groupBy("context").agg(F.sum("seen").alias("seen"))
    occurrences = supported.join(totals, "context").select("pattern", "seen")
    joined = lookup(edges, occurrences, ["pattern"], ["instance"]).filter(
        "seen IS NOT NULL"
    )
    # Cap the share at 1: a word can contain several seeds but fills only one slot.
    share = F.least(F.col("fills") / F.col("seen"), F.lit(1.0)).alias("share")
    return materialize(joined.select("pattern", "instance", "is_seed", share))


def _bootstrap(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Alternate between scoring patterns and instances until the trusted pattern set converges.

    Scores never decrease, so the set of trusted patterns grows monotonically.
    """
    scores = graph.filter("is_seed").selectExpr("instance", "1D AS score").distinct()
    known_share = F.zeroifnull(F.sum(F.col("share") * F.col("score")))
    discount = (1 - config.unknown_weight) * (F.sum("share") - known_share)
    confidence = F.zeroifnull(
        F.try_divide(known_share, F.greatest(1 - discount, known_share))
    )
    prev_trusted_count = 0
    while True:
        scored_patterns = (
            lookup(graph, scores, ["instance"], ["pattern"])
            .groupBy("pattern")
            .agg(confidence.alias("confidence"), F.count("score").alias("support"))
        )
        is_confident = F.round("confidence", 9) >= config.min_confidence
        patterns, trusted_count = materialize_with_count(
            scored_patterns.filter(
                is_confident & (F.col("support") >= config.min_support)
            )
        )
        if trusted_count == prev_trusted_count:
            return patterns
        prev_trusted_count = trusted_count

        # Noisy-OR: treat each trusted pattern as independent evidence that the instance is PII.
        prob_not_pii = F.product(
            F.when(F.col("is_seed"), 0.0).otherwise(1 - F.col("confidence"))
        )
        scores = (
            lookup(graph, patterns, ["pattern"], ["instance"])
            .filter("is_seed OR confidence IS NOT NULL")
            .groupBy("instance")
            .agg((1 - prob_not_pii).alias("score"))
        )


def _mention_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *key, text in rows:
        for span, patterns in extract_mentions(text):
            yield *key, *span, text[span.start : span.end], patterns


def _count_contexts(wanted: TaskSieve, rows: Iterator[tuple]) -> Iterator[tuple]:
    counts: Counter[int] = Counter()
    for (text,) in rows:
        contexts = hash_contexts(text)
        counts.update(contexts[wanted.may_hold(contexts)].tolist())
        if len(counts) > _MAX_PENDING_CONTEXTS:
            yield from counts.items()
            counts.clear()
    yield from counts.items()


def _redact(rows: pa.StructArray) -> list[str | None]:
    return [
        _mask_spans(row["text"], row["spans"]) if row["spans"] else row["text"]
        for row in rows.to_pylist()
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"<{span['kind'].upper()}>"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
